"""Jobs run end to end over tiny tables written by the test (all rows are made up for the
tests): teams listed several times, and one user's events on two days."""

import datetime as dt

from keystone.plans import games, streams, web
from keystone.sources.tables import TABLE_SCHEMAS


def test_vertices_take_one_whole_row_of_each_team(spark, tmp_path):
    def team(number, nickname, arena, city, founded=2001):
        return number, f"T{number}", nickname, city, arena, founded

    listed = [team(1, "Zinc", "A Hall", "North"), team(1, "Zinc", "B Hall", "East"), team(1, "zinc", "A Court", "West", None), team(1, "Zebra", "Z Hall", "South"),
              team(2, "Élan", "Dome", "Ouest"), team(2, "Elan", "Field", "Nord"), team(3, "Solo", "Yard", "Mid")]
    for order in (listed, listed[::-1]):  # the order of rows must not matter
        folder = tmp_path / f"first_{order[0][0]}"
        spark.createDataFrame(order, TABLE_SCHEMAS["teams"]).write.parquet(str(folder / "teams.parquet"))
        found = {r.identifier: r.properties for r in games.team_vertices(spark, str(folder)).collect()}
        assert {n: (p["city"], p["year_founded"]) for n, p in found.items()} == {1: ("West", None), 2: ("Ouest", "2001"), 3: ("Mid", "2001")}
    tied = [team(4, "Same", "Arena 1", "Old"), team(4, "Same", "Arena 2", "New"), team(4, "Less", "Arena 9", "Other")]
    spark.createDataFrame(tied, TABLE_SCHEMAS["teams"]).write.parquet(str(tmp_path / "tied" / "teams.parquet"))
    assert [r.properties["city"] for r in games.team_vertices(spark, str(tmp_path / "tied")).collect()] == ["New"]


def test_user_vertex_and_cumulated_days(spark, tmp_path):
    t0, t1 = dt.datetime(2023, 3, 30, 8, 0, 0, 123000), dt.datetime(2023, 3, 31, 9, 0)
    events = spark.createDataFrame([
        (1, 1, None, "10.0.0.1", "a.example", "/", None, "pageview", t0, t0),
        (2, 1, None, "10.0.0.1", "a.example", "/", None, "click", t1, t1),
        (2, 1, None, "10.0.0.1", "a.example", "/", None, "click", t1, t1 + dt.timedelta(hours=1)),  # redelivered
        (3, None, None, "10.0.0.2", "a.example", "/", None, "pageview", t1, t1),  # logged out
    ], TABLE_SCHEMAS["web_events"])
    events.write.parquet(str(tmp_path / "web_events.parquet"))
    vertex = web.user_event_vertices(spark, str(tmp_path)).collect()
    assert [(r.identifier, r.properties) for r in vertex] == [
        (1, {"user_id": "1", "event_time": "2023-03-30 08:00:00.123"})]
    state = web.users_cumulated_daily(spark, str(tmp_path), dt.date(2023, 3, 31)).collect()
    assert [(r.user_id, r.dates_active, r.date) for r in state] == [
        (1, [dt.date(2023, 3, 30), dt.date(2023, 3, 31)], dt.date(2023, 3, 31))]
    sessions = sorted((r.ip, r.events) for r in streams.web_sessions_batch(spark, str(tmp_path)).collect())
    assert sessions == [("10.0.0.1", 1), ("10.0.0.1", 2), ("10.0.0.2", 1)]


def test_reduced_monthly_fact_zero_fills_missing_days(spark, tmp_path):
    d1, d3 = dt.datetime(2023, 1, 1, 12), dt.datetime(2023, 1, 3, 12)
    events = spark.createDataFrame([  # made-up events: day 1 has user 1 twice and one anonymous hit
        (1, 1, None, "10.0.0.1", "h.example", "/", None, "pageview", d1, d1),
        (2, 1, None, "10.0.0.1", "h.example", "/", None, "click", d1, d1),
        (3, None, None, "10.0.0.9", "h.example", "/", None, "pageview", d1, d1),
        (4, 2, None, "10.0.0.2", "h.example", "/", None, "pageview", d3, d3),
    ], TABLE_SCHEMAS["web_events"])
    events.write.parquet(str(tmp_path / "web_events.parquet"))
    rows = web.host_activity_reduced(spark, str(tmp_path), as_of=dt.date(2023, 1, 3)).collect()
    assert [(r.month, r.host, r.hit_array, r.unique_visitors) for r in rows] == [
        (dt.date(2023, 1, 1), "h.example", [3, 0, 1], [1, 0, 1])]


def test_medal_class_counts_awards_not_award_medal_pairs(spark, tmp_path):
    from keystone.plans import matches
    t = dt.datetime(2016, 1, 1, 12)
    spark.createDataFrame([("m1", "map-a", True, "p1", t)], TABLE_SCHEMAS["matches"]) \
        .write.parquet(str(tmp_path / "matches.parquet"))
    spark.createDataFrame([  # made-up medals: four classified, one of the wanted class
        (1, "Double Kill", "Multikill", 1, "two kills"), (2, "Spree", "KillingSpree", 2, "five kills"),
        (3, "Assist", "Assist", 1, "helped"), (4, "Headshot", "Sniper", 1, "aimed")], TABLE_SCHEMAS["medals"]) \
        .write.parquet(str(tmp_path / "medals.parquet"))
    spark.createDataFrame([("m1", "gamer one", 1, 1), ("m1", "gamer one", 2, 3), ("m1", "gamer two", 3, 1)],
                          TABLE_SCHEMAS["medals_matches_players"]).write.parquet(str(tmp_path / "medals_matches_players.parquet"))
    rows = matches.medal_class_by_map(spark, str(tmp_path)).collect()
    assert [(r["rank"], r.mapid, r.awards, r.medals_earned) for r in rows] == [(1, "map-a", 1, 3)]


def test_stored_days_follow_a_changed_input(spark, tmp_path):
    t0 = dt.datetime(2023, 1, 2, 8, 0)
    for number, host in enumerate(["a.example", "b.example"]):  # the second host arrives after the first run
        row = (number, 1, None, "10.0.0.1", host, "/", None, "click", t0, t0)
        spark.createDataFrame([row], TABLE_SCHEMAS["web_events"]).write.mode("append").parquet(str(tmp_path / "web_events.parquet"))
        stored = web.host_datelist_incremental(spark, str(tmp_path), dt.date(2023, 1, 1), dt.date(2023, 1, 3))
        assert stored.count() == number + 1


def test_one_incoming_row_per_key_is_inserted(spark):
    from keystone.operators.dimensions import insert_if_absent

    target = spark.createDataFrame([(1, "kept")], "id int, name string")
    incoming = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a")], "id int, name string")
    assert sorted(map(tuple, insert_if_absent(target, incoming, ["id"]).collect())) == [(1, "kept"), (2, "a")]
