"""Edge cases of the generic operators on small rows built here (all values are made up for
the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keystone.functions.columns import clock_minutes, epoch_seconds_of_date, hash_bucket, is_well_formed_clock
from keystone.operators.datelist import advance_datelist, datelist_epochs, reduce_monthly
from keystone.operators.dedup import pick_one
from keystone.operators.dimensions import classify_mean, insert_if_absent, update_from
from keystone.operators.grouping import grouping_totals
from keystone.operators.ranking import top_k
from keystone.operators.scd import scd2_merge
from keystone.operators.windows import longest_streak, rolling_count, streaks
from keystone.plans.actors import history_from_snapshots

D = dt.date


def test_classify_mean_thresholds(spark):
    rows = [(1, [8.1]), (2, [8.0]), (3, [7.0]), (4, [6.0]), (5, [None]), (6, [])]
    df = spark.createDataFrame(rows, "k int, r array<float>")
    cls = classify_mean(F.col("r"), [("star", 8.0), ("good", 7.0), ("average", 6.0)], "bad")
    got = dict(df.select("k", cls.alias("c")).collect())
    assert got == {1: "star", 2: "good", 3: "average", 4: "bad", 5: "bad", 6: "bad"}


def test_history_merges_equal_years(spark):
    snaps = spark.createDataFrame(
        [("a", "A", y, c, True) for y, c in [(2000, "good"), (2001, "good"), (2002, "star"), (2003, "good")]],
        "actorid string, actor string, snapshot_year int, quality_class string, is_active boolean")
    hist = sorted(history_from_snapshots(snaps, 2003).select("start_date", "end_date", "quality_class").collect())
    assert [tuple(r) for r in hist] == [(D(2000, 1, 1), D(2001, 12, 31), "good"),
                                        (D(2002, 1, 1), D(2002, 12, 31), "star"),
                                        (D(2003, 1, 1), None, "good")]


HIST = "k string, name string, cls string, active boolean, start_date date, end_date date, is_current boolean"


def test_scd2_merge_closes_opens_and_is_idempotent(spark):
    history = spark.createDataFrame([("a", "A", "good", True, D(2024, 1, 1), None, True),
                                     ("b", "B", None, True, D(2024, 1, 1), None, True),
                                     ("c", "C", "bad", True, D(2024, 1, 1), None, True)], HIST)
    snap = spark.createDataFrame([("a", "A", "star", True), ("b", "B", "good", True), ("d", "D", "bad", False)],
                                 "k string, name string, cls string, active boolean")
    merged = scd2_merge(history, snap, "k", ["cls", "active"], D(2024, 1, 10), carry=["name"])
    rows = sorted((tuple(r) for r in merged.collect()), key=str)
    assert ("a", "A", "good", True, D(2024, 1, 1), D(2024, 1, 9), False) in rows
    assert ("a", "A", "star", True, D(2024, 1, 10), None, True) in rows
    assert ("b", "B", "good", True, D(2024, 1, 10), None, True) in rows  # NULL -> good is a change
    assert ("c", "C", "bad", True, D(2024, 1, 1), None, True) in rows    # missing from snapshot: stays open
    assert ("d", "D", "bad", False, D(2024, 1, 10), None, True) in rows
    again = scd2_merge(merged, snap, "k", ["cls", "active"], D(2024, 1, 10), carry=["name"])
    assert sorted((tuple(r) for r in again.collect()), key=str) == rows


def test_datelist_epochs(spark):
    df = spark.createDataFrame([([D(2023, 3, 30), D(2023, 3, 31)],)], "d array<date>")
    assert df.select(datelist_epochs("d")).first()[0] == [1680134400, 1680220800]
    assert spark.range(1).select(epoch_seconds_of_date(F.lit(D(1970, 1, 2)))).first()[0] == 86400


def test_reduce_monthly_zero_fills_to_as_of(spark):
    # day 1: users 1, 1 and an anonymous hit; day 3: user 2
    daily = spark.createDataFrame([("h", D(2023, 1, 1), 3, 1), ("h", D(2023, 1, 3), 1, 1)],
                                  "host string, day date, hits int, visitors int")
    row = reduce_monthly(daily, ["host"], ["hits", "visitors"], D(2023, 1, 3)).first()
    assert row["hits"] == [3, 0, 1] and row["visitors"] == [1, 0, 1] and row["month"] == D(2023, 1, 1)


def test_advance_datelist(spark):
    prev = spark.createDataFrame([(1, [D(2023, 3, 30)]), (3, [D(2023, 3, 29)])], "user_id bigint, dates array<date>")
    today = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    out = {r[0]: r[1] for r in advance_datelist(prev, today, ["user_id"], "dates", D(2023, 3, 31)).collect()}
    assert out == {1: [D(2023, 3, 30), D(2023, 3, 31)], 2: [D(2023, 3, 31)], 3: [D(2023, 3, 29)]}


def test_rolling_count_counts_games_not_rows(spark):
    games = spark.createDataFrame([(1, g, True) for g in range(1, 92)], "team bigint, game bigint, won boolean")
    out = rolling_count(games, ["team"], ["game"], F.col("won"), 90, "w").orderBy("game")
    assert [r.w for r in out.collect()] == list(range(1, 91)) + [90]


def test_streaks_number_before_filtering(spark):
    pts = [12, 15, 10, 11, 20, 30, None, 14]
    df = spark.createDataFrame([(1, i, p) for i, p in enumerate(pts)], "player bigint, game bigint, pts int")
    labelled = streaks(df, ["player"], ["game"], F.col("pts") > 10).orderBy("game").collect()
    assert [r.streak_number for r in labelled] == [1, 1, None, 2, 2, 2, None, 3]
    assert [r.streak_length for r in labelled] == [2, 2, None, 3, 3, 3, None, 1]
    assert longest_streak(df, ["player"], ["game"], F.col("pts") > 10).first().longest_streak == 3


def test_clock_minutes(spark):
    df = spark.createDataFrame([("90:30",), ("7:30",), ("7",), (None,), ("12.000000:30",)], "m string")
    rows = df.select(clock_minutes("m").alias("x"), is_well_formed_clock("m").alias("ok")).collect()
    assert [r.x for r in rows] == [90.5, 7.5, None, None, None]
    assert [r.ok for r in rows] == [True, False, False, False, False]


def test_grouping_sets_keep_repeated_sets(spark):
    df = spark.createDataFrame([(1, 10), (1, 5), (2, None)], "team bigint, pts int")
    out = grouping_totals(df, [["team"], ["team"]], ["team"], [F.sum("pts").alias("t")], grouping_id=None)
    assert sorted((tuple(r) for r in out.collect()), key=str) == [(1, 15), (1, 15), (2, None), (2, None)]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "k string, n int")
    out = top_k(df, [F.col("n").desc(), F.col("k").asc()], 2).collect()
    assert [(r["rank"], r.k) for r in out] == [(1, "a"), (2, "b")]


def test_pick_one_takes_first_arrival(spark):
    df = spark.createDataFrame([(1, 5, "b", "x"), (1, 5, "a", "y"), (1, 7, "0", "z"), (2, 1, None, "w")],
                               "id int, t int, url string, v string")
    got = {r.id: r.v for r in pick_one(df, ["id"], ["t", "url"]).collect()}
    assert got == {1: "y", 2: "w"}


def test_insert_if_absent_and_update(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new"), (3, "add")], "k int, v string")
    assert sorted(tuple(r) for r in insert_if_absent(target, incoming, ["k"]).collect()) == \
        [(1, "old"), (2, "keep"), (3, "add")]
    assert sorted(tuple(r) for r in update_from(target, incoming, ["k"], ["v"]).collect()) == [(1, "new"), (2, "keep")]


def test_hash_bucket_is_stable(spark):
    import hashlib
    df = spark.createDataFrame([(7,), (123456789,)], "u bigint")
    got = [r[0] for r in df.select(hash_bucket("feed", "u")).collect()]
    want = [int(hashlib.md5(f"feed:{u}".encode()).hexdigest()[:8], 16) % 100 for u in (7, 123456789)]
    assert got == want


@pytest.mark.parametrize("gap_rows,expected", [([0, 300, 601], [2, 1]), ([0, 10, 300, 600, 901], [4, 1])])
def test_sessions_split_strictly_above_gap(spark, gap_rows, expected):
    from keystone.operators.sessions import sessionize
    base = dt.datetime(2023, 1, 1, 23, 58)
    df = spark.createDataFrame([("ip", "h", base + dt.timedelta(seconds=s)) for s in gap_rows],
                               "ip string, host string, ts timestamp")
    out = sessionize(df, ["ip", "host"], "ts", 300, chunk_seconds=60).orderBy("session_start").collect()
    assert [r.events for r in out] == expected


def test_sessions_count_redelivered_copies_once_when_asked(spark):
    from keystone.operators.sessions import sessionize
    base = dt.datetime(2023, 1, 1, 10)
    rows = [("u", 1, base), ("u", 1, base), ("u", 2, base + dt.timedelta(seconds=60)),
            ("u", 3, base + dt.timedelta(seconds=60)), ("u", 4, base + dt.timedelta(seconds=1000))]
    df = spark.createDataFrame(rows, "user string, event_id int, ts timestamp")
    once = sessionize(df, ["user"], "ts", 300, distinct_by="event_id").orderBy("session_start").collect()
    assert [r.events for r in once] == [3, 1]
    every = sessionize(df, ["user"], "ts", 300).orderBy("session_start").collect()
    assert [r.events for r in every] == [4, 1]
