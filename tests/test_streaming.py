"""Streaming jobs: restarts add nothing, invalid rows are quarantined, session windows agree
with the batch sessions, and a replayed upsert batch leaves the table unchanged."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keystone.plans import streams
from keystone.sources.sinks import upsert_rows
from keystone.sources.tables import TABLE_SCHEMAS
from keystone.streaming import jobs


def _events_folder(spark, sf0001, tmp_path):
    """A stream folder holding the real events plus made-up invalid rows."""
    folder = str(tmp_path / "incoming")
    spark.read.parquet(f"{sf0001}/web_events.parquet").coalesce(1).write.parquet(folder + "/part1")
    t = dt.datetime(2023, 2, 1, 12)
    bad = spark.createDataFrame([  # made-up invalid rows: unknown type, arrival before the event
        (1, 1, None, "10.0.0.1", "h", "/", None, "teleport", t, t),
        (2, 1, None, "10.0.0.1", "h", "/", None, "click", t, t - dt.timedelta(seconds=5)),
    ], TABLE_SCHEMAS["web_events"])
    bad.coalesce(1).write.parquet(folder + "/part2")
    return folder


def test_ingest_quarantines_and_restart_adds_nothing(spark, sf0001, tmp_path):
    folder = _events_folder(spark, sf0001, tmp_path)
    clean, quarantine, ck = str(tmp_path / "clean"), str(tmp_path / "q"), str(tmp_path / "ck")
    jobs.ingest_web_events(spark, folder + "/*", clean, quarantine, ck)
    first = spark.read.parquet(clean).count()
    jobs.ingest_web_events(spark, folder + "/*", clean, quarantine, ck)
    assert spark.read.parquet(clean).count() == first
    assert spark.read.parquet(clean).select("event_id").distinct().count() == first
    bad_types = {r.event_type for r in spark.read.parquet(quarantine).collect()}
    assert {"teleport", "click"} <= bad_types
    raw = spark.read.parquet(f"{sf0001}/web_events.parquet")
    assert first == raw.select("event_id").distinct().count()


def test_rerun_reads_a_replaced_file(spark, sf0001, tmp_path):
    raw = pq.read_table(f"{sf0001}/web_events.parquet")
    jobs_run = (streams.web_events_ingest, streams.click_stream_dedup, streams.stream_daily_active_users)
    for rows in (raw.slice(0, raw.num_rows // 2), raw):
        pq.write_table(rows, tmp_path / "web_events.parquet")
        counts = [job(spark, str(tmp_path)).count() for job in jobs_run]
    assert counts == [job(spark, sf0001).count() for job in jobs_run]


@pytest.mark.parametrize("job", [streams.click_stream_dedup, streams.stream_daily_active_users, streams.web_events_ingest])
def test_stream_reads_a_table_of_several_files(spark, sf0001, tmp_path, job):
    spark.read.parquet(f"{sf0001}/web_events.parquet").repartition(3).write.parquet(f"{tmp_path}/web_events.parquet")
    assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(map(str, job(spark, sf0001).collect()))


def test_session_stream_matches_batch(spark, tmp_path):
    origin = dt.datetime(2023, 1, 1)
    rows = [("10.1.0.7", "a.example", 5), ("10.1.0.7", "a.example", 47), ("10.1.0.7", "a.example", 200),
            ("10.2.0.4", "b.example", 130), ("10.3.0.9", "c.example", 420),
            ("10.9.9.9", "z.example", 100000)]  # made-up events; the last one closes the others
    schema = TABLE_SCHEMAS["web_events"]
    df = spark.createDataFrame([(i, None, None, ip, host, "/", None, "click", origin + dt.timedelta(seconds=s),
                                 origin + dt.timedelta(seconds=s)) for i, (ip, host, s) in enumerate(rows)], schema)
    folder = str(tmp_path / "in")
    df.coalesce(1).write.parquet(folder)
    sink = str(tmp_path / "sessions")
    query = jobs.sessionize_stream(spark, folder, sink, str(tmp_path / "ck"))
    streamed = sorted((r.host, r.events) for r in spark.read.parquet(sink).collect())
    assert streamed == [("a.example", 3), ("b.example", 1), ("c.example", 1)]
    assert jobs.dropped_rows(query) == 0
    batch = sorted((r.host, r.events) for r in streams.session_rows(df).collect())
    assert [b for b in batch if b[0] != "z.example"] == streamed


def test_upsert_replay_is_idempotent(spark):
    current = spark.createDataFrame([("a.example", 2.0), ("b.example", 1.0)], "host string, avg double")
    update = spark.createDataFrame([("a.example", 3.0), ("c.example", 5.0)], "host string, avg double")
    once = upsert_rows(current, update, ["host"])
    twice = upsert_rows(once, update, ["host"])
    want = [("a.example", 3.0), ("b.example", 1.0), ("c.example", 5.0)]
    assert sorted(map(tuple, once.collect())) == want and sorted(map(tuple, twice.collect())) == want


def test_pairwise_stream_state(spark, tmp_path):
    origin = dt.datetime(2023, 1, 1)
    sessions = spark.createDataFrame([("1", "h", origin, origin + dt.timedelta(minutes=k), x)  # made-up sizes
                                      for k, x in enumerate([1, 2, 6])],
                                     "ip string, host string, session_start timestamp, session_end timestamp, events bigint")
    src = str(tmp_path / "sessions")
    sessions.coalesce(1).write.parquet(src)
    sink = str(tmp_path / "pairwise")
    jobs.pairwise_average_stream(spark, src, sink, str(tmp_path / "ck"))
    assert spark.read.parquet(sink).first().pairwise_avg == 3.75
    assert streams.halving_average(sessions, "host", "events").first().pairwise_avg == 3.75


def test_daily_active_users_stream_replay(spark, sf0001, tmp_path):
    folder = str(tmp_path / "in")
    spark.read.parquet(f"{sf0001}/web_events.parquet").coalesce(1).write.parquet(folder)
    table, ck = str(tmp_path / "dau"), str(tmp_path / "ck")
    jobs.daily_active_users_stream(spark, folder, table, ck)
    jobs.daily_active_users_stream(spark, folder, table, ck)
    got = spark.read.parquet(table + "/daily").agg(F.sum("active_users")).first()[0]
    raw = spark.read.parquet(f"{sf0001}/web_events.parquet")
    want = (jobs.counted_for_day(raw).where(F.col("user_id").isNotNull())
            .select(F.to_date("event_time"), "host", "user_id").distinct().count())
    assert got == want


def test_state_store_dedup_keeps_one_row_per_event(spark, sf0001, tmp_path):
    folder = str(tmp_path / "in")
    raw = spark.read.parquet(f"{sf0001}/web_events.parquet")
    raw.coalesce(1).write.parquet(folder)
    sink = str(tmp_path / "dedup")
    jobs.dedup_click_stream_with_state(spark, folder, sink, str(tmp_path / "ck"))
    jobs.dedup_click_stream_with_state(spark, folder, sink, str(tmp_path / "ck"))  # restart: nothing new
    out = spark.read.parquet(sink).select(*jobs.EVENT_COLUMNS)
    assert out.count() == raw.select("event_id").distinct().count()
    assert out.exceptAll(raw).count() == 0


def test_watermark_drops_only_rows_whose_session_already_closed(spark, tmp_path):
    origin = dt.datetime(2023, 1, 1)
    schema = TABLE_SCHEMAS["web_events"]

    def event(i, ip, seconds, received):  # made-up events: (event second, arrival second)
        return (i, None, None, ip, "h.example", "/", None, "click", origin + dt.timedelta(seconds=seconds),
                origin + dt.timedelta(seconds=received))

    first = spark.createDataFrame([event(1, "1.1.1.1", 1000, 1000)], schema)
    late = spark.createDataFrame([event(2, "2.2.2.2", 5, 1001), event(3, "3.3.3.3", 900, 1002)], schema)
    marked = streams.with_watermark(first.unionByName(late)).collect()
    assert {r.event_id: r.dropped for r in marked} == {1: False, 2: True, 3: False}

    folder = str(tmp_path / "in")
    first.coalesce(1).write.parquet(folder + "/a")
    late.coalesce(1).write.parquet(folder + "/b")
    sink = str(tmp_path / "sessions")
    jobs.sessionize_stream(spark, folder + "/*", sink, str(tmp_path / "ck"), max_files_per_trigger=1)
    # Spark's session windows keep the row behind the watermark and emit its closed session at
    # once; sessions still open when the input ends stay in state until later events close them.
    emitted = [(r.ip, r.events) for r in spark.read.parquet(sink).collect()]
    assert emitted == [("2.2.2.2", 1)]
