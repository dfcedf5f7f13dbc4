"""The session stream over several deliveries equals the same rule applied to all events at once."""

import datetime as dt
import random

from pyspark.sql import functions as F

from keystone.plans import streams
from keystone.sources.tables import TABLE_SCHEMAS
from keystone.streaming import sessions
from keystone.streaming.replay import deliveries

START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def made_up_events(count=600, seed=3):
    """Events with late arrivals, pauses and several rows received at the same moment."""
    rng, rows, now = random.Random(seed), [], 0
    for n in range(count):
        now += rng.choice([0, 0, 1, 5, 60, 290, 700])
        late = rng.choice([0, 0, 0, 3, 12, 200, 310, 330, 900])
        at = [START + dt.timedelta(seconds=max(0, s)) for s in (now - late, now)]
        rows.append((n, None, None, f"10.0.0.{rng.randrange(4)}", rng.choice("ab"), "/", None, "click", *at))
    return rows


def test_deliveries_equal_the_rule_on_all_events(spark, tmp_path):
    rows, base = made_up_events(), str(tmp_path / "stream")
    for number, at in enumerate([0, 100, 101, 350, 500]):  # rows received at one moment are split between deliveries
        part = rows[at:[100, 101, 350, 500, 600][number]]
        spark.createDataFrame(part, TABLE_SCHEMAS["web_events"]).repartition(2).write.parquet(f"{base}/in/{number}")
        sessions.sessions_of_stream(spark, f"{base}/in/*", base)
        sessions.sessions_of_stream(spark, f"{base}/in/*", base)  # a restart without news
    marked = sessions.with_watermark(spark.createDataFrame(rows, TABLE_SCHEMAS["web_events"]))
    expected = sorted(map(tuple, streams.session_rows(marked.where("not dropped")).collect()))
    closed = sessions.closed_sessions(spark, base)
    found = sorted(map(tuple, streams.with_session_end(closed.union(sessions.open_sessions(spark, base))).collect()))
    assert found == expected and closed.count() > len(expected) / 2
    late = sessions.late_rows(spark, base)
    assert late.agg(F.sum("rows"), F.sum("dropped_rows")).first() == (600, marked.where("dropped").count())
    assert marked.where("dropped").count() > 20


def test_a_repeated_batch_writes_the_same(spark, tmp_path):
    base = str(tmp_path / "stream")
    spark.createDataFrame(made_up_events(80), TABLE_SCHEMAS["web_events"]).write.parquet(f"{base}/in/0")
    sessions.sessions_of_stream(spark, f"{base}/in/*", base)
    before = sorted(map(tuple, sessions.closed_sessions(spark, base).collect()))
    commit = tmp_path / "stream" / "checkpoint" / "commits" / "0"
    commit.rename(tmp_path / "lost_commit")  # as if the job had stopped just before it noted the batch as done
    (commit.parent / ".0.crc").rename(tmp_path / "lost_crc")
    sessions.sessions_of_stream(spark, f"{base}/in/*", base)
    assert sorted(map(tuple, sessions.closed_sessions(spark, base).collect())) == before and before


def test_deliveries_cover_all_rows_once(spark, tmp_path):
    rows = [(n, START + dt.timedelta(days=20 * n)) for n in range(12)]
    events = spark.createDataFrame(rows, "n int, received_at timestamp")
    paths = list(deliveries(events, str(tmp_path / "in"), months=2))
    assert len(paths) == 4 and sorted(r.n for p in paths for r in spark.read.parquet(p).collect()) == list(range(12))
    assert list(deliveries(events, str(tmp_path / "in"), months=2)) == []
    assert list(deliveries(events.limit(0), str(tmp_path / "none"))) == []
