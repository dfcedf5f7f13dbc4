"""Operators without an SQL form, checked against brute-force Python on rows built here
(random but seeded; the values are made up for the tests), plus laws of the stored runs."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from keystone.operators.prefix import max_before
from keystone.operators.sessions import sessionize
from keystone.plans import streams, web
from keystone.plans.resumable import run_steps

BASE = dt.datetime(2023, 1, 1)


def brute_sessions(rows, gap):
    by_key = {}
    for key, ts in rows:
        by_key.setdefault(key, []).append(ts)
    out = []
    for key, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev, n))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessionize_matches_brute_force_with_a_hot_key(spark, seed):
    rng = random.Random(seed)
    rows = []
    # one hot key holding most rows, spread over many chunks, plus sparse keys
    t = BASE
    for _ in range(1500):
        t += dt.timedelta(seconds=rng.choice([1, 30, 200, 299, 300, 301, 900]))
        rows.append(("hot", t))
    for k in range(30):
        for _ in range(rng.randint(1, 12)):
            rows.append((f"k{k}", BASE + dt.timedelta(seconds=rng.randint(0, 20000))))
    rows.append(("hot", rows[10][1]))  # a repeated timestamp
    df = spark.createDataFrame(rows, "key string, ts timestamp")
    got = sorted(tuple(r) for r in sessionize(df, ["key"], "ts", 300, chunk_seconds=600)
                 .select("key", "session_start", "session_last", "events").collect())
    assert got == brute_sessions(rows, 300)


def test_max_before_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, BASE + dt.timedelta(seconds=rng.randint(0, 5000)), BASE + dt.timedelta(seconds=rng.randint(0, 4000)))
            for i in range(400)]
    rows.append((400, rows[0][1], BASE))  # same arrival time as another row: not "strictly earlier"
    df = spark.createDataFrame(rows, "id int, received timestamp, happened timestamp")
    got = {r.id: r.m for r in max_before(df, "received", "happened", "m", chunk_seconds=120).collect()}
    for i, rec, _ in rows:
        earlier = [h for _, r2, h in rows if r2 < rec]
        assert got[i] == (max(earlier) if earlier else None)


def test_halving_average_matches_iteration(spark):
    rng = random.Random(11)
    rows = []
    for host in ["a", "b", "c"]:
        for i in range(rng.randint(1, 400)):
            end = BASE + dt.timedelta(minutes=rng.randint(0, 100000))
            rows.append((f"10.0.0.{i % 7}", host, end, rng.randint(1, 9)))
    rows.append(("9.9.9.9", "d", BASE, 1))
    rows += [("1", "e", BASE + dt.timedelta(minutes=k), x) for k, x in enumerate([1, 2, 6])]
    df = spark.createDataFrame(rows, "ip string, host string, session_end timestamp, events bigint")
    got = {r.host: r.pairwise_avg for r in streams.halving_average(df, "host", "events", chunk_seconds=86400).collect()}
    for host in {r[1] for r in rows}:
        value = None
        for _, _, _, x in sorted((r for r in rows if r[1] == host), key=lambda r: (r[2], r[0])):
            value = float(x) if value is None else (value + x) / 2
        assert math.isclose(got[host], value, rel_tol=1e-12)
    assert got["e"] == 3.75


def test_session_quantiles_are_ranked_sizes(spark, sf001):
    sizes = {}
    for r in streams.web_sessions_batch(spark, sf001).select("host", "events").collect():
        sizes.setdefault(r.host, []).append(r.events)
    for r in streams.approx_session_size_quantiles(spark, sf001).collect():
        ordered = sorted(sizes[r.host])
        n = len(ordered)
        assert r.sessions == n
        for p, value in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(p * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_approx_visitors_within_15_percent(spark, sf001):
    exact = {(r.day, r.host): (r.visitors, r.events) for r in web.daily_host_unique_visitors(spark, sf001).collect()}
    approx = web.approx_daily_unique_visitors(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        visitors, events = exact[(r.day, r.host)]
        assert r.events == events
        assert abs(r.visitors_estimate - visitors) <= 0.15 * visitors


def test_stopped_run_resumes_to_the_same_rows(spark, tmp_path):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(6)]

    def compute(previous, a, b):
        base = spark.createDataFrame([(d,) for d in days if a <= d <= b], "d date")
        prev_total = 0 if previous is None else previous.agg(F.max("total")).first()[0]
        return base.select(F.col("d"), (F.datediff("d", F.lit(a)) + 1 + prev_total).alias("total"))

    whole = run_steps(spark, str(tmp_path / "whole"), days, 2, "d", compute)
    calls = {"n": 0}

    def failing(previous, a, b):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped")  # a made-up failure in the second chunk
        return compute(previous, a, b)

    with pytest.raises(RuntimeError):
        run_steps(spark, str(tmp_path / "resumed"), days, 2, "d", failing)
    resumed = run_steps(spark, str(tmp_path / "resumed"), days, 2, "d", failing)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    assert calls["n"] == 4  # the first chunk was not recomputed


def test_jobs_without_sql_on_odd_tables(spark, odd):
    sessions = streams.web_session_counts_stream(spark, odd).collect()
    by_host = {}
    for r in sorted(sessions, key=lambda r: (r.session_end, r.ip)):
        v = by_host.get(r.host)
        by_host[r.host] = float(r.events) if v is None else (v + r.events) / 2
    got = {r.host: r.pairwise_avg for r in streams.host_session_pairwise_average(spark, odd).collect()}
    assert got.keys() == by_host.keys()
    assert all(math.isclose(got[h], by_host[h], rel_tol=1e-9) for h in got)
    exact = {(r.day, r.host): r.visitors for r in web.daily_host_unique_visitors(spark, odd).collect()}
    for r in web.approx_daily_unique_visitors(spark, odd).collect():
        assert abs(r.visitors_estimate - exact[(r.day, r.host)]) <= 0.15 * exact[(r.day, r.host)]


def test_sorted_layouts_keep_every_row(spark, odd):
    from keystone.plans import matches
    awards = matches.match_medal_awards(spark, odd).count()
    layouts = {r.layout: r for r in matches.sorted_match_layouts(spark, odd).collect()}
    assert set(layouts) == {"playlist", "map", "date_match", "player"}
    assert all(r.row_count == awards and r.bytes > 0 for r in layouts.values())
    from keystone.session import work_path
    enriched = matches.match_medal_awards(spark, odd)
    for layout in layouts:
        stored = spark.read.parquet(work_path(spark, odd, "sorted_match_layouts", layout)).select(*enriched.columns)
        assert stored.exceptAll(enriched).count() == 0 and enriched.exceptAll(stored).count() == 0


try:
    from hypothesis import given, settings
    from hypothesis import strategies as st
except ImportError:  # the property tests below need hypothesis
    given = None

if given is not None:
    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 4000)), min_size=1, max_size=60),
           st.sampled_from([60, 300, 900]))
    def test_sessionize_property(spark, rows, chunk):
        data = [(k, BASE + dt.timedelta(seconds=s)) for k, s in rows]
        df = spark.createDataFrame(data, "key string, ts timestamp")
        got = sorted(tuple(r) for r in sessionize(df, ["key"], "ts", 300, chunk_seconds=chunk)
                     .select("key", "session_start", "session_last", "events").collect())
        assert got == brute_sessions(data, 300)
