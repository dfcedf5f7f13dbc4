"""Click-stream facts over ``web_events``: vertices, date lists, reduced monthly facts,
cumulative user activity and daily per-host or per-browser counts.

Redelivered copies of an event repeat its event_id and differ only in received_at, so
"an event" is one distinct event_id: jobs drop received_at and keep one row per event_id
(a partial aggregate, safe for hot keys). Days are UTC dates of event_time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.columns import utc_day
from keystone.operators.datelist import (active_days, advance_datelist, advance_datelist_range,
                                         datelist, datelist_epochs, reduce_monthly)
from keystone.operators.dedup import pick_one
from keystone.operators.graph import to_vertices
from keystone.plans.resumable import day_range, input_version, run_steps
from keystone.session import work_path
from keystone.sources.sinks import publish, try_read_parquet, write_parquet
from keystone.sources.tables import read_table

SPAN_START = dt.date(2023, 1, 1)

# DuckDB: the first arrival of each event_id, as events_once keeps it.
EVENT_FIRST_ARRIVALS = ("(SELECT * FROM web_events QUALIFY row_number() OVER "
                   "(PARTITION BY event_id ORDER BY received_at, url) = 1)")
SPAN_END = dt.date(2023, 6, 30)


def between_days(df: DataFrame, first: dt.date, last: dt.date, ts: str = "event_time") -> DataFrame:
    """Rows whose ``ts`` falls on a UTC day in [first, last], as a plain range on the raw
    column so the Parquet scan can skip row groups (a filter on to_date(ts) could not)."""
    lo = F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp")
    hi = F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time())).cast("timestamp")
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def events_once(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per event_id with ``columns``: its first arrival (earliest received_at, then
    smaller url), so an id that is reused for a different event still counts once, the same
    way every time. A partial aggregate: copies of one id combine before the shuffle."""
    cols = ["event_id", *[c for c in columns if c != "event_id"]]
    ev = read_table(spark, data_dir, "web_events")
    return pick_one(ev, ["event_id"], ["received_at", "url"], columns=cols)


def devices_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device_id (repeated device rows are copies)."""
    return read_table(spark, data_dir, "devices").select("device_id", "browser_type").dropDuplicates(["device_id"])


# ---------------------------------------------------------------- vertices


def user_event_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'event' vertex per user from their earliest event time."""
    ev = read_table(spark, data_dir, "web_events").where(F.col("user_id").isNotNull())
    first = ev.groupBy("user_id").agg(F.min("event_time").alias("first_time"))
    return to_vertices(first, "user_id", "event", {
        "user_id": "user_id",
        "event_time": F.date_format("first_time", "yyyy-MM-dd HH:mm:ss.SSS")})


USER_EVENT_VERTICES_SQL = """
SELECT user_id AS identifier, 'event' AS type,
       MAP {'user_id': CAST(user_id AS VARCHAR),
            'event_time': strftime(MIN(event_time), '%Y-%m-%d %H:%M:%S.%g')} AS properties
FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

# ---------------------------------------------------------------- date lists


def _user_browser_days(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_table(spark, data_dir, "web_events").where(
        F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    # Reduce to distinct (user, device, day) before the join: a hot user collapses to its days.
    per_device = active_days(ev, ["user_id", "device_id"], utc_day("event_time"))
    joined = per_device.join(devices_once(spark, data_dir), "device_id")
    return joined.select("user_id", "browser_type", "day").distinct()


def user_devices_datelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days per (user, browser type); written as the user_devices_cumulated table."""
    out = datelist(_user_browser_days(spark, data_dir), ["user_id", "browser_type"], "active_days")
    return publish(spark, out, work_path(spark, data_dir, "user_devices_cumulated"))


def device_datelist_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (user, browser) date list as epoch seconds at midnight UTC, order kept."""
    lists = datelist(_user_browser_days(spark, data_dir), ["user_id", "browser_type"], "active_days")
    return lists.where(F.size("active_days") > 0).select(
        "user_id", "browser_type", datelist_epochs("active_days").alias("datelist_int"))


def host_activity_datelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active days per host; written as the hosts_cumulated table."""
    ev = read_table(spark, data_dir, "web_events")
    out = datelist(active_days(ev, ["host"], utc_day("event_time")), ["host"], "host_activity_datelist")
    return publish(spark, out, work_path(spark, data_dir, "hosts_cumulated"))


def host_datelist_incremental(spark: SparkSession, data_dir: str, first: dt.date = SPAN_START,
                              last: dt.date = SPAN_END, chunk_days: int = 92) -> DataFrame:
    """Advance the host date list one day at a time, storing each day's state as a snapshot.

    Days run in chunks (see ``resumable``); the returned rows are the state after ``last``.
    """
    ev = read_table(spark, data_dir, "web_events")
    path = work_path(spark, data_dir, "hosts_cumulated_daily", input_version(spark, f"{data_dir}/web_events.parquet"), f"{first}_{last}")

    def compute(previous, a, b):
        days = active_days(between_days(ev, a, b), ["host"], utc_day("event_time"))
        return advance_datelist_range(previous, days, ["host"], "host_activity_datelist", a, b, "run_day")

    stored = run_steps(spark, path, day_range(first, last), chunk_days, "run_day", compute)
    final = stored.where(F.col("run_day") == F.lit(last).cast("date"))
    return final.select("host", "host_activity_datelist", F.col("run_day").cast("date").alias("last_run"))


USER_DEVICES_DATELIST_SQL = """
SELECT e.user_id, d.browser_type, list_sort(list(DISTINCT CAST(e.event_time AS DATE))) AS active_days
FROM web_events e JOIN (SELECT DISTINCT device_id, browser_type FROM devices) d ON e.device_id = d.device_id
WHERE e.user_id IS NOT NULL GROUP BY e.user_id, d.browser_type
"""
DEVICE_DATELIST_INT_SQL = f"""
SELECT user_id, browser_type,
       list_transform(active_days, lambda x: CAST(epoch(CAST(x AS TIMESTAMP)) AS BIGINT)) AS datelist_int
FROM ({USER_DEVICES_DATELIST_SQL})
"""
HOST_ACTIVITY_DATELIST_SQL = """
SELECT host, list_sort(list(DISTINCT CAST(event_time AS DATE))) AS host_activity_datelist
FROM web_events GROUP BY host
"""
HOST_DATELIST_INCREMENTAL_SQL = """
SELECT host, list_sort(list(DISTINCT CAST(event_time AS DATE))) AS host_activity_datelist,
       DATE '2023-06-30' AS last_run
FROM web_events WHERE CAST(event_time AS DATE) <= DATE '2023-06-30' GROUP BY host
"""

# ---------------------------------------------------------------- reduced monthly fact


def host_activity_reduced(spark: SparkSession, data_dir: str, since: dt.date = SPAN_START,
                          as_of: dt.date = SPAN_END) -> DataFrame:
    """Per (month, host): arrays of daily hits (distinct events) and daily unique visitors,
    written as the host_activity_reduced table with one partition per month."""
    ev = between_days(read_table(spark, data_dir, "web_events"), since, as_of)
    daily = ev.groupBy("host", utc_day("event_time").alias("day")).agg(F.count_distinct("event_id").alias("hit_array"),
                                                                       F.count_distinct("user_id").alias("unique_visitors"))
    out = reduce_monthly(daily, ["host"], ["hit_array", "unique_visitors"], as_of)
    return publish(spark, out, work_path(spark, data_dir, "host_activity_reduced"), partition_by=["month"],
                   columns=["month", "host", "hit_array", "unique_visitors"])


HOST_ACTIVITY_REDUCED_SQL = """
WITH d AS (SELECT host, CAST(event_time AS DATE) AS day, COUNT(DISTINCT event_id) AS hits,
                  COUNT(DISTINCT user_id) AS visitors
           FROM web_events WHERE CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
           GROUP BY 1, 2),
m AS (SELECT DISTINCT host, CAST(date_trunc('month', day) AS DATE) AS month FROM d),
g AS (SELECT m.month, m.host, CAST(s.day AS DATE) AS day FROM m,
      LATERAL generate_series(m.month::TIMESTAMP,
        LEAST(last_day(m.month), DATE '2023-06-30')::TIMESTAMP, INTERVAL 1 DAY) AS s(day))
SELECT g.month, g.host, list(CAST(COALESCE(d.hits, 0) AS INTEGER) ORDER BY g.day) AS hit_array,
       list(CAST(COALESCE(d.visitors, 0) AS INTEGER) ORDER BY g.day) AS unique_visitors
FROM g LEFT JOIN d ON d.host = g.host AND d.day = g.day GROUP BY g.month, g.host
"""

# ---------------------------------------------------------------- cumulative user activity


def _user_days(spark: SparkSession, data_dir: str, first: dt.date | None = None,
               last: dt.date | None = None) -> DataFrame:
    ev = read_table(spark, data_dir, "web_events").where(F.col("user_id").isNotNull())
    if first is not None:
        ev = between_days(ev, first, last)
    return active_days(ev, ["user_id"], utc_day("event_time"))


def users_cumulated_state(days: DataFrame, through: dt.date, first: dt.date = SPAN_START) -> DataFrame:
    """One-shot state of ``through``: each user's distinct active days in [first, through]."""
    window = days.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(through)))
    return datelist(window, ["user_id"], "dates_active").withColumn("date", F.lit(through).cast("date"))


def users_cumulated_daily(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2023, 3, 31),
                          first: dt.date = SPAN_START) -> DataFrame:
    """Advance users_cumulated from the day before ``day`` by one day; the partition of ``day``
    is overwritten (a rerun replaces it) and returned as stored.

    Yesterday's state is read from its stored partition when one exists, and otherwise built
    in one pass from the events since ``first``.
    """
    path = work_path(spark, data_dir, "users_cumulated")
    prev_day = day - dt.timedelta(days=1)
    stored_before = try_read_parquet(spark, path)
    yesterday = None
    if stored_before is not None:
        candidate = stored_before.where(F.col("date") == F.lit(prev_day)).select("user_id", "dates_active")
        if not candidate.isEmpty():
            yesterday = candidate
    if yesterday is None:
        yesterday = users_cumulated_state(_user_days(spark, data_dir, first, prev_day), prev_day, first)
    today = _user_days(spark, data_dir, day, day)
    step = advance_datelist(yesterday, today, ["user_id"], "dates_active", day)
    write_parquet(step, path, ["date"], dynamic=True)
    stored = spark.read.parquet(path).where(F.col("date") == F.lit(day))
    return stored.select("user_id", "dates_active", F.col("date").cast("date"))


def users_cumulated_backfill(spark: SparkSession, data_dir: str, first: dt.date = SPAN_START,
                             last: dt.date = SPAN_END, chunk_days: int = 92) -> DataFrame:
    """Every daily state of users_cumulated from ``first`` to ``last``, one partition per day;
    after a stop the run resumes from the last complete chunk of days."""
    path = work_path(spark, data_dir, "users_cumulated_backfill", input_version(spark, f"{data_dir}/web_events.parquet"), f"{first}_{last}")

    def compute(previous, a, b):
        days = _user_days(spark, data_dir, a, b)
        return advance_datelist_range(previous, days, ["user_id"], "dates_active", a, b, "date")

    stored = run_steps(spark, path, day_range(first, last), chunk_days, "date", compute)
    return stored.select("user_id", "dates_active", F.col("date").cast("date"))


USERS_CUMULATED_DAILY_SQL = """
SELECT user_id, list_sort(list(DISTINCT CAST(event_time AS DATE))) AS dates_active, DATE '2023-03-31' AS date
FROM web_events WHERE user_id IS NOT NULL
  AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
GROUP BY user_id
"""
USERS_CUMULATED_BACKFILL_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM web_events
           WHERE user_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'),
cal AS (SELECT CAST(s AS DATE) AS date FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-30', INTERVAL 1 DAY) t(s))
SELECT d.user_id, list_sort(list(d.day)) AS dates_active, cal.date
FROM cal JOIN d ON d.day <= cal.date GROUP BY d.user_id, cal.date
"""

# ---------------------------------------------------------------- daily counts


def events_by_browser_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct events and users per browser type, for events with a known device."""
    ev = read_table(spark, data_dir, "web_events").where(F.col("device_id").isNotNull())
    joined = ev.select("event_id", "device_id", "user_id", "event_time").join(devices_once(spark, data_dir), "device_id")
    return (joined.groupBy(utc_day("event_time").alias("day"), "browser_type")
            .agg(F.count_distinct("event_id").alias("events"), F.count_distinct("user_id").alias("users")))


def daily_host_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unique visitors, events and anonymous events per (day, host)."""
    ev = read_table(spark, data_dir, "web_events")
    return (ev.groupBy(utc_day("event_time").alias("day"), "host")
            .agg(F.count_distinct("user_id").alias("visitors"), F.count_distinct("event_id").alias("events"),
                 F.count_distinct(F.when(F.col("user_id").isNull(), F.col("event_id"))).alias("anonymous_events")))


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct visitors per (day, host) estimated with HyperLogLog++ (relative standard error
    ``rsd``; sketches merge map-side, so no per-user shuffle), with exact event counts.

    The two are aggregated apart: beside an exact distinct count, Spark would keep one sketch for
    every event. Both sides of the join have a row per day and host."""
    ev = read_table(spark, data_dir, "web_events").select(utc_day("event_time").alias("day"), "host", "user_id", "event_id")
    visitors = ev.groupBy("day", "host").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors_estimate"))
    return visitors.join(ev.groupBy("day", "host").agg(F.count_distinct("event_id").alias("events")), ["day", "host"])


EVENTS_BY_BROWSER_DAILY_SQL = """
SELECT CAST(e.event_time AS DATE) AS day, d.browser_type, COUNT(DISTINCT e.event_id) AS events,
       COUNT(DISTINCT e.user_id) AS users
FROM web_events e JOIN (SELECT DISTINCT device_id, browser_type FROM devices) d ON e.device_id = d.device_id
GROUP BY 1, 2
"""
DAILY_HOST_UNIQUE_VISITORS_SQL = """
SELECT CAST(event_time AS DATE) AS day, host, COUNT(DISTINCT user_id) AS visitors,
       COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT event_id) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM web_events GROUP BY 1, 2
"""
