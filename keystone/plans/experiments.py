"""A/B experiments on the click stream: stable assignment, unit-level daily table, weekly
activity per cell and per-experiment readouts with lift over control.

A user's cell is a pure function of (experiment, user_id): the first 8 hex digits of
md5('<experiment>:<user_id>') mod 100, 0-49 control, 50-74 test_1, 75-99 test_2. It needs
no assignment table and no join, and never depends on other rows or on the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.columns import cell_of_bucket, hash_bucket, month_start, seconds_between, utc_day
from keystone.operators.metrics import count_in_window, lift_over_control
from keystone.operators.sessions import sessionize
from keystone.plans.activity import (_SESSIONS_SQL, CLICK_TYPES, SESSION_GAP_SECONDS, early_activity_table,
                                     first_signups, user_events)
from keystone.plans.web import EVENT_FIRST_ARRIVALS, SPAN_END
from keystone.session import work_path
from keystone.sources.sinks import publish
from keystone.sources.tables import read_table

EXPERIMENTS = ["onboarding", "feed", "networking"]
# Cells as (name, exclusive upper bucket bound), in bucket order.
CELLS = [("control", 50), ("test_1", 75), ("test_2", 100)]


def cell(experiment: str, user_id: str = "user_id"):
    return cell_of_bucket(hash_bucket(experiment, user_id), CELLS)


def experiment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's bucket and cell in each of the three experiments."""
    users = read_table(spark, data_dir, "web_events").where(F.col("user_id").isNotNull()).select("user_id").distinct()
    rows = users.select("user_id", F.explode(F.array(*[F.lit(e) for e in EXPERIMENTS])).alias("experiment"))
    bucket = hash_bucket(F.col("experiment"), "user_id")
    return rows.select("experiment", "user_id", bucket.alias("bucket"),
                       cell_of_bucket(bucket, CELLS).alias("cell"))


def experiment_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, day): activity counts and the user's cell in every experiment; written with
    one partition per day."""
    ev = user_events(spark, data_dir)
    kind = F.col("event_type")
    daily = ev.groupBy("user_id", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(kind.isin(*CLICK_TYPES)).alias("clicks"),
        F.count_if(kind == "feed_impression").alias("feed_impressions"),
        F.count_if(kind == "connection_request").alias("connection_requests"),
        F.count_if(kind == "content_view").alias("content_views"))
    out = daily.select("user_id", "day", *[cell(e).alias(f"{e}_cell") for e in EXPERIMENTS],
                       "events", "clicks", "feed_impressions", "connection_requests", "content_views")
    return publish(spark, out, work_path(spark, data_dir, "experiment_daily_units"), partition_by=["day"],
                   columns=out.columns)


def experiment_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active units, events and events per active unit per (experiment, cell, Monday week)."""
    ev = user_events(spark, data_dir)
    weekly = ev.groupBy("user_id", F.to_date(F.date_trunc("week", "event_time")).alias("week_start")) \
        .agg(F.count(F.lit(1)).alias("events"))
    rows = weekly.select("*", F.explode(F.array(*[F.lit(e) for e in EXPERIMENTS])).alias("experiment"))
    rows = rows.withColumn("cell", cell_of_bucket(hash_bucket(F.col("experiment"), "user_id"), CELLS))
    out = rows.groupBy("experiment", "cell", "week_start").agg(
        F.count(F.lit(1)).alias("active_units"), F.sum("events").cast("bigint").alias("events"))
    return out.withColumn("events_per_unit", F.col("events") / F.col("active_units"))


# DuckDB: a user's cell in one experiment.
def _cell_sql(experiment: str) -> str:
    h = f"(('0x' || substr(md5('{experiment}:' || CAST(user_id AS VARCHAR)), 1, 8))::UBIGINT % 100)"
    return f"CASE WHEN {h} < 50 THEN 'control' WHEN {h} < 75 THEN 'test_1' ELSE 'test_2' END"


EXPERIMENT_ASSIGNMENT_SQL = " UNION ALL ".join(
    f"""SELECT '{e}' AS experiment, user_id,
        CAST((('0x' || substr(md5('{e}:' || CAST(user_id AS VARCHAR)), 1, 8))::UBIGINT % 100) AS INTEGER) AS bucket,
        {_cell_sql(e)} AS cell
        FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL)""" for e in EXPERIMENTS)
EXPERIMENT_DAILY_UNITS_SQL = f"""
SELECT user_id, CAST(event_time AS DATE) AS day, {_cell_sql('onboarding')} AS onboarding_cell,
  {_cell_sql('feed')} AS feed_cell, {_cell_sql('networking')} AS networking_cell,
  COUNT(*) AS events, COUNT(*) FILTER (WHERE event_type IN ('click', 'feed_click')) AS clicks,
  COUNT(*) FILTER (WHERE event_type = 'feed_impression') AS feed_impressions,
  COUNT(*) FILTER (WHERE event_type = 'connection_request') AS connection_requests,
  COUNT(*) FILTER (WHERE event_type = 'content_view') AS content_views
FROM {EVENT_FIRST_ARRIVALS} WHERE user_id IS NOT NULL GROUP BY 1, 2
"""
EXPERIMENT_WEEKLY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{e}' AS experiment, {_cell_sql(e)} AS cell, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
        COUNT(DISTINCT user_id) AS active_units, COUNT(*) AS events, COUNT(*) / COUNT(DISTINCT user_id) AS events_per_unit
        FROM {EVENT_FIRST_ARRIVALS} WHERE user_id IS NOT NULL GROUP BY 1, 2, 3""" for e in EXPERIMENTS)

# ---------------------------------------------------------------- readouts


def _retained(signup_time: str, last_day: str, days: int, span_end: dt.date):
    signup_day = utc_day(signup_time)
    observable = F.date_add(signup_day, days) <= F.lit(span_end)
    return F.when(observable, (F.col(last_day) >= F.date_add(signup_day, days)).cast("int"))


def onboarding_experiment_readout(spark: SparkSession, data_dir: str, span_end: dt.date = SPAN_END) -> DataFrame:
    """Onboarding experiment: profile completion, first-week requests and views and 30-day
    retention of new users per cell, with lift over control."""
    units = early_activity_table(user_events(spark, data_dir), span_end)
    units = units.select("user_id", F.col("completed_profile_7d").cast("int").alias("completed"),
                         "requests_7d", "views_7d",
                         _retained("signup_time", "last_day", 30, span_end).alias("retained"))
    cells = units.withColumn("cell", cell("onboarding"))
    per_cell = cells.groupBy("cell").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg(F.col("completed").cast("double")).alias("profile_completion_rate"),
        F.avg(F.col("requests_7d").cast("double")).alias("mean_requests_7d"),
        F.avg(F.col("views_7d").cast("double")).alias("mean_views_7d"),
        F.avg(F.col("retained").cast("double")).alias("retention_30d"))
    metrics = ["profile_completion_rate", "mean_requests_7d", "mean_views_7d", "retention_30d"]
    names = ["profile_completion", "requests_7d", "views_7d", "retention_30d"]
    return lift_over_control(per_cell, "cell", "control", metrics, names)


def feed_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed experiment: time per session, feed click-through and active months per cell,
    with lift over control; every user is a unit.

    Everything comes from one pass over the user sessions: feed clicks and impressions are
    summed per session, and a user's active months are the months their sessions span (a
    session has an event at least every 5 minutes, so every month between its first and last
    event has one).
    """
    kind = F.col("event_type")
    sums = {"feed_clicks": F.when(kind == "feed_click", 1).otherwise(0).cast("bigint"),
            "feed_impressions": F.when(kind == "feed_impression", 1).otherwise(0).cast("bigint")}
    sessions = sessionize(user_events(spark, data_dir), ["user_id"], "event_time", SESSION_GAP_SECONDS, sums)
    months = F.sequence(month_start("session_start"), month_start("session_last"), F.expr("INTERVAL 1 MONTH"))
    spans = sessions.select("*", F.posexplode(months).alias("_pos", "_month"))
    first = F.col("_pos") == 0
    per_user = spans.groupBy("user_id").agg(
        F.count_if(first).alias("_sessions"),
        F.sum(F.when(first, seconds_between("session_last", "session_start"))).alias("_seconds"),
        F.sum(F.when(first, F.col("feed_clicks"))).alias("_clicks"),
        F.sum(F.when(first, F.col("feed_impressions"))).alias("_imps"),
        F.count_distinct("_month").alias("active_months"))
    units = per_user.select(
        "user_id", (F.col("_seconds") / F.col("_sessions")).alias("session_seconds"),
        F.try_divide(F.col("_clicks").cast("double"), F.nullif(F.col("_imps"), F.lit(0)).cast("double")).alias("ctr"),
        "active_months")
    per_cell = units.withColumn("cell", cell("feed")).groupBy("cell").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg("session_seconds").alias("mean_session_seconds"), F.avg("ctr").alias("mean_ctr"),
        F.avg(F.col("active_months").cast("double")).alias("mean_active_months"))
    return lift_over_control(per_cell, "cell", "control",
                             ["mean_session_seconds", "mean_ctr", "mean_active_months"],
                             ["session_seconds", "ctr", "active_months"])


def networking_experiment_readout(spark: SparkSession, data_dir: str, span_end: dt.date = SPAN_END) -> DataFrame:
    """Networking experiment: connection requests and acceptances in 90 days after sign-up and
    90-day retention per cell, with lift over control."""
    ev = user_events(spark, data_dir)
    signups = first_signups(ev)
    t, start, kind = F.col("event_time"), F.col("signup_time"), F.col("event_type")
    per_user = ev.join(signups, "user_id").groupBy("user_id", "signup_time").agg(
        count_in_window(t, start, 90, kind == "connection_request").alias("requests"),
        count_in_window(t, start, 90, kind == "connection_accept").alias("accepts"),
        F.max(utc_day("event_time")).alias("last_day"))
    units = per_user.select("user_id", "requests", "accepts",
                            _retained("signup_time", "last_day", 90, span_end).alias("retained"))
    per_cell = units.withColumn("cell", cell("networking")).groupBy("cell").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg(F.col("requests").cast("double")).alias("mean_requests_90d"),
        F.avg(F.col("accepts").cast("double")).alias("mean_accepts_90d"),
        F.avg(F.col("retained").cast("double")).alias("retention_90d"))
    return lift_over_control(per_cell, "cell", "control",
                             ["mean_requests_90d", "mean_accepts_90d", "retention_90d"],
                             ["requests_90d", "accepts_90d", "retention_90d"])


def _lift_sql(cols: list[tuple[str, str]]) -> str:
    return ", ".join(
        f"CASE WHEN cell <> 'control' AND c_{m} <> 0 THEN ({m} - c_{m}) / c_{m} END AS lift_{n}" for m, n in cols)


def _with_control_sql(inner: str, cols: list[tuple[str, str]]) -> str:
    ctl = ", ".join(f"(SELECT {m} FROM p WHERE cell = 'control') AS c_{m}" for m, _ in cols)
    keep = ", ".join(m for m, _ in cols)
    return f"WITH p AS ({inner}), q AS (SELECT *, {ctl} FROM p) SELECT cell, units, {keep}, {_lift_sql(cols)} FROM q"


_E = f"(SELECT * FROM {EVENT_FIRST_ARRIVALS} WHERE user_id IS NOT NULL)"
ONBOARDING_EXPERIMENT_READOUT_SQL = _with_control_sql(f"""
WITH s AS (SELECT user_id, MIN(event_time) AS t FROM {_E} WHERE event_type = 'signup' GROUP BY 1),
l AS (SELECT user_id, MAX(CAST(event_time AS DATE)) AS last_day FROM {_E} GROUP BY 1),
u AS (SELECT s.user_id, s.t,
   CAST(COUNT(*) FILTER (WHERE e.event_type = 'profile_complete' AND e.event_time >= s.t AND e.event_time < s.t + INTERVAL 7 DAY) > 0 AS INTEGER) AS completed,
   COUNT(*) FILTER (WHERE e.event_type = 'connection_request' AND e.event_time >= s.t AND e.event_time < s.t + INTERVAL 7 DAY) AS requests_7d,
   COUNT(*) FILTER (WHERE e.event_type = 'content_view' AND e.event_time >= s.t AND e.event_time < s.t + INTERVAL 7 DAY) AS views_7d
   FROM s JOIN {_E} e USING (user_id) GROUP BY 1, 2)
SELECT {_cell_sql('onboarding')} AS cell, COUNT(*) AS units, AVG(completed) AS profile_completion_rate,
  AVG(requests_7d) AS mean_requests_7d, AVG(views_7d) AS mean_views_7d,
  AVG(CASE WHEN CAST(u.t AS DATE) + 30 <= DATE '2023-06-30' THEN CASE WHEN l.last_day >= CAST(u.t AS DATE) + 30 THEN 1 ELSE 0 END END) AS retention_30d
FROM u JOIN l USING (user_id) GROUP BY 1""", [("profile_completion_rate", "profile_completion"),
                                              ("mean_requests_7d", "requests_7d"), ("mean_views_7d", "views_7d"),
                                              ("retention_30d", "retention_30d")])
NETWORKING_EXPERIMENT_READOUT_SQL = _with_control_sql(f"""
WITH s AS (SELECT user_id, MIN(event_time) AS t FROM {_E} WHERE event_type = 'signup' GROUP BY 1),
u AS (SELECT s.user_id, s.t,
   COUNT(*) FILTER (WHERE e.event_type = 'connection_request' AND e.event_time >= s.t AND e.event_time < s.t + INTERVAL 90 DAY) AS requests,
   COUNT(*) FILTER (WHERE e.event_type = 'connection_accept' AND e.event_time >= s.t AND e.event_time < s.t + INTERVAL 90 DAY) AS accepts,
   MAX(CAST(e.event_time AS DATE)) AS last_day
   FROM s JOIN {_E} e USING (user_id) GROUP BY 1, 2)
SELECT {_cell_sql('networking')} AS cell, COUNT(*) AS units, AVG(requests) AS mean_requests_90d,
  AVG(accepts) AS mean_accepts_90d,
  AVG(CASE WHEN CAST(t AS DATE) + 90 <= DATE '2023-06-30' THEN CASE WHEN last_day >= CAST(t AS DATE) + 90 THEN 1 ELSE 0 END END) AS retention_90d
FROM u GROUP BY 1""", [("mean_requests_90d", "requests_90d"), ("mean_accepts_90d", "accepts_90d"),
                       ("retention_90d", "retention_90d")])
FEED_EXPERIMENT_READOUT_SQL = _with_control_sql(_SESSIONS_SQL.replace("WITH e AS", "WITH e0 AS", 1).replace(
    "FROM e WINDOW", "FROM e0 WINDOW")  + f"""
, ss AS (SELECT user_id, SUM(epoch(en) - epoch(st)) / COUNT(*) AS session_seconds FROM s GROUP BY 1),
pu AS (SELECT user_id, COUNT(*) FILTER (WHERE event_type = 'feed_click') AS c,
         COUNT(*) FILTER (WHERE event_type = 'feed_impression') AS i,
         COUNT(DISTINCT date_trunc('month', event_time)) AS active_months FROM e0 GROUP BY 1)
SELECT {_cell_sql('feed')} AS cell, COUNT(*) AS units, AVG(ss.session_seconds) AS mean_session_seconds,
  AVG(CASE WHEN i > 0 THEN c / i END) AS mean_ctr, AVG(active_months) AS mean_active_months
FROM pu LEFT JOIN ss USING (user_id) GROUP BY 1""", [("mean_session_seconds", "session_seconds"),
                                                   ("mean_ctr", "ctr"), ("mean_active_months", "active_months")])
