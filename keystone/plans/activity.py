"""Product metrics over the click stream: monthly user states, cohort retention, the signup
funnel, early activity of new users, daily ratios, active users, engagement time and the
fortnightly investor report.

Users are non-NULL user_id; an event is one distinct event_id; days are UTC dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystone.functions.columns import month_start, safe_ratio, seconds_between, utc_day
from keystone.operators.metrics import cohort_retention as cohort_retention_op
from keystone.operators.metrics import count_in_window, monthly_states
from keystone.operators.sessions import sessionize
from keystone.plans.web import EVENT_FIRST_ARRIVALS, SPAN_END, events_once
from keystone.sources.tables import read_table

CLICK_TYPES = ["click", "feed_click"]
SESSION_GAP_SECONDS = 300


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event of a known user: (event_id, user_id, event_type, event_time)."""
    return events_once(spark, data_dir, "user_id", "event_type", "event_time").where(F.col("user_id").isNotNull())


def first_signups(events: DataFrame) -> DataFrame:
    """(user_id, signup_time): each user's earliest signup event."""
    return (events.where(F.col("event_type") == "signup")
            .groupBy("user_id").agg(F.min("event_time").alias("signup_time")))


# ---------------------------------------------------------------- states and retention


def user_state_changes(spark: SparkSession, data_dir: str, end_month: dt.date = dt.date(2023, 6, 1)) -> DataFrame:
    """Each user's state in every month from their first active month through ``end_month``."""
    ev = read_table(spark, data_dir, "web_events").where(F.col("user_id").isNotNull())
    months = ev.select("user_id", month_start("event_time").alias("month")).distinct()
    return monthly_states(months, "user_id", end_month)


def cohort_retention(spark: SparkSession, data_dir: str, as_of: dt.date = SPAN_END) -> DataFrame:
    """Day-30 and day-90 retention and survivorship per first-active-day cohort."""
    ev = read_table(spark, data_dir, "web_events").where(F.col("user_id").isNotNull())
    days = ev.select("user_id", utc_day("event_time").alias("day")).distinct()
    return cohort_retention_op(days, "user_id", [30, 90], as_of)


USER_STATE_CHANGES_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS month
           FROM web_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(month) AS first FROM a GROUP BY user_id),
g AS (SELECT f.user_id, f.first, CAST(s AS DATE) AS month FROM f,
      LATERAL generate_series(f.first::TIMESTAMP, TIMESTAMP '2023-06-01', INTERVAL 1 MONTH) t(s))
SELECT g.user_id, g.month,
  CASE WHEN g.month = g.first THEN 'new'
       WHEN cur.user_id IS NOT NULL AND prev.user_id IS NOT NULL THEN 'retained'
       WHEN cur.user_id IS NOT NULL THEN 'resurrected'
       WHEN prev.user_id IS NOT NULL THEN 'churned' ELSE 'stale' END AS state,
  cur.user_id IS NOT NULL AS active
FROM g LEFT JOIN a cur ON cur.user_id = g.user_id AND cur.month = g.month
LEFT JOIN a prev ON prev.user_id = g.user_id AND prev.month = CAST(g.month - INTERVAL 1 MONTH AS DATE)
"""
COHORT_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM web_events WHERE user_id IS NOT NULL),
u AS (SELECT user_id, MIN(day) AS cohort_day, MAX(day) AS last_day FROM d GROUP BY user_id),
h AS (SELECT u.*, n AS horizon, CAST(u.cohort_day + n * INTERVAL 1 DAY AS DATE) AS target
      FROM u, (VALUES (30), (90)) v(n)),
r AS (SELECT h.cohort_day, h.horizon, COUNT(*) AS cohort_size,
        COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.user_id = h.user_id AND d.day = h.target)) AS ret,
        COUNT(*) FILTER (WHERE h.last_day >= h.target) AS surv,
        BOOL_OR(h.target <= DATE '2023-06-30') AS obs
      FROM h GROUP BY 1, 2)
SELECT cohort_day, CAST(horizon AS INTEGER) AS horizon, cohort_size,
  CASE WHEN obs THEN ret END AS retained, CASE WHEN obs THEN surv END AS survivors,
  CASE WHEN obs THEN ret / cohort_size END AS retention_rate,
  CASE WHEN obs THEN surv / cohort_size END AS survival_rate
FROM r
"""

# ---------------------------------------------------------------- funnel and early activity


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reaching sign-up, then profile completion, then a connection request, each
    strictly after the previous step, with conversion rates; always three rows."""
    ev = user_events(spark, data_dir).where(
        F.col("event_type").isin("signup", "profile_complete", "connection_request"))
    t1 = first_signups(ev)
    t2 = (ev.where(F.col("event_type") == "profile_complete").join(t1, "user_id")
          .where(F.col("event_time") > F.col("signup_time"))
          .groupBy("user_id").agg(F.min("event_time").alias("t2")))
    t3 = (ev.where(F.col("event_type") == "connection_request").join(t2, "user_id")
          .where(F.col("event_time") > F.col("t2")).select("user_id").distinct())
    steps = (t1.agg(F.count(F.lit(1)).alias("users")).select(F.lit(1).alias("step_number"), F.lit("signup").alias("step"), "users")
             .unionByName(t2.agg(F.count(F.lit(1)).alias("users"))
                          .select(F.lit(2).alias("step_number"), F.lit("profile_complete").alias("step"), "users"))
             .unionByName(t3.agg(F.count(F.lit(1)).alias("users"))
                          .select(F.lit(3).alias("step_number"), F.lit("connection_request").alias("step"), "users")))
    ordered = Window.orderBy("step_number")
    return steps.select(
        F.col("step_number").cast("int"), "step", F.col("users").cast("bigint"),
        safe_ratio("users", F.lag("users").over(ordered)).alias("conversion_from_previous"),
        safe_ratio("users", F.first("users").over(ordered)).alias("conversion_from_start"))


def early_activity_table(events: DataFrame, span_end: dt.date = SPAN_END) -> DataFrame:
    """Per user with a signup: requests, views and profile completion in the first 7 and 30
    days, all events in the first 30 days, whether 30 days fit in the span, and the user's
    last active day (from the same pass over the user's events)."""
    signups = first_signups(events)
    joined = events.join(signups, "user_id")
    t, start = F.col("event_time"), F.col("signup_time")

    def is_type(name: str):
        return F.col("event_type") == name

    agg = joined.groupBy("user_id", "signup_time").agg(
        count_in_window(t, start, 7, is_type("connection_request")).alias("requests_7d"),
        count_in_window(t, start, 7, is_type("content_view")).alias("views_7d"),
        (count_in_window(t, start, 7, is_type("profile_complete")) > 0).alias("completed_profile_7d"),
        count_in_window(t, start, 30, is_type("connection_request")).alias("requests_30d"),
        count_in_window(t, start, 30, is_type("content_view")).alias("views_30d"),
        count_in_window(t, start, 30).alias("events_30d"),
        F.max(utc_day("event_time")).alias("last_day"))
    span_close = F.lit(dt.datetime.combine(span_end + dt.timedelta(days=1), dt.time())).cast("timestamp")
    return agg.withColumn("full_30d", (start + F.expr("INTERVAL 30 DAYS")) <= span_close)


EARLY_ACTIVITY_COLUMNS = ["user_id", "signup_time", "requests_7d", "views_7d", "completed_profile_7d",
                          "requests_30d", "views_30d", "events_30d", "full_30d"]


def early_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new user, activity in their first 7 and 30 days after sign-up."""
    return early_activity_table(user_events(spark, data_dir)).select(*EARLY_ACTIVITY_COLUMNS)


SIGNUP_FUNNEL_SQL = f"""
WITH e AS (SELECT * FROM {EVENT_FIRST_ARRIVALS} WHERE user_id IS NOT NULL),
t1 AS (SELECT user_id, MIN(event_time) AS t1 FROM e WHERE event_type = 'signup' GROUP BY 1),
t2 AS (SELECT e.user_id, MIN(e.event_time) AS t2 FROM e JOIN t1 USING (user_id)
       WHERE e.event_type = 'profile_complete' AND e.event_time > t1.t1 GROUP BY 1),
t3 AS (SELECT DISTINCT e.user_id FROM e JOIN t2 USING (user_id)
       WHERE e.event_type = 'connection_request' AND e.event_time > t2.t2),
c AS (SELECT (SELECT COUNT(*) FROM t1) AS a, (SELECT COUNT(*) FROM t2) AS b, (SELECT COUNT(*) FROM t3) AS c)
SELECT 1 AS step_number, 'signup' AS step, a AS users, NULL::DOUBLE AS conversion_from_previous,
       CASE WHEN a > 0 THEN a / a END AS conversion_from_start FROM c
UNION ALL SELECT 2, 'profile_complete', b, CASE WHEN a > 0 THEN b / a END, CASE WHEN a > 0 THEN b / a END FROM c
UNION ALL SELECT 3, 'connection_request', c, CASE WHEN b > 0 THEN c / b END, CASE WHEN a > 0 THEN c / a END FROM c
"""
EARLY_ACTIVITY_SQL = f"""
WITH e AS (SELECT * FROM {EVENT_FIRST_ARRIVALS} WHERE user_id IS NOT NULL),
s AS (SELECT user_id, MIN(event_time) AS signup_time FROM e WHERE event_type = 'signup' GROUP BY 1)
SELECT s.user_id, s.signup_time,
  COUNT(*) FILTER (WHERE e.event_type = 'connection_request' AND e.event_time >= s.signup_time AND e.event_time < s.signup_time + INTERVAL 7 DAY) AS requests_7d,
  COUNT(*) FILTER (WHERE e.event_type = 'content_view' AND e.event_time >= s.signup_time AND e.event_time < s.signup_time + INTERVAL 7 DAY) AS views_7d,
  COUNT(*) FILTER (WHERE e.event_type = 'profile_complete' AND e.event_time >= s.signup_time AND e.event_time < s.signup_time + INTERVAL 7 DAY) > 0 AS completed_profile_7d,
  COUNT(*) FILTER (WHERE e.event_type = 'connection_request' AND e.event_time >= s.signup_time AND e.event_time < s.signup_time + INTERVAL 30 DAY) AS requests_30d,
  COUNT(*) FILTER (WHERE e.event_type = 'content_view' AND e.event_time >= s.signup_time AND e.event_time < s.signup_time + INTERVAL 30 DAY) AS views_30d,
  COUNT(*) FILTER (WHERE e.event_time >= s.signup_time AND e.event_time < s.signup_time + INTERVAL 30 DAY) AS events_30d,
  s.signup_time + INTERVAL 30 DAY <= TIMESTAMPTZ '2023-07-01 00:00:00+00' AS full_30d
FROM s JOIN e USING (user_id) GROUP BY s.user_id, s.signup_time
"""

# ---------------------------------------------------------------- daily ratios and active users


def daily_ratio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed click-through, connection acceptance and profile completion rates."""
    ev = events_once(spark, data_dir, "user_id", "event_type", "event_time")
    kind = F.col("event_type")
    per_day = ev.groupBy(utc_day("event_time").alias("day")).agg(
        F.count_if(kind == "feed_impression").alias("feed_impressions"),
        F.count_if(kind == "feed_click").alias("feed_clicks"),
        F.count_if(kind == "connection_request").alias("connection_requests"),
        F.count_if(kind == "connection_accept").alias("connection_accepts"))
    known = ev.where(F.col("user_id").isNotNull() & kind.isin("signup", "profile_complete"))
    signups = first_signups(known)
    done = (known.where(kind == "profile_complete").join(signups, "user_id")
            .where(F.col("event_time") >= F.col("signup_time")).select("user_id").distinct()
            .withColumn("_done", F.lit(1)))
    by_signup_day = (signups.join(done, "user_id", "left")
                     .groupBy(utc_day("signup_time").alias("day"))
                     .agg(F.count(F.lit(1)).alias("signups"), F.count("_done").alias("completed")))
    out = per_day.join(by_signup_day, "day", "left")
    signups_n = F.coalesce(F.col("signups"), F.lit(0)).cast("bigint")
    completed_n = F.coalesce(F.col("completed"), F.lit(0)).cast("bigint")
    return out.select(
        "day", "feed_impressions", "feed_clicks", safe_ratio("feed_clicks", "feed_impressions").alias("feed_ctr"),
        "connection_requests", "connection_accepts",
        safe_ratio("connection_accepts", "connection_requests").alias("acceptance_rate"),
        signups_n.alias("signups"), completed_n.alias("completed"),
        safe_ratio(completed_n, signups_n).alias("completion_rate"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and monthly active users and events (anonymous events included).

    Events are reduced to (day, user) counts once; both grains come from one grouping-sets
    aggregation over that table, so the events are read and deduplicated a single time.
    """
    ev = events_once(spark, data_dir, "user_id", "event_time")
    per_user_day = (ev.groupBy(utc_day("event_time").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("month", F.trunc("day", "month")))
    both = per_user_day.groupingSets([["day"], ["month"]], "day", "month").agg(
        F.count_distinct("user_id").alias("active_users"), F.sum("n").cast("bigint").alias("events"),
        F.grouping_id().alias("_g"))
    grain = F.when(F.col("_g") == 1, F.lit("day")).otherwise(F.lit("month"))
    return both.select(grain.alias("grain"), F.coalesce("day", "month").alias("period_start"),
                       "active_users", "events")


DAILY_RATIO_METRICS_SQL = f"""
WITH e AS {EVENT_FIRST_ARRIVALS},
d AS (SELECT CAST(event_time AS DATE) AS day,
        COUNT(*) FILTER (WHERE event_type = 'feed_impression') AS fi, COUNT(*) FILTER (WHERE event_type = 'feed_click') AS fc,
        COUNT(*) FILTER (WHERE event_type = 'connection_request') AS cr, COUNT(*) FILTER (WHERE event_type = 'connection_accept') AS ca
      FROM e GROUP BY 1),
s AS (SELECT user_id, MIN(event_time) AS t FROM e WHERE user_id IS NOT NULL AND event_type = 'signup' GROUP BY 1),
c AS (SELECT CAST(s.t AS DATE) AS day, COUNT(*) AS signups,
        COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM e WHERE e.user_id = s.user_id AND e.event_type = 'profile_complete' AND e.event_time >= s.t)) AS completed
      FROM s GROUP BY 1)
SELECT d.day, fi AS feed_impressions, fc AS feed_clicks, CASE WHEN fi > 0 THEN fc / fi END AS feed_ctr,
  cr AS connection_requests, ca AS connection_accepts, CASE WHEN cr > 0 THEN ca / cr END AS acceptance_rate,
  COALESCE(signups, 0) AS signups, COALESCE(completed, 0) AS completed,
  CASE WHEN signups > 0 THEN completed / signups END AS completion_rate
FROM d LEFT JOIN c USING (day)
"""
ACTIVE_USERS_SQL = f"""
SELECT 'day' AS grain, CAST(event_time AS DATE) AS period_start, COUNT(DISTINCT user_id) AS active_users,
       COUNT(*) AS events FROM {EVENT_FIRST_ARRIVALS} GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', event_time) AS DATE), COUNT(DISTINCT user_id), COUNT(*)
FROM {EVENT_FIRST_ARRIVALS} GROUP BY 2
"""

# ---------------------------------------------------------------- engagement and reports


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute-gap sessions per user across hosts and devices, one row per event_id counted.

    Columns: user_id, session_start, session_last, events, clicks.
    """
    ev = user_events(spark, data_dir)
    clicks = F.when(F.col("event_type").isin(*CLICK_TYPES), 1).otherwise(0).cast("bigint")
    return sessionize(ev, ["user_id"], "event_time", SESSION_GAP_SECONDS, {"clicks": clicks})


def engagement_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, engaged seconds, events and clicks per user and day of session start."""
    s = user_sessions(spark, data_dir)
    return s.groupBy("user_id", utc_day("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(seconds_between("session_last", "session_start")).alias("engaged_seconds"),
        F.sum("events").cast("bigint").alias("events"), F.sum("clicks").cast("bigint").alias("clicks"))


def period_report(spark: SparkSession, data_dir: str, anchor: dt.date, days: int) -> DataFrame:
    """Events, active users, signups and clicks per ``days``-day period anchored on ``anchor``
    (periods before the anchor count backwards from it)."""
    ev = events_once(spark, data_dir, "user_id", "event_type", "event_time")
    a = F.lit(anchor).cast("date")

    def period(ts):
        return F.date_add(a, (F.floor(F.datediff(utc_day(ts), a) / days) * days).cast("int"))

    totals = ev.groupBy(period("event_time").alias("period_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("active_users"),
        F.count_if(F.col("event_type").isin(*CLICK_TYPES)).alias("clicks"))
    signups = (first_signups(ev.where(F.col("user_id").isNotNull()))
               .groupBy(period("signup_time").alias("period_start")).agg(F.count(F.lit(1)).alias("signups")))
    out = totals.join(signups, "period_start", "left")
    return out.select("period_start", "events", "active_users",
                      F.coalesce("signups", F.lit(0)).cast("bigint").alias("signups"), "clicks")


def fortnightly_report(spark: SparkSession, data_dir: str, anchor: dt.date = dt.date(2023, 1, 2)) -> DataFrame:
    """Fortnightly totals for investors: 14-day periods anchored on Monday ``anchor``."""
    return period_report(spark, data_dir, anchor, 14)


def weekly_activity_report(spark: SparkSession, data_dir: str, anchor: dt.date = dt.date(2023, 1, 2)) -> DataFrame:
    """The same totals over 7-day periods starting on Mondays."""
    return period_report(spark, data_dir, anchor, 7)


_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM {EVENT_FIRST_ARRIVALS} WHERE user_id IS NOT NULL),
o AS (SELECT *, CASE WHEN LAG(event_time) OVER w IS NULL OR event_time - LAG(event_time) OVER w > INTERVAL 5 MINUTE
                THEN 1 ELSE 0 END AS brk
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)),
n AS (SELECT *, SUM(brk) OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM o),
s AS (SELECT user_id, sid, MIN(event_time) AS st, MAX(event_time) AS en, COUNT(*) AS events,
        COUNT(*) FILTER (WHERE event_type IN ('click', 'feed_click')) AS clicks FROM n GROUP BY 1, 2)
"""
ENGAGEMENT_TIME_SQL = _SESSIONS_SQL + """
SELECT user_id, CAST(st AS DATE) AS day, COUNT(*) AS sessions,
       SUM(epoch(en) - epoch(st)) AS engaged_seconds, SUM(events) AS events, SUM(clicks) AS clicks
FROM s GROUP BY 1, 2
"""
_PERIOD_REPORT_SQL = """
WITH e AS {events},
p AS (SELECT *, CAST(DATE '2023-01-02' + {days} * CAST(floor((CAST(event_time AS DATE) - DATE '2023-01-02') / {days}) AS INTEGER) AS DATE) AS period_start FROM e),
s AS (SELECT user_id, MIN(event_time) AS t FROM e WHERE user_id IS NOT NULL AND event_type = 'signup' GROUP BY 1),
sp AS (SELECT CAST(DATE '2023-01-02' + {days} * CAST(floor((CAST(t AS DATE) - DATE '2023-01-02') / {days}) AS INTEGER) AS DATE) AS period_start,
         COUNT(*) AS signups FROM s GROUP BY 1)
SELECT p.period_start, COUNT(*) AS events, COUNT(DISTINCT user_id) AS active_users,
       COALESCE(MAX(sp.signups), 0) AS signups,
       COUNT(*) FILTER (WHERE event_type IN ('click', 'feed_click')) AS clicks
FROM p LEFT JOIN sp USING (period_start) GROUP BY p.period_start
"""
FORTNIGHTLY_REPORT_SQL = _PERIOD_REPORT_SQL.format(events=EVENT_FIRST_ARRIVALS, days=14)
WEEKLY_ACTIVITY_REPORT_SQL = _PERIOD_REPORT_SQL.format(events=EVENT_FIRST_ARRIVALS, days=7)

