"""Whether the test cells of the experiments differ from control by more than chance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.columns import month_start, seconds_between, utc_day
from keystone.operators.sessions import sessionize
from keystone.plans.activity import SESSION_GAP_SECONDS, first_signups
from keystone.plans.experiments import _cell_sql, cell
from keystone.plans.web import SPAN_END
from keystone.sources.tables import read_table

#: Standard errors to each side of a difference that hold 95% of a normal distribution.
INTERVAL_95 = 1.96
SIGNUP_METRICS = {
    "onboarding": ("profile_completion_rate", "mean_requests_7d", "mean_views_7d", "retention_30d"),
    "networking": ("mean_requests_90d", "mean_accepts_90d", "retention_90d"),
}
FEED_METRICS = ("mean_session_seconds", "mean_ctr", "mean_active_months")


def signup_units(events: DataFrame, span_end: dt.date = SPAN_END) -> DataFrame:
    """One row per user with a sign-up, with a column for each metric of the onboarding and networking experiments.

    An event counts once, also if several rows have its id; every row's time counts for it. Rows are first
    reduced to events, which many tasks share, so a user with very many rows is no burden to one.
    """
    start = F.col("signup_time")

    def within(days: int, kind: str):
        inside = (F.col("event_time") >= start) & (F.col("event_time") < start + F.expr(f"INTERVAL {days} DAYS"))
        return F.max((inside & (F.col("event_type") == kind)).cast("int"))

    each = events.join(first_signups(events), "user_id").groupBy("user_id", "signup_time", "event_id").agg(
        within(7, "profile_complete").alias("profiles"), within(7, "connection_request").alias("requests_7d"), within(7, "content_view").alias("views_7d"),
        within(90, "connection_request").alias("requests_90d"), within(90, "connection_accept").alias("accepts_90d"), F.max(utc_day("event_time")).alias("last_day"))
    users = each.groupBy("user_id", "signup_time").agg(*[F.sum(c).alias(c) for c in each.columns[3:-1]], F.max("last_day").alias("last_day"))

    def retained(days: int):
        due = F.date_add(utc_day("signup_time"), days)
        return F.when(due <= F.lit(span_end), (F.col("last_day") >= due).cast("int"))

    return users.select("user_id", (F.col("profiles") > 0).cast("int").alias("profile_completion_rate"), F.col("requests_7d").alias("mean_requests_7d"),
                        F.col("views_7d").alias("mean_views_7d"), retained(30).alias("retention_30d"), F.col("requests_90d").alias("mean_requests_90d"),
                        F.col("accepts_90d").alias("mean_accepts_90d"), retained(90).alias("retention_90d"))


def feed_units(events: DataFrame) -> DataFrame:
    """One row per user, with a column for each metric of the feed experiment."""
    sessions = sessionize(events, ["user_id"], "event_time", SESSION_GAP_SECONDS)
    # A session has an event at least every few minutes, so it has one in every month that it touches.
    months = F.sequence(month_start("session_start"), month_start("session_last"), F.expr("INTERVAL 1 MONTH"))
    by_month = sessions.select("user_id", seconds_between("session_last", "session_start").alias("seconds"), F.posexplode(months).alias("part", "month"))
    by_month = by_month.groupBy("user_id", "month").agg(F.count_if(F.col("part") == 0).alias("sessions"), F.sum(F.when(F.col("part") == 0, F.col("seconds"))).alias("seconds"))
    time = by_month.groupBy("user_id").agg((F.sum("seconds") / F.sum("sessions")).alias("mean_session_seconds"), F.count("*").alias("mean_active_months"))
    each = events.where(F.col("event_type").isin("feed_click", "feed_impression")).groupBy("user_id", "event_id").agg(
        *[F.max((F.col("event_type") == kind).cast("int")).alias(kind) for kind in ("feed_click", "feed_impression")])
    rates = each.groupBy("user_id").agg(F.try_divide(F.sum("feed_click"), F.sum("feed_impression")).alias("mean_ctr"))
    return time.join(rates, "user_id", "left")


def differences(values: DataFrame) -> DataFrame:
    """Each test cell against control, from (experiment, metric, cell, value) with one row per unit.

    Count, mean and variance come from one pass that combines partial results; what follows has a row
    per metric and cell. Units without a value don't count. The standard error allows for different
    variances, and is NULL where a cell or control has fewer than two units.
    """
    cells = values.groupBy("experiment", "metric", "cell").agg(F.count("value").alias("units"), F.avg("value").alias("mean"), F.var_samp("value").alias("variance"))
    control = cells.where("cell = 'control'").select("experiment", "metric", F.col("units").alias("control_units"), F.col("mean").alias("control_mean"), F.col("variance").alias("control_variance"))
    both = cells.where("cell != 'control'").join(control, ["experiment", "metric"], "left").fillna(0, ["control_units"])
    error = F.when((F.col("units") > 1) & (F.col("control_units") > 1), F.sqrt(F.try_divide("variance", "units") + F.try_divide("control_variance", "control_units")))
    both = both.withColumn("difference", F.col("mean") - F.col("control_mean")).withColumn("standard_error", error)
    low, high = (F.col("difference") + F.lit(side * INTERVAL_95) * F.col("standard_error") for side in (-1, 1))
    return both.select("experiment", "metric", "cell", "units", "control_units", "mean", "control_mean", "difference", "standard_error", low.alias("ci_low"), high.alias("ci_high"))


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference from control, its standard error and 95% interval for all metrics of the three experiments."""
    events = read_table(spark, data_dir, "web_events").where("user_id is not null").select("user_id", "event_id", "event_type", "event_time")

    def values(units: DataFrame, metrics: dict[str, tuple[str, ...]]) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(e).alias("experiment"), F.lit(m).alias("metric"), cell(e).alias("cell"), F.col(m).cast("double").alias("value"))
                                   for e, names in metrics.items() for m in names]))
        return units.select(each.alias("x")).select("x.*")

    return differences(values(signup_units(events), SIGNUP_METRICS).union(values(feed_units(events), {"feed": FEED_METRICS})))


def _in_window(kind: str, days: int) -> str:
    return f"COUNT(DISTINCT event_id) FILTER (WHERE event_type = '{kind}' AND event_time >= t0 AND event_time < t0 + INTERVAL {days} DAY)"


def _retained_sql(days: int) -> str:
    return f"CASE WHEN CAST(t0 AS DATE) + {days} <= DATE '2023-06-30' THEN CAST(MAX(CAST(event_time AS DATE)) >= CAST(t0 AS DATE) + {days} AS INT) END"


EXPERIMENT_SIGNIFICANCE_SQL = f"""
WITH u AS (SELECT * FROM web_events WHERE user_id IS NOT NULL),
s AS (SELECT user_id, MIN(event_time) AS t0 FROM u WHERE event_type = 'signup' GROUP BY 1),
n AS (SELECT user_id, CAST({_in_window('profile_complete', 7)} > 0 AS INT) AS a, {_in_window('connection_request', 7)} AS b, {_in_window('content_view', 7)} AS c,
             {_retained_sql(30)} AS d, {_in_window('connection_request', 90)} AS e, {_in_window('connection_accept', 90)} AS f, {_retained_sql(90)} AS g
      FROM u JOIN s USING (user_id) GROUP BY user_id, t0),
gaps AS (SELECT user_id, event_time, event_time - LAG(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap FROM u),
time AS (SELECT user_id, COALESCE(SUM(epoch(gap)) FILTER (WHERE gap <= INTERVAL 5 MINUTE), 0) / COUNT(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 5 MINUTE) AS h FROM gaps GROUP BY 1),
feed AS (SELECT user_id, COUNT(DISTINCT event_id) FILTER (WHERE event_type = 'feed_click') / NULLIF(COUNT(DISTINCT event_id) FILTER (WHERE event_type = 'feed_impression'), 0) AS i,
                COUNT(DISTINCT date_trunc('month', event_time)) AS j FROM u GROUP BY 1),
v AS ({' UNION ALL '.join(
    f"SELECT '{experiment}' AS experiment, '{metric}' AS metric, {_cell_sql(experiment)} AS cell, CAST({column} AS DOUBLE) AS value FROM {table}"
    for experiment, metric, column, table in [
        *zip(["onboarding"] * 4, SIGNUP_METRICS["onboarding"], "abcd", ["n"] * 4), *zip(["networking"] * 3, SIGNUP_METRICS["networking"], "efg", ["n"] * 3),
        *zip(["feed"] * 3, FEED_METRICS, "hij", ["time", "feed", "feed"])])}),
c AS (SELECT experiment, metric, cell, COUNT(value) AS n, AVG(value) AS m, var_samp(value) AS v FROM v GROUP BY ALL),
d AS (SELECT t.*, COALESCE(o.n, 0) AS n0, o.m AS m0, sqrt(t.v / t.n + o.v / o.n) AS se FROM c t LEFT JOIN (SELECT * FROM c WHERE cell = 'control') o USING (experiment, metric) WHERE t.cell != 'control')
SELECT experiment, metric, cell, n AS units, n0 AS control_units, m AS mean, m0 AS control_mean, m - m0 AS difference, se AS standard_error,
       m - m0 - 1.96 * se AS ci_low, m - m0 + 1.96 * se AS ci_high FROM d
"""
