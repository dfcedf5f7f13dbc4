"""Publishing web events day by day, after an audit that holds back suspicious days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystone.functions.columns import utc_day
from keystone.session import work_path
from keystone.sources.sinks import publish, write_parquet
from keystone.sources.tables import read_table

LATE_HOURS, MOST_LATE_PERCENT, DAYS_BEFORE = 48, 5, 7


def audit_days(events: DataFrame) -> DataFrame:
    """(day, rows, events, late_rows, failed_checks, published) for each day from the first event to the last.

    ``volume`` fails on a day without events, or with under half the mean of the seven days before
    it, which looks like a queue outage. ``delivery`` fails if over a twentieth of the rows came more than
    48 hours late. Rows are first reduced to events, so a busy day is counted by many tasks.
    """
    late = F.col("received_at") > F.col("event_time") + F.expr(f"INTERVAL {LATE_HOURS} HOURS")
    each = events.groupBy(utc_day("event_time").alias("day"), "event_id").agg(F.count("*").alias("rows"), F.count_if(late).alias("late_rows"))
    days = each.groupBy("day").agg(F.sum("rows").alias("rows"), F.count("event_id").alias("events"), F.sum("late_rows").alias("late_rows"))
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    days = calendar.join(days, "day", "left").fillna(0)
    # One row per calendar day from here on, so an order over all of them is no burden.
    before = Window.orderBy("day").rowsBetween(-DAYS_BEFORE, -1)
    fewer = (F.count("*").over(before) == DAYS_BEFORE) & (F.col("events") * 2 * DAYS_BEFORE < F.sum("events").over(before))
    checks = {"volume": (F.col("events") == 0) | F.coalesce(fewer, F.lit(False)),
              "delivery": F.col("late_rows") * 100 > F.col("rows") * MOST_LATE_PERCENT}
    failed = F.concat_ws(",", *[F.when(fails, name) for name, fails in checks.items()])
    return days.select("day", "rows", "events", "late_rows", failed.alias("failed_checks")).withColumn("published", F.col("failed_checks") == "")


def publish_audited(events: DataFrame, base: str) -> DataFrame:
    """Store the audit, then every row in the published or the held table, and return the audit.

    The tables are ``base/events/published=true`` and ``base/events/published=false``, with a folder for each
    day. One write replaces both, so a day is never in both of them and a rerun never appends.
    """
    audit = publish(events.sparkSession, audit_days(events), f"{base}/audit")
    days = F.broadcast(audit.select("day", "published"))  # a row per calendar day
    write_parquet(events.withColumn("day", utc_day("event_time")).join(days, "day"), f"{base}/events", ["published", "day"])
    return audit


def audited_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and publish all web events; returns the audit's verdict on each day."""
    return publish_audited(read_table(spark, data_dir, "web_events"), work_path(spark, data_dir, "audited_events"))


AUDITED_EVENT_PUBLISH_SQL = """
WITH seen AS (SELECT CAST(event_time AS DATE) AS day, COUNT(*) AS n, COUNT(DISTINCT event_id) AS e,
                     COUNT(*) FILTER (WHERE received_at > event_time + INTERVAL 48 HOUR) AS l FROM web_events GROUP BY 1),
span AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen),
days AS (SELECT day, COALESCE(n, 0) AS rows, COALESCE(e, 0) AS events, COALESCE(l, 0) AS late_rows FROM span LEFT JOIN seen USING (day)),
marked AS (SELECT *, row_number() OVER (ORDER BY day) > 7 AND events < 0.5 * AVG(events) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) OR events = 0 AS v,
                  late_rows > 0.05 * rows AS d FROM days),
named AS (SELECT *, concat_ws(',', CASE WHEN v THEN 'volume' END, CASE WHEN d THEN 'delivery' END) AS failed_checks FROM marked)
SELECT day, rows, events, late_rows, failed_checks, failed_checks = '' AS published FROM named
"""
