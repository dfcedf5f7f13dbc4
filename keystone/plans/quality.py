"""Data-quality checks: expected columns and NULL counts, duplicate keys and repeated rows,
click-stream delivery (redeliveries, late arrivals), gaps in host activity and source
staleness. Every check is one aggregation per table; per-table results are unioned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystone.functions.columns import safe_ratio, seconds_between, utc_day
from keystone.sources.tables import NATURAL_KEYS, TABLE_COLUMNS, TABLE_SCHEMAS, read_raw, read_table, schema_of

LATE_AFTER_HOURS = 48


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_checks(df: DataFrame, table: str) -> DataFrame:
    """Per expected column of ``table``: present (name and type match), rows and NULLs.

    A column missing by name fails the run; one of the wrong type is reported absent.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = schema_of(table)
    missing = [f.name for f in expected.fields if f.name not in actual]
    if missing:
        raise ValueError(f"table {table} lacks required columns: {', '.join(missing)}")
    present = {f.name: actual[f.name] == f.dataType for f in expected.fields}
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[(F.count_if(F.col(n).isNull()).cast("bigint") if ok else F.lit(None).cast("bigint")).alias(f"n{i}")
                      for i, (n, ok) in enumerate(present.items())])
    names = list(present)
    long = counts.unpivot(["rows"], [f"n{i}" for i in range(len(names))], "_slot", "nulls")
    name_of = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(f"n{i}"), F.lit(n))])
    ok_of = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(f"n{i}"), F.lit(present[n]))])
    return long.select(
        F.lit(table).alias("table_name"), F.try_element_at(name_of, F.col("_slot")).alias("column_name"),
        F.try_element_at(ok_of, F.col("_slot")).alias("present"), F.col("rows").cast("bigint"),
        "nulls", safe_ratio("nulls", F.nullif(F.col("rows"), F.lit(0))).alias("null_share"))


def table_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected columns, row counts and NULL counts of the twelve raw tables."""
    return _union_all([column_checks(read_raw(spark, data_dir, t), t) for t in TABLE_SCHEMAS])


def duplicate_counts(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """rows, distinct keys (NULL equal to NULL), duplicate keys and exact repeated rows.

    Whole rows are counted first (repeats combine map-side), then rolled up per key, then to
    one row: three aggregations in a chain, no join.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = whole.groupBy(*keys).agg(F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
    total = per_key.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                        F.count(F.lit(1)).alias("distinct_keys"),
                        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("bigint").alias("_distinct_rows"))
    return total.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                        "rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("duplicate_rows"),
                        (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"))


def key_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: duplicate natural keys and exact repeated rows."""
    return _union_all([duplicate_counts(read_table(spark, data_dir, t), t, keys) for t, keys in NATURAL_KEYS.items()])


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows, distinct events, redelivered rows, rows later than 48 hours and the
    worst delay in seconds."""
    ev = read_table(spark, data_dir, "web_events")
    late = F.col("received_at") > F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    out = ev.groupBy(utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("events"),
        F.count_if(late).alias("late_rows"), F.max(seconds_between("received_at", "event_time")).alias("max_delay_seconds"))
    return out.select("day", "rows", "events", (F.col("rows") - F.col("events")).alias("repeated_rows"),
                      "late_rows", "max_delay_seconds")


def freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days without events between each host's first and last active day.

    Hosts are reduced to their distinct days first; the per-host window then holds at most
    one row per day of the span.
    """
    days = read_table(spark, data_dir, "web_events").select("host", utc_day("event_time").alias("day")).distinct()
    prev = F.lag("day").over(Window.partitionBy("host").orderBy("day"))
    gaps = days.withColumn("_prev", prev).where(F.datediff("day", "_prev") > 1)
    return gaps.select("host", F.date_add("_prev", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
                       (F.datediff("day", "_prev") - 1).cast("int").alias("days"))


# Time-stamped sources: (table, column); dates count as their midnight UTC.
SOURCES = [("web_events", "event_time"), ("web_events", "received_at"), ("matches", "completion_date"),
           ("game_details", "game_date"), ("subscriptions", "month"), ("expenses", "booked_on")]


def stale_sources(spark: SparkSession, data_dir: str,
                  run_time: dt.datetime = dt.datetime(2023, 7, 1), max_age_hours: float = 48.0) -> DataFrame:
    """Age of each source's newest value at ``run_time`` (UTC), flagged above ``max_age_hours``."""
    run = F.lit(run_time).cast("timestamp")
    frames = []
    for table, column in SOURCES:
        newest = read_table(spark, data_dir, table).agg(F.max(F.col(column).cast("timestamp")).alias("newest"))
        age = seconds_between(run, "newest") / F.lit(3600.0)
        frames.append(newest.select(F.lit(f"{table}.{column}").alias("source"), "newest", age.alias("age_hours"),
                                    (age > max_age_hours).alias("stale")))
    return _union_all(frames)


def _quality_sql() -> str:
    parts = []
    for table, columns in TABLE_COLUMNS.items():
        for name, _ in columns:
            parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, TRUE AS present, "
                         f"COUNT(*) AS rows, COUNT(*) FILTER (WHERE \"{name}\" IS NULL) AS nulls, "
                         f"CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE \"{name}\" IS NULL) / COUNT(*) END "
                         f"AS null_share FROM {table}")
    return "\nUNION ALL ".join(parts)


def _dup_sql() -> str:
    parts = []
    for table, keys in NATURAL_KEYS.items():
        k = ", ".join(keys)
        parts.append(f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
                     f"(SELECT COUNT(*) FROM {table}) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT {k} FROM {table})) AS distinct_keys, "
                     f"(SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {k} FROM {table})) AS duplicate_rows, "
                     f"(SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats")
    return "\nUNION ALL ".join(parts)


TABLE_QUALITY_CHECKS_SQL = _quality_sql()
KEY_DUPLICATE_REPORT_SQL = _dup_sql()
DELIVERY_QUALITY_REPORT_SQL = """
SELECT CAST(event_time AS DATE) AS day, COUNT(*) AS rows, COUNT(DISTINCT event_id) AS events,
  COUNT(*) - COUNT(DISTINCT event_id) AS repeated_rows,
  COUNT(*) FILTER (WHERE received_at > event_time + INTERVAL 48 HOUR) AS late_rows,
  MAX(epoch(received_at) - epoch(event_time)) AS max_delay_seconds
FROM web_events GROUP BY 1
"""
FRESHNESS_GAPS_SQL = """
WITH d AS (SELECT DISTINCT host, CAST(event_time AS DATE) AS day FROM web_events),
l AS (SELECT host, day, LAG(day) OVER (PARTITION BY host ORDER BY day) AS prev FROM d)
SELECT host, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end, CAST(day - prev - 1 AS INTEGER) AS days
FROM l WHERE day - prev > 1
"""
STALE_SOURCES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS source, MAX(CAST({c} AS TIMESTAMPTZ)) AS newest,
        (epoch(TIMESTAMPTZ '2023-07-01 00:00:00+00') - epoch(MAX(CAST({c} AS TIMESTAMPTZ)))) / 3600.0 AS age_hours,
        (epoch(TIMESTAMPTZ '2023-07-01 00:00:00+00') - epoch(MAX(CAST({c} AS TIMESTAMPTZ)))) / 3600.0 > 48 AS stale
        FROM {t}""" for t, c in SOURCES)
