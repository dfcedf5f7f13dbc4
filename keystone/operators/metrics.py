"""Product metrics: period states, cohort retention, ordered funnels and lift over control."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystone.functions.columns import safe_ratio


def monthly_states(active_months: DataFrame, key: str, end_month: dt.date) -> DataFrame:
    """Per key and month from its first active month through ``end_month``: 'new', 'retained',
    'resurrected', 'churned' or 'stale', and whether it is active.

    ``active_months`` holds distinct (key, month) rows. Each key's months are gathered into one
    small array (bounded by the span in months, not by the key's rows), so there is no join
    and no per-key window over events.
    """
    per_key = active_months.groupBy(key).agg(F.collect_set("month").alias("_months"),
                                            F.min("month").alias("_first"))
    months = F.sequence(F.col("_first"), F.lit(end_month).cast("date"), F.expr("INTERVAL 1 MONTH"))
    rows = per_key.select(key, "_months", "_first", F.explode(months).alias("month"))
    now = F.array_contains("_months", F.col("month"))
    before = F.array_contains("_months", F.add_months("month", -1))
    state = (F.when(F.col("month") == F.col("_first"), "new")
             .when(now & before, "retained").when(now, "resurrected")
             .when(before, "churned").otherwise("stale"))
    return rows.select(key, "month", state.alias("state"), now.alias("active"))


def cohort_retention(user_days: DataFrame, key: str, horizons: Sequence[int],
                     as_of: dt.date) -> DataFrame:
    """Per first-active-day cohort and horizon N: cohort size, users active on day cohort + N
    (retained) and on any day from cohort + N on (survivors); NULL until cohort + N <= as_of.

    ``user_days`` holds distinct (key, day) rows. Per key only the first day, last day and
    the day set are needed, so the job aggregates to one row per key before anything else.
    """
    per_key = user_days.groupBy(key).agg(F.min("day").alias("cohort_day"), F.max("day").alias("_last"),
                                         F.collect_set("day").alias("_days"))
    rows = per_key.select("*", F.explode(F.array(*[F.lit(n) for n in horizons])).alias("horizon"))
    target = F.date_add("cohort_day", F.col("horizon"))
    observable = target <= F.lit(as_of)
    grouped = rows.groupBy("cohort_day", "horizon").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(F.array_contains("_days", target)).alias("_retained"),
        F.count_if(F.col("_last") >= target).alias("_survivors"),
        F.max(observable).alias("_observable"))
    retained = F.when(F.col("_observable"), F.col("_retained"))
    survivors = F.when(F.col("_observable"), F.col("_survivors"))
    return grouped.select(
        "cohort_day", F.col("horizon").cast("int"), "cohort_size",
        retained.alias("retained"), survivors.alias("survivors"),
        safe_ratio(retained, "cohort_size").alias("retention_rate"),
        safe_ratio(survivors, "cohort_size").alias("survival_rate"))


def lift_over_control(per_cell: DataFrame, cell: str, control: str, metrics: Sequence[str],
                      names: Sequence[str]) -> DataFrame:
    """Add lift_<name> = (metric - control metric) / control metric for each metric; NULL on the
    control row or when the control value is 0 or NULL. ``per_cell`` has one row per cell
    (a handful of rows), so the control value is read with an unpartitioned window."""
    everyone = Window.partitionBy()
    out = per_cell
    for metric, name in zip(metrics, names):
        ctl = F.max(F.when(F.col(cell) == control, F.col(metric))).over(everyone)
        lift = F.when(F.col(cell) != control, F.try_divide(F.col(metric) - ctl, F.nullif(ctl, F.lit(0.0))))
        out = out.withColumn(f"lift_{name}", lift)
    return out


def count_in_window(ts: Column, start: Column, days: int, condition: Column | None = None) -> Column:
    """count_if(ts in [start, start + days) [and condition]) as bigint."""
    inside = (ts >= start) & (ts < start + F.expr(f"INTERVAL {int(days)} DAYS"))
    if condition is not None:
        inside = inside & condition
    return F.count_if(inside).cast("bigint")
