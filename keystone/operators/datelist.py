"""Date-list facts: per-entity arrays of active days, built at once or advanced day by day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystone.functions.columns import epoch_seconds_of_date


def active_days(df: DataFrame, keys: Sequence[str], day: str | Column) -> DataFrame:
    """Distinct (keys, day) rows; a partial aggregate, so hot keys collapse map-side."""
    d = F.col(day) if isinstance(day, str) else day
    return df.select(*keys, d.alias("day")).distinct()


def datelist(days: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row per key with its distinct days ascending (``days`` from :func:`active_days`)."""
    return days.groupBy(*keys).agg(F.sort_array(F.collect_list("day")).alias(name))


def datelist_epochs(dates: str | Column) -> Column:
    """Each date of an array as epoch seconds at midnight UTC, order kept."""
    arr = F.col(dates) if isinstance(dates, str) else dates
    return F.transform(arr, lambda d: epoch_seconds_of_date(d))


def advance_datelist(previous: DataFrame, today: DataFrame, keys: Sequence[str], state: str,
                     day: dt.date, day_col: str = "date") -> DataFrame:
    """One daily step: append ``day`` to keys active today, add new keys, carry idle keys.

    ``previous`` holds (keys, state array); ``today`` holds the keys active on ``day`` (one row
    each). A full outer join on the keys; no row of either side is dropped.
    """
    today_flag = today.select(*keys).distinct().withColumn("_today", F.lit(True))
    joined = previous.select(*keys, state).join(today_flag, list(keys), "full")
    day_lit = F.lit(day).cast("date")
    empty = F.array().cast("array<date>")
    dates = F.when(F.col("_today"), F.concat(F.coalesce(F.col(state), empty), F.array(day_lit))) \
        .otherwise(F.col(state))
    return joined.select(*keys, dates.alias(state), day_lit.alias(day_col))


def advance_datelist_range(previous: DataFrame | None, days: DataFrame, keys: Sequence[str],
                           state: str, start: dt.date, end: dt.date,
                           day_col: str = "date") -> DataFrame:
    """The daily step applied for every day from ``start`` to ``end`` in one job.

    Equal to running :func:`advance_datelist` day by day: the state of day D holds the
    previous state plus the active days in [start, D]. ``days`` holds distinct (keys, day)
    rows. Returns (keys, state, day_col) for every day D at or after the key first exists.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    fresh = (days.where((F.col("day") >= s) & (F.col("day") <= e))
             .groupBy(*keys).agg(F.sort_array(F.collect_list("day")).alias("_new")))
    if previous is not None:
        joined = previous.select(*keys, F.col(state).alias("_old")).join(fresh, list(keys), "full")
    else:
        joined = fresh.withColumn("_old", F.lit(None).cast("array<date>"))
    first = F.when(F.col("_old").isNotNull(), s).otherwise(F.array_min("_new"))
    expanded = joined.withColumn(day_col, F.explode(F.sequence(first, e)))
    empty = F.array().cast("array<date>")
    seen = F.filter(F.coalesce(F.col("_new"), empty), lambda x: x <= F.col(day_col))
    return expanded.select(*keys, F.concat(F.coalesce(F.col("_old"), empty), seen).alias(state),
                           F.col(day_col))


def reduce_monthly(daily: DataFrame, keys: Sequence[str], measures: Sequence[str],
                   as_of: dt.date) -> DataFrame:
    """Monthly arrays of daily measures: element i holds day i+1 of the month (0 when absent).

    ``daily`` holds (keys, day, measures...) with one row per key and day. Arrays run to the
    month's last day or to ``as_of``, whichever is earlier. One row per (month, keys) with at
    least one day.
    """
    month = F.trunc("day", "month")
    rows = daily.withColumn("month", month).withColumn("_i", F.dayofmonth("day") - 1)
    grouped = rows.groupBy("month", *keys).agg(
        *[F.map_from_entries(F.collect_list(F.struct("_i", F.col(m)))).alias(f"_{m}") for m in measures])
    last = F.least(F.last_day("month"), F.lit(as_of).cast("date"))
    length = F.datediff(last, F.col("month")) + 1
    idx = F.sequence(F.lit(0), length - 1)

    def filled(m: str) -> Column:
        by_day = F.col(f"_{m}")
        return F.transform(idx, lambda i: F.coalesce(F.try_element_at(by_day, i), F.lit(0)).cast("int"))

    return grouped.select("month", *keys, *[filled(m).alias(m) for m in measures])
