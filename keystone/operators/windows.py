"""Ordered windows per key: rolling counts and streaks.

These partition by an entity whose rows are bounded by a schedule (a team's or player's
games), so one key never holds more than a few thousand rows after the input is reduced to one
row per (entity, game).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_count(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                  condition: Column, rows: int, name: str) -> DataFrame:
    """Count of rows meeting ``condition`` among the current row and the ``rows - 1`` before it."""
    w = (Window.partitionBy(*partition_by).orderBy(*order_by)
         .rowsBetween(-(rows - 1), Window.currentRow))
    return df.withColumn(name, F.sum(F.when(condition, 1).otherwise(0).cast("bigint")).over(w))


def streaks(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
            condition: Column, number: str = "streak_number",
            length: str = "streak_length") -> DataFrame:
    """Label maximal runs of consecutive rows meeting ``condition`` (NULL counts as a break).

    ``number`` is the ordinal of the run within the key (1, 2, ...), ``length`` its row count;
    both are NULL on rows outside a run. Rows are numbered first and filtered never, so a
    failing row always splits a run.
    """
    ordered = Window.partitionBy(*partition_by).orderBy(*order_by)
    hit = F.coalesce(condition, F.lit(False))
    out = df.withColumn("_hit", hit)
    starts = out["_hit"] & ~F.coalesce(F.lag("_hit").over(ordered), F.lit(False))
    out = out.withColumn("_start", starts.cast("int"))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn(number, F.when(F.col("_hit"), F.sum("_start").over(running).cast("int")))
    per_run = Window.partitionBy(*partition_by, number)
    out = out.withColumn(length, F.when(F.col("_hit"), F.count(F.lit(1)).over(per_run).cast("int")))
    return out.drop("_hit", "_start")


def longest_streak(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                   condition: Column, name: str = "longest_streak") -> DataFrame:
    """Length of each key's longest run of rows meeting ``condition``; 0 when none."""
    labelled = streaks(df, partition_by, order_by, condition)
    return (labelled.groupBy(*partition_by)
            .agg(F.coalesce(F.max("streak_length"), F.lit(0)).cast("int").alias(name)))
