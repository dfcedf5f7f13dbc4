"""Several groupings of one table in one scan (grouping sets)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouping_totals(df: DataFrame, sets: Sequence[Sequence[str]], columns: Sequence[str],
                    measures: Sequence[Column], grouping_id: str | None = "grouping_id") -> DataFrame:
    """Aggregate ``measures`` over each grouping set of ``columns``, without a grand total.

    A column outside a row's set is NULL; ``grouping_id`` has one bit per column (first column
    highest), set when the column is rolled up, so a NULL key inside a set is told apart from a
    rolled-up one. Spark expands each row once per set and aggregates in a single shuffle.
    Repeating a set repeats its rows.
    """
    aggs = list(measures)
    if grouping_id:
        aggs.append(F.grouping_id().alias(grouping_id))
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in columns])
    return grouped.agg(*aggs)
