"""Top-k and ranked lists with explicit tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order_by`` (which must break every tie), with ranks 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps its own k best
    rows and only those reach the final merge, so nothing large is sorted globally. The rank
    is numbered over the k surviving rows only.
    """
    best = df.orderBy(*order_by).limit(k)
    if rank is None:
        return best
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def rank_rows(df: DataFrame, order_by: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Number every row 1..n by ``order_by``.

    Use on aggregated tables whose row count is bounded by a small dimension (maps, playlists,
    cells): a ranking over all rows runs in one task.
    """
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
