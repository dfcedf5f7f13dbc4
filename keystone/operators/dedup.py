"""One row per key.

Every operator here is an aggregation, never a window over the key: Spark combines rows
map-side before the shuffle, so a key repeated millions of times (a hot key or a large group
of copies) still moves one row per map task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing a key are identical copies; any copy serves."""
    return df.dropDuplicates(list(keys))


def pick_one(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
             take: str = "min", columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order_by`` tuple is smallest (``take='min'``) or greatest.

    Ties beyond ``order_by`` are broken by the remaining columns, so the choice is deterministic.
    Rows keep their column order and types; the choice is a partial aggregate (skew-safe).
    """
    keys = list(keys)
    cols = list(columns) if columns is not None else [c for c in df.columns]
    rest = [c for c in cols if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in [*order_by, *rest]]).alias("_pick")
    agg = F.min(packed) if take == "min" else F.max(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_pick.{c}").alias(c) for c in cols])


def first_arrival(df: DataFrame, key: str, arrival: str, tiebreak: str) -> DataFrame:
    """One row per ``key``: the earliest ``arrival``, ties by the smaller ``tiebreak``."""
    return pick_one(df, [key], [arrival, tiebreak], take="min")
