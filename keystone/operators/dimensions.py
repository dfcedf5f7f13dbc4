"""Cumulative dimensions: per-entity arrays of distinct child records, classified in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keystone.operators.dedup import pick_one

from keystone.functions.columns import col_of


def sort_records(records: str | Column, by: Sequence[str]) -> Column:
    """Sort an array of structs by the named fields (then by the whole record)."""
    arr = col_of(records)
    keyed = F.transform(arr, lambda r: F.struct(*[r[f].alias(f"_k{i}") for i, f in enumerate(by)], r.alias("_r")))
    return F.transform(F.sort_array(keyed), lambda x: x["_r"])


def classify_mean(values: Column, thresholds: Sequence[tuple[str, float]], default: str,
                  scale: str = "decimal(4,1)") -> Column:
    """Label by the mean of the non-NULL ``values`` of an array, compared exactly in decimal:
    the first (label, bound) with mean > bound wins; ``default`` otherwise or when all NULL.

    Works inside the row (higher-order functions), so classifying needs no explode or shuffle.
    """
    present = F.filter(F.transform(values, lambda v: v.cast(scale)), lambda v: v.isNotNull())
    n = F.size(present)
    total = F.aggregate(present, F.lit(0).cast("decimal(38,1)"), lambda acc, v: (acc + v).cast("decimal(38,1)"))
    expr = None
    for label, bound in thresholds:
        cond = (n > 0) & (total > F.lit(bound).cast("decimal(38,1)") * n)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def insert_if_absent(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows unchanged plus incoming rows whose key is absent from the target.

    Of several incoming rows with one key the smallest, by its other columns in order, is added."""
    fresh = pick_one(incoming.join(target.select(*keys), list(keys), "left_anti"), keys, [])
    return target.unionByName(fresh.select(*target.columns))


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Target with ``columns`` of matched keys replaced by the source's values (all rows);
    source-only keys are not added."""
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in columns], F.lit(True).alias("_matched"))
    j = target.join(src, list(keys), "left")
    return j.select(*[F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
                      if c in columns else F.col(c) for c in target.columns])
