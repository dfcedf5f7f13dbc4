"""Gap-based sessionization that stays balanced when one key holds a large share of the rows.

A plain ``lag`` over ``Window.partitionBy(key)`` (or Spark's ``session_window``) sends every
row of a key to one task; one monitoring account or one busy host then becomes a single
straggler task. Here each key's rows are cut into fixed time chunks:

1. Rows are shuffled once, by (key, chunk), and each chunk is cut into pieces wherever the
   gap to the previous row of the chunk exceeds the session gap. Pieces are aggregated in
   place (same partitioning, no further shuffle of rows).
2. Pieces, orders of magnitude fewer than rows and bounded per key by the time span, are
   chained per key: a piece starts a new session unless it begins within the gap of the
   previous piece's last row (which can only happen at a chunk boundary). Pieces are then
   summed per session.

The input is read once; every later step works on pieces.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
               sums: Mapping[str, Column] | None = None, chunk_seconds: int = 900,
               distinct_by: str | None = None) -> DataFrame:
    """One row per session of each key.

    A new session starts where the gap to the key's previous row exceeds ``gap_seconds``;
    rows exactly ``gap_seconds`` apart share a session. Keys must be non-NULL.

    Returns ``keys``, ``session_start`` and ``session_last`` (first and last timestamps),
    ``events`` (rows) and one column per entry of ``sums`` (the sum of that expression).
    With ``distinct_by``, rows repeating that column at the same timestamp (redelivered
    copies) count once.
    """
    keys = list(keys)
    sums = dict(sums or {})
    gap_us = int(gap_seconds) * MICROS
    chunk_us = int(chunk_seconds) * MICROS

    rows = df.select(*keys, F.unix_micros(F.col(ts)).alias("_t"),
                     *([F.col(distinct_by).alias("_d")] if distinct_by else []),
                     *[expr.alias(f"_m_{name}") for name, expr in sums.items()])
    rows = rows.withColumn("_c", F.floor(F.col("_t") / F.lit(chunk_us)))

    # Level 1: pieces inside each (key, chunk), split at gaps above the session gap.
    in_chunk = Window.partitionBy(*keys, "_c").orderBy("_t", *(["_d"] if distinct_by else []))
    if distinct_by:
        same = (F.lag("_d").over(in_chunk) == F.col("_d")) & (F.lag("_t").over(in_chunk) == F.col("_t"))
        rows = rows.withColumn("_copy", F.coalesce(same, F.lit(False))).where(~F.col("_copy"))
    prev_t = F.lag("_t").over(in_chunk)
    rows = rows.withColumn("_break", (prev_t.isNull() | ((F.col("_t") - prev_t) > gap_us)).cast("int"))
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_seg", F.sum("_break").over(running))
    pieces = rows.groupBy(*keys, "_c", "_seg").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_m_{name}").alias(f"_m_{name}") for name in sums])

    # Level 2: chain pieces per key; a piece continues the previous one when it starts
    # within the gap of that piece's last row.
    chain = Window.partitionBy(*keys).orderBy("_c", "_seg")
    prev_last = F.lag("_last").over(chain)
    starts = prev_last.isNull() | ((F.col("_start") - prev_last) > gap_us)
    pieces = pieces.withColumn("_new", starts)
    upto = chain.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = pieces.withColumn("_session", F.max(F.when(F.col("_new"), F.col("_start"))).over(upto))
    sessions = pieces.groupBy(*keys, "_session").agg(
        F.max("_last").alias("_last"), F.sum("_n").alias("events"),
        *[F.sum(f"_m_{name}").alias(name) for name in sums])
    return sessions.select(
        *keys,
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros("_last").alias("session_last"),
        F.col("events").cast("bigint").alias("events"),
        *[F.col(name) for name in sums])
