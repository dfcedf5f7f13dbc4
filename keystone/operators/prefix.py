"""Running maxima over a global order, computed in two levels so no task sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def max_before(df: DataFrame, order_ts: str, value_ts: str, name: str,
               chunk_seconds: int = 60) -> DataFrame:
    """Add ``name``: the greatest ``value_ts`` among rows whose ``order_ts`` is strictly earlier.

    Rows are cut into ``order_ts`` chunks. Each chunk's maximum is scanned over the chunk
    table (one row per chunk, bounded by the time span), and rows are windowed within their
    own chunk only, so the work spreads over all chunks.
    """
    chunk_us = int(chunk_seconds) * MICROS
    base = (df.withColumn("_o", F.unix_micros(F.col(order_ts)))
              .withColumn("_v", F.unix_micros(F.col(value_ts)))
              .withColumn("_c", F.floor(F.col("_o") / F.lit(chunk_us))))
    chunks = base.groupBy("_c").agg(F.max("_v").alias("_cmax"))
    earlier_chunks = Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_c", F.max("_cmax").over(earlier_chunks).alias("_before_chunk"))
    within = Window.partitionBy("_c").orderBy("_o").rangeBetween(Window.unboundedPreceding, -1)
    out = base.join(chunks, "_c").withColumn("_within", F.max("_v").over(within))
    best = F.greatest(F.col("_within"), F.col("_before_chunk"))
    return out.withColumn(name, F.timestamp_micros(best)).drop("_o", "_v", "_c", "_before_chunk", "_within")
