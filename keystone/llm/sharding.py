"""Placing records in weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystone.llm.storage import free_name
from keystone.session import reliable_checkpoint

SLOT_BLOCKS = 1024


def shard_scores(keys: Sequence[str], weights: Sequence[float]) -> list[Column]:
    """One score per shard: the record belongs to the shard with the highest.

    The score is weight / -ln(u), where u in (0, 1) is a hash of the key and the shard's
    number. A shard's scores never depend on the other shards, so a record moves only when a
    new shard outbids its own, and each shard wins its weight's share of keys.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    def chance(shard: int) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*[F.col(k) for k in keys], F.lit(shard)), 11)
        return (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    return [F.lit(float(w)) / -F.log(chance(i)) for i, w in enumerate(weights)]


def assign_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float], shard_col: str = "shard",
                  grown_weight: float | None = None, grown_col: str = "grown_shard") -> DataFrame:
    """Add ``shard_col`` (0 to shards - 1), decided by the key columns and the shards' weights alone.

    With ``grown_weight`` it also adds ``grown_col``: the shard each record would have if one
    more shard of that weight were added; records only ever move into the new shard. Equal
    keys, NULL included, share a shard. An existing column of either name is replaced.
    """
    scores = F.array(*shard_scores(keys, [*weights, grown_weight or 1.0]))
    known = F.slice(scores, 1, len(weights))
    shard = (F.array_position(known, F.array_max(known)) - 1).cast("int")
    grown = (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    return df.withColumns({shard_col: shard} | ({grown_col: grown} if grown_weight else {}))


def number_slots(df: DataFrame, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Add ``slot_col``: 0, 1, 2, ... without gaps within each shard.

    Rows are numbered within blocks of input partitions, and each block starts where the
    earlier ones of its shard end, so neither a large shard nor a repeated key gathers in one
    task. The rows are kept in the shared folder first, which fixes the numbers for any retry;
    pass only the columns needed. NULL shards are numbered as one more shard.
    """
    row, block, start, own, part, count = (free_name(df, x) for x in ("_row", "_block", "_start", "_shard", "_part", "_count"))
    rows = reliable_checkpoint(df.withColumn(row, F.monotonically_increasing_id()))
    rows = rows.withColumn(block, F.pmod(F.shiftright(row, 33), F.lit(SLOT_BLOCKS)))
    counts = rows.groupBy(F.col(shard_col).alias(own), F.col(block).alias(part)).agg(F.count("*").alias(count))
    earlier = Window.partitionBy(own).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(own, part, F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias(start))
    within = F.row_number().over(Window.partitionBy(shard_col, block).orderBy(row))
    joined = rows.withColumn(row, within).join(starts, F.col(shard_col).eqNullSafe(F.col(own)) & (F.col(block) == F.col(part)))
    return joined.withColumn(slot_col, F.col(start) + F.col(row) - 1).drop(row, block, start, own, part)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard among equal ones by its id, its slot there, and its shard once one more is added.

    Also carries the text's UTF-8 size plus one and its CRC-32, so shard sizes and contents can be checked.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    facts = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.lit("key").alias("law"))
    placed = assign_shards(facts, ["doc_id"], [1.0] * shards, grown_weight=1.0)
    return number_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
