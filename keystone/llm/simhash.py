"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keystone.llm.components import connected_groups
from keystone.session import reliable_checkpoint

BITS = 64
HASH_SEED = 42
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case; shingles are
    ``shingle_words`` consecutive words joined by spaces, repeats included. A text with fewer
    words is one shingle; a text without words (or NULL) has fingerprint 0.
    """
    words = (text or "").encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    spans = zip(starts, ends[shingle_words - 1:]) if len(words) > shingle_words else [(0, len(joined) + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in spans], dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) for every document; the fingerprint is the unsigned value's bits in a long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("fingerprint", LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def segment_ball(radius: int, segments: int = 4) -> list[int]:
    """Bit masks (as signed longs) that move a fingerprint to each member of its Hamming balls.

    Segments are enumerated one by one; balls of a radius over 1 also hold the masks that
    spread their flips over several segments.
    """
    width = BITS // segments
    order = [s * width + b for s in range(segments) for b in range(width)]
    masks = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(order, r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_fingerprints(table: DataFrame, column: str = "fingerprint", max_distance: int = 2) -> DataFrame:
    """Links (a, b) whose connected groups are those of all pairs at most ``max_distance`` bits apart.

    Every distinct fingerprint is entered in an index under each member of the small Hamming
    balls of its segments. Two fingerprints ``max_distance`` bits apart or less share an entry
    half way, and fingerprints that share one are never further apart, so a chain through an
    entry's sorted fingerprints links all of them: the links grow with the number of
    fingerprints and not with the square of a family of near copies. The complete distance of
    each link is verified. ``max_distance`` must be even.
    """
    if max_distance % 2 or not 0 <= max_distance < BITS:
        raise ValueError("max_distance must be an even number of bits")
    ball = F.array(*[F.lit(m) for m in segment_ball(max_distance // 2)])
    entries = (table.where(F.col(column).isNotNull()).select(F.col(column).alias("b")).distinct()
                    .select("b", F.explode(ball).alias("_mask")).select("b", F.col("b").bitwiseXOR(F.col("_mask")).alias("entry")))
    chained = entries.withColumn("a", F.lag("b").over(Window.partitionBy("entry").orderBy("b")))
    return chained.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    component_id is the smallest id reachable over links, the document's own included. Exact
    copies share a fingerprint and enter the index once. Repeated ids give one row each; a
    NULL id is never the smallest unless its whole group has none. Texts that are NULL or
    have no word share fingerprint 0. An empty table gives an empty result.
    """
    marked = reliable_checkpoint(fingerprints(docs, id_col, text_col, shingle_words))
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_groups(close_fingerprints(marked, max_distance=max_distance), "a", "b")
    rooted = (firsts.join(groups, F.col("fingerprint") == F.col("node"), "left")
                    .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    # Kept, so that the join below reads two plain tables and a fingerprint with very many copies can be split.
    named = reliable_checkpoint(named.select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"),
                                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
