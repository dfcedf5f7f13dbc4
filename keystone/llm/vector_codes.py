"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keystone.llm.storage import join_counted, store

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Children of a tree node, and entries up to which a node is searched as a whole.
CHILDREN, LEAF = 8, 12


def finite(column: str) -> str:
    """SQL: the vector is there and has only finite numbers."""
    return f"coalesce(forall({column}, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')), false)"


class EntryTree:
    """A geometric near-neighbour access tree over the entries of one codebook (rows of whole numbers).

    A node picks some entries as split points and hands every other entry to its nearest one. For
    each pair of split points it keeps the range of distances from the first to the entries below
    the second. A query's distances to the split points then rule out whole subtrees: only those
    that are strictly farther than the best entry found so far, with all roots rounded so that
    rounding can never rule out too much. Entries that are met are compared by whole squared
    distances, and of equally near ones the first in the codebook wins.
    """

    def __init__(self, entries: np.ndarray, own: np.ndarray | None = None):
        self.entries = entries
        if own is None:  # of equal entries only the first can be found
            own = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        self.splits, self.below = own, []
        if len(own) <= LEAF:
            return
        self.splits = self._spread(own)
        rest = np.setdiff1d(own, self.splits)
        apart = squares(entries[self.splits], entries[rest])
        home = apart.argmin(0)
        near, far = below_root(apart), above_root(apart)
        for n in range(len(self.splits)):
            held = home == n
            if held.any():
                self.below.append((n, near[:, held].min(1), far[:, held].max(1), EntryTree(entries, rest[held])))

    def _spread(self, own: np.ndarray) -> np.ndarray:
        """Entries far from each other, chosen one by one."""
        chosen = [0]
        nearest = squares(self.entries[own[:1]], self.entries[own])[0]
        for _ in range(CHILDREN - 1):
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squares(self.entries[own[chosen[-1:]]], self.entries[own])[0])
        return np.unique(own[chosen])

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of the nearest entry of each query."""
        best = np.full(len(queries), len(self.entries))
        least = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(queries, np.arange(len(queries)), best, least)
        return best, least

    def _search(self, queries: np.ndarray, asked: np.ndarray, best: np.ndarray, least: np.ndarray) -> None:
        if not len(asked):
            return
        apart = squares(queries[asked], self.entries[self.splits])
        place = apart.argmin(1)  # the first of equals, and splits are in order
        found, entry = apart[np.arange(len(asked)), place], self.splits[place]
        better = (found < least[asked]) | (found == least[asked]) & (entry < best[asked])
        least[asked[better]], best[asked[better]] = found[better], entry[better]
        near, far = below_root(apart), above_root(apart)
        # Each query first goes where it most likely ends, so that the other subtrees meet a small distance.
        for at_home in (True, False):
            for n, low, high, tree in self.below:
                reach = above_root(least[asked])[:, None]
                left = ((near - reach <= high) & (far + reach >= low)).all(1) & ((place == n) == at_home)
                tree._search(queries, asked[left], best, least)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two tables of whole numbers."""
    size = max(1, a.shape[1]) * 4 * max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0))) ** 2
    if size >= 1 << 63:
        raise OverflowError("vector components are too large for whole squared distances in 64 bits")
    kind = np.float64 if size < 1 << 53 else np.int64  # both exact; the first multiplies faster
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


def below_root(squared: np.ndarray) -> np.ndarray:
    """A whole number not above the root."""
    return np.floor(np.sqrt(squared)).astype(np.int64) - 1


def above_root(squared: np.ndarray) -> np.ndarray:
    """A whole number not below the root."""
    return np.ceil(np.sqrt(squared)).astype(np.int64) + 1


def whole_parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole numbers, rounded down after scaling, cut into parts: (part, vector, component)."""
    flat = np.floor(np.asarray(column.flatten(), dtype=float) * SCALE)
    if np.abs(flat).max(initial=0) >= 1 << 53:
        raise OverflowError("vector components are too large for whole squared distances in 64 bits")
    width = len(flat) // max(1, len(column) * parts)
    return flat.astype(np.int64).reshape(len(column), parts, width).transpose(1, 0, 2)


def improve(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the mean, rounded down, of the parts nearest to them; unused entries stay.

    Each task adds up its own vectors; what is collected is one row for each codebook entry.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        sums, used = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for part, (tree, rows) in enumerate(zip(trees, whole_parts(batch.column(0), len(books)))):
                entry, _ = tree.nearest(rows)
                np.add.at(sums[part], entry, rows)
                used[part] += np.bincount(entry, minlength=len(tree.entries))
        part, entry = np.nonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(used[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    total = vectors.select("vector").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    size = books.shape[2]
    total = total.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(size)]).alias("sums"))
    books = books.copy()
    for row in total.collect():
        books[row.part, row.entry] = np.array(row.sums) // row.n
    return books


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """((id, label, code, error) for every usable vector, the codebooks).

    Vectors are scaled, rounded down to whole numbers and cut into ``parts`` equal parts, each with
    a codebook of its own. It starts as that part of the ``entries`` vectors with the smallest ids and
    is improved ``rounds`` times over all vectors. ``code`` holds two hex digits for each part,
    ``error`` is the squared distance to the coded vector.

    Vectors that are NULL or hold a NULL or non-finite number take no part, nor do those of another
    length than most. Rows with equal ids each get a code; NULL ids come last among the first
    entries. No usable vector: no rows and empty codebooks. Components beyond some hundred
    thousand raise an error, as their squares don't fit 64 bits.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits number 1 to 256 entries")
    kept = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")).where(finite("vector"))
    common = kept.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    if size % parts:
        raise ValueError(f"vectors of {size} numbers can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == size)
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    books = whole_parts(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts)
    for _ in range(rounds if first else 0):
        books = improve(kept, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        for batch in batches:
            found = [tree.nearest(rows) for tree, rows in zip(trees, whole_parts(batch.column("vector"), parts))]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            error = np.sum([apart for _, apart in found], axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error, pa.int64())],
                                             ["id", "label", "code", "error"])

    schema = StructType([*kept.schema.fields[:2], StructField("code", StringType()), StructField("error", LongType())])
    return kept.mapInArrow(run, schema), books


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of equal ``group``, NULLs together, in column ``total``."""
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total))
    return join_counted(rows, sums, rows[group].eqNullSafe(F.col("_group"))).drop("_group")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors and a digest of the codebooks."""
    coded, books = vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = with_group_total(store(coded, "vector_codes"), "label", "error", "label_error")
    return totals.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
