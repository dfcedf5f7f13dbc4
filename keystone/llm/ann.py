"""Approximate nearest neighbours: probed lists, scanned dimension by dimension."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystone.llm.storage import store

#: Rows of one list, and queries to it, that a task holds at a time.
LIST_ROWS, QUERY_ROWS = 4096, 1024
#: Dimensions read before a candidate is tested again, and how sure the test is.
COLUMN_BLOCK, CERTAINTY = 16, 2.1


def usable(column: str) -> str:
    """SQL: the vector has only finite numbers, and not just zeros."""
    return (f"{column} is not null and forall({column}, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) "
            f"and exists({column}, x -> x != 0)")


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of a sample."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        nearest = _squares(sample, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        filled = np.bincount(nearest, minlength=len(centres))
        centres[filled > 0] = sums[filled > 0] / filled[filled > 0, None]
    return centres


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T


def scan(queries: np.ndarray, rows: np.ndarray, keys: np.ndarray, rotation: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and exact distances of (close to) the ``k`` nearest rows of each query; of equally near ones the smaller key comes first.

    After a random rotation every block of dimensions carries its share of a distance, so a
    partial distance estimates the whole one. The candidates that look best after the first
    block are measured in full and set the bound; block by block, all others are dropped whose
    estimate is above it by more than chance allows. What is left is measured in full.
    """
    turned, asked, size = rows @ rotation, queries @ rotation, rows.shape[1]
    for query, own in zip(queries, asked):
        left = np.arange(len(rows))
        partial, seen, bound = np.zeros(len(rows)), 0, np.inf
        while seen < size and len(left) > k:
            block = slice(seen, seen + COLUMN_BLOCK)
            partial = partial + ((turned[left, block] - own[block]) ** 2).sum(1)
            seen = min(seen + COLUMN_BLOCK, size)
            if bound == np.inf:
                best = left[np.argpartition(partial, k - 1)[:k]]
                bound = ((rows[best] - query) ** 2).sum(1).max()
            near = partial * size / seen <= bound * (1 + (CERTAINTY / np.sqrt(seen) if seen < size else 1e-9)) ** 2
            left, partial = left[near], partial[near]
        distances = np.sqrt(((rows[left] - query) ** 2).sum(1))
        order = np.lexsort((keys[left], distances))[:k]
        yield keys[left[order]], distances[order]


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       probed: float = 0.65, sample_rows: int = 20_000, max_lists: int = 512) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other vectors of each row that the SQL condition ``queries`` selects.

    score is the Euclidean distance in double precision; ties go to the smaller id. Vectors that
    are NULL, all zero, or hold a NULL or non-finite number take no part, nor do those of another
    length than most. With fewer than ``k`` candidates a query gets all of them.

    Equal vectors enter the search once, with their ``k`` + 1 smallest ids, so copies of a common
    vector cost nothing. List centres are fitted on about ``sample_rows`` vectors; every vector is
    indexed. ``probed`` is the share of lists searched: 0.65 finds over nine in ten true neighbours
    even of vectors without clusters, and clustered ones need far less. Large lists are cut into
    parts, as are their queries, so tasks stay small.
    """
    valid = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.expr(f"coalesce({queries}, false)").alias("asked")).where(usable("vector"))
    sizes = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = sizes["n"]
    valid = valid.where(F.size("vector") == size)
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = store(valid.select("id", "vector").withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector")
                          .agg(F.sort_array(F.collect_list("id")).alias("ids")).select("vector", "ids", F.col("ids")[0].alias("key")), "distinct_vectors")
    asked = store(valid.where("asked").select("id", "vector").join(distinct.select("vector", "key"), "vector").select("id", "vector", "key"), "queries")

    total = distinct.count()
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = np.array([r[0] for r in distinct.where(chance <= sample_rows / total).select("vector").collect()] or
                      [distinct.first()["vector"]])
    centres = fit_centres(sample, min(max_lists, max(1, int(np.sqrt(total) / 2)), len(sample)))
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]
    probes = int(np.ceil(probed * len(centres)))

    def lists_of(n: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _matrix(batch.column("vector"), size)
                order = np.argsort(_squares(found, centres), axis=1, kind="stable")[:, :n] if len(found) else np.zeros((0, n), int)
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("vector"), pa.array(order.tolist(), pa.list_(pa.int32()))], ["key", "vector", "lists"])
        return run

    kind = "key long, vector array<double>, lists array<int>"
    rows = distinct.select("key", "vector").mapInArrow(lists_of(1), kind).select("key", "vector", F.col("lists")[0].alias("list"))
    probing = asked.select("key", "vector").groupBy("key").agg(F.first("vector").alias("vector")).mapInArrow(lists_of(probes), kind)
    probing = probing.select("key", "vector", F.explode("lists").alias("list"))
    rows, probing = store(rows, "indexed_vectors"), store(probing, "probes")

    # Every part of a list meets every part of its queries. The counts are one row per list.
    parts = (rows.groupBy("list").agg(F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("row_parts"))
                 .join(probing.groupBy("list").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("query_parts")), "list"))
    parts = F.broadcast(parts)
    own = lambda n, other: [F.pmod(F.xxhash64("key"), F.col(n)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))]
    row_part, query_part = own("row_parts", "query_parts")
    rows = rows.join(parts, "list").select("list", row_part.alias("row_part"), query_part.alias("query_part"), "key", "vector")
    query_part, row_part = own("query_parts", "row_parts")
    probing = probing.join(parts, "list").select("list", row_part.alias("row_part"), query_part.alias("query_part"), "key", "vector")

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        keys, out = rows["key"].to_numpy(), []
        if len(keys) and len(queries):
            found = scan(_matrix(queries["vector"], size), _matrix(rows["vector"], size), keys, rotation, k + 1)
            out = [(np.full(len(near), q), near, score) for q, (near, score) in zip(queries["key"].to_numpy(), found)]
        q, key, score = (np.concatenate(x) for x in zip(*out)) if out else ([], [], [])
        return pa.table({"query": pa.array(q, pa.int64()), "key": pa.array(key, pa.int64()), "score": pa.array(score, pa.float64())})

    cell = ["list", "row_part", "query_part"]
    found = probing.groupBy(cell).cogroup(rows.groupBy(cell)).applyInArrow(search, "query long, key long, score double")
    best = F.row_number().over(Window.partitionBy("query").orderBy("score", "key"))
    near = found.withColumn("n", best).where(F.col("n") <= k + 1).join(distinct.select("key", "ids"), "key")
    # One short list per distinct query vector; each of its rows then leaves itself out.
    lists = near.select("query", "score", F.explode("ids").alias("id")).groupBy("query").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("score", "id"))), 1, k + 1).alias("near"))
    lists = store(lists, "neighbours")
    each = asked.select(F.col("id").alias("query_id"), F.col("key").alias("query")).join(lists, "query")
    ranked = each.select("query_id", F.posexplode(F.expr(f"slice(filter(near, x -> x.id != query_id), 1, {k})")).alias("rank", "x"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "x.id", "x.score")


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), dtype=float).reshape(-1, size)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, "vec_id % 100 = 0").withColumnRenamed("id", "vec_id")
