"""Removing passages that occur more than once, found by super-k-mer partitioning.

Every window of words has a minimiser, the smallest hash of the word runs in it. Neighbouring windows
mostly share theirs, so they travel as one string to the bucket of that minimiser, where equal
windows always meet and are counted by sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from keystone.llm.byte_runs import bytes_of, cut, expand, joined, pieces, runs
from keystone.llm.storage import free_name, join_counted, store, with_row_key

WINDOW = 35
#: Words whose hash can be a minimiser, and windows that travel together at most.
GRAM, TOGETHER = 8, 256
#: Bytes of strings that are sorted at a time, and bytes of text that are split into words at a time.
BUCKET_BYTES, PIECE_BYTES = 1 << 20, 1 << 20
#: Minimisers up to which a join sends them to every executor: single numbers, 50 MB at most.
BROADCAST_MINIMISERS = 2_000_000
IN_WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
#: Random numbers for bytes, and odd factors for their places and for the places of words.
BYTE_NUMBERS = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)
BYTE_FACTOR, WORD_FACTOR = 0x9E3779B97F4A7C15, np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a uint64 over all others."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(33)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word: its part of one running sum over all bytes, shifted to its first byte."""
    size = len(data) + 1
    places = np.cumprod(np.full(size, BYTE_FACTOR, np.uint64))
    back = np.cumprod(np.full(size, pow(BYTE_FACTOR, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_NUMBERS[data] * places[:-1])])
    return mixed((sums[ends] - sums[starts]) * back[starts])


def minimisers(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``GRAM`` neighbouring words, and the smallest one in each run of ``window`` words."""
    gram = min(GRAM, window)
    least = np.zeros(max(0, len(words) - gram + 1), np.uint64)
    for n in range(gram):
        least = least * WORD_FACTOR + words[n:n + len(least)]
    grams = least = mixed(least)
    reach, wanted = 1, window - gram + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return grams, least


def super_kmers(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text number, first word there, number of windows, minimiser, times) for each run of windows that share a minimiser.

    ``times`` is 2 if the minimiser leaves a window of the run and the next one has it again: only then can a run hold equal windows.
    """
    starts, ends, row = runs(data, offsets, IN_WORD)
    count = len(row) - window + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 5
    grams, least = minimisers(word_hashes(data, starts, ends), window)
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:count] != row[:count - 1])
    at = np.arange(count)
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % TOGETHER == 0
    whole = row[:count] == row[window - 1:]
    new[1:] |= whole[1:] != whole[:-1]
    first = np.flatnonzero(new)
    windows = np.diff(first, append=count)
    times = 1 + np.bitwise_or.reduceat((grams[:count] == least) & ~np.append(new[1:], True), first)
    first, windows, times = (x[whole[first]] for x in (first, windows, times))
    return row[first], first - np.searchsorted(row, row[first]), windows, least[first].view(np.int64), times


def repeated_in_bucket(strings: pa.Table, window: int) -> pa.Table:
    """(string, first, last) for the runs of windows that occur again, in the same string or another of the bucket."""
    data, offsets = bytes_of(strings["packed"].combine_chunks())
    starts, ends, row = runs(data, offsets, IN_WORD)
    at = np.flatnonzero(row[:max(0, len(row) - window + 1)] == row[window - 1:])
    windows = cut(data, starts[at], ends[at + window - 1])
    order = pc.sort_indices(windows).to_numpy()
    windows = windows.take(pa.array(order))
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = pc.not_equal(windows[1:], windows[:-1]).to_numpy(zero_copy_only=False) if len(order) else []
    again = np.zeros(len(order), bool)
    again[order] = ~(new[:-1] & new[1:])
    again |= strings["n"].to_numpy()[row[at]] > 1
    found = at[again]
    new = np.ones(len(found) + 1, bool)
    new[1:-1] = (np.diff(found) > 1) | (np.diff(row[found]) > 0)
    first, last = found[new[:-1]], found[new[1:]]
    before = np.searchsorted(row, row[first])
    return pa.table({"string": strings["string"].combine_chunks().take(pa.array(row[first])), "first": first - before, "last": last - before + window})


def repeated_passages(docs: DataFrame, key: str, text_col: str = "text", window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(key, first, last) for each run of words, from ``first`` up to before ``last``, that windows occurring more than once cover.

    First only minimisers are counted; strings are cut from the texts just where one occurs again.
    Equal strings are then counted before they are shuffled to a bucket, so copies cost one row from
    each task. Windows under a minimiser that would overfill a bucket are counted one by one, by
    their SHA-256 digests, which spreads them over all tasks.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, most=PIECE_BYTES)):
            row, *found = super_kmers(*bytes_of(piece.column("text")), window)
            offsets = np.searchsorted(row, np.arange(piece.num_rows + 1)).astype(np.int32)
            kmers = pa.StructArray.from_arrays([pa.array(x) for x in found], ["at", "windows", "minimiser", "times"])
            yield pa.RecordBatch.from_arrays([piece.column("key"), pa.ListArray.from_arrays(pa.array(offsets), kmers)], ["key", "kmers"])

    schema = StructType([texts.schema["key"], *StructType.fromDDL("kmers array<struct<at: long, windows: long, minimiser: long, times: long>>")])
    places = store(texts.mapInArrow(find, schema), "super_kmers").select("key", F.inline("kmers"))
    shared = store(places.groupBy("minimiser").agg(F.sum("times").alias("n")).where("n > 1").select("minimiser"), "shared_minimisers")
    # Three numbers each in one flat list, which takes less memory than structs.
    places = join_counted(places, shared, "minimiser", rows=BROADCAST_MINIMISERS).groupBy("key").agg(F.flatten(F.collect_list(F.array("at", "windows", "minimiser"))).alias("kmers"))
    places = join_counted(texts, store(places, "shared_places"), "key")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, most=PIECE_BYTES)):
            data, offsets = bytes_of(piece.column("text"))
            starts, ends, row = runs(data, offsets, IN_WORD)
            at, windows, minimiser = piece.column("kmers").flatten().to_numpy().reshape(-1, 3).T
            held = pc.list_parent_indices(piece.column("kmers")).to_numpy()[::3]
            counts = windows + window - 1
            words = expand(at + np.searchsorted(row, held), counts)
            yield pa.RecordBatch.from_arrays([piece.column("key").take(pa.array(held)), pa.array(at), pa.array(minimiser), joined(data, starts, ends, words, counts).cast(pa.string())],
                                             ["key", "at", "minimiser", "packed"])

    schema = StructType([texts.schema["key"], *StructType.fromDDL("at long, minimiser long, packed string")])
    digest = F.unhex(F.sha2("packed", 256)).alias("string")
    packed = store(places.select("key", "text", "kmers").mapInArrow(pack, schema).select("*", digest), "shared_strings")
    strings = store(packed.groupBy("minimiser", "packed").agg(F.count("*").alias("n")).select("*", digest), "distinct_strings")

    size = F.octet_length("packed")
    crowded = strings.groupBy("minimiser").agg(F.sum(size).alias("bytes")).where(F.col("bytes") > bucket_bytes).select("minimiser", F.lit(True).alias("crowded"))
    strings = join_counted(strings, crowded, "minimiser", "left")
    buckets = 1 + (strings.where("crowded is null").agg(F.sum(size)).first()[0] or 0) // bucket_bytes
    few = strings.where("crowded is null").select(F.pmod("minimiser", F.lit(buckets)).alias("bucket"), "string", "packed", "n")
    again = few.groupBy("bucket").applyInArrow(lambda table: repeated_in_bucket(table, window), "string binary, first long, last long")

    each = f"explode(transform(sequence(0, size(words) - {window}), i -> struct(i as first, sha2(array_join(slice(words, i + 1, {window}), ' '), 256) as window)))"
    many = strings.where("crowded").select("string", "n", F.split("packed", " ").alias("words")).select("string", "n", F.expr(each).alias("w")).select("string", "n", "w.*")
    often = many.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    alone = many.join(often, "window").select("string", F.col("first").cast("long"), (F.col("first") + window).cast("long").alias("last"))

    again = store(again.union(alone), "repeated_windows")
    found = join_counted(packed.select("key", "at", "string"), again, "string").select("key", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("last"))
    in_text = Window.partitionBy("key").orderBy("first", "last")
    apart = F.coalesce(F.col("first") > F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    merged = found.withColumn("apart", apart).withColumn("run", F.count_if("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy("key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def drop_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = WINDOW, words_col: str = "n_words", removed_col: str = "n_removed",
                           bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The documents without any word inside a run of ``window`` words that occurs more than once, in any document.

    Every occurrence goes, the first one too; what repeats is judged on the texts as they come. Words
    are separated by ASCII white space and compared as they are. The words left are joined by one
    space, and two columns count a text's words and those removed. All rows and columns stay. A NULL
    text stays NULL and has no words; texts shorter than the window lose nothing; repeated rows are
    copies of each other, whatever their ids.
    """
    names, key, found = docs.columns, free_name(docs, "_row_key"), free_name(docs, "_passages")
    keyed = with_row_key(docs, key)
    passages = repeated_passages(keyed, key, text_col, window, bucket_bytes).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias(found))
    passages = store(passages.withColumnRenamed("key", key), "repeated_passages")
    marked = join_counted(keyed, passages, key, "left").select(*names, found)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in pieces(batch, text_col, PIECE_BYTES)):
            texts = piece.column(text_col)
            data, offsets = bytes_of(pc.fill_null(texts, ""))
            starts, ends, row = runs(data, offsets, IN_WORD)
            before = np.searchsorted(row, np.arange(piece.num_rows + 1))
            first, last = (x.to_numpy() + before[pc.list_parent_indices(piece.column(found)).to_numpy()] for x in piece.column(found).flatten().flatten())
            kept = np.cumsum(np.bincount(first, minlength=len(row) + 1) - np.bincount(last, minlength=len(row) + 1))[:-1] == 0
            counts = np.bincount(row[kept], minlength=piece.num_rows)
            left = joined(data, starts, ends, np.flatnonzero(kept), counts).cast(pa.string())
            columns = [pc.if_else(pc.is_null(texts), None, left) if c == text_col else piece.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(before)), pa.array(np.diff(before) - counts)], [*names, words_col, removed_col])

    return marked.mapInArrow(remove, StructType([*docs.schema.fields]).add(words_col, LongType()).add(removed_col, LongType()))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more that occur again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
