"""Benchmark passages in training documents, found by winnowing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.llm.storage import join_counted, let, store

WINDOW = 10
GRAM = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Fingerprint of the row that carries a document's word count.
COUNT_ROW = -1


def words_of(text: str) -> str:
    """SQL for a text's runs of digits, letters and non-ASCII characters, A-Z in lower case; NULL has none.

    ``lower`` is right, and faster, where there is only ASCII.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = f"coalesce(`{text}`, '')"
    lower = f"if(octet_length({text}) = char_length({text}), lower({text}), translate({text}, '{capitals}', '{capitals.lower()}'))"
    return f"regexp_extract_all({lower}, r'{WORD}', 0)"


def winnowed(gram: int, window: int) -> str:
    """SQL for the fingerprints of a ``words`` array: structs (print, at, start, around).

    The hash of every run of ``gram`` words is taken, and in each run of ``window`` words the
    smallest one is kept, the leftmost if tied. Two texts that share ``window`` words therefore
    keep the same gram of them. ``around`` holds the words, from word ``start`` on, of every
    window that the gram may lie in.
    """
    grams, reach = window - gram + 1, window - gram
    # A hash and its position in one number: the smallest of several is the leftmost smallest hash.
    hashed = ", ".join(f"words[i + {k}]" for k in range(gram))
    placed = (f"transform(sequence(0, size(words) - {gram}), "
              f"i -> shiftleft(xxhash64({hashed}, {window}) & 4294967295L, 31) | i)")
    smallest = "placed[i]" if grams == 1 else f"least({', '.join(f'placed[i + {k}]' for k in range(grams))})"
    kept = f"array_distinct({let('placed', placed, f'transform(sequence(0, size(words) - {window}), i -> {smallest})')})"
    at = "cast(p & 2147483647L as int)"
    start = f"greatest({at} - {reach}, 0)"
    return (f"if(size(words) < {window}, array(), transform({kept}, p -> named_struct("
            f"'print', shiftright(p, 31), 'start', {start}, 'length', {window}, "
            f"'around', array_join(slice(words, {start} + 1, {at} - {start} + {window}), ' '))))")


def windows_around() -> str:
    """SQL for the windows of ``length`` words in ``around``, as structs (at, passage)."""
    return let("w", "split(around, ' ')", "transform(sequence(0, size(w) - length), "
               "i -> named_struct('at', start + i, 'passage', array_join(slice(w, i + 1, length), ' ')))")


def passage_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, n_words, n_hit, n_items, items_sha256, contaminated) for every document.

    Every run of ten words that a document shares with an item is found; an item of fewer words
    counts as one run of its own length. n_hit counts the document's words inside shared runs.
    items_sha256 is the digest of the distinct ids of the items found, sorted as strings and
    joined by commas. Texts that are NULL or have no words share nothing; an item without an id
    counts for n_hit only. Documents that share an id each give a row, with the hits of both.

    Documents are read once. Only fingerprints are compared with the items' ones, and only
    matching ones are extended to whole passages and compared as text.
    """
    item_words = items.select(F.col(item_col).cast("string").alias("item"), F.expr(words_of(item_text_col)).alias("words")).where("size(words) > 0")
    item_words = store(item_words.withColumn("length", F.expr(f"least(size(words), {WINDOW})")), "benchmark_words")
    short = [r[0] for r in item_words.where(f"length < {WINDOW}").select("length").distinct().collect()]
    shapes = [(GRAM, WINDOW), *((n, n) for n in sorted(short))]
    prints = [winnowed(*shape) for shape in shapes]

    known = item_words.select("length", F.explode(F.expr(f"concat({', '.join(prints)})")).alias("p")).where("length = p.length").select("p.print").distinct()
    known = known.union(docs.sparkSession.range(1).select(F.lit(COUNT_ROW).cast("long")))
    passages = (item_words.select("item", "length", F.expr(
        "explode(transform(sequence(0, size(words) - length), i -> array_join(slice(words, i + 1, length), ' ')))").alias("passage"))
        .select("item", "passage").distinct())

    count_row = f"array(named_struct('print', {COUNT_ROW}L, 'start', size(words), 'length', 0, 'around', ''))"
    read = F.expr(let("words", words_of(text_col), f"concat({', '.join(prints)}, {count_row})"))
    matching = join_counted(docs.select(F.col(id_col).alias("id"), F.explode(read).alias("p")).select("id", "p.*"), known, "print")
    matching = store(matching, "passage_prints")

    found = matching.where(f"print != {COUNT_ROW}").select("id", "length", F.explode(F.expr(windows_around())).alias("w"))
    found = store(join_counted(found.select("id", "length", "w.*").distinct(), passages, "passage"), "passages_found")
    covered = found.select("id", F.explode(F.expr("sequence(at, at + length - 1)")).alias("word")).distinct().groupBy("id").agg(F.count("*").alias("n_hit"))
    named = (found.where("item is not null").select("id", "item").distinct().groupBy("id")
                  .agg(F.count("*").alias("n_items"), F.array_join(F.sort_array(F.collect_list("item")), ",").alias("items")))
    hits = covered.join(named, "id", "left")
    counts = matching.where(f"print = {COUNT_ROW}").select("id", F.col("start").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counts.join(hits, "id", "left").select(
        "id", "n_words", n_hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return passage_hits(docs, items).withColumnRenamed("id", "doc_id")
