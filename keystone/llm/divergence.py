"""How far the sources of each language differ in the terms they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystone.llm.byte_runs import bytes_of, cut, pieces, runs
from keystone.llm.storage import join_counted, store

LEAST_DOCS, TOP_TERMS = 30, 50
#: Shares are whole numbers of billionths, with this many occurrences added to every term.
WHOLE, ADDED = 1_000_000_000, 5
#: Term counts that a task compares between sources at a time.
CELL_ROWS = 200_000
#: A-Z in lower case, and the bytes of terms: ASCII letters and everything outside ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_TERM = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable ascending order of keys of one or more uint64 words, the most significant word first."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)[order]
            order = order[np.argsort(digit, kind="stable")]
    return order


def packed_buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Terms bucketed by length and sorted: (positions of a bucket's terms in order, flags of those unlike the one before).

    Up to 8 bytes fill one uint64 word and up to 16 bytes two, which are radix-sorted; longer
    terms are sorted as bytes, in a bucket for each length. Equal terms keep their order.
    """
    sizes = ends - starts
    eight = np.ndarray(len(data) + 1, ">u8", np.concatenate([data, np.zeros(8, np.uint8)]).tobytes(), strides=(1,))
    empty = (np.uint64(64) - np.arange(9, dtype=np.uint64) * np.uint64(8))

    def word(at: np.ndarray, size: np.ndarray) -> np.ndarray:
        return eight[at].astype(np.uint64) >> empty[size] << empty[size]

    for least, most in ((1, 8), (9, 16)):
        own = np.flatnonzero((sizes >= least) & (sizes <= most))
        words = [word(starts[own] + n, np.minimum(sizes[own] - n, 8)) for n in range(0, most, 8)]
        order = radix_order(words)
        yield own[order], _unlike(*[w[order] for w in words])
    for size in np.unique(sizes[sizes > 16]):
        own = np.flatnonzero(sizes == size)
        terms = data[starts[own][:, None] + np.arange(size)].view(f"S{size}").ravel()
        order = np.argsort(terms, kind="stable")
        yield own[order], _unlike(terms[order])


def _unlike(*columns: np.ndarray) -> np.ndarray:
    """True where any column differs from the row before; the first row always does."""
    found = np.ones(len(columns[0]), bool)
    if len(found):
        found[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return found


def count_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) for the terms of a batch (lang, source, text); each group also has a row without a term."""
    batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
    names = [batch.column(c) for c in ("lang", "source")]
    codes = [c.dictionary_encode().indices.to_numpy() for c in names]
    group = np.cumsum(_unlike(*codes)) if batch.num_rows else np.zeros(0, int)
    data, offsets = bytes_of(batch.column("text"))
    data = LOWER[data]
    starts, ends, row = runs(data, offsets, IN_TERM)

    def counted(rows: np.ndarray, terms: pa.Array, n: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*[c.take(pa.array(rows)) for c in names], terms.cast(pa.string()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
                                          ["lang", "source", "term", "n", "docs"])

    firsts = np.flatnonzero(_unlike(group))
    yield counted(firsts, pa.array([""] * len(firsts)), np.zeros(len(firsts)), np.zeros(len(firsts)))
    for order, new in packed_buckets(data, starts, ends):
        if len(order):
            at = np.flatnonzero(new | _unlike(group[row[order]]))
            docs = np.add.reduceat((new | _unlike(row[order])).astype(np.int64), at)
            first = order[at]
            yield counted(row[first], cut(data, starts[first], ends[first]), np.diff(at, append=len(order)), docs)


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, plus one; exact for any counts."""
    of = total + F.lit(ADDED) * terms.cast("long")
    return F.lit(1) + F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (n + F.lit(ADDED)).cast("decimal(20,0)"), of.cast("decimal(20,0)"))


def _differences(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """(lang, a, b, value): the summed differences in share between each two sources, over the terms of one cell."""
    names = sources["source"].combine_chunks()
    place = pc.index_in(terms["source"].combine_chunks(), names).to_numpy()
    term = terms["term"].combine_chunks().dictionary_encode()
    shares = np.tile(sources["absent"].to_numpy(), (len(term.dictionary), 1))
    shares[term.indices.to_numpy(), place] = terms["p"].to_numpy()
    sums = [np.abs(shares[:, [n]] - shares[:, n + 1:]).sum(0, dtype=np.int64) for n in range(len(names))]
    a, b = (names.take(pa.array(x)) for x in np.triu_indices(len(names), 1))
    lang = sources["lang"].combine_chunks().take(pa.array(np.zeros(len(a), int)))
    return pa.table({"lang": lang, "a": a, "b": b, "value": np.concatenate([np.zeros(0, np.int64), *sums])})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Terms are runs of ASCII letters and characters outside ASCII, A-Z in lower case; a language
    keeps those in at least ``least_docs`` of its documents. A source's share of a term counts
    every term five times more than it occurs. Part ``pair`` ranks the other sources by the
    summed difference in share over all kept terms (0 if there are none); part ``term`` ranks the
    ``top`` terms that the source uses more than its language does. Ties go to the smaller item.

    NULL texts, languages and sources count as empty ones. Repeated rows are documents of their
    own. A source without terms is compared like any other; a language with one source has no
    rows, and neither has an empty table. Terms are counted where they are read, so only counts
    are shuffled. The result has a row for each two sources of a language.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield from count_terms(piece)

    counts = named.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    counts = store(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term_counts")

    kept = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang")).where(F.col("docs") >= least_docs)
    kept = store(kept.drop("docs"), "kept_terms")
    terms = store(join_counted(counts.drop("docs"), kept, ["lang", "term"]), "kept_term_counts")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    langs = langs.join(terms.groupBy("lang").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("cells")), "lang")
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = store(sources.fillna(0, ["total", "terms", "lang_total", "cells"]), "sources")

    p = share(F.col("n"), F.col("total"), F.col("terms"))
    shares = join_counted(terms, sources, ["lang", "source"]).select(
        "lang", "source", "term", p.alias("p"), share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"),
        F.pmod(F.xxhash64("term"), F.col("cells")).cast("int").alias("cell"))
    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
                     .withColumn("rank", best).where(F.col("rank") <= top))

    cells = sources.where("cells > 0").select("lang", "source", share(F.lit(0), F.col("total"), F.col("terms")).alias("absent"),
                                              F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"))
    apart = (shares.select("lang", "cell", "source", "term", "p").groupBy("lang", "cell").cogroup(cells.groupBy("lang", "cell"))
                   .applyInArrow(_differences, "lang string, a string, b string, value long"))
    apart = apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    apart = apart.union(apart.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    others = sources.select("lang", F.col("source").alias("a")).join(sources.select("lang", F.col("source").alias("b")), "lang").where("a != b")
    pairs = (others.join(apart, ["lang", "a", "b"], "left")
                   .select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
                   .withColumn("rank", best))
    return pairs.union(typical)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ, for each language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
