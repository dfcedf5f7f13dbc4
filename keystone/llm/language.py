"""Language identification by word frequencies, backing off to character n-grams for unseen words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from keystone.llm.storage import free_name

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
#: Frequency, in counts, that a gram is given in the languages it was never seen in.
UNSEEN = 0.5
WORDS_KEPT = 200_000


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def grams_of(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language of known words (length 0) and of character n-grams by length."""

    languages: list[str]
    tables: dict[int, dict[str, np.ndarray]] = field(default_factory=dict)

    def score_word(self, word: str) -> np.ndarray:
        """Log frequencies of a known word; else the mean over its known n-grams of the greatest length that has any."""
        if (known := self.tables.get(0, {}).get(word)) is not None:
            return known
        for length in range(LONGEST_GRAM, 0, -1):
            table = self.tables.get(length, {})
            if found := [table[g] for g in grams_of(word, length) if g in table]:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, texts: list[str | None], seen: WordScores) -> Iterator[tuple[str, float]]:
        """(language, its share of the likelihood) per text; ``seen`` keeps scores of words between calls."""
        for text in texts:
            words = words_of(text or "")
            if not self.languages or not any(c.isalpha() for w in words for c in w):
                yield UNDETERMINED, 0.0
                continue
            if len(seen) > WORDS_KEPT:
                seen.clear()
            places = list(map(seen.__getitem__, words))
            total = seen.scores[places].sum(axis=0)
            share = np.exp(total - total.max())
            best = int(total.argmax())
            yield self.languages[best], float(share[best] / share.sum())


class WordScores(dict):
    """Row of each word in ``scores``, which is filled as words come up."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.scores = model, np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        if place == len(self.scores):
            self.scores = np.concatenate((self.scores, np.zeros_like(self.scores)))
        self.scores[place] = self.model.score_word(word)
        return place


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 5_000,
          entries_per_table: int = 20_000) -> LanguageModel:
    """Count words and n-grams of labelled documents.

    About ``docs_per_language`` documents of each language are drawn by a hash of their text, or all
    if there are fewer; whole texts count. The most frequent ``entries_per_table`` words, and as
    many n-grams of each length, are kept per language, which bounds the model. Documents
    without text or language are left out; without any labelled document no language is known.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([])
    languages = sorted(sizes)
    drawn = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(docs_per_language / sizes[lang]))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.where(chance < F.element_at(drawn, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, lang in zip(batch.column(0), batch.column(1)):
                words.setdefault(lang.as_py(), Counter()).update(words_of(text.as_py()))
            for lang, counts in words.items():
                for length in range(LONGEST_GRAM + 1):
                    found = counts
                    if length:
                        found = Counter()
                        for word, n in counts.items():
                            for gram in grams_of(word, length):
                                found[gram] += n
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "length": pa.array([length] * len(found), pa.int32()),
                                                      "gram": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    totals = sample.mapInArrow(count, "lang string, length int, gram string, n long").groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))
    frequent = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "gram")
    kept = totals.withColumn("_rank", F.row_number().over(frequent)).where(F.col("_rank") <= entries_per_table).drop("_rank").toPandas()
    model = LanguageModel(languages)
    for length, rows in kept.groupby("length"):
        wide = rows.pivot(index="gram", columns="lang", values="n").reindex(columns=languages).fillna(0).to_numpy(float)
        grams = sorted(rows["gram"].unique())
        model.tables[int(length)] = dict(zip(grams, np.log(np.maximum(wide, UNSEEN) / np.maximum(wide.sum(axis=0), 1))))
    return model


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row, from the text alone.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text of a
    model without languages. Existing columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = WordScores(shared.value)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            found = [x for at in range(0, len(texts), 256) for x in shared.value.predict(texts.slice(at, 256).to_pylist(), seen)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                                             schema=pa.schema([*list(batch.schema)[:-1], ("lang_pred", pa.string()), ("score", pa.float64())]))

    schema = StructType([*[docs.schema[c] for c in kept], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(*kept, F.col(text_col).alias(free_name(docs, "_text"))).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the languages noted on three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
