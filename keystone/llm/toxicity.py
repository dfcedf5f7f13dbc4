"""Toxicity scores learned from confirmed toxic documents and unlabelled text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from keystone.llm.storage import free_name, store

WORD = re.compile(r"[^\W\d_]+")
GRAM = 5
THRESHOLD = 0.7
WORDS_KEPT = 300_000


def word_features(word: str) -> set[str]:
    """A word with its ends marked, and every run of five characters in it."""
    marked = f"<{word}>"
    return {marked, *(marked[i:i + GRAM] for i in range(len(marked) - GRAM + 1))}


@dataclass
class ToxicityModel:
    """Linear classifier over the presence of known features in a text."""

    features: dict[str, int]
    weights: np.ndarray
    bias: float

    def active(self, text: str | None, seen: dict[str, tuple[int, ...]]) -> list[int]:
        """Known features of a text; ``seen`` keeps those of words between calls."""
        if len(seen) > WORDS_KEPT:
            seen.clear()
        found: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            if (known := seen.get(word)) is None:
                known = seen[word] = tuple(self.features[f] for f in word_features(word) if f in self.features)
            if known:
                found.update(known)
        return sorted(found)

    def score(self, active: list[int]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[active].sum() + self.bias, -50, 50))))


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], n_features: int, prior: float,
                            steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk, by Adam over all examples.

    With ``prior`` the share of positives among the unlabelled, the risk of negatives is the
    unlabelled risk less the positives' part in it. Where that estimate falls below zero, which
    only over-fitting can cause, the step goes back up its gradient instead.
    """
    def flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)

    (p_row, p_col), (u_row, u_col) = flat(positive), flat(unlabelled)
    w, m, v = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    softplus = lambda x: np.logaddexp(0, x)
    for step in range(1, steps + 1):
        p = np.bincount(p_row, w[p_col], len(positive)) + w[-1]
        u = np.bincount(u_row, w[u_col], len(unlabelled)) + w[-1]
        negative_risk = softplus(u).mean() - prior * softplus(p).mean()
        as_negative_p, as_negative_u = -prior * sigmoid(p) / len(p), sigmoid(u) / len(u)
        if negative_risk >= 0:
            on_p, on_u = as_negative_p - prior * sigmoid(-p) / len(p), as_negative_u
        else:
            on_p, on_u = -as_negative_p, -as_negative_u
        gradient = np.bincount(p_col, on_p[p_row], n_features + 1) + np.bincount(u_col, on_u[u_row], n_features + 1) + decay * w
        gradient[-1] = on_p.sum() + on_u.sum()
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          positives: int = 4_000, unlabelled: int = 12_000, n_features: int = 4_000) -> ToxicityModel:
    """Learn from documents labelled 1 and from documents taken without their labels.

    About ``positives`` and ``unlabelled`` documents are drawn by a hash of their id, or all if there
    are fewer. The features kept are those that toxic documents have most in excess of others.
    The class prior is the share of 1 among the labels. Without toxic documents every score is 0.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic"))
    known = texts.select("id").join(marks, "id").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    size, toxic = texts.count(), int(known[1])
    if not toxic:
        return ToxicityModel({}, np.zeros(0), -50.0)
    chance = F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = marks.where((F.col("toxic") == 1) & (chance < positives / toxic)).select("id", F.lit(True).alias("positive"))
    taken = texts.select("id").where(chance < unlabelled / size).select("id", F.lit(False).alias("positive"))
    sample = store(texts.join(F.broadcast(chosen.union(taken)), "id"), "toxicity_sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, positive in zip(batch.column("text"), batch.column("positive")):
                words = set(WORD.findall((text.as_py() or "").lower()))
                found[positive.as_py()].update({f for w in words for f in word_features(w)})
        names = list(found[True] | found[False])
        yield pa.RecordBatch.from_pydict({"feature": pa.array(names, pa.string()), "p": pa.array([found[True][f] for f in names], pa.int64()),
                                          "u": pa.array([found[False][f] for f in names], pa.int64())})

    n = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    excess = F.col("p") / n[True] - F.col("u") / max(n.get(False, 0), 1)
    spread = F.sqrt((F.col("p") + F.col("u") + 1.0) / sum(n.values()))
    best = (sample.select("text", "positive").mapInArrow(count, "feature string, p long, u long").groupBy("feature").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
                  .where("p > 2").orderBy(F.desc(excess / spread), "feature").limit(n_features).collect())
    model = ToxicityModel({r["feature"]: i for i, r in enumerate(best)}, np.zeros(len(best)), 0.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array([model.active(t.as_py(), seen) for t in batch.column("text")], pa.list_(pa.int32()))],
                                             ["positive", "active"])

    rows = sample.select("text", "positive").mapInArrow(features, "positive boolean, active array<int>").toArrow()
    by_kind = {k: [np.array(a, np.int64) for a, p in zip(rows["active"].to_pylist(), rows["positive"].to_pylist()) if p is k] for k in (True, False)}
    model.weights, model.bias = fit_positive_unlabelled(by_kind[True], by_kind[False] or [np.zeros(0, np.int64)], len(best), toxic / known[0])
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for toxic) to every row, from the text alone.

    NULL and empty texts get the score of a text without known features. An existing column of that name is replaced.
    """
    kept = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            scores = pa.array([shared.value.score(shared.value.active(t.as_py(), seen)) for t in batch.column(batch.num_columns - 1)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], schema=pa.schema([*list(batch.schema)[:-1], ("score", pa.float64())]))

    schema = StructType([*[docs.schema[c] for c in kept], StructField("score", DoubleType())])
    return docs.select(*kept, F.col(text_col).alias(free_name(docs, "_text"))).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches the threshold."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    scored = score(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
