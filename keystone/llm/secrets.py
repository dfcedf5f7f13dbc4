"""Secrets in text: known patterns, and formats learned from the credentials they find."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.llm.storage import store

#: Kind, pattern, group that holds the credential, and its least length. Shorter matches are dropped.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
LEARNED = "format"
ORDER = {kind: n for n, (kind, *_) in enumerate(PATTERNS)} | {LEARNED: len(PATTERNS)}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Signs that a format treats alike.
CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
                         **dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G")})
END = ""


def known_spans(text: str) -> list[tuple[str, int, int, int, int]]:
    """(kind, start, end, start and end of the credential) of each pattern's matches, leftmost and without overlap per kind."""
    return [(kind, *m.span(), *m.span(group)) for kind, pattern, group, least in PATTERNS for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def candidates(text: str, taken: list[tuple[str, int, int, int, int]]) -> list[tuple[int, int]]:
    """Long runs of credential signs with both a letter and a digit, apart from what is already found."""
    runs = (m.span() for m in CANDIDATE.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]))
    return [(a, b) for a, b in runs if not any(a < end and start < b for _, start, end, *_ in taken)]


@dataclass
class State:
    """What was seen at a point of the words read: how many came here, and where they went on (END: they ended)."""

    counts: dict[str, int] = field(default_factory=dict)
    to: dict[str, State] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return sum(self.counts.values())


def infer(words: list[str], alpha: float = 0.05) -> State:
    """A probabilistic automaton of the words' format.

    Starts from the words' prefix tree and takes its states from the root on: each is merged
    into the first kept state whose continuations are statistically compatible, all the way
    down, by Hoeffding's bound with error ``alpha``, or else kept itself.
    """
    root = State()
    for word in words:
        state = root
        for sign in word:
            state.counts[sign] = state.counts.get(sign, 0) + 1
            state = state.to.setdefault(sign, State())
        state.counts[END] = state.counts.get(END, 0) + 1
    width = np.sqrt(0.5 * np.log(2 / alpha))

    def compatible(a: State, b: State) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = a.total, b.total
            if not n or not m:
                continue
            bound = width * (n ** -0.5 + m ** -0.5)
            if any(abs(a.counts.get(s, 0) / n - b.counts.get(s, 0) / m) > bound for s in a.counts.keys() | b.counts.keys()):
                return False
            pairs += [(a.to[s], b.to[s]) for s in a.to.keys() & b.to.keys() if a.to[s] is not b.to[s]]
        return True

    def fold(a: State, b: State) -> None:
        """Add b, the root of a tree, to a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            for sign, n in b.counts.items():
                a.counts[sign] = a.counts.get(sign, 0) + n
            for sign, state in b.to.items():
                if sign in a.to:
                    pairs.append((a.to[sign], state))
                else:
                    a.to[sign] = state

    kept, at = [root], 0
    while at < len(kept):
        for sign in sorted(kept[at].to):
            state = kept[at].to[sign]
            if any(state is k for k in kept):
                continue
            if (same := next((k for k in kept if compatible(k, state)), None)) is None:
                kept.append(state)
            else:
                kept[at].to[sign] = same
                fold(same, state)
                at = -1  # folding may have opened new ways from any kept state
                break
        at += 1
    return root


def likelihood(automaton: State, word: str) -> float:
    """Mean log probability of a word's signs and its end; minus infinity if the format has no such word."""
    total, state = 0.0, automaton
    for sign in [*word, END]:
        if not state.counts.get(sign):
            return -np.inf
        total += np.log(state.counts[sign] / state.total)
        state = state.to.get(sign, state)
    return total / (len(word) + 1)


@dataclass
class Format:
    """The automaton of one kind of credential, and the likelihood and lengths that words of it have."""

    automaton: State
    least: float
    lengths: tuple[int, int]

    def fits(self, word: str) -> bool:
        return self.lengths[0] <= len(word) <= self.lengths[1] and likelihood(self.automaton, word) >= self.least


def learn_format(words: list[str]) -> Format:
    """Learn from four fifths of the words; the rest set the likelihood that nine in ten of them reach."""
    words = [w.translate(CLASSES) for w in words]
    test = words[::5]
    automaton = infer([w for n, w in enumerate(words) if n % 5] or words)
    return Format(automaton, float(np.quantile([likelihood(automaton, w) for w in test], 0.1, method="higher")), (min(map(len, words)), max(map(len, words))))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learn_from: int = 1_000) -> DataFrame:
    """(id, kinds, starts, ends) for every document, spans in code points, ordered by start and kind.

    Kinds are those of PATTERNS, and ``format`` for further strings that look like them. Up to
    about ``learn_from`` different credentials of each kind, drawn by hash, teach their kind's
    format; every other long run of letters and digits in the documents is scored against all
    formats. NULL and empty texts have no spans. The texts are read once.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans = known_spans(text)
                found.append([{"kind": k, "start": a, "end": b, "secret": text[c:d]} for k, a, b, c, d in spans]
                             + [{"kind": LEARNED, "start": a, "end": b, "secret": text[a:b]} for a, b in candidates(text, spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.string())])))], ["id", "found"])

    spans = "array<struct<kind: string, start: int, end: int, secret: string>>"
    found = store(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(read, f"id {kind}, found {spans}"), "secret_candidates")
    labelled = found.select(F.explode("found").alias("f")).where(F.col("f.kind") != LEARNED).select("f.kind", "f.secret").distinct()
    sizes = {r["kind"]: r["count"] for r in labelled.groupBy("kind").count().collect()}
    chance = F.pmod(F.xxhash64("secret"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    formats = []
    for name, size in sorted(sizes.items()):
        rows = labelled.where((F.col("kind") == name) & (chance <= learn_from / size)).orderBy(F.xxhash64("secret"), "secret").collect()
        if rows:
            formats.append(learn_format([r["secret"] for r in rows]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [sorted(((s["start"], ORDER[s["kind"]], s["end"], s["kind"]) for s in row
                            if s["kind"] != LEARNED or any(f.fits(s["secret"].translate(CLASSES)) for f in formats))) for row in batch.column(1).to_pylist()]
            columns = [pa.array([[s[n] for s in row] for row in kept], pa.list_(t)) for n, t in ((3, pa.string()), (0, pa.int32()), (2, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "kinds", "starts", "ends"])

    return found.mapInArrow(judge, f"id {kind}, kinds array<string>, starts array<int>, ends array<int>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each known kind in every document, all spans, and a digest of the known ones."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    spans = F.expr("transform(arrays_zip(kinds, starts, ends), s -> concat_ws(':', s.kinds, s.starts, s.ends))")
    base = F.filter(spans, lambda s: ~s.startswith(f"{LEARNED}:"))
    counts = [F.expr(f"cast(size(filter(kinds, k -> k = '{kind}')) as long)").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(spans, ",").alias("spans"))
