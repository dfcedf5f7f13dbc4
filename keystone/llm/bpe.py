"""Byte-pair encoding of whole texts with a pair occurrence index per batch of words."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

#: Encoded pieces that a task keeps for reuse; it starts anew beyond that.
PIECES_KEPT = 200_000
#: Characters whose new words are merged together. More are faster, but every task holds them in memory.
CHARACTERS_AT_ONCE = 2_000_000


#: Symbols are below this, so a pair of them is one integer. The two highest are never in a vocabulary.
SYMBOLS = 1 << 20
WORD_END, TAKEN = SYMBOLS - 1, SYMBOLS - 2


class Merges:
    """Merge rules, first rule first: (left symbol, right symbol, merged symbol)."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self.left, self.right, self.merged = (np.array(x, dtype=np.int64) for x in zip(*rules)) if rules else [np.zeros(0, np.int64)] * 3
        pairs = self.left * SYMBOLS + self.right
        self.rank = np.append(np.argsort(pairs, kind="stable"), -1)
        self.pairs = np.append(pairs[self.rank[:-1]], np.iinfo(np.int64).max)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where no rule merges it."""
        wanted = left * SYMBOLS + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.rank[at], -1)

    def apply(self, words: list[list[int]]) -> list[list[int]]:
        """Merge symbol pairs in all words at once.

        All words lie in one row of symbols. An index holds every position of each mergeable
        pair. The lowest rank present is applied at all its positions, left to right, and the
        neighbours of each merged symbol enter the index as new pairs.
        """
        if not words:
            return []
        symbols = np.array([s for word in words for s in (*word, WORD_END)] + [WORD_END], dtype=np.int64)
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        ranks = self.ranks(symbols[:-1], symbols[1:])
        order = np.argsort(ranks, kind="stable")
        present, starts = np.unique(ranks[order], return_index=True)
        where = dict(zip(present.tolist(), np.split(order, starts[1:])))
        where.pop(-1, None)
        added: dict[int, list[int]] = {}
        active = list(where)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.left[rank], self.right[rank], self.merged[rank]
            at = where.pop(rank, None)
            if rank in added:
                more = np.array(added.pop(rank))
                at = more if at is None else np.concatenate((at, more))
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]  # else an earlier merge took one of the two
            if left == right:
                at = _apart(np.unique(at), after)
            if not len(at):
                continue
            second = after[at]
            third = after[second]
            symbols[at], symbols[second], after[at], before[third] = merged, TAKEN, third, at
            first = before[at]
            starts = np.concatenate((first, at))
            ranks = self.ranks(symbols[starts], symbols[np.concatenate((at, third))])
            new = (ranks >= 0) & (starts >= 0)
            for r, start in zip(ranks[new].tolist(), starts[new].tolist()):
                if r not in added:
                    added[r] = []
                    if r not in where:
                        heapq.heappush(active, r)
                added[r].append(start)
        left_over = symbols[:-1][symbols[:-1] != TAKEN].tolist()
        out, start = [], 0
        for _ in words:
            end = left_over.index(WORD_END, start)
            out.append(left_over[start:end])
            start = end + 1
        return out


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Positions of a symbol followed by itself, less those that overlap an earlier one kept."""
    kept, taken = [], -1
    for start, second in zip(at.tolist(), after[at].tolist()):
        if start != taken:
            kept.append(start)
            taken = second
    return np.array(kept, dtype=np.int64)


class WordEncoder:
    """Encodes texts as the tokenizer file at ``path`` states, white space being no part of any token.

    The file's own normaliser and splitting rule cut a text into words; the merges are applied
    here. Strings of special tokens in a text become those tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.rules = Tokenizer.from_file(path)
        model = spec["model"]
        self.vocabulary, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merges = Merges([(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {str(i): t for t, i in (self.vocabulary | self.special).items()}
        self.find_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.plain = _plain_rule(spec)
        self.known: dict[str, str] = {}  # a piece of text: its decimal ids, joined by spaces
        self.words: dict[str, str] = {}

    def encode_batch(self, texts: list[str]) -> Iterator[str]:
        """Each text's decimal token ids, joined by spaces.

        All words of the texts that are not known yet go through the merges together. Texts are
        cut once to find those and once more to be put together, so that their pieces never all
        lie in memory.
        """
        if len(self.known) > PIECES_KEPT:
            self.known, self.words = {}, {}
        found: set[str] = set()
        for text in texts:
            found.update(pieces(text))
        split = {piece: self._words(piece) for piece in found - self.known.keys()}
        new = list({w for parts in split.values() for w in parts if isinstance(w, str)} - self.words.keys())
        self.words.update(zip(new, (" ".join(map(str, ids)) for ids in self.merges.apply([*map(self._symbols, new)]))))
        for piece, parts in split.items():
            self.known[piece] = " ".join([self.words[part] if isinstance(part, str) else str(part) for part in parts])
        for text in texts:
            yield " ".join(filter(None, map(self.known.__getitem__, pieces(text))))

    def decode(self, ids: str) -> str:
        """The tokens' strings joined by spaces, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids.split()))

    def _words(self, piece: str) -> list[int | str]:
        if self.plain and piece.isascii() and piece.isprintable() and not self.find_special.search(piece):
            return self.plain.findall(piece.lower())
        found: list[int | str] = []
        at = 0
        for special in self.find_special.finditer(piece):
            found += self._plain(piece[at:special.start()])
            found.append(self.special[special[0]])
            at = special.end()
        return found + self._plain(piece[at:])

    def _plain(self, piece: str) -> list[str]:
        return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(piece))] if piece else []

    def _symbols(self, word: str) -> list[int]:
        signs = [*word[:-1], word[-1] + self.suffix]
        return [self.vocabulary[s] for s in signs if s in self.vocabulary]


def _plain_rule(spec: dict) -> re.Pattern | None:
    """The splitting rule as it acts on printable ASCII in lower case, if the file has the rule known here.

    There it needs neither normalising nor a byte alphabet, which is much faster.
    """
    rule = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    first = (spec["pre_tokenizer"].get("pretokenizers") or [{}])[0]
    same = first.get("pattern") == {"Regex": rule} and {"type": "Lowercase"} in spec["normalizer"].get("normalizers", [])
    return re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+") if same else None


def pieces(text: str) -> list[str]:
    """What lies between a text's spaces and line ends; no token reaches across either."""
    return [p for p in text.replace("\n", " ").split(" ") if p]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and tokenizer file."""
    return WordEncoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(texts: pa.Array, coder: WordEncoder) -> Iterator[str]:
    """Token ids of each text of an Arrow column as ``encode_batch`` gives them, NULL counting as empty."""
    batch, size = [], 0
    for text in texts:
        batch.append(text.as_py() or "")
        size += len(batch[-1])
        if size > CHARACTERS_AT_ONCE:
            yield from coder.encode_batch(batch)
            batch, size = [], 0
    yield from coder.encode_batch(batch)


def token_digests(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) for every document.

    ids_sha256 is the digest of the decimal ids joined by spaces, decoded_sha256 that of the
    decoded text. NULL and empty texts have no tokens. Rows that share an id each give a row.
    ``path`` must be readable by every worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            rows = [(len(ids.split()), sha(ids), sha(coder.decode(ids))) for ids in encoded(batch.column(1), coder)]
            counts, ids, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                                             ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("n_tokens", LongType()),
                         StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_digests(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")
