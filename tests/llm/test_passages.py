"""Repeated passages against a window-by-window count. All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from keystone.llm import passages

SCHEMA = "doc_id long, text string, key string, _row_key string, first string, bucket string"


def by_counting(texts, window):
    """(kept words joined by a space, words, removed words) of each text."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for text, w in zip(texts, words):
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        out.append((None if text is None else " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    vocabulary = ["a", "b", "É", "日本", "\x1c", "\x85x", "long" * 30, *map(str, range(40))]
    text = lambda n: [str(x) for x in rng.choice(vocabulary, n)]
    common, lead = text(50), text(34)
    out = [" ".join(text(n)) for n in rng.integers(1, 200, 40)]
    out += [" \t\n".join([*text(20), *common, *text(20)]) for _ in range(12)]  # a shared passage
    out += [" ".join([*common[:40], str(n), *common[40:]]) for n in range(12)]  # near copies
    out += [" ".join([*lead, f"end{n}"]) for n in range(12)]  # one word short of a repeat
    out += [out[0]] * 3 + [" ".join([*text(3), *common[:35]]), " ".join(common[:34])]
    return out + ["same " * 900, "same " * 36, "x y " * 40, None, None, "", " \n", " "]


@pytest.mark.parametrize("bucket_bytes", [passages.BUCKET_BYTES, 3000, 1])
def test_removed_words_equal_a_plain_count(spark, texts, bucket_bytes):
    rows = spark.createDataFrame([(i // 2 or None, t, str(i), "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {int(r.key): (r.text, r.n_words, r.n_removed) for r in passages.drop_repeated_passages(rows, bucket_bytes=bucket_bytes).collect()}
    assert [found[i] for i in range(len(texts))] == by_counting(texts, 35)


def test_short_windows_and_no_rows(spark, texts):
    rows = spark.createDataFrame([(i, t, "", "", "", "") for i, t in enumerate(texts[:30])], SCHEMA)
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in passages.drop_repeated_passages(rows, window=3).collect()}
    assert [found[i] for i in range(30)] == by_counting(texts[:30], 3)
    assert passages.drop_repeated_passages(rows.limit(0)).count() == 0
