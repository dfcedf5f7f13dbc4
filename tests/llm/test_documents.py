"""Document operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import hashlib
import os
import re
import time
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from keystone.llm import bpe, decontamination, language, secrets, sharding, simhash, toxicity
from keystone.llm.storage import store

SCHEMA = "doc_id long, text string, lang string, source string, id string, line string, _text string"
ODD = [None, "", " \n\t ", "...", "ÉCOLE İstanbul ΣΑΣ", "a", "<|endoftext|>x don't", "\x1c\x85 日本語", "word " * 30_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs, empty and very long texts, repeated rows, and extra columns named like those the operators use."""
    return spark.createDataFrame([(i, t, None, None, "x", None, "y") for i, t in enumerate([*ODD, *ODD])], SCHEMA)


def docs_of(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, (langs or [None] * len(texts))[i], "s", "", "", "") for i, t in enumerate(texts)], SCHEMA)


def random_texts(n, words=60, seed=0):
    rng = np.random.default_rng(seed)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(400)]
    return [" ".join(rng.choice(vocabulary, words)) for _ in range(n)]


def test_shards_are_stable_weighted_and_gapless(spark):
    rows = sharding.number_slots(sharding.assign_shards(spark.range(8_000), ["id"], [1.0, 1.0, 2.0], grown_weight=4.0)).toPandas()
    assert np.allclose(rows.shard.value_counts(normalize=True).sort_index(), [0.25, 0.25, 0.5], atol=0.03)
    moved = rows[rows.shard != rows.grown_shard]
    assert (moved.grown_shard == 3).all() and abs(len(moved) / len(rows) - 0.5) < 0.03
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_of_repeated_null_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a", "", "", "")] * 5 + [(1, "b", "", "", "")], "k int, _row string, _s string, _shard string, _part string")
    placed = sharding.number_slots(sharding.assign_shards(rows, ["k"], [1.0] * 4))
    assert placed.where("k is null").select("shard").distinct().count() == 1 and placed.count() == 6
    assert sharding.number_slots(sharding.assign_shards(rows.limit(0), ["k"], [1.0])).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    base = random_texts(40)
    texts = [*base, *base[:5], *(t + " extra" for t in base[:20]), *(t.replace(" ", "  ", 1).upper() for t in base[:5]), None, "", "!"]
    rows = {r.id: r for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 10


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c É", "c É c")]
    assert simhash.fingerprint("A b\tc É  C") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)


def test_close_fingerprints_at_every_distance(spark):
    table = spark.createDataFrame([(0,), (1,), (7,), (-1,), (-1 ^ (1 << 40),), (None,)], "fingerprint long")
    assert {tuple(sorted(r)) for r in simhash.close_fingerprints(table).collect()} >= {(0, 1), (1, 7), (-1 ^ (1 << 40), -1)}
    with pytest.raises(ValueError):
        simhash.close_fingerprints(table, max_distance=3)


def test_encoding_equals_the_library(spark, odd_docs):
    path = bpe.tokenizer_file()
    library = Tokenizer.from_file(path)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    texts = [*ODD, "aaaaaaa aaaa", "it's 1234 ½ ﬁ ́x", *random_texts(20)]
    rows = {r.id: r for r in bpe.token_digests(docs_of(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tuple(rows[i])[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))), text


def test_benchmark_passages_match_a_word_by_word_search(spark):
    items = [*random_texts(6, 25, 1), "only four short words", "pair here", None, "..."]
    clean = random_texts(12, 50, 2)
    texts = [*clean, f"{clean[0]} {items[0].upper()} {clean[1]}", " ".join(items[1].split()[3:13]), " ".join(items[1].split()[3:12]),
             "Only: four, SHORT words! pair", f"x pair here {items[2]} {items[3]} {items[2]}", None, "", "É"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    rows = {r.id: r for r in decontamination.passage_hits(docs_of(spark, texts), benchmark).collect()}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for i, item in enumerate(items):
        w = words(item)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(rows[i])[1:] == (len(w), len(hit), len(found), digest, bool(hit)), text


@pytest.fixture(params=["files", "memory"])
def unnamed_docs(spark, tmp_path, request):
    """Documents of which two have no id and three share one; the last two are equal."""
    a, b, c, d, e = random_texts(5, 40, 4)
    docs = spark.createDataFrame([(None, f"{a}\n{b}"), (None, f"{c}\n{b}"), (7, f"{a}\n{d}"), (7, e), (7, e)], "doc_id long, text string").coalesce(1)
    if request.param == "files":
        docs.write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    return docs


def test_near_duplicates_that_share_an_id_or_have_none(spark, unnamed_docs):
    kept = corpus_pipeline.remove_near_duplicates(spark, unnamed_docs, "")
    assert kept.columns == unnamed_docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted({r.text for r in unnamed_docs.collect()})


def test_stored_tables_leave_no_shuffled_rows_on_disk(spark):
    files = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles())
                     if f.getName().startswith("shuffle")}
    before, until = files(), time.time() + 20
    stored = store(spark.range(1000).repartition(4, "id"), "numbers")
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before and stored.count() == 1000


def test_languages_are_told_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    make = lambda parts: " ".join("".join(rng.choice(parts, 2)) for _ in range(12))
    parts = {"xx": ["ka", "lo", "mi", "nu"], "yy": ["sch", "ung", "ei", "ach"]}
    known = [(make(parts[lang]), lang) for lang in ["xx", "yy"] * 60]
    model = language.train(docs_of(spark, *map(list, zip(*known))))
    rows = language.predict(docs_of(spark, [make(parts["xx"]), make(parts["yy"]), "kalomi!", None, "12 ½ --"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["xx", "yy", "xx", "und", "und"] and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in language.predict(docs_of(spark, ["a"]), language.train(docs_of(spark, ["a"]))).collect()} == {"und"}


def test_toxicity_separates_held_out_texts(spark):
    texts = random_texts(400, 30, 5)
    toxic = [i % 4 == 0 for i in range(400)]
    docs = docs_of(spark, [t + " vileslur" if bad else t for t, bad in zip(texts, toxic)])
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic) if i < 200], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 200"), labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == toxic[i] for i in range(200, 400))
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).where("score > 0.01").count() == 0


def test_secrets_by_pattern_and_by_learned_format(spark):
    rng = np.random.default_rng(6)  # all credentials below are random strings made up for this test
    code = lambda signs, n: "".join(rng.choice(list(signs), n))
    texts = [f"x token = '{code('0123456789abcdef', 30)}' y" for _ in range(60)] + [f"see {code('0123456789abcdef', 22)}1a", "password: abc", "PASSWORD=abcdef", None, "ſecret=abcdefgh"]
    rows = {r.id: r for r in secrets.find_secrets(docs_of(spark, texts)).collect()}
    assert all(rows[i].kinds == ["assign", "hex"] for i in range(60))
    assert rows[60].kinds == ["hex"] and [rows[i].kinds for i in (61, 63, 64)] == [[], [], []]
    assert (rows[62].kinds, rows[62].starts, rows[62].ends) == (["assign"], [0], [15])


def test_formats_accept_their_own_words_only():
    rng = np.random.default_rng(7)
    make = lambda n: ["AKIA" + "".join(rng.choice(list("ABCXYZ0123456789"), 16)) for _ in range(n)]
    learned = secrets.learn_format(make(300))
    assert sum(learned.fits(w.translate(secrets.CLASSES)) for w in make(100)) > 75
    assert not any(learned.fits(w.translate(secrets.CLASSES)) for w in ("ordinarywords1234567", "4111111111111111", "AKIA" + "0" * 40))


def test_encoding_many_texts_holds_few_of_their_pieces():
    texts = pa.array(["the cat sat on a mat " * 5_000] * 50)
    coder = bpe.WordEncoder(bpe.tokenizer_file())
    tracemalloc.start()
    try:
        lengths = {len(ids.split()) for ids in bpe.encoded(texts, coder)}
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(lengths) == 1 and most < 20e6
