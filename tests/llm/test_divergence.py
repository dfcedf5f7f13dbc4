"""Source divergence against a plain count. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np

from keystone.llm import divergence

SCHEMA = "text string, lang string, source string, term string, n string, cell string"


def by_counting(rows, least_docs, top):
    """The same table from plain dictionaries."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((x or "" for x in r[:3]) for r in rows):
        lower = "".join(c.lower() if c.isascii() else c for c in text)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(found)
        docs[lang].update(set(found))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        share = lambda c, t, N: 1 + 10**9 * (c[t] + 5) // (N + 5 * len(kept))
        whole = sum((counts[lang, s] for s in sources), Counter())
        p = {s: {t: share(counts[lang, s], t, sum(counts[lang, s][k] for k in kept)) for t in kept} for s in sources}
        q = {t: share(whole, t, sum(whole[k] for k in kept)) for t in kept}
        for s in sources:
            pair = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in sources - {s}]
            term = [(t, p[s][t] - q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_divergence_equals_a_plain_count(spark):
    rng = np.random.default_rng(0)
    vocabulary = ["A", "the", "Éa", "éa", "exactly", "eightlet", "ninelette", "sixteenlettersxx", "seventeenletterss", "x" * 40, "y" * 39 + "É", "日本語", "z" * 5000]
    rows = [(" 1-".join(rng.choice(vocabulary, 30)), str(rng.choice(["en", "fr"])), str(rng.choice(["a", "b", "É", "c"])), "x", "y", "z") for _ in range(60)]
    rows += [(None, None, None, "x", "y", "z"), ("", "en", "silent", "", "", ""), ("...", "en", None, "", "", ""), ("the @THE the", "de", "only", "", "", ""),
             *[("Rare words here", "es", s, "", "", "") for s in "ab"], *[rows[0]] * 3]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), least_docs=4, top=5)
    assert sorted(map(tuple, found.collect())) == by_counting(rows, 4, 5)


def test_divergence_of_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_stay_exact_for_large_counts(spark):
    from pyspark.sql import functions as F
    n, total, terms = 10**15 + 7, 3 * 10**17 + 1, 10**9
    assert spark.range(1).select(divergence.share(F.lit(n), F.lit(total), F.lit(terms))).first()[0] == 1 + 10**9 * (n + 5) // (total + 5 * terms)
