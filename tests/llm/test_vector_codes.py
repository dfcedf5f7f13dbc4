"""Vector codes against a plain search. All vectors are made up for the tests."""

import numpy as np
import pytest

from keystone.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, id string, vector string"


def by_search(rows, parts, entries, rounds):
    """Codes, errors and codebooks, comparing every part with every entry in Python's whole numbers."""
    kept = {i: [int(np.floor(1024 * x)) for x in v] for i, v, *_ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    assign = lambda v, p: min((sum((a - b) ** 2 for a, b in zip(v[p], e)), n) for n, e in enumerate(books[p]))
    for _ in range(rounds):
        held = {}
        for v in cut.values():
            for p in range(parts):
                held.setdefault((p, assign(v, p)[1]), []).append(v[p])
        for (p, n), own in held.items():
            books[p][n] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: [assign(v, p) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("spread", [3, 300])
def test_codes_equal_a_plain_search(spark, spread):
    rng = np.random.default_rng(spread)
    rows = [(i, (rng.integers(-spread, spread, 8) / 1000).tolist(), int(i % 3) or None, "x", "y") for i in range(300)]
    rows += [(300, None, 1, "", ""), (301, [0.1] * 7 + [None], 1, "", ""), (-1, [0.1] * 7 + [float("nan")], 1, "", ""), (-2, [float("inf")] * 8, 1, "", ""), (303, [0.0] * 8, 1, "", "")]
    coded, books = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=64, rounds=3)
    codes, expected = by_search(rows, 4, 64, 3)
    assert books.tolist() == expected
    assert {r.id: (r.code, r.error) for r in coded.collect()} == codes
    totals = vector_codes.with_group_total(coded, "label", "error", "label_error").collect()
    assert len(totals) == len(codes)
    for r in totals:
        assert r.label_error == sum(codes[i][1] for i, _, label, *_ in rows if i in codes and label == r.label)


def test_tree_finds_the_first_nearest_entry():
    rng = np.random.default_rng(0)
    for size, spread in ((1, 4), (2, 5), (16, 500), (5, 1 << 27)):
        entries, queries = rng.integers(-spread, spread, (256, size)), rng.integers(-spread, spread, (2000, size))
        found, apart = vector_codes.EntryTree(entries).nearest(queries)
        all_of_them = ((queries[:, None] - entries) ** 2).sum(2)
        assert (found == all_of_them.argmin(1)).all() and (apart == all_of_them.min(1)).all()


def test_codes_of_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5] * 4, None, "", ""), (1, [0.5] * 4, None, "", ""), (None, [0.25] * 4, 2, "", ""), (5, [0.5] * 3, None, "", "")], SCHEMA)
    coded, books = vector_codes.vector_codes(rows)
    assert sorted((r.code, r.error) for r in coded.collect()) == [("00000000", 0), ("00000000", 0), ("02020202", 0)] and books.shape == (4, 3, 1)
    assert vector_codes.vector_codes(rows.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.vector_codes(rows, parts=3)
