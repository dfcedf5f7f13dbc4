"""Nearest neighbours against brute force; the vectors are random."""

import numpy as np

from keystone.llm.ann import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, vector string"


def test_recall_and_exact_scores(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 32)).astype(np.float32)
    vectors[100:160] = vectors[7]  # copies of a common vector
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_neighbours(df, "vec_id % 50 = 0").toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        distance[query] = np.inf
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == list(range(1, 11)) and np.allclose(distance[rows.id], rows.score)
        assert list(zip(rows.score, rows.id)) == sorted(zip(rows.score, rows.id))
        hits += len(set(rows.id) & set(np.lexsort((np.arange(1500), distance))[:10]))
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 300


def test_odd_vectors_take_no_part(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0], [1.0, 2.0], [3.0, 2.0], [1.0]]
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(odd)], SCHEMA)
    rows = nearest_neighbours(df, "true").orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in rows] == [(6, 1, 7, 0.0), (6, 2, 8, 2.0), (7, 1, 6, 0.0), (7, 2, 8, 2.0), (8, 1, 6, 2.0), (8, 2, 7, 2.0)]
    assert nearest_neighbours(df.limit(0), "true").count() == 0


def test_ties_go_to_the_smaller_id(spark):
    vectors = np.random.default_rng(4).integers(-2, 3, (400, 4)).astype(float)
    vectors[~vectors.any(1)] = 1.0
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    found = nearest_neighbours(df, "vec_id % 30 = 0", probed=1.0).toPandas()
    for query, rows in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert list(rows.sort_values("rank").id) == list(np.lexsort((np.arange(400), distance))[:10])
