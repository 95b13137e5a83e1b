"""The neighbour tree on vectors in clusters, with many leaves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from phenospark.llm import neighbours


def clustered(clusters: int, each: int = 40) -> np.ndarray:
    rng = np.random.default_rng(3)
    return np.repeat(rng.normal(size=(clusters, 16)), each, axis=0) + 0.2 * rng.normal(size=(clusters * each, 16))


def vectors(spark, points):
    return spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")


@pytest.fixture
def small_leaves(monkeypatch):
    # A small sample makes leaves split in several passes.
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 100)
    monkeypatch.setattr(neighbours, "SAMPLE", 500)


def test_recall_against_brute_force(spark, small_leaves):
    points = clustered(100)
    found = neighbours.nearest(vectors(spark, points), F.col("vec_id") % 20 == 0).toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -2
        hits += len(set(np.argsort(-score)[:5]) & set(own["vec_id"]))
        assert np.allclose(own["score"], score[own["vec_id"]])
    assert len(found) == 200 * 5 and hits >= 0.9 * len(found)


def test_queries_read_a_smaller_share_of_a_larger_table(spark, small_leaves):
    shares = []
    for clusters in (20, 400):
        points = clustered(clusters)
        tree, filed, sizes = neighbours.grow_tree(vectors(spark, points).withColumnRenamed("vec_id", "node"), 16)
        assert sizes.sum() == len(points) and sizes.max() <= 100
        visits = neighbours.calibrate(tree, filed, 16, len(points), 5)
        read = [sizes[tree.visit(q, visits, sizes, 6)].sum() for q in neighbours.unit(points[::50])]
        shares.append(np.mean(read) / len(points))
    assert shares[1] < shares[0] < 0.2, shares


def test_one_direction_and_other_lengths(spark, small_leaves):
    """Vectors of one direction stay in one leaf; a shorter vector counts as if zeros followed."""
    rows = [(i, [float(i + 1), 0.0, 0.0]) for i in range(150)] + [(200, [2.5]), (201, [0.0, 3.0]), (202, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") >= 200).orderBy("query_id", "rank").collect()
    assert {r["query_id"]: r["score"] for r in found} == {200: 1.0, 201: 0.0} and len(found) == 10
