"""Vector codes against Lloyd's rounds over Python's whole numbers."""

import hashlib
import math
import random

import pytest

from conftest import data_dir
from phenospark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, row string, position int"


def by_brute_force(rows, parts=16, entries=64, rounds=2):
    """(vec_id, label) -> code and error of each vector, and the codebooks."""
    kept = [(i, v, l) for i, v, l in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = {i: [math.floor(x * 256) for x in v] for i, v, _ in kept}
    size = len(kept[0][1]) // parts
    cut = {i: [v[p * size : (p + 1) * size] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for i in cut:
                members.setdefault(nearest(cut[i][p], book)[1], []).append(cut[i][p])
            for e, own in members.items():
                book[e] = [sum(c) // len(own) for c in zip(*own)]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    return {i: ([e for _, e in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def random_rows(n, width, seed=3):
    draw = random.Random(seed)
    # Few distinct values, so that distances tie.
    return [(i, [draw.choice([-0.3, -0.01, 0.0, 0.2, 0.25]) for _ in range(width)], i % 3) for i in range(n)]


def test_equals_brute_force(spark):
    rows = random_rows(150, 32)
    rows += [(900, rows[0][1], None), (901, rows[0][1], None)]
    odd = [(902, None, 1), (903, [None] + [0.0] * 31, 1), (904, [float("nan")] + [0.0] * 31, 1), (905, [float("inf")] * 32, 2)]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows + odd], SCHEMA).repartition(5)
    coded, books = vector_codes.compress(table)
    want, want_books = by_brute_force(rows)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
    assert books.tolist() == want_books


def test_whole_table(spark):
    got = vector_codes.vector_codes(spark, data_dir("sf0.001")).collect()
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet").collect()]
    want, books = by_brute_force(rows)
    assert {r.vec_id: (r.code, r.error) for r in got} == {i: ("".join(f"{e:02x}" for e in c), d) for i, (c, d) in want.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got} == {digest}
    of_label = {}
    for i, _, label in rows:
        of_label[label] = of_label.get(label, 0) + want[i][1]
    labels = {i: label for i, _, label in rows}
    assert all(r.label_error == of_label[labels[r.vec_id]] for r in got)


def test_short_equal_and_repeated_vectors(spark):
    """Shorter vectors end in zeros, repeated ids are coded each, and codebooks are no longer than the table."""
    rows = [(1, [0.5] * 16, 0), (1, [0.5] * 16, 0), (2, [0.5], 0), (None, [], None)]
    coded, books = vector_codes.compress(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA))
    assert books.shape == (16, 4, 1)
    got = sorted((r.vec_id or 0, r.code[0], r.code[1], r.error) for r in coded.collect())
    assert got == [(0, 3, 2, 0), (1, 0, 0, 0), (1, 0, 0, 0), (2, 0, 2, 0)]


def test_empty_table(spark):
    coded, _ = vector_codes.compress(spark.createDataFrame([(1, None, 0, "", 0)], SCHEMA))
    assert coded.count() == 0


def test_components_beyond_exact_sums_fail(spark):
    with pytest.raises(Exception, match="exceeds"):
        vector_codes.compress(spark.createDataFrame([(1, [1e30] * 16, 0, "", 0)], SCHEMA))
