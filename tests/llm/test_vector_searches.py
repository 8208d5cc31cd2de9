"""Whole-number vector searches against brute force; vectors and labels are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpline.llm import hard_negatives, top_products, vector_shards

ODD = [(1000, None, 1), (1020, [float("nan")] * 8, 1), (1040, [None] * 8, 1), (1060, [float("inf")] * 8, 1),
       (1080, [], 1), (None, [1.0] * 8, 1), (1100, [1.0, 2.0], 1), (1120, [0.5, 0.5], 2), (1140, [0.0] * 8, 3)]
SCHEMA = "vec_id long, embedding array<double>, label int, asked string, shard string"


@pytest.fixture(scope="module")
def rows():
    """Three clusters of very different lengths, with ties and a large group of copies."""
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(600, 8)) + 2 * np.eye(8)[np.arange(600) % 3]) * random.choice([0.1, 1, 5], (600, 1))
    vectors = vectors.round(2)
    vectors[200:400] = vectors[7]
    return [(i, v.tolist(), i % 3 if i % 11 else None) for i, v in enumerate(vectors)] + ODD


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def scored(rows, per_unit, every):
    """Each query with all other rows of its length: score and id, highest first."""
    finite = [(i, np.floor(np.array(v) * per_unit).astype(int), label) for i, v, label in rows
              if i is not None and v and None not in v and np.isfinite(v).all()]
    for i, vector, label in finite:
        if i % every == 0:
            yield i, label, sorted((-int(vector @ v), j, other) for j, v, other in finite
                                   if j != i and len(v) == len(vector))


@pytest.mark.parametrize("shards", [1, 20])
def test_top_products(table, rows, shards, monkeypatch):
    monkeypatch.setattr(top_products, "LEAF_ROWS", 16)
    monkeypatch.setattr(top_products, "shard_count", lambda vectors: shards)
    got = {tuple(r) for r in top_products.top_products(table, F.col("vec_id") % 20 == 0, k=7).collect()}
    assert got == {(i, rank, j, -score) for i, _, found in scored(rows, 1024, 20)
                   for rank, (score, j, _) in enumerate(found[:7], 1)}


@pytest.mark.parametrize("shards", [1, 5])
def test_hard_negatives(table, rows, shards, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "shard_count", lambda vectors: shards)
    got = {tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()}
    want = set()
    for i, label, found in scored([r for r in rows if r[2] is not None], 256, 20):
        for positive, j, _ in [x for x in found if x[2] == label][:5]:
            near = [x for x in found if x[2] != label and -80 * positive <= -100 * x[0] <= -100 * positive]
            want |= {(i, j, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(near[:5], 1)}
    assert got == want and len(want) > 200


def test_searches_of_an_empty_table(table):
    nothing = table.where("vec_id < 0")
    assert top_products.top_products(nothing, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(nothing, F.lit(True)).count() == 0


def test_repeated_rows_are_separate_candidates_and_one_query(spark):
    twice = spark.createDataFrame([(0, [1.0], 1), (0, [1.0], 1), (1, [2.0], 1), (1, [2.0], 1)],
                                  "vec_id long, embedding array<double>, label int")
    got = top_products.top_products(twice, F.col("vec_id") == 0, per_unit=10).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 200), (0, 2, 1, 200)]


def test_coordinate_lists_lose_no_row():
    random = np.random.default_rng(2)
    vectors = np.floor(random.normal(size=(500, 3)) * 100)
    bucket = hard_negatives.LengthBucket(np.arange(500), np.zeros(500), vectors)
    scores = vectors @ vectors.T
    least = np.sort(scores, axis=1)[:, -5]
    whole, looked_up = bucket.feasible(vectors, np.linalg.norm(vectors, axis=1), least)
    assert len(looked_up) > 50
    for i, rows in looked_up:
        assert set(np.flatnonzero(scores[i] >= least[i])) <= set(rows)
    assert len({*whole.tolist(), *(i for i, _ in looked_up)}) == 500


@pytest.mark.parametrize("size", [3, 10**5, 10**7, 10**12])
def test_products_are_exact(size):
    random = np.random.default_rng(3)
    left, right = (random.integers(-size, size, (5, 6)).astype(np.float64) for _ in range(2))
    exact = [[sum(int(a) * int(b) for a, b in zip(x, y, strict=True)) for y in right] for x in left]
    assert vector_shards.products(left, right).tolist() == np.clip(exact, -2**63, 2**63 - 1).tolist()
