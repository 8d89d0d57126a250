"""Vector search against scoring every pair with whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ordersmith.llm import vector_search
from ordersmith.llm.vector_search import Best, find_most_similar, search_blocks

SCHEMA = "vec_id long, embedding array<float>, score string"


def all_pairs(rows, asked, k):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in (i for i in usable if asked(i)):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items() if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("chunk", [3, 8192])
def test_same_results_as_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(vector_search, "CHUNK", chunk)
    draw = random.Random(5)
    single = lambda: float(np.float32(draw.gauss(0, 0.3)))
    rows = [(i, [single() for _ in range(8)], None) for i in range(700)]
    rows += [(i, rows[i % 5 * 10][1], "tie") for i in range(700, 760)]
    rows += [(800, None, "x"), (810, [None] * 8, "x"), (820, [math.nan] * 8, "x"), (830, [math.inf] * 8, "x"),
             (840, [], "x"), (850, [0.0] * 8, "x"), (None, [1.0] * 8, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = find_most_similar(df, df.where("vec_id % 10 = 0"), k=10)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, lambda i: i % 10 == 0, 10)


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], "a"), (2, [0.5, 0.5], "b")], SCHEMA)
    assert sorted(map(tuple, find_most_similar(df, df, k=5).collect())) == [(1, 1, 2, 524288), (2, 1, 1, 524288)]
    assert len(find_most_similar(df, df.union(df), k=5).collect()) == 2
    assert find_most_similar(df, df.limit(0)).collect() == []
    assert find_most_similar(df.limit(0), df).collect() == []


@pytest.mark.parametrize("size", [12_000.0, 3e6, 1e11])
def test_large_components(spark, size):
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(64)], None) for i in range(1, 300)]
    # The large vector's product with itself may not fit a long, but it is no result.
    rows.append((500, [size] * 64, "x"))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(2)
    found = find_most_similar(df, df.where("vec_id % 10 = 0"), k=10)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, lambda i: i % 10 == 0, 10)


def test_scores_beyond_a_long(spark):
    df = spark.createDataFrame([(1, [1e15]), (2, [1e15])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large|OverflowError"):
        find_most_similar(df, df).collect()


def test_blocks_that_cannot_matter_are_skipped():
    draw = np.random.default_rng(1)
    centres = draw.normal(0, 300, (64, 16))
    vectors = np.floor(np.repeat(centres, 128, axis=0) + draw.normal(0, 5, (64 * 128, 16)))
    ids = np.arange(len(vectors))
    best = Best(64, 10)
    scored = search_blocks(best, -np.ones(64), np.floor(centres), ids, vectors)
    scores = np.floor(centres) @ vectors.T
    assert np.array_equal(best.scores, -np.sort(-scores, axis=1)[:, :10])
    assert scored < 64 * 64 / 4


def test_a_shared_floor_spares_tasks_without_near_vectors():
    draw = np.random.default_rng(2)
    centres = np.floor(draw.normal(0, 300, (64, 16)))
    vectors = np.floor(np.repeat(centres, 128, axis=0) + draw.normal(0, 5, (64 * 128, 16)))
    tasks, nobody = np.array_split(np.arange(len(vectors)), 16), -np.ones(64)

    def run(floor, most=None):
        """The scores that all tasks find, best first, and the number of blocks scored."""
        found, scored = [], 0
        for ids in tasks:
            best = Best(64, 10, floor)
            scored += search_blocks(best, nobody, centres, ids, vectors[ids], most)
            found.append(np.where(best.scores >= best.floor[:, None], best.scores, vector_search.NONE))
        return np.sort(np.concatenate(found, axis=1), axis=1)[:, :-11:-1], scored

    first, sampled = run(None, most=1)
    last, scored = run(first[:, -1])
    assert np.array_equal(last, -np.sort(-(centres @ vectors.T), axis=1)[:, :10])
    assert sampled == 64 * 16 and scored < 64 * 64 / 16
    assert sampled + scored < run(None)[1]
