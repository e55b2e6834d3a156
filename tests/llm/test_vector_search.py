"""Vector search against scores of all pairs, on small made-up vectors."""

import math

import numpy as np
import pytest

from telemetra.llm import vector_search
from telemetra.session import checkpoint_root

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string, vector string"


def expected(rows, asked, k):
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole.setdefault(i, []).append([math.floor(1024 * float(np.float32(x))) for x in v])
    found = set()
    for q in asked:
        if q not in whole:
            continue
        query = max(whole[q])
        scores = sorted((-max(sum(a * b for a, b in zip(query, v)) for v in vs), i) for i, vs in whole.items() if i != q)
        found |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return found


def search(spark, rows, asked, k, batch=vector_search.QUERY_BATCH):
    checkpoint_root(spark)
    df = spark.createDataFrame([(i, v, 0, "x", "x", "x") for i, v in rows], SCHEMA).repartition(3)
    return {tuple(r) for r in vector_search.nearest_vectors(df, df.where(df.vec_id.isin(asked)), k, batch=batch).collect()}


def test_random_vectors(spark):
    rng = np.random.default_rng(1)
    # few distinct components, so that many scores tie
    rows = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(700)]
    asked = list(range(0, 700, 50))
    assert search(spark, rows, asked, 10, batch=4) == expected(rows, asked, 10)


def test_odd_vectors(spark):
    same = [(i, [0.5, 0.25]) for i in range(100, 140)]
    rows = [(0, [1.0, 0.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, []), (6, [1.0]), (7, [-1.0, 2.0, 3.0]),
            (None, [9.0, 9.0]), (8, [2.0, 1.0]), (8, [2.0, 1.0]), (8, [3.0, -1.0]), *same]
    asked = [0, 1, 3, 5, 7, 8, 100]
    assert search(spark, rows, asked, 10) == expected(rows, asked, 10)
    assert search(spark, rows[:2], [0], 10) == set()
    assert search(spark, [], [0], 10) == set()


@pytest.mark.parametrize("scale", [1, 300_000])
def test_block_rounds_stop_only_when_nothing_better_can_come(scale):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(1500, 4)) * 1000 * scale).astype(np.int64)
    vectors[300:] //= 50  # most vectors are short, so that lists are left early
    best = vector_search._Best(vectors[:5], np.arange(5), 3)
    vector_search.search_block(best, vectors, np.arange(1500))
    scores = vectors[:5] @ vectors.T
    for q in range(5):
        order = sorted((-s, i) for i, s in enumerate(scores[q].tolist()) if i != q)[:3]
        mine = best.query == q
        assert [(-s, i) for s, i in zip(best.score[mine].tolist(), best.vector[mine].tolist())] == order
