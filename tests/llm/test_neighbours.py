import math
from collections import defaultdict

import numpy as np
import pytest

from sourcehealth.llm.neighbours import hadamard, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, queries, k=10):
    return {i: sorted((float(np.sqrt(((np.float64(v) - np.float64(q)) ** 2).sum())), j) for j, v in rows if j != i)[:k] for i, q in queries}


def found(spark, rows, queries, **options):
    frame = lambda part: spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "own") for i, v in part], SCHEMA)
    out = defaultdict(list)
    for r in nearest_neighbours(frame(rows), frame(queries), **options).orderBy("query_id", "rank").collect():
        out[r.query_id].append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return dict(out)


def unit(rng, count, size):
    x = rng.normal(size=(count, size))
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = list(enumerate(unit(rng, 3000, 64)))
    got, want = found(spark, rows, rows[::50]), exact(rows, rows[::50])
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    recall = np.mean([len({j for _, j in got[i]} & {j for _, j in want[i]}) / 10 for i in want])
    assert recall >= 0.9


def test_ties_repeats_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    same = unit(rng, 1, 12)[0]
    good = [(i, same) for i in range(40, 0, -1)] + [(100 + i, v) for i, v in enumerate(unit(rng, 30, 12))]
    odd = [(200, None), (201, []), (202, [0.0] * 12), (203, [math.nan] * 12), (204, [math.inf] + [1.0] * 11), (205, [None] + [1.0] * 11),
           (206, [1.0] * 5), (None, same)]
    got = found(spark, [*good, *odd, good[0]], [good[3], good[50], *odd])
    assert set(got) == {good[3][0], good[50][0]}
    assert got[good[3][0]] == [(0.0, j) for j in range(1, 11)]


def test_few_rows_are_all_returned(spark):
    rows = list(enumerate(unit(np.random.default_rng(4), 6, 64)))
    got, want = found(spark, rows, rows), exact(rows, rows)
    assert {i: [j for _, j in v] for i, v in got.items()} == {i: [j for _, j in v] for i, v in want.items()}
    assert found(spark, rows[:1], rows[:1]) == {} == found(spark, [], [])


def test_transform_is_a_rotation():
    x = np.random.default_rng(5).normal(size=(4, 16))
    assert hadamard(hadamard(x)) == pytest.approx(x)
