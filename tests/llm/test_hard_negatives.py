"""Mined negatives against scoring every pair."""

import random

import numpy as np
import pytest

from spotrank.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, block string, want string"


def _every_pair(rows):
    """Brute force over (id, label, vector) with unique ids."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([np.floor(256 * np.array(r[2], np.float32).astype(float)) for r in rows]).astype(int)
    found = set()
    for a in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            close = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(ids[a], ids[p], k + 1, ids[n], scores[p], scores[n]) for k, n in enumerate(close[:3])}
    return {tuple(map(int, r)) for r in found}


@pytest.mark.parametrize("spread", [0.1, 1.0])  # tight groups let bounds leave blocks out
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "_WANTS", 40)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = []
    for i in range(700):
        label = rng.randrange(6)
        near = centres[label if i % 5 else rng.randrange(6)]
        rows.append((i - 100, label, [c + spread * rng.gauss(0, 1) for c in near]))
    rows += [(i, 1, rows[150][2]) for i in range(1000, 1200)]  # a crowd of equal vectors
    odd = [(None, 1, [1.0]), (2000, None, [1.0]), (2050, 1, None), (2100, 1, [1.0, None]), (2150, 2, [float("nan")]), (2200, 2, [float("inf")]), (2250, 2, [])]
    table = spark.createDataFrame([(*r, "x", "x") for r in [*rows, *odd, rows[3], rows[200]]], SCHEMA).repartition(4)
    got = [tuple(r) for r in hard_negatives.mine(table).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == _every_pair(rows)


def test_far_blocks_are_not_read():
    vectors = np.array([[1.0, 0.0], [0.0, 1.0]])
    wants = hard_negatives.Wants.__new__(hard_negatives.Wants)
    wants.vectors, wants.floor, wants.most = vectors, np.array([0.5, 0.5]), np.array([0.9, np.inf])
    wants.label, wants.same = np.array([1, 1]), np.array([False, True])
    assert wants.reach(np.array([0.6, 0.0]), np.array([0.8, 0.4]), 1, 2).tolist() == [True, False]
    assert wants.reach(np.array([0.6, 0.6]), np.array([0.8, 0.8]), 1, 1).tolist() == [False, True]


def test_no_vectors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA)).count() == 0
    lonely = spark.createDataFrame([(0, 1, [1.0], "x", "x")], SCHEMA)
    assert hard_negatives.mine(lonely).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    keys = hard_negatives.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()
