"""Hard negatives of small made-up vectors, compared with a full scan."""

import math
import random

import numpy as np
import pytest

from castwise.llm import hard_negatives as module
from castwise.llm.hard_negatives import MultiIndex, hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, anchor_id string, score double"


def scan(rows, anchors):
    """Hard negatives by scoring every row."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    found = []
    for a in anchors:
        if a not in rows:
            continue
        score = lambda i: sum(x * y for x, y in zip(rows[a][1], rows[i][1], strict=False))
        order = sorted((i for i in rows if i != a), key=lambda i: (-score(i), i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:5]:
            good = [i for i in order if rows[i][0] != rows[a][0] and 50 * score(p) <= 100 * score(i) <= 95 * score(p)]
            found += [(a, p, rank, n, score(p), score(n)) for rank, n in enumerate(good[:3], 1)]
    return sorted(found)


def mined(spark, rows, anchors):
    rows = spark.createDataFrame([(*r, "x", 1.0) for r in rows], SCHEMA).repartition(3)
    anchors = spark.createDataFrame([(a,) for a in anchors], "anchor_id bigint")
    return sorted(map(tuple, hard_negatives(rows, anchors).collect()))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    centres = [[pick.gauss(0, 0.3) for _ in range(10)] for _ in range(6)]
    made = [(i, [c + pick.gauss(0, 0.2) for c in pick.choice(centres)], pick.randrange(4)) for i in range(900)]
    return made + [(1000 + i, made[3][1], i % 3) for i in range(400)]  # ties


@pytest.mark.parametrize("shard", [10_000, 300])
def test_equals_a_full_scan(spark, rows, shard, monkeypatch):
    monkeypatch.setattr(module, "SHARD", shard)
    anchors = [*range(0, 900, 40), 3, 1000, 5555]
    assert mined(spark, rows, anchors) == scan(rows, anchors)


def test_odd_rows(spark):
    good = [(1, [1.0, 0.0], 0), (2, [0.9, 0.1], 0), (3, [0.6, 0.5], 1), (4, [0.7], 1), (5, [0.0, 0.0], 2)]
    bad = [(6, [0.6, None], 1), (7, [float("nan"), 0.0], 1), (8, [float("inf"), 0.0], 1), (9, None, 1),
           (10, [0.6, 0.6], None), (None, [0.6, 0.6], 1), (3, [0.6, 0.5], 1), (4, [0.8], 3)]
    assert mined(spark, good + bad, [1, 1, 5, 6, None]) == scan(good, [1, 5])
    assert mined(spark, good, []) == mined(spark, [], [1]) == []
    assert mined(spark, [(1, [], 0), (2, [], 0), (3, [], 1)], [1]) == [(1, 2, 1, 3, 0, 0)]


def test_cells_come_by_falling_bounds_that_hold():
    vectors = np.random.default_rng(1).normal(0, 50, (5000, 12)).round()
    index = MultiIndex(vectors)
    seen, last = 0, np.inf
    for bound, a, b in index.cells(vectors[17]):
        assert bound <= last and (index.vectors[a:b] @ vectors[17]).max() <= bound
        seen, last = seen + b - a, bound
    assert seen == 5000
