"""Neighbour search and hard negatives against comparing all vectors."""

import numpy as np
import pytest

from casework.llm import blocks
from casework.llm.hard_negatives import LengthBucket, hard_negatives
from casework.llm.permutation_index import PivotFiles, nearest_neighbours

SHAPE = "vec_id bigint, embedding array<double>, label int, score string, query string"
ODD = [None, [], [0.0] * 12, [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [None] + [1.0] * 11]


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors of different lengths around a few centres, a fifth of them copies of one."""
    rng = np.random.default_rng(4)
    found = rng.normal(0, 1, (6, 12))[rng.integers(0, 6, 900)] + rng.normal(0, 0.7, (900, 12))
    found *= rng.uniform(0.1, 1, (900, 1))
    found[rng.random(900) < 0.2] = found[7]
    return found


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, list(map(float, v)), i % 4, "x", None) for i, v in enumerate(vectors)]
    odd = [(2000 + i, v, 1, "x", None) for i, v in enumerate(ODD)] + [(None, [1.0] * 12, 1, "x", None), (3000, [9.0] * 12, None, "x", None)]
    return spark.createDataFrame(rows + odd, SHAPE)


def test_footrule_distances():
    rng = np.random.default_rng(1)
    orders = np.array([rng.permutation(9)[:4] for _ in range(200)])
    place = lambda order, pivot: list(order).index(pivot) if pivot in order else len(order)
    distance = lambda a, b: sum(abs(place(a, p) - place(b, p)) for p in range(9))
    distances = np.array([distance(orders[0], other) for other in orders])
    near = PivotFiles(orders, 9).nearest(orders[0], 0.25)
    assert len(near) >= 50 and set(near) == set(np.flatnonzero(distances <= np.sort(distances)[49]))


@pytest.mark.parametrize("at_once", [16384, 20])
def test_neighbours_found(table, vectors, monkeypatch, at_once):
    monkeypatch.setattr(blocks, "QUERIES", at_once)
    found = {}
    for row in nearest_neighbours(table.filter("label is not null"), table.filter("vec_id % 9 = 0"), count=10).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    assert set(found) == set(range(0, 900, 9))
    hits = 0
    for query, rows in found.items():
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(900) if i != query), key=lambda i: (-round(scores[i], 9), i))[:10]
        assert [r[0] for r in sorted(rows)] == list(range(1, 11))
        assert all(abs(scores[i] - score) < 1e-9 for _, i, score in rows)
        assert [(-s, i) for _, i, s in sorted(rows)] == sorted((-s, i) for _, i, s in rows)
        hits += len(set(best) & {i for _, i, _ in rows})
    assert hits >= 0.95 * 10 * len(found)


def test_coordinate_ranges_lose_no_row():
    rng = np.random.default_rng(2)
    rows = rng.normal(0, 1, (500, 3)) * rng.uniform(0, 3, (500, 1))
    rows[5] = 0
    bucket, ruled_out = LengthBucket(np.arange(500), np.zeros(500), rows), 0
    for anchor in rng.normal(0, 1, (40, 3)):
        scores = rows @ anchor
        for least in (-1.0, 0.0, np.median(scores), np.sort(scores)[-3], scores.max() + 1):
            near = np.arange(500)[bucket.reaching(anchor, least)]
            assert set(np.flatnonzero(scores >= least)) <= set(near)
            ruled_out += 500 - len(near)
    assert ruled_out > 20000


def test_hard_negatives_match_comparing_all(table, vectors):
    whole, labels = np.floor(vectors * 256).astype(int), np.arange(900) % 4
    expected = []
    for anchor in range(0, 900, 50):
        scores = whole @ whole[anchor]
        ranked = sorted(range(900), key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if labels[i] == labels[anchor] and i != anchor][:3]:
            low, high = 30 * scores[positive], 90 * scores[positive]
            chosen = [i for i in ranked if labels[i] != labels[anchor] and low <= 100 * scores[i] <= high][:4]
            expected += [(anchor, positive, n + 1, i, scores[positive], scores[i]) for n, i in enumerate(chosen)]
    got = hard_negatives(table, table.filter("vec_id % 50 = 0 and vec_id < 1000"), positives=3, negatives=4)
    assert len(expected) > 100 and sorted(map(tuple, got.collect())) == sorted(expected)


def test_no_rows(table):
    none = table.limit(0)
    assert nearest_neighbours(none, none).collect() == [] and nearest_neighbours(table, none).collect() == []
    assert hard_negatives(none, none).collect() == [] and hard_negatives(table, none).collect() == []
    alone = table.filter("vec_id = 3")
    assert nearest_neighbours(alone, alone).collect() == [] and hard_negatives(alone, alone).collect() == []
