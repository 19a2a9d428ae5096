"""Mined negatives against the scores of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from vitrine.llm import hard_negatives as H

SCHEMA = "id long, label long, vector array<long>"


def brute(anchors, rows, positives, negatives, window):
    out = []
    for a, label, vector in anchors:
        if a is None or label is None or not vector:
            continue
        scored = sorted(((-int(np.dot(vector, v)), i, other) for i, other, v in rows
                         if v and len(v) == len(vector) and i != a and other is not None))
        for p, positive, other in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, i) for n, i, o in scored
                    if o != label and window[0] * -p <= 100 * -n <= window[1] * -p][:negatives]
            out += [(a, positive, r, i, -p, -n) for r, (n, i) in enumerate(fits, 1)]
    return sorted(out)


def test_tree_joins_each_point_to_an_earlier_one():
    points = np.random.default_rng(1).normal(size=(40, 3))
    order, parent, edge = H.spanning_tree(points)
    step = np.argsort(order)
    assert sorted(order) == list(range(40)) and parent[order[0]] == -1
    for i in order[1:]:
        assert step[parent[i]] < step[i]
        assert edge[i] == pytest.approx(np.linalg.norm(points[i] - points[parent[i]]))


@pytest.mark.parametrize("seed", range(3))
def test_negatives_match_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(H, "ANCHORS_PER_TREE", 8)
    monkeypatch.setattr(H, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(H, "SLICE", 16)
    random = np.random.default_rng(seed)
    centres = random.normal(size=(4, 6)) * 40
    rows = [(i, int(random.integers(0, 3)), np.round(centres[i % 4] + random.normal(size=6) * 9).astype(int).tolist())
            for i in range(240)]
    rows += [(i, i % 3, [5, 5, 5, 5, 5, 5]) for i in range(240, 330)]  # many equal vectors
    rows += [(400, None, [1] * 6), (401, 1, None), (402, 1, []), (403, 1, [0] * 6), (404, 1, [3, 4]), (405, 2, [2, 3]),
             (406, 1, [2, 2])]
    anchors = [r for r in rows if r[0] % 10 == 0 or r[0] > 400]
    for window in ((30, 90), (0, 100)):
        found = H.mine_hard_negatives(spark.createDataFrame(anchors, SCHEMA), spark.createDataFrame(rows, SCHEMA),
                                      3, 4, window)
        assert sorted(tuple(r) for r in found.collect()) == brute(anchors, rows, 3, 4, window)


def test_bounds_save_scoring():
    """Far groups of candidates are ruled out without being scored again."""
    random = np.random.default_rng(5)
    centres = np.eye(8) * 1000
    vectors = [np.round(centres[i % 8] + random.normal(size=8) * 5).astype(np.int64) for i in range(800)]
    anchors = pd.DataFrame({"id": range(64), "label": 0, "vector": vectors[:64]})
    order, parent, edge = H.spanning_tree(np.stack(vectors[:64]).astype(float))
    anchors = anchors.assign(place=range(64), parent=parent, edge=edge, step=np.argsort(order))
    block, scored = pd.DataFrame({"id": range(800), "label": 0, "vector": vectors}), []
    H._search(anchors, block, lambda a, labels, low, high, other: high >= H._kth(low, 5),
              lambda a, ids, labels, scores: scored.append(len(ids)))
    assert sum(scored) < 64 * 800 / 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, 1, [1, 2])], SCHEMA)
    for anchors, rows in ((none, none), (none, some), (some, none), (some, some)):
        assert H.mine_hard_negatives(anchors, rows).collect() == []
