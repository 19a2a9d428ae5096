"""Mining hard negatives with bounds along a spanning tree of the anchors.

An anchor's positives are its best-scoring rows of its own label. Hard negatives of
a positive are the best-scoring rows of other labels whose scores lie within a
window below the positive's own.

Anchors are joined in groups by a minimum spanning tree. If a candidate scores s
with an anchor, then by Cauchy and Schwarz it scores within s - d * |x| to s + d * |x|
with a neighbour at distance d, where |x| is the candidate's norm. So scores at the
parent bound those at the child, and only candidates whose bounds overlap a window
that can still change the result are scored again. Results are the same as those of
scoring everything.

Candidates come in blocks, and each group of anchors meets each block once a phase.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import saved

POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)  # per cent of the positive's score
ANCHORS_PER_TREE = 1024
BLOCK_BYTES = 64 << 20
SLICE = 4096  # candidates whose bounds are held at a time, for every anchor of a tree


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of visit, parent (-1 for the first) and distance to it, by Prim's method."""
    n = len(points)
    nearest, parent = np.full(n, np.inf), np.full(n, -1)
    order, left, at = np.zeros(n, np.int64), np.ones(n, bool), 0
    edge = np.zeros(n)
    for step in range(n):
        order[step], left[at] = at, False
        edge[at] = nearest[at] if step else 0.0
        distance = np.sqrt(((points - points[at]) ** 2).sum(1))
        closer = left & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        if step < n - 1:
            at = int(np.argmin(np.where(left, nearest, np.inf)))
    return order, parent, edge


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as floats where all their inner products are exact in them, else as integers."""
    rows = np.stack(vectors.to_numpy()).astype(np.int64)
    most = float(np.abs(rows).max(initial=0))
    return rows.astype(np.float64) if most * most * rows.shape[1] < 2**50 else rows


def bounded_scores(anchors: pd.DataFrame, block: np.ndarray, norms: np.ndarray) -> Iterator:
    """For each anchor in tree order: its row and a lower and an upper bound of every
    candidate's score. The receiver sends back places and exact scores there, which
    tighten the bounds of the anchors below."""
    open_children = anchors["parent"].value_counts().to_dict()
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor in anchors.itertuples(index=False):
        if anchor.parent < 0:
            low, high = np.full(len(block), -np.inf), np.full(len(block), np.inf)
        else:
            low, high = bounds[anchor.parent]
            reach = anchor.edge * norms * (1 + 1e-9) + 1e-6 * (1 + norms)  # more than rounding takes
            low, high = low - reach, high + reach
            open_children[anchor.parent] -= 1
            if not open_children[anchor.parent]:
                del bounds[anchor.parent]
        places, scores = yield anchor, low, high
        low[places], high[places] = scores, scores
        if open_children.get(anchor.place):
            bounds[anchor.place] = (low, high)


def _best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k greatest scores, the first places first among equal ones."""
    if len(scores) > k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= cut)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((places[kept], -scores[kept]))[:k]]


def _kth(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _search(anchors: pd.DataFrame, block: pd.DataFrame, wanted, found) -> None:
    """Score the candidates that ``wanted`` names for each anchor and hand them to ``found``.

    ``wanted`` takes an anchor, the candidates' labels, bounds and a mask without the
    anchor itself. Every slice of the block walks down the tree from its root.
    """
    anchors = anchors.sort_values("step", ignore_index=True)
    points, vectors = _matrix(anchors["vector"]), _matrix(block["vector"])
    if points.dtype != vectors.dtype or np.abs(points).max() * float(np.abs(vectors).max()) * points.shape[1] >= 2**53:
        points, vectors = points.astype(np.int64), vectors.astype(np.int64)
    ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
    norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    for start in range(0, len(block), SLICE):
        part = slice(start, start + SLICE)
        walk = bounded_scores(anchors, vectors[part], norms[part])
        answer, row = None, 0
        while True:
            try:
                anchor, low, high = walk.send(answer)
            except StopIteration:
                break
            if anchor.parent < 0:  # nothing is known yet
                places = np.arange(len(low))
            else:
                places = np.flatnonzero(wanted(anchor, labels[part], low, high, ids[part] != anchor.id))
            scores = vectors[part][places] @ points[row]
            found(anchor, ids[part][places], labels[part][places], scores.astype(np.int64))
            answer, row = (places, scores), row + 1


def _merged(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """Rows of (anchor values, ids, scores) as one frame."""
    size = [len(r[-1]) for r in rows]
    heads = {c: np.repeat(np.array([r[k] for r in rows], np.int64), size) for k, c in enumerate(columns[:-2])}
    tails = {c: np.concatenate([r[k] for r in rows]) if rows else np.zeros(0, np.int64)
             for k, c in ((-2, columns[-2]), (-1, columns[-1]))}
    return pd.DataFrame(heads | tails)


def plant_trees(anchors: DataFrame) -> DataFrame:
    """Anchors with their ``tree`` and, in it, ``place``, ``step``, ``parent`` and ``edge``."""
    trees = max(math.ceil(anchors.count() / ANCHORS_PER_TREE), 1)

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        order, parent, edge = spanning_tree(np.stack(rows["vector"].to_numpy()).astype(np.float64))
        step = np.empty(len(rows), np.int64)
        step[order] = np.arange(len(rows))
        return rows.assign(place=np.arange(len(rows)), step=step, parent=parent, edge=edge)

    # Vectors of different lengths have no scores with each other.
    return saved(anchors.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)))
                 .groupBy("size", "tree").applyInPandas(
        plant, "id long, label long, vector array<long>, size int, tree long, place long, step long, "
               "parent long, edge double"))


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Both inputs have ``id``, ``label`` and ``vector`` (whole numbers); ids are unique.
    A score is an inner product; higher ones come first, ties by smaller id. Each
    anchor has its ``positives`` best rows of its label other than itself, and each of
    these the ``negatives`` best rows of other labels with a score from ``window[0]`` to
    ``window[1]`` per cent of its own, or fewer where there are no more. Rows with a null
    in a column, and vectors without components, take no part.
    """
    def usable(some: DataFrame) -> DataFrame:
        return some.select(F.col("id").cast("long"), F.col("label").cast("long"),
                           F.col("vector").cast("array<long>"), F.size("vector").alias("size")) \
            .where("id is not null and label is not null and size > 0")

    rows, trees = saved(usable(rows)), plant_trees(usable(anchors))
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    blocks = max(math.ceil((total or 0) * 8 / BLOCK_BYTES), 1)
    n_trees = (trees.agg(F.max("tree")).first()[0] or 0) + 1

    def every(some: DataFrame, column: str, n: int) -> DataFrame:
        return some.withColumn(column, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))

    # A fresh alias each time, since both phases join tables that come from these.
    keys = ["size", "tree", "block"]
    candidates = every(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "tree", n_trees) \
        .groupBy(*keys)

    def find_positives(group: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def wanted(anchor, labels, low, high, other):
            own = other & (labels == anchor.label)
            least = max(_kth(low[own], positives), _kth(best.get(anchor.id, none)[1], positives))
            return own & (high >= least)

        def found(anchor, ids, labels, scores):
            own = (labels == anchor.label) & (ids != anchor.id)
            before = best.get(anchor.id, none)
            ids, scores = np.append(before[0], ids[own]), np.append(before[1], scores[own])
            top = _best(ids, scores, positives)
            best[anchor.id] = ids[top], scores[top]

        if len(group) and len(block):
            _search(group, block, wanted, found)
        return _merged([(a, *b) for a, b in best.items()], ["anchor_id", "positive_id", "positive_score"])

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = saved(every(trees, "block", blocks).groupBy(*keys).cogroup(candidates).applyInPandas(
        find_positives, "anchor_id long, positive_id long, positive_score long")
        .withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= positives))
    asked = trees.join(pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_score").alias("scores")), "id")

    def find_negatives(group: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

        def windows(anchor):
            for score in np.unique(anchor.scores).tolist():
                yield score, -(-window[0] * score // 100), window[1] * score // 100

        def wanted(anchor, labels, low, high, other):
            other, chosen = other & (labels != anchor.label), np.zeros(len(low), bool)
            for score, least, most in windows(anchor):
                sure = low[other & (low >= least) & (high <= most)]
                floor = max(least, _kth(sure, negatives), _kth(best.get((anchor.id, score), none)[1], negatives))
                chosen |= other & (high >= floor) & (low <= most)
            return chosen

        def found(anchor, ids, labels, scores):
            for score, least, most in windows(anchor):
                fits = (labels != anchor.label) & (scores >= least) & (scores <= most)
                before = best.get((anchor.id, score), none)
                some, values = np.append(before[0], ids[fits]), np.append(before[1], scores[fits])
                top = _best(some, values, negatives)
                best[anchor.id, score] = some[top], values[top]

        if len(group) and len(block):
            _search(group, block, wanted, found)
        return _merged([(*k, *b) for k, b in best.items()],
                       ["anchor_id", "positive_score", "negative_id", "negative_score"])

    by_score = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    mined = (every(asked, "block", blocks).groupBy(*keys).cogroup(candidates).applyInPandas(
        find_negatives, "anchor_id long, positive_score long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives))
    return pairs.drop("nth").join(mined, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
