"""Exact top-k search by inner product in three phases.

The vectors are spread over blocks. First, every block reports the best scores
it has for each query. The k-th best of all reported scores is a safe cutoff: no
lower score can be among the final k. Second, blocks get the cutoffs and send
only the entries that reach them. Third, the order of what is left is resolved,
ties by id. Queries come in blocks too, so neither side has to fit anywhere.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import read
from vitrine.session import saved

TOP = 10
VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024


def whole_vectors(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector``, each component times ``scale`` and rounded down.

    Vectors that are null or hold null, NaN or infinite components are left out.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce(
        ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")), F.lit(False)))
    return vectors.where(x.isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"))


def _scores(queries: pd.DataFrame, vectors: pd.DataFrame) -> np.ndarray:
    """Exact inner products, queries by vectors; a vector doesn't match its own id."""
    a, b = np.stack(queries["vector"].to_numpy()), np.stack(vectors["vector"].to_numpy())
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if most < 2**53 else np.int64  # floats are faster, and exact up to there
    scores = (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    own = queries["id"].to_numpy()[:, None] == vectors["id"].to_numpy()
    return np.where(own, np.iinfo(np.int64).min, scores)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k greatest scores, the first of equal ones first."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    places = places[scores[places] > np.iinfo(np.int64).min]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best.

    Both inputs have ``id`` and ``vector`` (whole numbers). A query matches vectors
    of its own length other than those with its id. Ties go to the smaller id.
    """
    queries = queries.withColumn("size", F.size("vector"))
    vectors = saved(vectors.withColumn("size", F.size("vector")).where("size > 0"))
    rows = math.ceil(vectors.count() / VECTORS_PER_BLOCK) or 1
    columns = math.ceil(queries.count() / QUERIES_PER_BLOCK) or 1
    # Every block of queries meets every block of vectors once.
    blocks = vectors.select("*", F.pmod(F.xxhash64("id"), F.lit(rows)).alias("v"),
                            F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("q")) \
        .withColumn("q", F.col("q").cast("long")).groupBy("size", "v", "q")

    def asked(some: DataFrame):
        return some.toDF(*some.columns).select(
            "*", F.pmod(F.xxhash64("id"), F.lit(columns)).alias("q"),
            F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("at")) \
            .withColumn("v", F.col("at").cast("long")).drop("at").groupBy("size", "v", "q")

    def report(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if some.empty or block.empty:
            return pd.DataFrame({"query_id": [], "score": []})
        found = [np.sort(s[_best(s, k)])[::-1] for s in _scores(some, block)]
        return pd.DataFrame({"query_id": np.repeat(some["id"].to_numpy(), [len(f) for f in found]),
                             "score": np.concatenate(found)})

    def send(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if some.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block = block.sort_values("id", ignore_index=True)
        ids, out = block["id"].to_numpy(), []
        for query, least, scores in zip(some["id"], some["cutoff"], _scores(some, block), strict=True):
            best = _best(scores, k)
            best = best[scores[best] >= least]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(out)

    reported = asked(queries).cogroup(blocks).applyInPandas(report, "query_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (reported.withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= k)
               .groupBy("query_id").agg(F.min("score").alias("cutoff"))
               .withColumnRenamed("query_id", "id"))
    entries = asked(queries.join(cutoffs, "id")).cogroup(blocks).applyInPandas(
        send, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = whole_vectors(read(spark, folder, "embeddings"))
    return top_matches(vectors.where("id % 100 = 0"), vectors)
