"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic labels count as labels. The other class is never confirmed: the
unlabelled texts hold toxic ones too, in about the known share ``prior`` of all
documents. The risk of calling clean text toxic is therefore estimated as the
risk on unlabelled text less ``prior`` times that on toxic text. Where this
estimate would fall below zero, which only overfitting can do, the step is
reversed (non-negative positive-unlabelled learning).

The classifier is linear in the words and parts of words that a text uses, hashed into
buckets. Every bucket that marks toxic texts well beyond chance takes part. Tasks turn
texts into bucket numbers, so that the Spark driver holds no text while it fits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import read
from vitrine.llm.labels import held_out

POSITIVES = 3000
UNLABELLED = 6000
BUCKETS = 1 << 18
PART = 4                # letters of a part of a word
STANDARD_ERRORS = 5.0   # of the gap in use between toxic and other texts
THRESHOLD = 0.5
WORD = re.compile(r"\w+")


@lru_cache(1 << 17)
def _word_buckets(word: str) -> tuple[int, ...]:
    """Buckets of a word and of its parts, its ends included."""
    marked = f"<{word}>"
    parts = {marked} | {marked[i:i + PART] for i in range(len(marked) - PART + 1)}
    return tuple(crc32(part.encode()) % BUCKETS for part in parts)


def buckets(text: str) -> np.ndarray:
    """The buckets that a text uses, each once."""
    found: set[int] = set()
    for word in set(WORD.findall(text.lower())):
        found.update(_word_buckets(word))
    return np.fromiter(found, np.int32, len(found))


class ToxicityModel:
    """Weights of buckets, and a score from 0 to 1 for any text."""

    def __init__(self, telling: np.ndarray, weights: np.ndarray, bias: float):
        self.weights = np.zeros(BUCKETS)
        self.weights[telling] = weights
        self.bias = bias

    def score(self, text: str) -> float:
        total = self.bias + np.sort(self.weights[buckets(text)]).sum()  # sorted: the same sum for the same text
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _telling(toxic: Sequence[np.ndarray], others: Sequence[np.ndarray]) -> np.ndarray:
    """The buckets that more toxic than other texts use, by many standard errors."""
    used, rest = (np.bincount(np.concatenate([np.zeros(0, np.int64), *texts]), minlength=BUCKETS)
                  for texts in (toxic, others))
    n, m = len(toxic), max(len(others), 1)
    pooled = (used + rest + 1) / (n + m + 2)
    gap = (used / n - rest / m) / np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    return np.flatnonzero(gap > STANDARD_ERRORS)


class _Rows:
    """Which telling buckets each text uses, as a sparse matrix of ones."""

    def __init__(self, texts: Sequence[np.ndarray], telling: np.ndarray):
        place = np.full(BUCKETS, -1)
        place[telling] = np.arange(len(telling))
        columns = [place[t] for t in texts]
        columns = [c[c >= 0] for c in columns]
        self.n, self.width = len(texts), len(telling)
        self.row = np.repeat(np.arange(self.n), [len(c) for c in columns])
        self.column = np.concatenate([np.zeros(0, np.int64), *columns])

    def risk(self, weights: np.ndarray, sign: int) -> tuple[float, np.ndarray]:
        """Mean logistic loss for calling all texts ``sign``, and its gradient."""
        if not self.n:
            return 0.0, np.zeros_like(weights)
        margin = sign * (np.bincount(self.row, weights[self.column], self.n) + weights[-1])
        wrong = 1 / (1 + np.exp(np.clip(margin, -50, 50)))
        gradient = np.append(np.bincount(self.column, wrong[self.row], self.width), wrong.sum())
        return float(np.logaddexp(0, -margin).mean()), -sign * gradient / self.n


def fit_buckets(toxic: Sequence[np.ndarray], unlabelled: Sequence[np.ndarray], prior: float, steps: int = 1500,
                rate: float = 0.05, decay: float = 0.1) -> ToxicityModel:
    """Minimise the corrected risk by Adam over all examples at once.

    ``decay`` pulls the weights to zero, the less so the more examples there are.
    Without toxic examples there is nothing to learn and every score is 0.
    """
    if not len(toxic):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -50.0)
    telling = _telling(toxic, unlabelled)
    positive, other = _Rows(toxic, telling), _Rows(unlabelled, telling)
    weights = np.zeros(len(telling) + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        _, toxic_up = positive.risk(weights, 1)
        toxic_risk, toxic_down = positive.risk(weights, -1)
        other_risk, other_down = other.risk(weights, -1)
        clean = other_down - prior * toxic_down
        gradient = prior * toxic_up + clean if other_risk >= prior * toxic_risk else -clean
        gradient = gradient + decay / len(toxic) * np.append(weights[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(telling, weights[:-1], float(weights[-1]))


def fit(toxic: Iterable[str], unlabelled: Iterable[str], prior: float) -> ToxicityModel:
    """``fit_buckets`` on texts."""
    return fit_buckets([buckets(t) for t in toxic], [buckets(t) for t in unlabelled], prior)


def _sampled(docs: DataFrame, n: int, total: int, order: Column) -> DataFrame:
    """The ``n`` rows of ``total`` with the smallest hashes (longs), or all if fewer.

    Rows that can't be among them are ruled out by a limit first, so that the sort sees
    few; the limit leaves many standard deviations of room.
    """
    share = (n + 10 * n ** 0.5 + 100) / max(total, 1)
    limit = min(int(share * 2**64), 2**64 - 1) - 2**63
    return docs.where(order <= F.lit(limit)).orderBy(order, "doc_id").limit(n)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> ToxicityModel:
    """Fit on at most ``positives`` toxic and ``unlabelled`` other texts.

    ``labels`` has ``doc_id`` and ``toxic``. Held-out documents are left out. The
    prior is the toxic share of all labelled documents that are not held out.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    prior, n_toxic = known.agg(F.avg("toxic"), F.sum("toxic")).first()
    toxic = _sampled(known.where("toxic = 1"), positives, n_toxic or 0, F.xxhash64("doc_id"))
    open_docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .where(~held_out(F.col("doc_id")) & F.col("text").isNotNull())
    others = _sampled(open_docs.select("doc_id"), unlabelled, docs.count(), F.xxhash64("doc_id", F.lit(1)))
    chosen = (toxic.select("doc_id", F.lit(True).alias("toxic"))
              .union(others.select("doc_id", F.lit(False))))

    @F.pandas_udf("array<int>")
    def used(texts: pd.Series) -> pd.Series:
        return texts.map(buckets)

    # Equal texts count once, so that a much copied one doesn't decide.
    rows = (open_docs.join(F.broadcast(chosen), "doc_id").groupBy(F.sha2("text", 256).alias("sha"), "toxic")
            .agg(F.first("text").alias("text")).select("sha", "toxic", used("text").alias("used"))).toArrow()
    order = np.argsort(rows["sha"].to_numpy())  # sums come out alike in every run
    is_toxic, found = rows["toxic"].to_numpy()[order], rows["used"].to_numpy()[order]
    return fit_buckets(found[is_toxic.astype(bool)], found[~is_toxic.astype(bool)], prior or 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """The input rows with a toxicity score from 0 to 1 in ``score_col``, which
    replaces a column of that name. Null and empty texts score alike."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(model.score).astype(float)

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Every document's toxicity score and the decision that follows from it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
