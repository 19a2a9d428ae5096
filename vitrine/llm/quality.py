"""Quality scores by attention over the passages of a text.

A text is a bag of passages, and only the whole text has a label. Each passage is
encoded from the shape of its words: how long, how varied, how repetitive they
are and which kinds of characters they have. A gated attention layer, learnt from
the labels of whole texts, weighs the passages, and the weighted mean of their
encodings gives the score. A few bad passages can thus decide about a long text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import read
from vitrine.llm.labels import held_out

EXAMPLES = 6000
THRESHOLD = 0.3
PASSAGE_WORDS = 100
HIDDEN = 16
_KINDS = [re.compile(p) for p in (
    r"[A-ZÀ-ÖØ-Þ]", r"\d", r"[.,;:?!]", r"[^\w\s.,;:?!'-]", r"(?<=\w)[A-ZÀ-ÖØ-Þ]", r"!", r"\n")]


def passages(text: str) -> np.ndarray:
    """A row of features for each run of PASSAGE_WORDS words; at least one row."""
    tokens = text.split(" ")
    rows = []
    for start in range(0, len(tokens), PASSAGE_WORDS):
        part = tokens[start:start + PASSAGE_WORDS]
        joined = " ".join(part)
        size, n = max(len(joined), 1), len(part)
        rows.append([len(kind.findall(joined)) / size for kind in _KINDS] + [
            n / PASSAGE_WORDS, min(size / n, 40) / 10, len(set(part)) / n,
            sum(a == b for a, b in zip(part, part[1:], strict=False)) / n,
            sum(len(w) < 2 for w in part) / n, min(len(text), 2000) / 2000])
    return np.array(rows, np.float32)


class QualityModel:
    """Passage encoder, gated attention and output layer."""

    def __init__(self, width: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (width, HIDDEN), "encode_bias": (HIDDEN,), "look": (HIDDEN, HIDDEN),
                  "gate": (HIDDEN, HIDDEN), "weigh": (HIDDEN,), "out": (HIDDEN,), "bias": (1,)}
        self.weights = {k: (rng.normal(0, 1 / np.sqrt(s[0]), s) if "bias" not in k else np.zeros(s))
                        .astype(np.float32) for k, s in shapes.items()}
        self.mean = np.zeros(width, np.float32)
        self.scale = np.ones(width, np.float32)

    def forward(self, bags: Sequence[np.ndarray]) -> tuple[np.ndarray, tuple]:
        """Scores of the bags, and what the gradient needs."""
        w = self.weights
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        of = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        x = np.clip((np.concatenate(bags) - self.mean) / self.scale, -5, 5)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (look * gate) @ w["weigh"]
        attention = np.exp(energy - np.maximum.reduceat(energy, starts)[of])
        attention /= np.add.reduceat(attention, starts)[of]
        pooled = np.add.reduceat(attention[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["bias"], -50, 50)))
        return score, (starts, of, x, h, look, gate, attention, pooled)

    def gradient(self, score: np.ndarray, labels: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w, (starts, of, x, h, look, gate, attention, pooled) = self.weights, kept
        error = (score - labels) / len(labels)
        to_pooled = error[:, None] * w["out"]
        to_attention = (to_pooled[of] * h).sum(1)
        mean = np.add.reduceat(attention * to_attention, starts)
        to_energy = attention * (to_attention - mean[of])
        to_look = to_energy[:, None] * w["weigh"] * gate * (1 - look ** 2)
        to_gate = to_energy[:, None] * w["weigh"] * look * gate * (1 - gate)
        to_h = (attention[:, None] * to_pooled[of] + to_look @ w["look"].T + to_gate @ w["gate"].T)
        to_x = to_h * (1 - h ** 2)
        return {"encode": x.T @ to_x, "encode_bias": to_x.sum(0), "look": h.T @ to_look,
                "gate": h.T @ to_gate, "weigh": (look * gate).T @ to_energy,
                "out": pooled.T @ error, "bias": error.sum(keepdims=True)}

    def score(self, texts: Sequence[str]) -> np.ndarray:
        return self.forward([passages(t) for t in texts])[0] if len(texts) else np.empty(0)


def fit(texts: Sequence[str], labels: Sequence[int], epochs: int = 40, batch: int = 128,
        rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> QualityModel:
    """Minimise the log loss by Adam. Without examples every score is 0.5."""
    bags, y = [passages(t) for t in texts], np.asarray(labels, np.float32)
    model = QualityModel(passages("").shape[1], seed)
    if not bags:
        model.weights["out"][:] = 0
        return model
    rows = np.concatenate(bags)
    model.mean, model.scale = rows.mean(0), rows.std(0) + 1e-3
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    rng, step = np.random.default_rng(seed), 0
    for epoch in range(epochs):
        for chosen in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // batch)):
            step += 1
            score, kept = model.forward([bags[i] for i in chosen])
            for k, g in model.gradient(score, y[chosen], kept).items():
                g = g + decay * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.weights[k] -= (rate * (1 - epoch / epochs) * first[k] / (1 - 0.9 ** step)
                                     / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8))
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          examples: int = EXAMPLES) -> QualityModel:
    """Fit on at most ``examples`` labelled texts that aren't held out; ``labels``
    has ``doc_id`` and ``quality``."""
    known = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples).select("doc_id", "quality"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = sorted(texts.join(F.broadcast(known), "doc_id").select("text", "quality").collect())
    return fit([r.text for r in rows], [r.quality for r in rows])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """The input rows with a quality score from 0 to 1 in ``score_col``, which
    replaces a column of that name. Null and empty texts score alike."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        return pd.Series(np.concatenate([np.empty(0), *(
            model.score(texts[i:i + 256]) for i in range(0, len(texts), 256))]).astype(float))

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_quality(spark, folder: str) -> DataFrame:
    """Every document's quality score and the decision that follows from it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
