"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of up to ``PASSAGE_WORDS`` words. An encoder turns each
passage's surface features into a vector; gated attention, learned from document labels alone,
weighs the passages; a logistic layer scores the weighted sum. One junk passage in a long clean
document can thus count for as much as the labels say it should.

Training runs on the driver over at most ``TRAIN_DOCUMENTS`` labelled documents, taken in an
order that only their ids decide; features are computed on the executors. Scoring reads every
whole text in the task that scanned it, without a shuffle.

* A null or empty text is one empty passage and gets the score learned for such a bag.
* Without labels of both kinds, every document gets the share of good labels (0.5 without labels).
* Repeated label rows of a document count once, the lowest label winning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.sources.raw import read_table

PASSAGE_WORDS = 64
PASSAGE = re.compile(r"\S+(?:\s+\S+){0,%d}" % (PASSAGE_WORDS - 1))
TRAIN_DOCUMENTS = 8_000
GOOD = 0.7

# Classes of UTF-8 bytes: control, lower, upper, digit, part of a longer character, and each ASCII sign.
LOWER, UPPER, DIGIT, WIDE, FIRST_SIGN = 1, 2, 3, 4, 5
SIGNS = " !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BYTE_CLASS = np.zeros(256, np.intp)
BYTE_CLASS[ord("a") : ord("z") + 1], BYTE_CLASS[ord("A") : ord("Z") + 1] = LOWER, UPPER
BYTE_CLASS[ord("0") : ord("9") + 1], BYTE_CLASS[128:] = DIGIT, WIDE
BYTE_CLASS[[ord(c) for c in SIGNS]] = np.arange(FIRST_SIGN, FIRST_SIGN + len(SIGNS))
CLASSES = FIRST_SIGN + len(SIGNS)
FEATURES = CLASSES + 4


def passage_features(text: str | None) -> np.ndarray:
    """One row per passage: shares of byte classes, distinct words, repeats, word length, size."""
    rows = []
    for match in PASSAGE.finditer(text or ""):
        passage = match.group()
        words = passage.split()
        data = np.frombuffer(passage.encode("utf-8", "replace"), np.uint8)
        shares = np.sqrt(np.bincount(BYTE_CLASS[data], minlength=CLASSES) / len(data))
        repeats = sum(map(str.__eq__, words, words[1:])) / len(words)
        rows.append((*shares, len(set(words)) / len(words), repeats, np.log(len(data) / len(words)), np.log(len(words))))
    return np.array(rows or [(0.0,) * FEATURES], np.float32)


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and logistic layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def passes(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers' outputs for bags of passages that begin at ``starts``."""
        w = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (t * g) @ w["attend"]
        raised = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        a = raised / np.add.reduceat(raised, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ w["judge"] + w["bias"], -30, 30)))
        return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "score": score}

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        """Score of each bag, 0 to 1."""
        x = (np.concatenate(bags) - self.mean) / self.scale
        return self.passes(x, np.cumsum([0, *map(len, bags[:-1])]))["score"]

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, for every weight."""
        w, p = self.weights, self.passes(x, starts)
        bag, h, t, g, a = p["bag"], p["h"], p["t"], p["g"], p["a"]
        error = (p["score"] - labels) / len(labels)
        to_bag = (error[:, None] * w["judge"])[bag]
        pull = (h * to_bag).sum(1)
        energy = a * (pull - np.add.reduceat(a * pull, starts)[bag])
        joint = energy[:, None] * w["attend"]
        look, gate = joint * g * (1 - t * t), joint * t * g * (1 - g)
        inner = (a[:, None] * to_bag + look @ w["look"].T + gate @ w["gate"].T) * (1 - h * h)
        return {
            "encode": x.T @ inner, "shift": inner.sum(0), "look": h.T @ look, "gate": h.T @ gate,
            "attend": (t * g).T @ energy, "judge": p["z"].T @ error, "bias": error.sum(),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, steps: int = 1500, batch: int = 128) -> AttentionModel:
    """Train on labelled bags with Adam; the same input gives the same model."""
    rng = np.random.default_rng(7)
    everything = np.concatenate(bags)
    start = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    weights = {
        "encode": start(FEATURES, hidden), "shift": np.zeros(hidden), "look": start(hidden, hidden),
        "gate": start(hidden, hidden), "attend": start(hidden), "judge": start(hidden), "bias": np.zeros(()),
    }
    model = AttentionModel(everything.mean(0), everything.std(0) + 0.02, weights)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(bags), batch)
        picked = [bags[i] for i in chosen]
        x = (np.concatenate(picked) - model.mean) / model.scale
        for k, d in model.gradients(x, np.cumsum([0, *map(len, picked[:-1])]), labels[chosen]).items():
            d = d + 1e-4 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * d
            second[k] = 0.999 * second[k] + 0.001 * d * d
            weights[k] = weights[k] - 0.005 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS) -> AttentionModel | float:
    """A model of ``labels.quality`` from at most ``limit`` documents outside the held-out quarter,
    or a constant score where labels of both kinds are missing."""
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").filter(~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    packed = F.pandas_udf(lambda texts: pd.Series([passage_features(t).tobytes() for t in texts]), "binary")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", packed("text")).collect()
    rows.sort()
    good = np.array([r[1] > 0 for r in rows], float)
    if len(set(good)) < 2:
        return float(good.mean()) if len(good) else 0.5
    return fit([np.frombuffer(r[2], np.float32).reshape(-1, FEATURES) for r in rows], good)


def score_quality(text: Column, model: AttentionModel | float) -> Column:
    """Quality score of a text column, 0 to 1."""
    if isinstance(model, float):
        return F.lit(model)

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = [model.scores([passage_features(t) for t in texts[i : i + 256]]) for i in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate(out) if out else np.empty(0))

    return F.pandas_udf(scores, "double")(text)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out quarter's labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", score_quality(F.col("text"), train(docs, read_table(spark, sf_dir, "labels"))).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
