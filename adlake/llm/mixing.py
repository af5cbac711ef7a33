"""Mixing documents to target domain weights with soft domain membership.

A softmax classifier, trained on documents whose domain is known, gives every document a
posterior over the domains, so a text of two languages counts for both. Projected-gradient least
squares then fits a rate for each document, at least ``least_rate``, such that the expected
tokens of each domain (rate x tokens x posterior, summed) meet their targets.

Rates start at 1, and each step changes them by the same few numbers per domain. So no rates are
stored between steps: tasks replay the steps so far and send back one sum per domain.

* Null and empty texts have no tokens and an even posterior; they keep a rate too.
* Targets that no rates can meet get the nearest totals. A fit that doesn't settle raises an error.
* With fewer than two known domains every rate is 1. Repeated rows each have their own rate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.session import checkpoint_root
from adlake.sources.raw import read_table

BUCKETS = 1024
TRAIN_DOCUMENTS = 4_000
BLOCK = 1 << 22
MOST_STEPS = 300
CLOSE = 1e-3  # of a domain's own target: how near its total comes to it
TEMPER = 0.7


def text_features(text: str | None) -> np.ndarray:
    """White-space tokens of a text, then its shares of hashed byte trigrams."""
    counts, tokens, before = np.zeros(BUCKETS), 0, b" "
    data = (text or "").encode("utf-8", "replace")
    for start in range(0, len(data), BLOCK):
        block = np.frombuffer(before + data[start : start + BLOCK], np.uint8)
        space = block <= 32
        tokens += int(np.count_nonzero(space[:-1] & ~space[1:]))
        b = block.astype(np.uint32)
        grams = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(22)
        counts += np.bincount(grams, minlength=BUCKETS)
        before = data[start + BLOCK - 1 : start + BLOCK]
    return np.array([tokens, *np.sqrt(counts / max(counts.sum(), 1))])


@dataclass
class DomainModel:
    """Softmax regression over trigram shares."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        energy = features @ self.weights + self.bias
        raised = np.exp(energy - energy.max(1, keepdims=True))
        return raised / raised.sum(1, keepdims=True)


def fit_domains(features: np.ndarray, labels: list[str], counts: dict[str, int], steps: int = 300) -> DomainModel:
    """Train by full-batch gradient descent with momentum.

    All domains weigh the same in training, however few examples they have. The bias is then set so
    that the examples, each standing for its share of the ``counts`` documents, give every domain
    its count; a small domain would otherwise be swamped by traces of the large ones.
    """
    domains = sorted(counts)
    wanted = np.array([[d == x for d in domains] for x in labels], float)
    held, total = wanted.sum(0), np.array([counts[d] for d in domains], float)
    weight = wanted @ (1 / (held * len(domains)))
    model = DomainModel(domains, np.zeros((features.shape[1], len(domains))), np.zeros(len(domains)))
    pace, pace_bias = np.zeros_like(model.weights), np.zeros_like(model.bias)
    for _ in range(steps):
        error = (model.posteriors(features) - wanted) * weight[:, None]
        pace = 0.9 * pace - 2.0 * (features.T @ error + 1e-5 * model.weights)
        pace_bias = 0.9 * pace_bias - 2.0 * error.sum(0)
        model.weights, model.bias = model.weights + pace, model.bias + pace_bias
    stands_for = wanted @ (total / held)
    for _ in range(steps):
        model.bias = model.bias + np.log(total / (stands_for @ model.posteriors(features)))
    return model


def examples_each(counts: list[int], limit: int) -> int:
    """The most examples a domain may have so that all together keep to ``limit``; at least one."""
    left = limit
    for i, n in enumerate(sorted(counts)):
        share = left // (len(counts) - i)
        if n > share:
            return max(1, share)
        left -= n
    return max(counts)


def train_domains(docs: DataFrame, domain: str, limit: int = TRAIN_DOCUMENTS) -> DomainModel | None:
    """A model of all values of column ``domain``, from about ``limit`` documents at most.

    Every domain has examples: all documents of a domain are dealt by hash to as many places as it
    may have examples, and each place keeps one.
    """
    known = docs.filter(F.col(domain).isNotNull()).select(F.col(domain).alias("domain"), "text", F.xxhash64("doc_id", "text").alias("row"))
    counts = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    if len(counts) < 2:
        return None
    place = F.pmod("row", F.lit(examples_each(list(counts.values()), limit)))
    chosen = known.groupBy("domain", place.alias("place")).agg(F.min("row").alias("row")).select("domain", "row")
    features = F.pandas_udf(lambda texts: pd.Series([text_features(t).tobytes() for t in texts]), "binary")
    texts = known.join(F.broadcast(chosen), ["domain", "row"]).dropDuplicates(["domain", "row"])
    rows = sorted(texts.select("domain", "row", features("text").alias("x")).collect())
    return fit_domains(np.array([np.frombuffer(r.x)[1:] for r in rows]), [r.domain for r in rows], counts)


def membership(text: Column, model: DomainModel) -> Column:
    """Tokens of a text, then its posterior for each domain, as one array."""

    def soft(texts: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(texts), 512):
            x = np.array([text_features(t) for t in texts[start : start + 512]])
            p = np.where(x[:, :1] > 0, model.posteriors(x[:, 1:]), 1 / len(model.domains))
            out += list(np.column_stack([x[:, 0], p]))
        return pd.Series(out, dtype="object")

    return F.pandas_udf(soft, "array<double>")(text)


def replay(posteriors: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Rates after the projected-gradient steps so far, from 1."""
    rates = np.full(len(posteriors), max(1.0, least))
    for step in steps:
        rates = np.maximum(least, rates - posteriors @ step)
    return rates


def totals(members: DataFrame, n: int, steps: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens per domain at the current rates, and at rate 1 between each two domains."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n + 1, n))
        for batch in batches:
            rows = batch["member"].flatten().to_numpy(zero_copy_only=False).reshape(-1, n + 1)
            p, weighted = rows[:, 1:], rows[:, :1] * rows[:, 1:]
            total += np.vstack([replay(p, steps, least) @ weighted, p.T @ weighted])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "total"])

    cells = members.select("member").mapInArrow(sums, "cell int, total double").groupBy("cell").agg(F.sum("total")).collect()
    out = np.zeros((n + 1) * n)
    for cell, total in cells:
        out[cell] = total
    return out[:n], out[n:].reshape(n, n)


def fit_rates(members: DataFrame, n: int, targets: Callable[[np.ndarray], np.ndarray], least: float) -> list[np.ndarray]:
    """The steps that bring the domains' expected tokens to ``targets`` of the present ones."""
    now, between = totals(members, n, [], 1.0)
    if not now.sum():
        return []
    wanted = targets(now)
    measure = np.where(wanted > 0, wanted, wanted.sum())
    # Gaps are weighed by the inverse of ``between``, so small domains move as fast as large ones
    # and a full step is sure to converge. Scaling first keeps small domains out of the rounding.
    size = np.sqrt(np.where(now > 0, now, 1.0))
    pace = np.linalg.pinv(between / np.outer(size, size), rcond=1e-9, hermitian=True) / np.outer(size, size)
    steps: list[np.ndarray] = []
    while True:
        reached, _ = totals(members, n, steps, least)
        gap = reached - wanted
        if (np.abs(gap) <= CLOSE * measure).all() or (len(steps) > 1 and (np.abs(reached - last) <= 1e-6 * measure).all()):
            return steps
        if len(steps) == MOST_STEPS:
            raise RuntimeError(f"rates did not settle in {MOST_STEPS} steps; totals are off by {gap.tolist()}")
        steps.append(pace @ gap)
        last = reached


def tempered(now: np.ndarray) -> np.ndarray:
    """Present totals drawn towards each other, their sum kept."""
    drawn = now**TEMPER
    return drawn * now.sum() / drawn.sum()


def tempered_upwards(now: np.ndarray) -> np.ndarray:
    """The same proportions, at a sum for which no domain has to shrink."""
    wanted = tempered(now)
    return wanted * (now[now > 0] / wanted[now > 0]).max()


def mix(docs: DataFrame, domain: str, targets: Callable[[np.ndarray], np.ndarray] = tempered, least_rate: float = 0.0) -> DataFrame:
    """``docs`` with ``mix_tokens``, ``mix_rate`` and ``mix_copies``: how often to take each document.

    ``targets`` maps the domains' expected token totals to the wanted ones. Copies are whole
    numbers with the rate as their mean, drawn by a hash of ``doc_id``.
    """
    checkpoint_root(docs.sparkSession)
    model = train_domains(docs, domain)
    if model is None:
        return docs.withColumns({"mix_tokens": F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")).cast("long"), "mix_rate": F.lit(1.0), "mix_copies": F.lit(1)})
    n = len(model.domains)
    members = docs.select(membership(F.col("text"), model).alias("member")).checkpoint()
    steps = fit_rates(members, n, targets, least_rate)

    def rates(batch: pd.Series) -> pd.Series:
        rows = np.stack(batch.to_numpy()) if len(batch) else np.empty((0, n + 1))
        return pd.Series(replay(rows[:, 1:], steps, least_rate))

    soft = docs.withColumn("mix_member", membership(F.col("text"), model))
    rated = soft.withColumn("mix_rate", F.pandas_udf(rates, "double")("mix_member")).withColumn("mix_tokens", F.element_at("mix_member", 1).cast("long"))
    draw = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    return rated.withColumn("mix_copies", F.floor(F.col("mix_rate") + draw).cast("int")).drop("mix_member")


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rate and copies of every document that draw the languages' token totals together."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "lang", "text")
    return mix(docs, "lang").select("doc_id", "source", "lang", F.col("mix_tokens").alias("n_tokens"), F.col("mix_rate").alias("rate"), F.col("mix_copies").alias("copies"))
