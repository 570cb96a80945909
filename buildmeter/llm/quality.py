"""Document quality: a text classifier tempered by what is known of the site.

A logistic regression reads the text.  Its evidence is pooled per site and per
section of a site; sparse groups are shrunk towards their parent with weights
estimated from all groups (empirical Bayes), and the section's posterior rate
is the prior of each of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildmeter.session import saved

PAIR_BINS = 256
_KINDS = np.zeros(256, np.uint8)
for _kind, _members in enumerate((b" \t\n\r\x0b\f", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b".,"), 1):
    _KINDS[list(_members)] = _kind
_KINDS[128:] = 6


def text_features(text: str | None) -> np.ndarray:
    """Shares of byte kinds, of pairs of kinds and of hashed byte pairs, mean
    word length, variety of words and log length.  All zero without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    out = np.zeros(7 + 49 + PAIR_BINS + 3, np.float32)
    if not words:
        return out
    codes = np.frombuffer(data, np.uint8)
    kinds = _KINDS[codes]
    out[:7] = np.bincount(kinds, minlength=7) / len(codes)
    if len(codes) > 1:
        out[7:56] = np.bincount(kinds[:-1] * 7 + kinds[1:], minlength=49) / (len(codes) - 1)
        pairs = (codes[:-1].astype(np.uint32) * 0x9E37 + codes[1:].astype(np.uint32) * 0x79B9) >> 4
        out[56:-3] = np.sqrt(np.bincount(pairs % PAIR_BINS, minlength=PAIR_BINS) / (len(codes) - 1))
    out[-3:] = len(codes) / len(words) / 10, len(set(words)) / len(words), np.log1p(len(words)) / 10
    return out


@dataclass(frozen=True)
class TextClassifier:
    """Weights on standardised features, and the log odds of its training rows."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Log likelihood ratio for good quality; 0 for a text without words."""
        scores = ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1] - self.prior
        return np.where(features.any(axis=1), scores, 0.0)


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, penalty: float = 3.0) -> TextClassifier:
    """Fits on at most ``sample_rows`` rows of ``labels(doc_id, quality)``, those
    with the smallest hashes of ``doc_id``.  Without labels of both kinds the
    evidence is 0 for every text."""
    chosen = (
        labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "x": [text_features(t).tobytes() for t in batch["text"]]})

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
        .mapInPandas(run, "quality int, x binary").toPandas()
    )  # at most sample_rows rows, unless doc_id repeats
    y = rows["quality"].to_numpy(float)
    width = len(text_features(None))
    if not 0 < y.sum() < len(y):
        return TextClassifier(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.0)
    x = np.stack([np.frombuffer(v, np.float32) for v in rows["x"]]).astype(float)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    ridge = np.full(width + 1, penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(width + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
    return TextClassifier(mean, scale, weights, float(np.log(y.mean() / (1 - y.mean()))))


def _shrunk(parent: Column) -> Column:
    """Posterior rate of a group: its own rate and its parent's, the latter
    worth ``strength`` documents."""
    return (F.col("good") + F.col("strength") * parent) / (F.col("n") + F.col("strength"))


def _strength(groups: DataFrame, rate: str) -> DataFrame:
    """Moment estimate of how many documents a parent's rate is worth: large
    when the groups differ no more than chance explains."""
    gap = F.col("good") / F.col("n") - F.col(rate)
    noise = F.col(rate) * (1 - F.col(rate))
    between = F.greatest(F.sum(F.col("n") * gap * gap) - F.sum(noise), F.lit(0.0)) / F.sum("n")
    return groups.agg((F.avg(noise) / F.greatest(between, F.lit(1e-4))).alias("strength"))


def document_quality(docs: DataFrame, model: TextClassifier, site: Column, section: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``evidence``, the posterior rates
    ``site_rate`` and ``section_rate`` of good documents, ``quality`` (the
    document's posterior) and ``kept`` (0.5 or more).

    Null sites and sections are groups of their own.  A text without words
    follows its section.  Repeated rows count as often as they stand there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack([text_features(t) for t in batch["text"]]) if len(batch) else np.empty((0, len(model.mean)))
            yield batch[["doc_id", "site", "section"]].assign(evidence=np.clip(model.evidence(x), -30, 30))

    start = 1 / (1 + np.exp(-model.prior))
    rows = docs.select("doc_id", site.cast("string").alias("site"), section.cast("string").alias("section"), "text")
    scored = saved(
        rows.mapInPandas(run, "doc_id long, site string, section string, evidence double").withColumn(
            "p", 1 / (1 + F.exp(-F.col("evidence") - model.prior))
        ),
        "evidence",
    )
    sections = saved(scored.groupBy("site", "section").agg(F.sum("p").alias("good"), F.count("*").alias("n")), "sections")
    total = sections.agg((F.sum("good") / F.sum("n")).alias("rate")).first()["rate"]
    total = start if total is None else float(total)
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn("all_rate", F.lit(total))
    strength = _strength(sites, "all_rate").first()["strength"]
    sites = sites.withColumn("strength", F.lit(float(strength or 1.0)))
    sites = sites.select(F.col("site").alias("of_site"), _shrunk(F.col("all_rate")).alias("site_rate"))
    sections = saved(sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).drop("of_site"), "sections")
    strength = _strength(sections, "site_rate").first()["strength"]
    sections = sections.withColumn("strength", F.lit(float(strength or 1.0)))
    rates = sections.select(
        F.col("site").alias("of_site"), F.col("section").alias("of_section"), "site_rate", _shrunk(F.col("site_rate")).alias("section_rate")
    )
    prior = F.log(F.col("section_rate") / (1 - F.col("section_rate")))
    return (
        scored.join(rates, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")))
        .withColumn("quality", 1 / (1 + F.exp(-F.col("evidence") - prior)))
        .select("doc_id", "evidence", "site_rate", "section_rate", "quality", (F.col("quality") >= 0.5).alias("kept"))
    )
