"""Drawing documents in proportion to how much they resemble a target.

Words fall into buckets; a bucket that is more frequent in the target than in the
corpus raises the weight of a document.  Weights with Gumbel noise make the highest
scores a weighted draw without replacement.  Scores are ranked by a distributed
radix sort, so that no range of scores has to be guessed and no task gets more than
a block of rows, however many scores are equal.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildmeter.llm.terms import DIGITS, LETTERS, separators, terms
from buildmeter.session import saved

WORDS = separators(LETTERS + DIGITS)
HELD_FEATURES = 1_000_000
BLOCK_ROWS, DIGIT_BITS = 1 << 16, 16


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    run_words: int = 1,
    buckets: int = 10_000,
    seed: str = "2024",
    least_words: int = 20,
    drawn_percent: int = 10,
) -> DataFrame:
    """Weight, score and rank of every row of ``docs(doc_id, text)`` for a draw that
    follows ``target(text)``.

    ``n_features`` counts the runs of up to ``run_words`` words, repeats included;
    ``weight`` adds up 1000 times the logarithm of how much more frequent each run's
    bucket is in the target, and ``score`` adds noise that ``seed`` and ``doc_id``
    fix.  Of the documents with at least ``least_words`` words, ``drawn_percent`` of
    a hundred are drawn: ``rank`` counts them from the highest score, ties to the
    smaller ``doc_id`` and those without one last; it is null for all others.

    A null text has no words.  Repeated rows are ranked one by one.  An empty table
    gives an empty result; other columns are ignored."""
    counted = saved(_features(docs, run_words, buckets), "document-features")
    gains = _gains(_bucket_counts(counted, buckets), _bucket_counts(_features(target.withColumn("doc_id", F.lit(0)), run_words, buckets), buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(x, np.uint32)].sum()) for x in batch["features"]]
            yield batch.drop(columns="features").assign(weight=weights)

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    scored = saved(
        counted.mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn("score", F.col("weight") + gumbel),
        "document-scores",
    )
    long_enough = scored.where(F.col("n_words") >= least_words)
    low, high, first, last, total = long_enough.agg(F.min("score"), F.max("score"), F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = scored.withColumn("rank", F.lit(None).cast("long"))
    if not total:
        return unranked.select(*columns, "rank")
    first, last = (0, 0) if first is None else (first, last)
    by_id = F.coalesce(F.col("doc_id") - F.lit(first), F.lit(last - first + 1))
    places = radix_places(long_enough.select(*columns), [(F.lit(high) - F.col("score"), high - low), (by_id, last - first + 1)])
    rank = F.when(F.col("place") < total * drawn_percent // 100, F.col("place") + 1)
    return places.select(*columns, rank.alias("rank")).unionByName(unranked.where(F.col("n_words") < least_words).select(*columns, "rank"))


def radix_places(rows: DataFrame, keys: list[tuple[Column, int]]) -> DataFrame:
    """``rows`` with their ``place`` from 0 in the order of ``keys``: expressions for
    whole numbers from 0, each with its largest value, most significant first.

    Digits are sorted from the least significant one.  A row's next place is the
    number of rows with a smaller digit, plus those with the same digit in earlier
    blocks, plus those before it in its own block."""
    names = [f"key{i}" for i in range(len(keys))]
    placed = rows.select("*", *(key.alias(name) for name, (key, _) in zip(names, keys)))
    placed = saved(placed.withColumns({"place": F.monotonically_increasing_id(), "block": F.spark_partition_id().cast("long")}), "placed-rows")
    for name, (_, largest) in reversed(list(zip(names, keys))):
        digits = max(1, math.ceil(largest.bit_length() / DIGIT_BITS))
        bits = math.ceil(largest.bit_length() / digits)
        for digit in range(digits if bits else 0):
            placed = saved(_by_digit(placed, F.shiftright(name, digit * bits).bitwiseAND((1 << bits) - 1)), "placed-rows")
    return placed.drop("block", *names)


def _by_digit(placed: DataFrame, digit: Column) -> DataFrame:
    placed = placed.withColumn("digit", digit)
    counts = placed.groupBy("digit", "block").agg(F.count("*").alias("n"))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # At most 2**DIGIT_BITS rows, so one task may add them up.
    smaller = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", before(Window.orderBy("digit")).alias("smaller"))
    earlier = counts.select("digit", "block", before(Window.partitionBy("digit").orderBy("block")).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("block", "digit").orderBy("place")) - 1
    moved = placed.withColumn("within", within).join(earlier.join(smaller, "digit"), ["block", "digit"])
    return (
        moved.withColumn("place", F.col("smaller") + F.col("earlier") + F.col("within"))
        .withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))
        .drop("digit", "within", "earlier", "smaller")
    )


def _features(texts: DataFrame, run_words: int, buckets: int) -> DataFrame:
    """The buckets of each text's runs of words."""

    class Buckets(dict):
        def __missing__(self, run: bytes) -> int:
            if len(self) > HELD_FEATURES:
                self.clear()
            self[run] = bucket = zlib.crc32(run) % buckets
            return bucket

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Buckets()
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = terms(text, WORDS)
                runs = [known[word] for word in words]
                for size in range(2, run_words + 1):
                    runs += [known[b" ".join(words[i : i + size])] for i in range(len(words) - size + 1)]
                found.append((len(words), len(runs), np.array(runs, np.uint32).tobytes()))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(found, columns=["n_words", "n_features", "features"], index=batch.index)], axis=1)

    return texts.select("doc_id", "text").mapInPandas(find, "doc_id long, n_words long, n_features long, features binary")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket: as many numbers as buckets."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for x in batch["features"]:
                total += np.bincount(np.frombuffer(x, np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = features.select("features").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy(int)] = rows["n"]
    return counts


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent a bucket is in the target,
    smoothed by one use of every bucket and rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = [(t + 1) * in_corpus / ((s + 1) * in_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)
