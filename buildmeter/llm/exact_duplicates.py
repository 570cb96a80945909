"""Exact duplicates: counting quotient filters, then a check of whole texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildmeter.session import saved


def digests(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``text_sha256`` and ``n_bytes`` of the text with A-Z
    in lower case (UTF-8, null as empty), and a 64-bit ``fingerprint``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(x or "").encode("utf-8", "surrogatepass").lower() for x in batch["text"]]
            sums = [hashlib.sha256(x) for x in texts]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "text_sha256": [x.hexdigest() for x in sums],
                    "n_bytes": [len(x) for x in texts],
                    "fingerprint": [int.from_bytes(x.digest()[:8], "big", signed=True) for x in sums],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, text_sha256 string, n_bytes long, fingerprint long"
    )


def quotient_filters(prints: DataFrame, quotient_bits: int) -> DataFrame:
    """A counting quotient filter per partition of ``prints(fingerprint)``: for
    each ``quotient`` (the high bits) its sorted ``remainders`` and ``counts``."""
    low = np.uint64((1 << (64 - quotient_bits)) - 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            more = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            values, counts = _merged(np.append(values, more), np.append(counts, np.ones(len(more), np.int64)))
        quotients = (values >> np.uint64(64 - quotient_bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(quotients, prepend=-1))
        for i in range(0, len(starts), 10_000):
            cut = np.append(starts[i : i + 10_001], len(values))[: len(starts[i : i + 10_000]) + 1]
            runs = [slice(a, b) for a, b in zip(cut[:-1], cut[1:])]
            yield pd.DataFrame(
                {
                    "quotient": quotients[cut[:-1]],
                    "remainders": [(values[x] & low).view(np.int64) for x in runs],
                    "counts": [counts[x] for x in runs],
                }
            )

    return prints.select("fingerprint").mapInPandas(run, "quotient long, remainders array<long>, counts array<long>")


def repeated_fingerprints(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merges filters run by run; the fingerprints whose total exceeds one."""

    def merge(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
        values, counts = _merged(
            np.concatenate(runs["remainders"].to_numpy()).astype(np.int64).view(np.uint64),
            np.concatenate(runs["counts"].to_numpy()).astype(np.int64),
        )
        found = values[counts > 1] | np.uint64(int(key[0]) << (64 - quotient_bits))
        return pd.DataFrame({"fingerprint": found.view(np.int64)})

    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long")


def _merged(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    starts = np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0) if len(values) else np.empty(0, np.int64)
    return values[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``keep_id``
    (largest ``doc_id`` with an equal text), ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null is the empty
    text.  Fingerprints that the merged filters count once are settled; rows of
    the others are grouped by length and SHA-256 of their whole bytes.  Rows
    that repeat a ``doc_id`` with the same text share its decision; a row
    without ``doc_id`` stays only if no equal row has one."""
    prints = saved(digests(docs), "digests")
    bits = max(1, (prints.count() // 4096).bit_length())
    repeated = repeated_fingerprints(quotient_filters(prints, bits), bits)
    groups = (
        prints.join(repeated, "fingerprint")
        .groupBy("text_sha256", "n_bytes")
        .agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n"))
    )
    return (
        prints.join(groups, ["text_sha256", "n_bytes"], "left")
        .select(
            "doc_id",
            F.coalesce("last_id", "doc_id").alias("keep_id"),
            F.coalesce("n", F.lit(1)).alias("group_size"),
            "text_sha256",
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )
