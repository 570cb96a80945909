"""Repeated lines and runs of lines across documents: later copies are removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildmeter.llm.repeats import run_names
from buildmeter.session import saved


def shortest_runs(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest runs of lines with at least ``least`` words from each line on
    and up to each line.  Every longer run is covered by those inside it."""
    total = np.append(0, np.cumsum(words))
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, side="right") - 1
    lines = np.arange(len(words))
    runs = np.unique(
        np.concatenate([np.stack([lines, ends], 1)[ends <= len(words)], np.stack([starts, lines + 1], 1)[starts >= 0]]), axis=0
    )
    return runs[:, 0], runs[:, 1]


def compared_runs(words: np.ndarray, least: int, line_least: int) -> tuple[np.ndarray, np.ndarray]:
    """Single lines with at least ``line_least`` words, and the shortest runs that
    hold a line with fewer.  A repeated run of other lines repeats each of them."""
    single = np.flatnonzero(words >= line_least)
    starts, ends = shortest_runs(words, least)
    small = np.append(0, np.cumsum(words < line_least))
    mixed = small[ends] > small[starts]
    return np.concatenate([single, starts[mixed]]), np.concatenate([single + 1, ends[mixed]])


def line_runs(docs: DataFrame, least_words: int, line_words: int) -> DataFrame:
    """The compared runs of each document: ``doc_id``, ``name``, ``first_line``,
    ``end_line`` and ``again`` (an equal run stands earlier in the document)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text in enumerate(batch["text"]):
                lines = (text or "").split("\n")
                starts, ends = compared_runs(np.array([len(x.split()) for x in lines]), least_words, line_words)
                if len(starts):
                    codes = [xxhash.xxh3_64_intdigest(x.encode("utf-8", "surrogatepass")) for x in lines]
                    names = run_names(np.array(codes, np.uint64), starts, ends)
                    again = np.ones(len(names), bool)
                    again[np.unique(names, return_index=True)[1]] = False
                    found.append((np.full(len(names), doc), names.view(np.int64), starts, ends, again))
            if found:
                doc, name, first, end, again = (np.concatenate(x) for x in zip(*found))
                ids = batch["doc_id"].astype("Int64").iloc[doc].array
                yield pd.DataFrame({"doc_id": ids, "name": name, "first_line": first, "end_line": end, "again": again})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, name long, first_line int, end_line int, again boolean"
    )


def without_repeated_runs(docs: DataFrame, least_words: int = 50, line_words: int | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without the lines of later
    copies, and ``removed_lines``.

    A line goes when it lies in a run of lines with at least ``least_words`` words
    that also stands earlier, in a document with a smaller ``doc_id`` or higher up
    in the same one.  So does a single line with at least ``line_words`` words
    (``least_words`` if not given); shorter ones, such as blank lines, closing
    braces or headings of one word, go only with a run.  The first copy stays.  A null text comes back empty; rows
    without ``doc_id`` are not compared; rows repeating a ``doc_id`` are one
    document."""
    line_words = least_words if line_words is None else line_words
    runs = saved(line_runs(docs.where("doc_id is not null"), least_words, line_words), "line-runs")
    # Saved, so that the join can split a very common line's rows over several tasks.
    shared = saved(runs.groupBy("name").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "shared-runs")
    later = (
        runs.join(shared.drop("n"), "name")
        .where("again or doc_id > first_id")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("first_line", "end_line")).alias("spans"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                text = text or ""
                drop = {i for s in spans for i in range(s["first_line"], s["end_line"])} if spans is not None else ()
                texts.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop) if drop else text)
                removed.append(len(drop))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": texts, "removed_lines": removed})

    return docs.select("doc_id", "text").join(later, "doc_id", "left").mapInPandas(
        run, "doc_id long, text string, removed_lines long"
    )
