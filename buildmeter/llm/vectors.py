"""Near-duplicate vectors through an inverted multi-index.

Both halves of a vector have a codebook of their own; a cell is a pair of code
words.  Each vector lies in its nearest cell and visits the next nearest ones,
as many as it takes to meet its neighbours with the wanted recall.  Vectors that
meet are compared exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from buildmeter.llm.components import connected_components
from buildmeter.session import saved

CELL_ROWS, BLOCK_ROWS = 2000, 1024


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks of both halves and how many cells a vector visits."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int

    def nearest_cells(self, units: np.ndarray) -> np.ndarray:
        """Cells by rising distance.  Of two sorted lists of distances, the pair
        (i, j) can only be among the first ``visits`` if (i + 1)(j + 1) are."""
        half, k = self.books[0].shape[1], len(self.books[0])
        near = []
        for part, book in zip((units[:, :half], units[:, half:]), self.books):
            gaps = (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)
            order = np.argsort(gaps, axis=1, kind="stable")
            near.append((order, np.take_along_axis(gaps, order, 1)))
        wide = np.minimum(self.visits // np.arange(1, k + 1), k)
        i, j = np.repeat(np.arange(k), wide), np.concatenate([np.arange(n) for n in wide])
        first = np.argsort(near[0][1][:, i] + near[1][1][:, j], axis=1, kind="stable")[:, : self.visits]
        return np.take_along_axis(near[0][0][:, i] * k + near[1][0][:, j], first, 1)


def fit_index(sample: np.ndarray, rows: int, similarity: float, recall: float) -> MultiIndex:
    """Codebooks by k-means, about ``CELL_ROWS`` of all ``rows`` to a cell.  The
    number of visits is what finds ``recall`` of made-up neighbours that are just
    as similar as the threshold asks."""
    rng, width = np.random.default_rng(3), sample.shape[1]
    k = int(min(np.ceil(np.sqrt(rows / CELL_ROWS)), len(sample)))
    books = []
    for part in (sample[:, : width // 2], sample[:, width // 2 :]):
        book = part[rng.choice(len(part), k, replace=False)]
        for _ in range(10):
            own = np.argmin((book**2).sum(1) - 2 * part @ book.T, axis=1)
            book = np.stack([part[own == c].mean(0) if (own == c).any() else book[c] for c in range(k)])
        books.append(book)
    away = rng.normal(size=sample.shape)
    away -= (away * sample).sum(1, keepdims=True) * sample
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    others = similarity * sample + np.sqrt(1 - similarity**2) * away
    homes = MultiIndex((books[0], books[1]), 1).nearest_cells(others)[:, 0]
    ranks = [_cells_within(vector, books, home) for vector, home in zip(sample, homes)]
    return MultiIndex((books[0], books[1]), int(np.quantile(ranks, recall, method="higher")))


def _cells_within(vector: np.ndarray, books: list[np.ndarray], cell: int) -> int:
    """How many cells are as near to the vector as ``cell`` is, itself included."""
    k, half = len(books[0]), books[0].shape[1]
    a, b = (((part - book) ** 2).sum(1) for part, book in zip((vector[:half], vector[half:]), books))
    reach = (a[cell // k] + b[cell % k]) * (1 + 1e-9) + 1e-12
    return int(np.searchsorted(np.sort(b), reach - a, side="right").sum())


def linked_vectors(vectors: DataFrame, similarity: float = 0.93, recall: float = 0.995, sample_rows: int = 10_000) -> DataFrame:
    """One row per row of ``vectors(vec_id, embedding, label)``: ``vec_id``,
    ``n_links`` (other vectors of its label with at least that cosine),
    ``component_id`` (smallest ``vec_id`` reachable over links) and ``kept``.

    The index is fitted on at most ``sample_rows`` distinct vectors and holds
    them all.  Equal vectors are compared once.  Without a label, or with a null,
    non-finite or all-zero embedding, a vector has no links; vectors of different
    lengths have none with each other.  An empty table gives no rows; other columns
    are ignored."""
    sound = (
        F.col("label").isNotNull() & F.col("vec_id").isNotNull()
        & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )  # NaN is greater than infinity
    rows = vectors.select("vec_id", "embedding", "label")
    nodes = saved(
        rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")), "distinct-vectors"
    )
    width = nodes.agg(F.max(F.size("embedding"))).first()[0] or 0
    unlinked = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not width:
        return unlinked
    sample = nodes.orderBy(F.xxhash64("node")).limit(sample_rows).select("embedding").toPandas()["embedding"]
    index = fit_index(_units(sample, width), nodes.count(), similarity, recall)

    number = np.float32 if vectors.schema["embedding"].dataType.elementType == FloatType() else np.float64
    label = vectors.schema["label"].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cells = index.nearest_cells(_units(batch["embedding"], width))
                values = [np.asarray(v, number).tobytes() for v in batch["embedding"]]
                yield batch.drop(columns="embedding").assign(values=values, cells=list(cells), home=cells[:, 0])

    placed = saved(
        nodes.withColumn("size", F.size("embedding")).mapInPandas(
            place, f"label {label}, node long, n long, size int, values binary, cells array<long>, home long"
        ),
        "placed-vectors",
    )
    key = ["label", "size", "cell"]
    # A vector visits many cells, so guests bring no more than the comparison needs.
    blocks = lambda part, name, place: (
        part.join(part.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")), key)
        .groupBy(*key, F.pmod(F.xxhash64("node"), "blocks").alias(f"{name}_block"))
        .agg(F.collect_list(F.struct("node", "n", "values", place)).alias(name))
    )
    visits = placed.select("label", "size", "node", "n", "values", "home", F.explode("cells").alias("cell"))
    pairs = blocks(placed.withColumn("cell", F.col("home")), "homes", "cells").join(blocks(visits, "guests", "home"), key)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for homes, guests in zip(batch["homes"], batch["guests"]):
                yield _links(pd.DataFrame(list(homes)), pd.DataFrame(list(guests)), number, similarity)

    links = saved(pairs.select("homes", "guests").mapInPandas(compare, "node long, links long, root long"), "vector-links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = (
        nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .select(
            "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
        )
    )
    linked = rows.where(sound).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id")).unionByName(unlinked)


def _units(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors of length one in double precision, padded with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return _unit_rows(out)


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(homes: pd.DataFrame, guests: pd.DataFrame, number: type, similarity: float) -> pd.DataFrame:
    """Links between the vectors at home in a cell and its guests: per node their
    number and the smallest node they lead to within these blocks.

    Two vectors that visit each other's cells meet twice; the meeting where the
    guest has the smaller node counts."""
    matrix = lambda part: _unit_rows(np.frombuffer(b"".join(part["values"]), number).reshape(len(part), -1).astype(float))
    g, h = np.nonzero(matrix(guests) @ matrix(homes).T >= similarity)
    nodes_g, nodes_h = guests["node"].to_numpy()[g], homes["node"].to_numpy()[h]
    guest_home = guests["home"].to_numpy()[g]
    twice = (np.stack(homes["cells"].to_numpy())[h] == guest_home[:, None]).any(axis=1)
    counts = (nodes_g != nodes_h) & (~twice | (nodes_g < nodes_h))
    g, h, nodes_g, nodes_h = g[counts], h[counts], nodes_g[counts], nodes_h[counts]
    nodes, at = np.unique(np.concatenate([nodes_g, nodes_h]), return_inverse=True)
    a, b = at[: len(g)], at[len(g) :]
    number = np.bincount(a, homes["n"].to_numpy()[h], len(nodes)) + np.bincount(b, guests["n"].to_numpy()[g], len(nodes))
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        further = root.copy()
        np.minimum.at(further, a, low)
        np.minimum.at(further, b, low)
        if (further == root).all():
            return pd.DataFrame({"node": nodes, "links": number.astype(np.int64), "root": nodes[root]})
        root = further
