"""Nearest neighbours of vectors through cross-polytope hashing.

A table turns unit vectors at random and assigns each to the nearest signed axis;
some turns after each other make a cell.  Every vector lies in one cell per table.
A query visits its own cells and those that were nearly nearest, and is compared
exactly with all that lies there.

How far a query reaches is measured, not guessed: some queries are first compared
with every row, and the reach is what finds the wanted share of their neighbours.
Where hashing can't tell neighbours apart, queries thus reach most cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from buildmeter.session import saved

CELL_ROWS, BLOCK_ROWS = 2000, 4096
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PolytopeTables:
    """Random signs (table, turn, round, component) and the axes of each turn."""

    signs: np.ndarray
    axes: int

    def sides(self, vectors: np.ndarray) -> np.ndarray:
        """Components of the turned unit vectors along the axes and against them,
        by table, turn, vector and side."""
        units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        units = np.pad(units, ((0, 0), (0, self.signs.shape[-1] - units.shape[1])))
        turned = np.array([[_turned(units, rounds)[:, : self.axes] for rounds in turns] for turns in self.signs])
        return np.concatenate([turned, -turned], axis=-1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        nearest = self.sides(vectors).argmax(axis=-1)
        return np.tensordot(nearest, self._places(), (1, 0)).T

    def gaps(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """By how much each query misses the cells in the same row, in the table
        where it misses least."""
        missed = _missed(self.sides(queries))
        sides = cells.T[:, None] // self._places()[:, None] % (2 * self.axes)
        return np.take_along_axis(missed, sides[..., None], -1)[..., 0].sum(axis=1).min(axis=0)

    def visits(self, queries: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, table and cell of every cell that a query misses by at most ``reach``."""
        found = []
        for table, turns in enumerate(_missed(self.sides(queries))):
            query, cell, gap = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.zeros(len(queries))
            for place, missed in zip(self._places(), turns):
                further = gap[:, None] + missed[query]
                at, side = np.nonzero(further <= reach)
                query, cell, gap = query[at], cell[at] + side * place, further[at, side]
            found.append((query, np.full(len(query), table), cell))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _places(self) -> np.ndarray:
        return (2 * self.axes) ** np.arange(self.signs.shape[1], dtype=np.int64)


def polytope_tables(rows: int, width: int, tables: int) -> PolytopeTables:
    """Tables with about ``CELL_ROWS`` of all ``rows`` to a cell."""
    padded = 1 << int(width - 1).bit_length()
    cells, turns = max(2, rows / CELL_ROWS), 1
    while (2 * padded) ** turns < cells:
        turns += 1
    signs = np.random.default_rng(11).choice([-1.0, 1.0], (tables, turns, 3, padded))
    return PolytopeTables(signs, min(padded, int(np.ceil(cells ** (1 / turns) / 2))))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95, tables: int = 2, measured_queries: int = 300
) -> DataFrame:
    """The ``k`` nearest other rows of every row of ``vectors(vec_id, embedding)``
    for which ``is_query`` holds: ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the Euclidean distance in double precision.  Ties go to the smaller
    ``vec_id``.

    All rows are candidates.  About ``recall`` of the true neighbours are found, as
    measured on at most ``measured_queries`` queries; a query that found fewer than
    ``k`` reaches further until it has them or has seen every row.  Rows take no part
    without a ``vec_id`` or with an embedding that is null, all zero or holds null or
    non-finite components.  A shorter embedding counts as padded with zeros.  Rows
    that share a ``vec_id`` are one candidate, as near as the nearest of them.  An
    empty table gives an empty result; other columns are ignored."""
    sound = (
        F.col("vec_id").isNotNull()
        & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )  # NaN is greater than infinity
    rows = vectors.where(sound).select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    number = "f8" if isinstance(vectors.schema["embedding"].dataType.elementType, DoubleType) else "f4"
    index = polytope_tables(total, width, tables)
    reach = _measured_reach(rows, index, width, k, recall, measured_queries)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch["embedding"], width)
                packed = [v.tobytes() for v in matrix.astype(number)]
                yield batch[["vec_id", "asks"]].assign(vector=packed, cells=list(index.cells(matrix)))

    placed = saved(rows.mapInPandas(place, "vec_id long, asks boolean, vector binary, cells array<long>"), "hashed-vectors")
    homes = placed.select("vec_id", "vector", F.posexplode("cells").alias("table", "cell"))
    sizes = homes.groupBy("table", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    homes = _packed(
        homes.join(sizes, ["table", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")), ["table", "cell", "block"], "home"
    )
    asking, found = placed.where("asks"), None
    while True:
        more = saved(_compared(homes, _guests(asking, index, reach, width, number), sizes, width, number, k), "near-vectors")
        found = more if found is None else found.unionByName(more)
        full = more.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= k)
        asking = asking.join(full.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
        if reach >= 4 * index.signs.shape[1] or asking.isEmpty():  # no side is missed by more than 2
            break
        reach = max(4 * reach, 0.1)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _measured_reach(rows: DataFrame, index: PolytopeTables, width: int, k: int, recall: float, queries: int) -> float:
    """The reach that finds ``recall`` of the neighbours of some queries."""
    sample = rows.where("asks").orderBy(F.xxhash64("vec_id"), "vec_id").limit(queries).toPandas()
    if sample.empty:
        return 0.0
    ids, asked = sample["vec_id"].to_numpy(), _matrix(sample["embedding"], width)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame()
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch["embedding"], width)
                query, row, score = _nearest(ids, asked, batch["vec_id"].to_numpy(), matrix, k)
                gaps = index.gaps(asked[query], index.cells(matrix)[row])
                near = pd.DataFrame({"query": query, "vec_id": batch["vec_id"].to_numpy()[row], "score": score, "gap": gaps})
                best = pd.concat([best, near]).sort_values(["query", "score", "vec_id"]).groupby("query").head(k)
        yield best

    near = rows.mapInPandas(compare, "query int, vec_id long, score double, gap double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    gaps = near.withColumn("rank", rank).where(F.col("rank") <= k).select("gap").toPandas()["gap"]
    return float(np.quantile(gaps, recall, method="higher")) if len(gaps) else 0.0


def _guests(asking: DataFrame, index: PolytopeTables, reach: float, width: int, number: str) -> DataFrame:
    """Queries with the cells they visit."""

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch[start : start + 256]
                query, table, cell = index.visits(_unpacked(part["vector"], width, number), reach)
                yield part.iloc[query].assign(table=table, cell=cell)

    return asking.select("vec_id", "vector").mapInPandas(visit, "vec_id long, vector binary, table int, cell long")


def _compared(homes: DataFrame, guests: DataFrame, sizes: DataFrame, width: int, number: str, k: int) -> DataFrame:
    """The ``k`` nearest rows of each query in each block that it visits."""
    guests = guests.join(sizes, ["table", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = ["table", "cell", "block"]
    many = guests.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("groups"))
    grouped = guests.join(many, key).withColumn("group", F.pmod(F.xxhash64("vec_id"), "groups"))
    pairs = homes.join(_packed(grouped, [*key, "group"], "guest"), key)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for guest_ids, guest, home_ids, home in batch.itertuples(index=False):
                query, row, score = _nearest(guest_ids, _unpacked(guest, width, number), home_ids, _unpacked(home, width, number), k)
                yield pd.DataFrame({"query_id": guest_ids[query], "vec_id": home_ids[row], "score": score})

    return pairs.select("guest_ids", "guest_vectors", "home_ids", "home_vectors").mapInPandas(compare, FOUND)


def _packed(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    packed = rows.groupBy(*key).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    return packed.select(*key, F.col("rows.vec_id").alias(f"{name}_ids"), F.col("rows.vector").alias(f"{name}_vectors"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _unpacked(vectors, width: int, number: str) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), number).reshape(-1, width).astype(float)


def _missed(sides: np.ndarray) -> np.ndarray:
    return (sides.max(axis=-1, keepdims=True) - sides) ** 2


def _turned(units: np.ndarray, rounds: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform."""
    n, width = units.shape
    for signs in rounds:
        units, half = units * signs, 1
        while half < width:
            pairs = units.reshape(n, -1, 2, half)
            units = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
            half *= 2
        units /= np.sqrt(width)
    return units


def _nearest(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int):
    """Query index, row index and distance of the ``k`` nearest rows of each query,
    nearest first.  Squared lengths make a short list; distances on it are exact."""
    squares = (rows**2).sum(axis=1)
    rough = squares - 2 * queries @ rows.T
    slack = 1e-9 * ((queries**2).sum(axis=1) + squares.max())
    rough[query_ids[:, None] == row_ids] = np.inf
    repeated = len(np.unique(row_ids)) < len(row_ids)
    found = []
    for i, gaps in enumerate(rough):
        limit = np.inf if repeated or len(gaps) <= k else np.partition(gaps, k - 1)[k - 1] + slack[i]
        near = np.flatnonzero((gaps <= limit) & (gaps < np.inf))
        away = rows[near] - queries[i]
        score = np.sqrt(np.einsum("ij,ij->i", away, away))
        order = np.lexsort((row_ids[near], score))
        if repeated:
            order = order[np.sort(np.unique(row_ids[near][order], return_index=True)[1])]
        found.append((np.full(min(k, len(order)), i), near[order[:k]], score[order[:k]]))
    return tuple(np.concatenate(x) for x in zip(*found))
