"""Near-duplicate texts: word shingles, MinHash signatures and a Hamming join.

Texts are linked when the Jaccard similarity of their shingle sets reaches a
threshold.  A signature holds 64 MinHash symbols of 14 bits, cut into 16
chunks.  Two signatures that differ in at most 31 symbols have a chunk with at
most one difference (pigeonhole), so every chunk is indexed once per symbol
left out, and such pairs always meet under a common key.  At a similarity of
0.75 a pair differs in more than 31 symbols about once in 100,000 pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildmeter.llm.components import connected_components
from buildmeter.llm.shingles import mixed, shingle_codes
from buildmeter.session import saved

CHUNKS, LANES = 16, 4
MOST_DIFFERENT = 2 * CHUNKS - 1
BLOCK_ROWS = 512
_SEEDS = np.random.default_rng(11).integers(0, 2**64, (2, CHUNKS * LANES), dtype=np.uint64)
# Symbols have 14 bits in lanes of 16: adding 14 ones sets the 15th bit of a lane unless it was zero.
_ONES, _CARRIES = 0x3FFF3FFF3FFF3FFF, 0x4000400040004000


def signature(codes: np.ndarray) -> np.ndarray:
    """16 longs, each with the low 14 bits of four minima."""
    least = np.full(CHUNKS * LANES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(codes), 4096):
        part = (codes[i : i + 4096, None] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint64(1))
        least = np.minimum(least, part.min(axis=0))
    return (mixed(least) & np.uint64(0x3FFF)).astype(np.uint16).view(np.int64)


def text_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row: ``doc_id``, ``text_code`` (a hash of the text), ``n_shingles``,
    ``node`` (a 64-bit code of the shingle set, null when it is empty) and the
    signature ``sig``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                codes = shingle_codes(text, words)
                if len(codes):
                    both = np.array([codes.sum(), np.bitwise_xor.reduce(codes), len(codes)], np.uint64)
                    node = mixed(mixed(mixed(both[:1]) ^ both[1:2]) ^ both[2:]).view(np.int64)[0]
                    rows.append((len(codes), node, signature(codes)))
                else:
                    rows.append((0, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "node", "sig"])
            out["node"] = pd.array([r[1] for r in rows], "Int64")
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(object))
            out.insert(1, "text_code", batch["text_code"])
            yield out

    coded = docs.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
    return coded.mapInPandas(run, "doc_id long, text_code long, n_shingles long, node long, sig array<long>")


def texts_of(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """``(node, text)`` for ``holders(node, doc_id, text_code)``: the text of one
    row with that id and code.  Equal texts without an id are looked up once."""
    coded = docs.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
    named = coded.join(holders, ["doc_id", "text_code"]).select("node", "text")
    unnamed = coded.where("doc_id is null").select("text", "text_code").distinct()
    return named.unionByName(unnamed.join(holders.where("doc_id is null"), "text_code").select("node", "text"))


def chunk_keys(sig: Column) -> Column:
    """Keys of a signature: each chunk with each one of its symbols blanked."""
    keys = []
    for chunk in range(CHUNKS):
        for lane in range(LANES):
            kept = ~(0xFFFF << (16 * lane)) & ((1 << 64) - 1)
            kept -= (1 << 64) if kept >> 63 else 0
            keys.append(F.xxhash64(F.lit(chunk * LANES + lane), sig[chunk].bitwiseAND(F.lit(kept))))
    return F.array(*keys)


def differing(a: Column, b: Column) -> Column:
    """In how many of their symbols two signatures differ."""
    total = F.lit(0)
    for chunk in range(CHUNKS):
        carried = a[chunk].bitwiseXOR(b[chunk]) + F.lit(_ONES)
        total = total + F.bit_count(carried.bitwiseAND(F.lit(_CARRIES)))
    return total


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` of nodes whose full shingle sets have at least
    ``percent`` hundredths of their union in common."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["text_a"], batch["text_b"]):
                x, y = shingle_codes(one, words), shingle_codes(other, words)
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[keep, ["a", "b"]]

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(run, "a long, b long")


def in_blocks(rows: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Applies ``compare`` to every two blocks of rows with the same ``main``, and
    to each block with itself.  A block has about ``BLOCK_ROWS`` rows at most."""
    counts = rows.groupBy("main").agg(F.count("*").alias("n")).where("n > 1")
    packs = saved(
        rows.join(counts, "main")
        .groupBy("main", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK_ROWS)).alias("block"))
        .agg(F.collect_list(F.struct(*rows.columns)).alias("rows")),
        "blocks",
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, other in zip(batch["one"], batch["other"]):
                first = pd.DataFrame(list(one))
                yield compare(first, first if other is None else pd.DataFrame(list(other)))

    own = packs.select(F.col("rows").alias("one"), F.lit(None).cast(packs.schema["rows"].dataType).alias("other"))
    side = lambda name: packs.select("main", F.col("block").alias(f"{name}_block"), F.col("rows").alias(name))
    pairs = side("one").join(side("other"), "main").where("one_block < other_block").select("one", "other")
    return own.unionByName(pairs).mapInPandas(run, schema)


def _nodes_with_close_partners(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """The rows that have a partner of another part at a signature distance that
    similar sets may have."""
    x, y = (np.stack(part["sig"].to_numpy()).astype(np.int64).view(np.uint16) for part in (one, other))
    apart = np.zeros((len(x), len(y)), np.uint8)
    for i in range(x.shape[1]):
        apart += x[:, i, None] != y[:, i]
    close = (apart <= MOST_DIFFERENT) & (one["part"].to_numpy()[:, None] != other["part"].to_numpy())
    return pd.concat([one[close.any(axis=1)], other[close.any(axis=0)]])[["main", "node", "part"]]


def _links_between_parts(one: pd.DataFrame, other: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """One link for every two parts with similar sets.  Common shingles are
    counted by multiplying incidence matrices, some columns at a time."""
    sets = [shingle_codes(t, words) for part in (one, other) for t in part["text"]]
    sizes = np.array([len(s) for s in sets])
    found, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    row, place = np.repeat(np.arange(len(sets)), sizes)[place >= 0], place[place >= 0]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    common, n = np.zeros((len(one), len(other)), np.float32), len(one)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 8192):
        a, b = np.searchsorted(place, (start, start + 8192))
        held = np.zeros((len(sets), 8192), np.float32)
        held[row[a:b], place[a:b] - start] = 1
        common += held[:n] @ held[n:].T
    union = sizes[:n, None] + sizes[n:] - common
    parts = one["part"].to_numpy(), other["part"].to_numpy()
    a, b = np.nonzero((100 * common >= percent * union) & (parts[0][:, None] != parts[1]))
    _, first = np.unique(np.stack([parts[0][a], parts[1][b]], axis=1), axis=0, return_index=True)
    return pd.DataFrame({"a": one["node"].to_numpy()[a[first]], "b": other["node"].to_numpy()[b[first]]})


def _open_rows(members: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of keys whose nodes lie in several components: ``key``,
    ``node``, ``sig``, its component ``part`` and the key's largest, ``main``."""
    groups = connected_components(links)
    placed = members.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part"))
    split = (
        placed.groupBy("key", "part").count()
        .groupBy("key").agg(F.max(F.struct("count", "part")).alias("main"), F.count("*").alias("parts"))
        .where("parts > 1").select("key", F.col("main.part").alias("main"))
    )
    return saved(placed.join(split, "key").join(nodes.select("node", "sig"), "node"), "open-keys")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` reachable over links) and ``kept``
    (whether it is that document).

    Equal sets are one node.  The nodes under a common key are first compared
    with the smallest of them, then, where that leaves several components, with
    a member drawn from the largest.  Nodes that are still in different
    components are compared all with all, but in blocks: first their signatures,
    then the full sets of those that have a close partner.  Pairs never become
    rows, and no link between components is missed.

    A null or wordless text is linked with nothing.  Rows without ``doc_id``
    take part, but never name a component.  Other columns are ignored."""
    rows = saved(text_sets(docs, words), "shingle-sets")
    nodes = saved(
        rows.where("node is not null").groupBy("node").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_code")).alias("holder"), F.first("sig").alias("sig")
        ).select("node", "holder.doc_id", "holder.text_code", "sig"),
        "signatures",
    )
    keyed = nodes.select("node", F.explode(chunk_keys(F.col("sig"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = saved(keyed.join(shared.drop("n"), "key"), "shared-keys")

    sig = lambda name: nodes.select(F.col("node").alias(name), F.col("sig").alias(f"sig_{name}"))
    close = differing(F.col("sig_a"), F.col("sig_b")) <= MOST_DIFFERENT
    first = saved(
        members.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
        .join(sig("a"), "a").join(sig("b"), "b").where(close).select("a", "b"),
        "candidates",
    )
    wanted = members.select("node").distinct().join(nodes.select("node", "doc_id", "text_code"), "node")
    texts = saved(texts_of(docs, wanted), "candidate-texts")
    links = saved(similar_pairs(first, texts, words, percent), "links")

    open_rows = _open_rows(members, nodes, links)
    drawn = open_rows.where("part = main").groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "node"), "node", "sig")).alias("drawn"))
    second = saved(
        open_rows.where("part != main").select("key", F.col("node").alias("a"), F.col("sig").alias("sig_a"))
        .join(drawn.select("key", F.col("drawn.node").alias("b"), F.col("drawn.sig").alias("sig_b")), "key").where(close)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(first, ["a", "b"], "left_anti"),
        "candidates",
    )
    links = links.unionByName(saved(similar_pairs(second, texts, words, percent), "links"))

    open_rows = _open_rows(members, nodes, links)
    near = in_blocks(open_rows.select("main", "node", "part", "sig").distinct(), _nodes_with_close_partners, "main long, node long, part long")
    suspects = saved(near.distinct().join(texts.select("node", "text"), "node"), "suspects")
    compare = lambda one, other: _links_between_parts(one, other, words, percent)
    links = links.unionByName(saved(in_blocks(suspects, compare, "a long, b long").distinct(), "links"))
    groups = connected_components(links)

    ids = nodes.select("node", "doc_id").join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("part"))
    names = ids.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    named = ids.join(names, "part").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        rows.select("doc_id", "n_shingles", "node")
        .join(named, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
