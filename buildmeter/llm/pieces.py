"""Encoding texts into vocabulary pieces, and decoding them again.

A text's segmentations are the paths of a lattice of vocabulary pieces, each
with the product of its pieces' probabilities.  Perturbed search draws the best
few without replacement: every set of paths that branch off together has a
Gumbel-perturbed bound, and the set with the highest bound is opened next.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildmeter.llm.shingles import mixed

_CHUNKS = re.compile("▁*+[^▁\n]++|\n|▁+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SUB_BATCH_CHARS = 200_000


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback.

    Piece scores of a merge vocabulary are ranks; probabilities fall with the
    rank by Zipf's law, to the power ``sharpness``."""

    def __init__(self, model_proto: bytes, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.byte_ids = np.array([i for i in ids if model.is_byte(i)], np.int32)
        whole = [i for i in ids if not model.is_byte(i)]
        self.text = {i: model.id_to_piece(i) for i in whole}
        ranks = np.array([-model.get_score(i) for i in whole]) + 10.0
        weights = -np.log(ranks)
        rare = weights.min() - 1.0
        norm = np.log(np.exp(weights).sum() + 256 * np.exp(rare))
        self.byte_score = sharpness * (rare - norm)
        self.ids, self.scores = np.array(whole, np.int32), sharpness * (weights - norm)
        self._build_trie([self.text[i] for i in whole])
        spelled = [self.text.get(i, "").replace("▁", " ").encode("utf-8") for i in range(len(model))]
        for value, i in enumerate(self.byte_ids.tolist()):
            spelled[i] = bytes([value])
        self.width = np.array([len(x) for x in spelled])
        self.offset = np.cumsum(self.width) - self.width
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)

    def _build_trie(self, texts: list[str]) -> None:
        """A prefix tree of all pieces in flat arrays.  The child of ``node`` by a
        character is ``base[node]`` plus the character's ``letter``, provided that
        ``parent`` of that place is ``node``; ``piece`` is the place of the piece
        that ends at a node, or -1."""
        lengths = np.array([len(t) for t in texts])
        self.longest = int(lengths.max())
        points = np.array(texts).view(np.uint32).reshape(len(texts), -1)
        alphabet = np.unique(points[points > 0])
        self.letter = np.zeros(0x110000, np.int64)
        self.letter[alphabet] = np.arange(1, len(alphabet) + 1)
        # Nodes are numbered level by level; the root is 0.
        above, letters, node, nodes = [], [], np.zeros(len(texts), np.int64), 1
        for n in range(self.longest):
            longer = np.flatnonzero(lengths > n)
            keys, child = np.unique(node[longer] * (len(alphabet) + 1) + self.letter[points[longer, n]], return_inverse=True)
            above.append(keys // (len(alphabet) + 1))
            letters.append(keys % (len(alphabet) + 1))
            node[longer] = nodes + child
            nodes += len(keys)
        above, letters = np.concatenate(above), np.concatenate(letters)
        children = np.bincount(above, minlength=nodes)
        first = np.searchsorted(above, np.arange(nodes))
        # Nodes with several children look for room in turn, the largest first; the others fit into any gap.
        room, low, window = 2 * nodes + 2 * len(alphabet), 1, np.arange(64)[:, None]
        taken, base = np.zeros(room + 64 * nodes, bool), np.zeros(nodes, np.int64)
        # Unknown characters lead from the root to place 1, a node without piece and children.
        base[0] = 1
        taken[:2] = taken[1 + letters[: children[0]]] = True
        children[0] = 0
        several = np.flatnonzero(children > 1)
        for i in several[np.argsort(-children[several], kind="stable")].tolist():
            own = letters[first[i] : first[i] + children[i]]
            while (full := taken[low + window + own].any(axis=1)).all():
                low += len(window)
            base[i] = low + int(full.argmin())
            taken[base[i] + own] = True
        single = np.flatnonzero(children == 1)
        base[single] = np.flatnonzero(~taken)[len(alphabet) : len(alphabet) + len(single)] - letters[first[single]]
        place = np.append(0, base[above] + letters)
        size = int(max(place.max(), base.max())) + len(alphabet) + 1
        self.base, self.parent, self.piece = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
        self.base[place], self.parent[place[1:]], self.piece[place[node]] = base, place[above], np.arange(len(texts))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids.  ``▁`` stands for a space, so that
        character itself comes back as one."""
        width = self.width[ids]
        skipped = self.offset[ids] - np.cumsum(width) + width
        spelled = self.spelled[np.repeat(skipped, width) + np.arange(width.sum())]
        return spelled.tobytes().decode("utf-8", "replace").replace("▁", " ")[1:]


@lru_cache(maxsize=2)
def vocabulary(model_proto: bytes, sharpness: float) -> Vocabulary:
    return Vocabulary(model_proto, sharpness)


class Lattice:
    """The lattices of distinct chunks of text, side by side.

    A vertex is a place between characters.  Vertices are numbered by place, then
    by chunk, longer chunks first.  The edges into a vertex lie together, shorter
    pieces first, each with its share of the probability of all ways to get there."""

    def __init__(self, chunks: list[str], vocab: Vocabulary):
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        by_length = np.argsort(-lengths, kind="stable")
        chars = np.frombuffer("".join([chunks[i] for i in by_length.tolist()]).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.first = np.empty(len(chunks), np.int64)
        self.first[by_length] = np.arange(len(chunks))
        # How many chunks reach each place, and the first vertex there.
        reach = len(chunks) - np.append(0, np.cumsum(np.bincount(lengths)))[:-1]
        level = np.append(0, np.cumsum(reach))
        self.last = level[lengths] + self.first
        vertices, ordered = int(level[-1]), lengths[by_length]
        place = np.arange(len(chars)) - np.repeat(np.cumsum(ordered) - ordered, ordered)
        char = np.zeros(vertices, np.uint32)
        char[level[place] + np.repeat(np.arange(len(chunks)), ordered)] = chars
        ended = np.zeros(vertices, bool)
        ended[self.last] = True
        letter, after = vocab.letter[char], np.arange(vertices) + np.repeat(reach, reach)
        letter[ended] = 0

        # One edge of a single character leads into every vertex but the first ones; longer pieces follow.
        begun, end = np.flatnonzero(~ended), np.arange(len(chunks), vertices)
        at, node = begun, vocab.base[0] + letter[begun]
        single = vocab.piece[node]
        self.size = np.ones(vertices, np.int64)
        self.size[: len(chunks)] = 0
        found = []
        for _ in range(1, vocab.longest):
            child = vocab.base[node] + letter[end]
            longer = np.flatnonzero(vocab.parent[child] == node)
            at, end, node = at[longer], after[end[longer]], child[longer]
            piece = vocab.piece[node]
            hit = np.flatnonzero(piece >= 0)
            into = end[hit]
            before = self.size[into]
            found.append((at[hit], into, piece[hit], before))
            self.size[into] = before + 1
        self.begin = np.cumsum(self.size) - self.size
        edges = int(self.size.sum())
        self.source, slot = np.empty(edges, np.int64), np.empty(edges, np.int64)
        self.source[self.begin[len(chunks) :]], slot[self.begin[len(chunks) :]] = begun, single
        longer = []
        for source, into, piece, before in found:
            edge = self.begin[into] + before
            self.source[edge], slot[edge] = source, piece
            longer.append((edge, into))
        self.piece, score = vocab.ids[slot], vocab.scores[slot]
        strange = np.flatnonzero(slot < 0)
        unknown = char[self.source[strange]].astype(np.int64)
        self.piece[strange] = np.where(unknown < 0x80, vocab.byte_ids[np.minimum(unknown, 0x7F)], -1 - unknown)
        score[strange] = (1 + (unknown > 0x7F) + (unknown > 0x7FF) + (unknown > 0xFFFF)) * vocab.byte_score

        alpha, log_way = np.zeros(vertices), np.empty(edges)
        bounds = np.append(self.begin, edges)[level].tolist()
        for a, b, c, d in zip(bounds[1:], bounds[2:], level[1:].tolist(), level[2:].tolist()):
            log_way[a:b] = alpha[self.source[a:b]] + score[a:b]
            alpha[c:d] = np.logaddexp.reduceat(log_way[a:b], self.begin[c:d] - a)
        self.log_share = np.minimum(log_way - np.repeat(alpha, self.size), 0.0)
        # The likeliest edge into each vertex, the first of equals; the shares of the others are kept beside it.
        self.other_share = np.exp(self.log_share)
        self.top, self.top_share = self.begin.copy(), np.ones(vertices)
        several = np.flatnonzero(self.size > 1)
        self.top_share[several] = self.other_share[self.begin[several]]
        for edge, into in longer:
            share = self.other_share[edge]
            better = np.flatnonzero(share > self.top_share[into])
            edge, into = edge[better], into[better]
            self.top[into], self.top_share[into] = edge, share[better]
        self.other_share[self.top[several]] = 0.0

    def draw(self, vertex: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """An edge into each vertex, by its share."""
        edges, share = self.top[vertex], self.top_share[vertex]
        other = np.flatnonzero(uniform >= share)
        if len(other):
            share, into = share[other], vertex[other]
            edge = self.begin[into]
            last = edge + self.size[into] - 1
            left = np.minimum(uniform[other] - share, (1 - 1e-6) * (1 - share)) - self.other_share[edge]
            while (more := (left >= 0) & (edge < last)).any():
                edge += more
                left -= self.other_share[edge] * more
            edges[other] = edge
        return edges

    def target(self, edge: int) -> int:
        return int(np.searchsorted(self.begin, edge, side="right")) - 1

    def into(self, vertex: int) -> range:
        return range(self.begin[vertex], self.begin[vertex] + self.size[vertex])


def _uniforms(seeds: np.ndarray, step: int) -> np.ndarray:
    skip = np.uint64((step + 1) * int(_BASE) & (2**64 - 1))
    return (mixed(seeds + skip) >> np.uint64(11)) / float(1 << 53)


def _draw_paths(lattice: Lattice, chunks: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A path through each chunk: its edges from the last to the first, and
    where each chunk's edges start."""
    active, vertex, steps = np.arange(len(chunks)), lattice.last[chunks], []
    while len(active):
        edges = lattice.draw(vertex, _uniforms(seeds[active], len(steps)))
        steps.append((active, edges))
        vertex = lattice.source[edges]
        more = vertex > lattice.first[chunks[active]]
        active, vertex = active[more], vertex[more]
    counts = np.zeros(len(chunks), np.int64)
    for i, (rows, _) in enumerate(steps, 1):
        counts[rows] = i
    starts = np.append(0, np.cumsum(counts))
    out = np.empty(starts[-1], np.int64)
    for i, (rows, edges) in enumerate(steps):
        out[starts[rows] + i] = edges
    return out, starts


def _search(lattice: Lattice, chunks: np.ndarray, draws: list, rng: np.random.Generator) -> tuple[list[tuple], float]:
    """Distinct paths through a row's chunks by falling perturbed score, each as
    edges (chunk by chunk, last edge first), where the chunks start in them, and
    log probability; and the perturbed score of the best path left out.

    ``draws`` are independent full paths.  Path ``n`` follows an earlier one up
    to where it branches off, and draw ``n`` after the chunk where it does."""
    heap, serial, found = [(np.log(rng.exponential()), 0, 0.0, None, 0, frozenset())], 0, []
    for path, starts in draws:
        if not heap:
            break
        bound, _, before, parent, branch, closed = heapq.heappop(heap)
        if parent:
            old, old_starts = parent
            chunk = int(np.searchsorted(old_starts, branch, side="right")) - 1
            vertex = lattice.last[chunks[chunk]] if branch == old_starts[chunk] else lattice.source[old[branch - 1]]
            options = [e for e in lattice.into(vertex) if e not in closed]
            upto = np.cumsum(np.exp(lattice.log_share[options]))
            head = [options[np.searchsorted(upto / upto[-1], rng.random(), side="right")]]
            while (vertex := lattice.source[head[-1]]) > lattice.first[chunks[chunk]]:
                head.append(int(lattice.draw(np.array([vertex]), rng.random(1))[0]))
            rest = starts[chunk + 1]
            path = np.concatenate([old[:branch], np.array(head, np.int64), path[rest:]])
            starts = np.concatenate([old_starts[: chunk + 1], starts[chunk + 1 :] + (branch + len(head) - rest)])
        log_share = lattice.log_share[path]
        found.append((path, starts, float(log_share.sum())))
        # Where the next paths can branch off: at each edge of this one, over another edge into its vertex.
        shut = closed | {int(path[branch])}
        wait = rng.exponential(size=len(path) - branch)
        # As many as there are paths still to draw, and the best one left out.
        most, near = len(draws) - len(found) + 1, 200
        while True:
            own = log_share[branch : branch + near]
            others = 0.0 - np.expm1(own)
            if closed:
                others[0] = np.exp(lattice.log_share[[e for e in lattice.into(lattice.target(path[branch])) if e not in shut]]).sum()
            upto = before + np.cumsum(own)
            reached = upto - own
            with np.errstate(divide="ignore"):
                delay = np.log(wait[:near] / others) - reached
                most = min(most, len(delay))
                best = np.argpartition(delay, most - 1)[:most].tolist() if most > 1 else [int(delay.argmin())]
                # Edges further on are reached so rarely that they seldom matter; if one may, all are looked at.
                if near >= len(wait) or delay[best].max() < np.log(wait[near:].min()) - upto[-1]:
                    break
            near = len(wait)
        for i in best:
            if others[i] > 0:
                serial += 1
                sealed = shut if i == 0 else frozenset([int(path[branch + i])])
                heapq.heappush(heap, (np.logaddexp(bound, delay[i]), serial, reached[i], (path, starts), branch + i, sealed))
    return found, -heap[0][0] if heap else -np.inf


def _ids(lattice: Lattice, paths: list[tuple[np.ndarray, np.ndarray]], vocab: Vocabulary) -> list[np.ndarray]:
    """Piece ids of each path in reading order; unknown characters become their bytes."""
    lengths = np.concatenate([starts[1:] - starts[:-1] for _, starts in paths])
    edges = np.concatenate([path for path, _ in paths])
    ends = np.cumsum(lengths)
    pieces = lattice.piece[edges[np.repeat(2 * ends - lengths - 1, lengths) - np.arange(len(edges))]]
    bounds = np.cumsum([len(path) for path, _ in paths])
    strange = np.flatnonzero(pieces < 0)
    if len(strange):
        spelled = [vocab.byte_ids[list(chr(-1 - c).encode("utf-8", "surrogatepass"))] for c in pieces[strange].tolist()]
        extra = np.array([len(x) - 1 for x in spelled])
        out = np.repeat(pieces, 1 + np.bincount(strange, extra, minlength=len(pieces)).astype(np.int64))
        out[out < 0] = np.concatenate(spelled)
        pieces, bounds = out, bounds + np.append(0, np.cumsum(extra))[np.searchsorted(strange, bounds)]
    return np.split(pieces, bounds[:-1])


def _chunks(text: str) -> list[str]:
    """A text cut before each run of spaces and around each line end."""
    marked = "▁" + text.replace(" ", "▁")
    if "▁▁" in marked:
        return _CHUNKS.findall(marked)
    return list(filter(None, marked.replace("▁", " ▁").replace("\n", " \n ").split(" ")))


def sample_segmentations(keys: list[int], texts: list[str], vocab: Vocabulary, samples: int, seed: int) -> list[tuple]:
    """Per text up to ``samples`` distinct segmentations: ``(text number, rank,
    ids, log probability, log inclusion score)``."""
    parts = [_chunks(t) if t else [] for t in texts]
    counts = np.array([len(p) for p in parts])
    bounds = np.append(0, np.cumsum(counts))
    number = defaultdict()
    number.default_factory = number.__len__
    chunks = np.fromiter(map(number.__getitem__, chain.from_iterable(parts)), np.int64, bounds[-1])
    if not len(chunks):
        return [(row, 1, np.empty(0, np.int32), 0.0, 0.0) for row in range(len(texts))]
    lattice = Lattice(list(number), vocab)
    row_seeds = mixed(np.array([(k ^ seed) & (2**64 - 1) for k in keys], np.uint64))
    place = np.arange(len(chunks)) - np.repeat(bounds[:-1], counts)
    seeds = mixed(np.repeat(row_seeds, counts) ^ (place.astype(np.uint64) * _BASE))
    draws = [_draw_paths(lattice, chunks, mixed(seeds + np.uint64(n + 1))) for n in range(samples)]
    generators = [np.random.default_rng(s) for s in row_seeds.tolist()]
    out, paths = [], []
    for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if a == b:
            out.append((row, 1, 0.0, 0.0))
            paths.append((np.empty(0, np.int64), np.zeros(1, np.int64)))
            continue
        own = [(edges[starts[a] : starts[b]], starts[a : b + 1] - starts[a]) for edges, starts in draws]
        found, threshold = _search(lattice, chunks[a:b], own, generators[row])
        for rank, (path, starts, score) in enumerate(found, 1):
            gap = min(score - threshold, 700.0)
            inclusion = gap if gap < -30 else float(np.log(-np.expm1(-np.exp(gap))))
            out.append((row, rank, score, inclusion))
            paths.append((path, starts))
    return [(row, rank, ids, *scores) for (row, rank, *scores), ids in zip(out, _ids(lattice, paths, vocab))]


def encoded(docs: DataFrame, model_file: str, samples: int = 2, sharpness: float = 1.0, seed: int = 29) -> DataFrame:
    """Samples segmentations of ``docs(doc_id, text)`` without replacement: rows
    ``doc_id``, ``rank``, ``n_pieces``, ``log_probability``, ``log_inclusion``
    (log of the chance to be among the samples, given the best path left out),
    ``ids``, ``decoded_sha256`` of the text that the ids spell, and ``restored``,
    whether that is the document's text (null as empty).

    Draws depend on ``doc_id`` and text alone, not on partitions.  A text with
    fewer segmentations gives them all; an empty or null one has the empty one.
    The model is read once, where the job is defined, and sent along."""
    with open(model_file, "rb") as file:
        proto = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(proto, sharpness)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(ends // _SUB_BATCH_CHARS)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ends)]):
                if start == end:
                    continue
                doc_ids, texts = (column.slice(start, end - start) for column in batch.columns)
                texts = [t or "" for t in texts.to_pylist()]
                found = sample_segmentations(doc_ids.fill_null(-1).to_pylist(), texts, vocab, samples, seed)
                row, rank, ids, log_probability, log_inclusion = zip(*found)
                # Decoded here, where the vocabulary is loaded; a second pass would hold it and the ids twice.
                spelled = [vocab.decode(x) for x in ids]
                lengths = np.array([len(x) for x in ids])
                columns = {
                    "doc_id": doc_ids.take(pa.array(row)),
                    "rank": pa.array(rank, pa.int32()),
                    "n_pieces": pa.array(lengths, pa.int64()),
                    "log_probability": pa.array(log_probability, pa.float64()),
                    "log_inclusion": pa.array(log_inclusion, pa.float64()),
                    "ids": pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), np.concatenate(ids)),
                    "decoded_sha256": pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in spelled]),
                    "restored": pa.array([t == texts[i] for t, i in zip(spelled, row)]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run,
        "doc_id long, rank int, n_pieces long, log_probability double, log_inclusion double, ids array<int>, "
        "decoded_sha256 string, restored boolean",
    )


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """``rows`` with ``ids`` replaced by the ``text`` they spell."""
    with open(model_file, "rb") as file:
        proto = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(proto, 1.0)
        for batch in batches:
            texts = [None if ids is None else vocab.decode(np.asarray(ids)) for ids in batch["ids"]]
            yield batch.drop(columns="ids").assign(text=texts)

    kept = rows.drop("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "ids")
    return kept.mapInPandas(run, f"{fields}, text string")
