"""Neighbour search, source audit and resampling against brute force, on small
rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from buildmeter.llm import nearest
from buildmeter.llm.divergence import source_divergence
from buildmeter.llm.nearest import nearest_vectors, polytope_tables
from buildmeter.llm.resampling import importance_ranks, radix_places
from support import data_dir

VECTORS = "vec_id long, embedding array<double>, score string, cells int"
ODD_VECTORS = [None, [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [float("inf"), 1.0], []]


def _neighbours(vectors, k):
    """Query, rank, id and distance by comparing everything; vectors of one length."""
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    found = []
    for i in np.flatnonzero(ids % 100 == 0):
        away = np.sqrt(((matrix - matrix[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, away)) if j != i][:k]
        found += [(int(ids[i]), rank, int(ids[j]), away[j]) for rank, j in enumerate(order, 1)]
    return found


def test_neighbours_in_small_tables(spark):
    """Ties, repeated rows and fewer candidates than asked for; all is found."""
    rng = random.Random(4)
    sound = [(i, [float(rng.randrange(-2, 3)), 1.0, float(rng.randrange(3))]) for i in range(0, 180, 20)]
    odd = [(1000 + i, v) for i, v in enumerate(ODD_VECTORS)] + [(None, [1.0, 1.0, 1.0]), sound[0], sound[3]]
    table = spark.createDataFrame([(*row, "x", 1) for row in sound + odd], VECTORS)
    for k in (3, 20):
        got = nearest_vectors(table, F.col("vec_id") % 100 == 0, k).collect()
        expected = _neighbours(sound, k)
        assert sorted(r[:3] for r in got) == [row[:3] for row in expected]
        assert np.allclose(sorted(r.score for r in got), sorted(row[3] for row in expected))
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


@pytest.mark.parametrize("copies", [0, 3000])
def test_recall_over_many_cells(spark, monkeypatch, copies):
    """Clustered vectors of unequal lengths in about 100 cells; then with a group of
    near copies that fills several blocks."""
    monkeypatch.setattr(nearest, "CELL_ROWS", (4000 + copies) // 100)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 500)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(200, 20)) * rng.uniform(0.5, 2, (200, 1))
    matrix = centres[rng.integers(0, 200, 4000)] + 0.3 * rng.normal(size=(4000, 20))
    matrix = np.concatenate([matrix, centres[0] + 1e-7 * rng.normal(size=(copies, 20))])
    vectors = [(i, v.tolist()) for i, v in enumerate(matrix)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4)
    got = {(r.query_id, r.vec_id): r.score for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()}
    expected = {(q, v): score for q, _, v, score in _neighbours(vectors, 10)}
    both = got.keys() & expected.keys()
    assert len(got) == len(expected) and len(both) >= 0.9 * len(expected)
    assert all(got[pair] == pytest.approx(expected[pair], rel=1e-9) for pair in both)


def test_cells_are_visited_nearest_first():
    index = polytope_tables(10**7, 10, 2)  # two turns to a cell
    rng = np.random.default_rng(3)
    queries, others = rng.normal(size=(2, 5, 10))
    gaps = index.gaps(queries, index.cells(others))
    for reach, visited in ((0.999, False), (1.001, True)):
        for i in range(5):
            _, table, cell = index.visits(queries[i : i + 1], gaps[i] * reach)
            at_home = set(enumerate(index.cells(others)[i]))
            assert bool(at_home & set(zip(table, cell))) == visited
    assert set(zip(*index.visits(queries, 0.0))) == {(q, t, c) for q, cells in enumerate(index.cells(queries)) for t, c in enumerate(cells)}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _audit(rows, least, top):
    """The audit by its definition: every word of every pair."""
    uses, held, found = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter), set()
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
        uses[lang or ""][source or ""].update(words)
        held[lang or ""].update(set(words))
    difference = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in uses.items():
        kept = [word for word in held[lang] if held[lang][word] >= least]

        def shares(counts):
            total = sum(counts[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 2) // total for w in kept}

        share, whole = {s: shares(counts) for s, counts in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, own in share.items():
            pairs = [(o, sum(difference(own[w], other[w]) for w in kept)) for o, other in share.items() if o != s]
            words = [(w, difference(own[w], whole[w])) for w in kept if sources[s][w] and own[w] > whole[w]]
            for part, items, last in (("pair", pairs, None), ("term", words, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:last]
                found |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


def test_source_audit(spark):
    rng = random.Random(6)
    words = ["the", "The", "été", "naïve", "x1y", "don't", "😀", "b_c"] + [f"{a}{b}" for a in "pqrst" for b in "uvwxyz"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(40)] + [None, "", "1 2 3", "the " * 30_000]
    rows = [(rng.choice(texts), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "z", None])) for _ in range(250)]
    rows += [("", "empty", "a"), (None, "empty", "b"), ("alone " * 3, "single", "a")] + [("common words of many copies", "en", "a")] * 60
    table = spark.createDataFrame([(*row, 5, "x") for row in rows], "text string, lang string, source string, uses int, term string")
    for least, top in ((10, 10), (3, 2)):
        got = [tuple(r) for r in source_divergence(table, least, top).collect()]
        assert len(got) == len(set(got)) and set(got) == _audit(rows, least, top)
    assert source_divergence(table.limit(0)).count() == 0


def _ranks(docs, target, run_words, least, percent):
    """Ranks by the definition; documents as (doc_id, text)."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    corpus, wanted = (Counter(b for bs in rows for b in bs) for rows in ([f[2] for f in found], [features(t)[1] for t in target]))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
    rows = []
    for doc_id, n_words, buckets in found:
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        rows.append((doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= least))
    ranked = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = len(ranked) * percent // 100
    return Counter([(*r[:4], i + 1 if i < drawn else None) for i, r in enumerate(ranked)] + [(*r[:4], None) for r in rows if not r[4]])


@pytest.mark.parametrize("run_words", [1, 2])
def test_importance_ranks(spark, run_words):
    rng = random.Random(8)
    word = lambda: rng.choice(["Über", "it's", "42", "a_b", "😀"]) if rng.random() < 0.1 else "w%d" % rng.randrange(300)
    docs = [(rng.choice([i, -i, 10**12 + i]), " ".join(word() for _ in range(rng.randrange(60)))) for i in range(1, 400)]
    docs += [(7000, None), (7001, ""), (7002, "long " * 50_000), (None, "no id " * 20), docs[0], docs[0]]
    target = [" ".join("w%d" % rng.randrange(40) for _ in range(30)) for _ in range(20)] + [None]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, weight int, place string")
    other = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    got = Counter(tuple(r) for r in importance_ranks(table, other, run_words, drawn_percent=60).collect())
    assert got == _ranks(docs, target, run_words, 20, 60)
    assert importance_ranks(table.limit(0), other).count() == 0
    assert importance_ranks(table, other.limit(0)).count() == len(docs)


def test_radix_places_over_blocks(spark, monkeypatch):
    """More rows than a block, equal keys and keys of several digits."""
    monkeypatch.setattr("buildmeter.llm.resampling.BLOCK_ROWS", 100)
    monkeypatch.setattr("buildmeter.llm.resampling.DIGIT_BITS", 5)
    rng = random.Random(9)
    rows = [(rng.choice([0, 3, 10**6]), i * 7) for i in range(1000)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "a long, b long").repartition(5)
    got = radix_places(table, [(F.col("a"), 10**6), (F.col("b"), 7000)]).orderBy("place").collect()
    assert [r.place for r in got] == list(range(1000)) and [(r.a, r.b) for r in got] == sorted(rows)


def test_on_odd_tables(spark):
    read = lambda name: spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
    docs = read("documents")
    assert importance_ranks(docs, read("benchmark")).count() == docs.count()
    found = [tuple(r) for r in source_divergence(docs).collect()]
    assert set(found) == _audit([(r.text, r.lang, r.source) for r in docs.collect()], 10, 10)
    assert nearest_vectors(read("embeddings"), F.col("vec_id") % 100 == 0).groupBy("query_id").count().where("count > 10").isEmpty()
