"""Duplicate finding against brute force on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from buildmeter.llm.exact_duplicates import exact_duplicate_groups, quotient_filters, repeated_fingerprints
from buildmeter.llm.jobs import documents_without_repeated_lines
from buildmeter.llm.line_runs import without_repeated_runs
from buildmeter.llm.near_duplicates import near_duplicate_groups
from buildmeter.llm.vectors import CELL_ROWS, fit_index, linked_vectors

DOCS = "doc_id long, text string, name string, key long, node string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "w%d" % rng.randrange(3000)
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three", "x" * 200_000]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 40, 120]))]
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "n", 1, None) for i, t in enumerate(texts)], DOCS)


def _components(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_exact_groups(spark):
    texts = _texts()
    same = [(t or "").encode().lower() for t in texts]
    got = {r.doc_id: r for r in exact_duplicate_groups(_docs(spark, texts)).collect()}
    for i, text in enumerate(same):
        ids = [j for j, other in enumerate(same) if other == text]
        row = got[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), i == max(ids))
        assert row.text_sha256 == hashlib.sha256(text).hexdigest()


def test_filters_merge_without_loss(spark):
    values = [7, 7, -1, -1, -1, 2**62, 5, -(2**63)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(4)
    for bits in (1, 6):
        found = repeated_fingerprints(quotient_filters(prints, bits), bits)
        assert sorted(r.fingerprint for r in found.collect()) == [-1, 7]


def test_near_groups(spark):
    texts = _texts()
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    root = _components(len(sets), linked)
    got = {r.doc_id: r for r in near_duplicate_groups(_docs(spark, texts)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)
    }


def test_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(20, 8))
    rows = [(i, [float(x) for x in base[i % 20] + rng.normal(size=8) * 0.25 * (i // 20)], i % 2) for i in range(80)]
    rows += [(80, rows[0][1], 0), (81, None, 0), (82, [0.0] * 8, 0), (83, [float("nan")] * 8, 0), (84, rows[0][1], None), (85, [1.0, None], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = vectors.collect()
    sound = [r for r in rows if r.vec_id <= 80]
    unit = {r.vec_id: np.array(r.embedding) / np.linalg.norm(r.embedding) for r in sound}
    linked = [(a.vec_id, b.vec_id) for a in sound for b in sound if a.vec_id > b.vec_id and a.label == b.label and unit[a.vec_id] @ unit[b.vec_id] >= 0.93]
    root = _components(len(rows), linked)
    got = {r.vec_id: r for r in linked_vectors(vectors).collect()}
    assert len(linked) > 10
    for i in range(len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (sum(i in x for x in linked), root[i], root[i] == i)


def test_vector_ids_of_several_rows(spark):
    rows = [(1, [1.0, 0.0], 0), (1, None, 0), (2, [1.0, 0.01], 0), (2, [1.0, 0.01], 0), (3, [1.0, 0.0], None)]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links) for r in got) == [(1, 0), (1, 2), (2, 2), (2, 2), (3, 0)]


def test_links_across_a_hundred_cells():
    rng = np.random.default_rng(6)
    sample = rng.normal(size=(3000, 32))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    index = fit_index(sample, 100 * CELL_ROWS, 0.93, 0.99)
    other = sample + rng.normal(size=sample.shape) * 0.06
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = (sample * other).sum(1) >= 0.93
    found = (index.nearest_cells(sample) == index.nearest_cells(other)[:, :1]).any(axis=1)
    assert len(index.books[0]) == 10 and index.visits < 90 and near.sum() > 500 and found[near].mean() >= 0.98


def test_links_through_rows_without_an_id(spark):
    words = [f"w{i}" for i in range(40)]
    text = lambda a, b: " ".join(words[a:b])
    rows = [(1, text(0, 30)), (2, text(6, 36)), (None, text(3, 33)), (None, text(3, 33)), (2, "another text of six words")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got.collect()) == [(0, 26, 1), (0, 26, 1), (1, 26, 1), (2, 1, 2), (2, 26, 1)]


def test_repeated_line_runs(spark):
    rng = random.Random(2)
    lines = [" ".join(["l%d" % i] * rng.choice([0, 1, 3, 6])) for i in range(12)]
    texts = ["\n".join(rng.choice(lines[:8]) for _ in range(rng.randrange(12))) for _ in range(25)] + [None]
    got = {r.doc_id: r for r in without_repeated_runs(_docs(spark, texts), least_words=9).collect()}
    split = [(t or "").split("\n") for t in texts]
    for doc, own in enumerate(split):
        gone = set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = own[a:b]
                if sum(len(x.split()) for x in run) >= 9 and any(
                    other[i : i + len(run)] == run for d, other in enumerate(split[: doc + 1]) for i in range(len(other)) if (d, i) < (doc, a)
                ):
                    gone |= set(range(a, b))
        assert got[doc].removed_lines == len(gone)
        assert got[doc].text == "\n".join(x for i, x in enumerate(own) if i not in gone)


def test_repeated_single_lines(spark, scratch_dir):
    run = "\n".join(["Title", "", *("%d of many" % i + " word" * 20 for i in range(3))])
    texts = ["Title\nall rights reserved\n\nfirst", "Title\nsecond\n\nall rights reserved\nall rights reserved", run, f"new line\n{run}"]
    _docs(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: (r.text, r.removed_lines) for r in documents_without_repeated_lines(spark, scratch_dir).collect()}
    assert got == {0: (texts[0], 0), 1: ("Title\nsecond\n", 2), 2: (run, 0), 3: ("new line", 5)}


def test_empty_tables(spark):
    docs = _docs(spark, [])
    for result in (exact_duplicate_groups(docs), near_duplicate_groups(docs), without_repeated_runs(docs)):
        assert result.count() == 0
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
