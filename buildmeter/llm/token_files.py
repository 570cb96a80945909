"""Token ids in compressed files that can be read document by document.

A file holds one zstandard frame per document, in ascending ``doc_id``: its ids
as little-endian unsigned 32-bit integers.  Two skippable frames follow, so any
zstandard reader can unpack the whole file: the document ids, and a seek table
with each frame's compressed size, size and checksum (low half of its XXH64) in
the layout of the zstandard seekable format.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buildmeter.session import saved, shared_work_dir

_ID_MAGIC, _TABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_CHECKSUMS = 0x80
_NO_ID = np.iinfo(np.int64).min
_WORDS_AT_ONCE = 500


class Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = place = len(self)
        return place


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never joins characters across a single space that stands
    between others, so a text's ids are those of its words in a row.  Texts that
    contain a special token are encoded whole."""

    def __init__(self, tokenizer_json: str, most_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.ones(max(vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.places, self.ids = Places(), np.empty(0, np.uint32)
        self.starts, self.sizes = np.empty((2, 0), np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start."""
        if len(self.places) > self.most_words or self.places.new:  # new words are left where encoding failed
            self._forget()
        words = [_words(t) if not self.special.search(t) else [t] for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        if self.places.new:
            alone = np.fromiter(map(_stands_alone, self.places.new), bool, len(self.places.new))
            order = np.argsort(alone, kind="stable")
            ids, ends = self._encode_words([self.places.new[i] for i in order])
            starts, sizes = np.empty((2, len(order)), np.int64)
            sizes[order] = np.diff(ends, prepend=0)
            starts[order] = ends - sizes[order] + len(self.ids)
            self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, sizes)
            self.ids = np.append(self.ids, ids)
            self.places.new = []
        sizes = self.sizes[at]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)]
        return ids, ends[np.append(0, np.cumsum(counts))]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids end.

        Words that follow a single space are encoded many at a time.  A token of
        a byte-level vocabulary has a character per byte, which tells the words apart."""
        joined = bisect_left(words, True, key=_stands_alone)
        texts = ["".join(words[i : min(i + _WORDS_AT_ONCE, joined)]) for i in range(0, joined, _WORDS_AT_ONCE)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts + words[joined:], add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found)))
        word_bytes = np.cumsum([len(w.encode("utf-8")) for w in words])
        return ids, np.searchsorted(np.cumsum(self.widths[ids]), word_bytes) + 1


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, which later tasks find with its words."""
    return WordEncoder(tokenizer_json)


_LONE = re.compile(" ?[^ ]+")
# A space next to white space or at the end; the search jumps from space to space.
_SPACES = re.compile(r" (?:\s|$|(?<=\s ))")
_BETWEEN = re.compile(r"(?<=\S)(?= \S)")


def _stands_alone(word: str) -> bool:
    """Whether a word's ids could change right after or before another word."""
    return not word.startswith(" ") or word[1:2].isspace() or word[-1].isspace()


def _words(text: str) -> list[str]:
    return _BETWEEN.split(text) if _SPACES.search(text) else _LONE.findall(text)


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", folder))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encodes ``docs(doc_id, text)``, ends each document with ``end_id`` and
    writes the files.  Returns their list: ``path``, ``first_id``, ``n_docs`` and
    ``n_tokens``.  Only listed files count: a task that ran twice leaves a file
    that no list names.  Null texts are empty, rows without ``doc_id`` come first."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    system, root = _opened(folder)
    system.create_dir(root)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = word_encoder(tokenizer_json), zstandard.ZstdCompressor(level=1)
        system, root = _opened(folder)
        path, keys, entries, tokens, out = f"{root}/tokens-{uuid.uuid4().hex}.zst", [], [], 0, None
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i : i + 1000]
                ids, starts = encoder.encode([t or "" for t in part["text"]])
                out = out or system.open_output_stream(path, compression=None)
                keys.append(part["doc_id"].astype("Int64").fillna(_NO_ID).to_numpy(np.int64))
                for a, b in zip(starts[:-1], starts[1:]):
                    raw = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes()
                    frame = packer.compress(raw)
                    entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
                    tokens += len(raw) // 4
                    out.write(frame)
        if out:
            keys = np.concatenate(keys)
            table = np.array(entries, _ENTRY).tobytes() + struct.pack("<IBI", len(keys), _CHECKSUMS, _SEEKABLE_MAGIC)
            for magic, data in ((_ID_MAGIC, packer.compress(keys.astype("<i8").tobytes())), (_TABLE_MAGIC, table)):
                out.write(struct.pack("<II", magic, len(data)) + data)
            out.close()
            yield pd.DataFrame({"path": [path], "first_id": keys[:1], "n_docs": [len(keys)], "n_tokens": [tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInPandas(run, "path string, first_id long, n_docs long, n_tokens long"), "token-file-list")


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.file = system.open_input_file(path)
        end = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        self.entries = np.frombuffer(self.file.read_at(n * _ENTRY.itemsize, end - 9 - n * _ENTRY.itemsize), _ENTRY)
        self.places = np.append(0, np.cumsum(self.entries["packed"], dtype=np.int64))
        _, size = struct.unpack("<II", self.file.read_at(8, int(self.places[-1])))
        self.unpacker = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self.unpacker.decompress(self.file.read_at(size, int(self.places[-1]) + 8)), "<i8")

    def ids(self, first: int, last: int) -> Iterator[np.ndarray]:
        """The ids of the documents at places ``first`` to ``last - 1``."""
        data = memoryview(self.file.read_at(int(self.places[last] - self.places[first]), int(self.places[first])))
        for i in range(first, last):
            frame = data[self.places[i] - self.places[first] : self.places[i + 1] - self.places[first]]
            raw = self.unpacker.decompress(frame)
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.entries["checksum"][i]:
                raise ValueError(f"document {self.doc_ids[i]} is damaged")
            yield np.frombuffer(raw, "<u4")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Reads listed files back: per document ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` of its ids' bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = _opened(folder)
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"]):
                file = TokenFile(system, path)
                sizes = file.entries["size"].astype(np.int64) // 4
                starts = before + np.cumsum(sizes) - sizes
                for i in range(0, len(sizes), 2000):
                    to = min(i + 2000, len(sizes))
                    doc_ids = pd.array(file.doc_ids[i:to], "Int64")
                    doc_ids[file.doc_ids[i:to] == _NO_ID] = pd.NA
                    sums = [zlib.crc32(x.tobytes()) for x in file.ids(i, to)]
                    yield pd.DataFrame({"doc_id": doc_ids, "start": starts[i:to], "n_tokens": sizes[i:to], "ids_crc32": sums})

    earlier = Window.partitionBy(F.lit(0)).orderBy("first_id", "n_docs").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    # A stated number of partitions, or adaptive execution would give all files to one task.
    return placed.repartition(max(1, files.count()), "path").mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Writes ``docs`` to token files in the session's shared folder and returns
    what the files say about each document."""
    folder = shared_work_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_file, folder, end_id), folder)
