"""A streaming source for text files that grow at their end.

Spark's own file stream takes a file once and never looks at it again.  This one
remembers how far it has read every file, so each appended line is read once.  A last
line without its newline is left until it is complete, wherever the writer paused.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

BLOCK_BYTES, BATCH_LINES = 1 << 16, 10_000
SCHEMA = pa.schema([("file", pa.string()), ("position", pa.int64()), ("line", pa.string())])


@dataclass
class Span(InputPartition):
    """The lines that start between two positions of a file."""

    file: str
    start: int
    stop: int
    whole: bool  # starts with a line, not somewhere within one


class GrowingLines(DataSource):
    """Format ``growing_lines``: ``file`` (its name), ``position`` of the line's first
    byte and ``line`` without its newline, for every file in the folder ``path`` whose
    name ends with ``suffix``.  ``spanBytes`` is how much one task reads at most."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "file string, position bigint, line string"

    def streamReader(self, schema) -> GrowingLinesReader:
        return GrowingLinesReader(self.options["path"], self.options.get("suffix", ""), int(self.options.get("spanBytes", 64 << 20)))


class GrowingLinesReader(DataSourceStreamReader):
    """Offsets map each file to the end of its last complete line."""

    def __init__(self, path: str, suffix: str, span_bytes: int):
        self.path, self.suffix, self.span_bytes = path, suffix, span_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, folder = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return {f.base_name: self._complete(f.base_name, f.size) for f in found if f.is_file and f.base_name.endswith(self.suffix)}

    def partitions(self, start: dict, end: dict) -> list[Span]:
        spans = []
        for name, stop in sorted(end.items()):
            first = start.get(name, 0)
            for at in range(first, stop, self.span_bytes):
                spans.append(Span(name, at, min(at + self.span_bytes, stop), at == first))
        return spans

    def read(self, partition: Span) -> Iterator[pa.RecordBatch]:
        with self._open(partition.file) as file:
            if partition.whole:
                file.seek(partition.start)
            else:  # the line before belongs to the span before
                file.seek(partition.start - 1)
                file.readline()
            positions, lines, at = [], [], file.tell()
            while at < partition.stop:
                positions.append(at)
                lines.append(file.readline())
                at += len(lines[-1])
                if len(lines) == BATCH_LINES or at >= partition.stop:
                    texts = pa.array([line.removesuffix(b"\n") for line in lines], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array([partition.file] * len(lines), pa.string()), pa.array(positions, pa.int64()), texts], schema=SCHEMA)
                    positions, lines = [], []

    def _open(self, name: str) -> io.BufferedReader:
        files, folder = fs.FileSystem.from_uri(self.path)
        return io.BufferedReader(files.open_input_file(f"{folder.rstrip('/')}/{name}"), 1 << 20)

    def _complete(self, name: str, size: int) -> int:
        """The position after the last newline, found from the end."""
        with self._open(name) as file:
            while size:
                start = max(0, size - BLOCK_BYTES)
                file.seek(start)
                newline = file.read(size - start).rfind(b"\n")
                if newline >= 0:
                    return start + newline + 1
                size = start
        return 0
