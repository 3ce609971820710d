"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.session import materialize


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, rows: int = 1000) -> DataFrame:
    """Applies ``make`` to the rows of ``df`` inside their tasks, up to ``rows`` at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield make(batch.slice(at, rows))
        # Spark uses the Python process again, which would hold on to the memory of this task's largest batch.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def numbered(docs: DataFrame) -> DataFrame:
    """``(row, doc)``: a number of its own for each row of ``docs``, and the row as a struct.

    They are written and read back, since Spark could number the rows differently when it computes them again.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("doc")), "numbered-rows")


def text_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts in UTF-8; null counts as an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def flat(counts: list[int], values: pa.Array) -> pa.Array:
    """Repeats the i-th value ``counts[i]`` times."""
    return values.take(pa.array(np.repeat(np.arange(len(counts)), counts)))


def open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


class SharedFile:
    """A file on shared storage that gets its name only when it is whole.

    Attempts of a task write to names of their own, so a lost or repeated attempt leaves no half file and none twice.
    """

    def __init__(self, uri: str):
        self.system, self.path = open_fs(uri)
        folder, _, name = self.path.rpartition("/")
        self.system.create_dir(folder, recursive=True)
        self.draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
        self.stream = self.system.open_output_stream(self.draft)

    def write(self, data: bytes) -> None:
        self.stream.write(data)

    def close(self) -> None:
        self.stream.close()
        self.system.move(self.draft, self.path)
