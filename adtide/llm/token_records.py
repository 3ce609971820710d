"""Token ids in length-delimited binary record files with a separate offset index.

A record is its data's length (8 bytes), the masked CRC-32C of these 8 bytes, the data, and
the masked CRC-32C of the data (4 bytes each, all little-endian), the framing that TFRecord
files have. The data are one document's ids, in 2 bytes each for vocabularies of up to 65,536
ids and else in 4. The index has a row per record with its file and position, so that readers
can take records in any order.

A task writes the documents of one id range to one file, which appears under its name when it is whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtide.llm.common import SharedFile, open_fs
from adtide.llm.crc32c import crc32c, masked
from adtide.session import materialize

#: Encoded words that one Python worker keeps; it starts afresh beyond that.
KEPT_WORDS = 900_000
#: How byte-level vocabularies write a space.
SPACE = "Ġ"
#: A space after white space with no word after it, which belongs to one token with what is before.
INNER_SPACE = re.compile(r"\s (?!\S)")
INDEX = "path string, doc_id long, offset long, size long, n_tokens long, before long"


class WordEncoder:
    """The tokenizers library's ids for a byte-level vocabulary, with each word encoded once.

    The vocabulary starts a new token at every space but those that ``INNER_SPACE`` finds. What lies between two
    spaces is therefore encoded once and kept. Texts with inner spaces or special tokens are encoded whole.
    """

    def __init__(self, path: str):
        # Spark runs a task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.opens[i] = token.startswith(SPACE)
        self.known: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in encoded]

    def learn(self, words: list[str]) -> None:
        """Encodes new words, many in one text; each starts at a token that opens with a space."""
        width = self.kind.itemsize
        for at in range(0, len(words), 4000):
            some = words[at:at + 4000]
            ids = self.whole([" " + " ".join(some)])[0]
            starts = (np.flatnonzero(self.opens[np.frombuffer(ids, self.kind)]) * width).tolist() + [len(ids)]
            if len(starts) != len(some) + 1:
                self.known.update(zip(some, self.whole([" " + w for w in some])))
            else:
                self.known.update(zip(some, (ids[a:b] for a, b in zip(starts, starts[1:]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, without added tokens."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        parts = [[t] if INNER_SPACE.search(t) or any(s in t for s in self.special) else t.split(" ") for t in texts]
        self.learn([w for w in {w for p in parts for w in p[1:]} if w not in self.known])
        known = self.known.__getitem__
        return [first + b"".join(map(known, p[1:])) for first, p in zip(self.whole([p[0] for p in parts]), parts)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, made once per Python process."""
    return WordEncoder(path)


def _frames(data: list[bytes]) -> list[bytes]:
    lengths = [len(d).to_bytes(8, "little") for d in data]
    sums = [masked(crc32c(x)).astype("<u4") for x in (lengths, data)]
    return [b"".join((length, a.tobytes(), d, b.tobytes())) for length, a, d, b in zip(lengths, sums[0], data, sums[1])]


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Writes every row's ids and ``end_id``, in ascending order of the documents' ids; returns the offset index.

    The index is stored in ``folder``/index, where :func:`stored_index` finds it later. It has ``path, doc_id, offset, size, n_tokens`` and ``start``, the number of ids in all records before.
    Null texts are empty. Rows without an id come first, and repeated rows have a record each. ``folder`` lies on
    storage that all executors share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], encoder.kind).tobytes()
        name = f"{folder}/records-{TaskContext.get().partitionId():06d}"
        file, offset, before = None, 0, 0
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                file = file or SharedFile(name)
                data = [ids + end for ids in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                file.write(b"".join(_frames(data)))
                sizes = np.array([len(d) for d in data], np.int64)
                counts = sizes // len(end)
                offsets, befores = np.cumsum(sizes + 16) - sizes - 16 + offset, np.cumsum(counts) - counts + before
                offset, before = offset + int(sizes.sum()) + 16 * len(data), before + int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(data)), part.column(0), *map(pa.array, (offsets, sizes, counts, befores))],
                    names=["path", "doc_id", "offset", "size", "n_tokens", "before"])
        if file is not None:
            file.close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    index = materialize(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, INDEX), "record-index")
    # One row per file; file names sort like the id ranges.
    files = index.groupBy("path").agg(F.sum("n_tokens").alias("n")).select(
        "path", (F.sum("n").over(Window.orderBy("path")) - F.col("n")).alias("file_start"))
    index.join(files, "path").select("path", "doc_id", "offset", "size", "n_tokens", (F.col("file_start") + F.col("before")).alias("start")).write.mode(
        "errorifexists").parquet(f"{folder}/index")
    return stored_index(docs.sparkSession, folder)


def stored_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the record files in ``folder``."""
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of the index's records, read in the index's order; ids are 32-bit little-endian numbers.

    Raises an error for a record whose length or checksum doesn't fit.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, opened, file = word_encoder(tokenizer_path).kind, None, None
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                frames = []
                for path, offset, size in zip(*(part.column(k).to_pylist() for k in range(3))):
                    if path != opened:
                        system, inner = open_fs(path)
                        opened, file = path, system.open_input_file(inner)
                    frames.append(file.read_at(size + 16, offset))
                data = [f[12:-4] for f in frames]
                if _frames(data) != frames:
                    raise ValueError(f"{opened}: a record's length or checksum doesn't fit")
                ids = [np.frombuffer(d, kind).astype("<u4").tobytes() for d in data]
                yield pa.RecordBatch.from_arrays([part.column(3), part.column(4), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "start", "ids"])

    return index.select("path", "offset", "size", "doc_id", "start").mapInArrow(read, "doc_id long, start long, ids binary")
