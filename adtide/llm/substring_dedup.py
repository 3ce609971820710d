"""Removes passages that an earlier document, or the same one further up, already holds.

A text is cut before the word whose first 8 bytes have the smallest gear rolling hash among
``CHOICES`` neighbouring words. From each cut, a chunk runs to the first cut that is at least so
many words on that ``MIN_WORDS`` shared words always hold a whole chunk; for 51 words these
are 38. A document's start and end are cuts too. Cuts depend on the words around them alone, so words
put in elsewhere change no other chunk. A chunk is known by its 64-bit digest, which two different chunks
out of 10**12 share with a probability of about 5e-8 per chunk.

Of equal chunks in several documents, the one in the document with the smallest
id stays and the words of the others go. Within a document the first one stays, and later
ones that do not overlap it go. A few words at either end of a repeated passage can stay:
up to ``CHOICES`` - 1 before its first cut, and those after its last cut.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm.common import flat, map_batches, text_bytes
from adtide.session import materialize

#: Repeated passages of this many words are always found, and shorter ones if they hold a whole chunk.
MIN_WORDS = 51
#: There is a cut among every so many neighbouring words. More make fewer chunks, but these must then be shorter.
CHOICES = 4
#: The 8 hashed bytes depend on up to so many words after the one that they start with.
HASHED_WORDS = 4

#: One random 16-bit number for each byte value; the seed fixes the chunks of stored digests.
GEAR = np.random.default_rng(20240229).integers(0, 1 << 16, 256, dtype=np.uint16)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SPACES = re.compile(rb"[ \t-\r]*")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash ``h = 2 * h + GEAR[byte]`` over the last 8 bytes, in 16 bits."""
    h = GEAR[data]
    for step in (1, 2, 4):
        h[step:] = h[step:] + (h[:-step] << np.uint16(step))
    return h


def least_words(min_words: int) -> tuple[int, int]:
    """The least words of a chunk, and among how many words there is a cut, so that ``min_words`` shared words hold a whole chunk.

    The first cut inside a passage is up to ``CHOICES`` - 1 words from its start, and the chunk's end as many further on than
    it must be. All words that could be a cut before this end, their neighbours and the hashed bytes must lie in the passage.
    """
    length = min_words - 3 * (CHOICES - 1) - HASHED_WORDS
    return (length, CHOICES) if length >= CHOICES else (min_words, 1)


def chunks(text: bytes, min_words: int = MIN_WORDS) -> tuple[list[int], list[int], list[int]]:
    """Start, end and digest of each chunk; start and end are byte positions, with no space at the end."""
    data = np.frombuffer(text, np.uint8)
    word = np.concatenate(([False], ~IS_SPACE[data], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    length, choices = least_words(min_words)
    n = len(starts)
    if n < length:
        return [], [], []
    h = gear_hashes(data)[np.minimum(starts + 7, len(data) - 1)]
    lowest = np.arange(n - choices + 1) + np.lib.stride_tricks.sliding_window_view(h, choices).argmin(1)
    cuts = np.unique(np.concatenate(([0], lowest, [n])))
    stop = np.searchsorted(cuts, cuts + length)
    whole = stop < len(cuts)
    first, last = starts[cuts[whole]].tolist(), ends[cuts[stop[whole]] - 1].tolist()
    view = memoryview(text)
    return first, last, [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first, last)]


def chunk_rows(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``(doc_id, digest, start, stop, again)`` for each chunk of each document that has an id.

    ``again`` marks chunks whose first equal in the same document ends before they start.
    """

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [chunks(t, min_words) for t in text_bytes(batch.column(1))]
        joined = [np.array([x for f in found for x in f[k]], dtype) for k, dtype in enumerate((np.int32, np.int32, np.uint64))]
        again = []
        for begin, end, digests in found:
            first_end: dict[int, int] = {}
            again += [a >= first_end.setdefault(d, b) for a, b, d in zip(begin, end, digests)]
        ids = flat([len(f[0]) for f in found], batch.column(0))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(joined[2].view(np.int64)), pa.array(joined[0]), pa.array(joined[1]), pa.array(again, pa.bool_())],
            names=["doc_id", "digest", "start", "stop", "again"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(source.where("doc_id is not null"), make, "doc_id long, digest long, start int, stop int, again boolean")


def remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without the spans, which may overlap; white space after a span goes with it."""
    kept, at = [], 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        kept.append(text[at:start])
        at = max(at, SPACES.match(text, stop).end())
    return b"".join(kept) + text[at:]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, spans)`` for documents with passages that a document with a smaller id, or their own text before, holds too.

    The chunks are cut twice rather than stored: first to find shared digests, then to find where they lie.
    The shared digests are written and read back, so that Spark can split the join where one passage is in
    very many documents.
    """
    found = chunk_rows(docs, id_col, text_col, min_words)
    first = found.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    shared = materialize(first.where("first_id < last_id").select("digest", "first_id"), "shared-chunks")
    later = found.join(shared, "digest", "left").where("again or doc_id > first_id")
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS, removed_col: str | None = None) -> DataFrame:
    """``docs`` with repeated passages taken out of the text; every row and column stays.

    ``removed_col`` names an added column with the number of bytes taken out. A document whose every word is
    repeated keeps an empty text. Null texts stay null. Rows without an id stay as they are. Ids must identify
    texts: rows with the same id and text are copies of one document and change alike.
    """
    spans = materialize(repeated_spans(docs, id_col, text_col, min_words), "repeated-spans")

    @F.arrow_udf("string")
    def cut(text: pa.Array, found: pa.Array) -> pa.Array:
        texts = text.cast(pa.binary()).to_pylist()
        return pa.array([remove_spans(t, s) if t and s else t for t, s in zip(texts, found.to_pylist())],
                        pa.binary()).cast(pa.string())

    left = docs.alias("docs").join(spans.alias("found"), F.col(f"docs.{id_col}") == F.col("found.doc_id"), "left")
    new = F.when(F.col("found.spans").isNull(), F.col(f"docs.{text_col}")).otherwise(
        cut(F.col(f"docs.{text_col}"), F.col("found.spans")))
    columns = [new.alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns]
    if not removed_col:
        return left.select(*columns)
    before = F.coalesce(F.octet_length(f"docs.{text_col}"), F.lit(0)).cast("long").alias(removed_col)
    return left.select(*columns, before).withColumn(
        removed_col, F.col(removed_col) - F.coalesce(F.octet_length(text_col), F.lit(0)))

