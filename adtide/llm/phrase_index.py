"""A positional inverted index of a corpus, and exact phrase and proximity search in it.

The index is split by document: each block of documents has one row per term with the
ascending positions of that term in the block, counted over its documents one after the
other. Blocks are independent, so a search runs in all of them at once.

A phrase starts from its rarest term in the whole corpus. Every position of it, less the
term's offset in the phrase, is a candidate start; the lists of the next rarest terms,
shifted likewise, thin these out. A phrase whose rarest term a block lacks costs nothing there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.common import text_bytes
from adtide.session import materialize

#: Documents of a block hold this many words, or one more document's.
BLOCK_WORDS = 500_000
WINDOW_WORDS = 13
#: A document is contaminated if this many percent of its words, or more, lie in benchmark windows.
CONTAMINATED_PERCENT = 5
#: Benchmark words that are searched for at a time.
WORDS_AT_ONCE = 500_000

#: Lower-cases A to Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

INDEX = "block long, term binary, n long, positions binary"


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


def _postings(block: int, ids: list[int | None], texts: list[list[bytes]], terms: dict[bytes, int],
              names: list[bytes]) -> pa.RecordBatch:
    """The rows of a block: its documents' ids and first positions under the empty term, then each term's positions."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    code = terms.get
    codes = np.fromiter((code(w, -1) for t in texts for w in t), np.int32, int(lengths.sum()))
    at = np.flatnonzero(codes >= 0)
    at = at[np.argsort(codes[at], kind="stable")]
    found, first = np.unique(codes[at], return_index=True)
    lists = np.split(at.astype(np.uint32), first[1:]) if len(found) else []
    known = np.array([i is not None for i in ids])
    table = np.stack([np.array([i or 0 for i in ids], np.int64), known.astype(np.int64), lengths])
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(found) + 1, block)), pa.array([b""] + [names[c] for c in found], pa.binary()),
        pa.array([len(ids)] + [len(x) for x in lists], pa.int64()), pa.array([table.tobytes()] + [x.tobytes() for x in lists], pa.binary()),
    ], names=["block", "term", "n", "positions"])


def positional_index(docs: DataFrame, terms: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index rows ``(block, term, n, positions)`` of ``docs`` for the words in ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value
        code = {t: i for i, t in enumerate(names)}
        block, ids, texts, size = None, [], [], 0
        for batch in batches:
            for row, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_bytes(batch.column(2))):
                block = row if block is None else block
                ids.append(doc)
                texts.append(words(text))
                size += len(texts[-1])
                if size >= BLOCK_WORDS:
                    yield _postings(block, ids, texts, code, names)
                    block, ids, texts, size = None, [], [], 0
        if ids:
            yield _postings(block, ids, texts, code, names)

    source = docs.select(F.monotonically_increasing_id(), F.col(id_col).cast("long"), text_col)
    return source.mapInArrow(build, INDEX)


class Block:
    """One block's posting lists, for searches."""

    def __init__(self, terms: list[bytes], positions: list[bytes]):
        lists = dict(zip(terms, positions))
        ids, known, lengths = np.frombuffer(lists.pop(b""), np.int64).reshape(3, -1)
        self.ids, self.known, self.lengths = ids, known.astype(bool), lengths
        self.starts = np.concatenate(([0], np.cumsum(lengths)))
        self.lists = {t: np.frombuffer(p, np.uint32).astype(np.int64) for t, p in lists.items()}

    def phrase(self, phrase: list[bytes], order: list[int]) -> np.ndarray:
        """Positions where the phrase starts, within one document; ``order`` has its offsets from the rarest term on."""
        if any(t not in self.lists for t in phrase):
            return np.empty(0, np.int64)
        at = self.lists[phrase[order[0]]] - order[0]
        for offset in order[1:]:
            if not len(at):
                return at
            others = self.lists[phrase[offset]] - offset
            at = at[others[np.minimum(np.searchsorted(others, at), len(others) - 1)] == at]
        return at[(at >= 0) & (self.document(at) == self.document(at + len(phrase) - 1))]

    def near(self, terms: list[bytes], distance: int) -> np.ndarray:
        """Positions of the first term that have every other term within ``distance`` words in the same document."""
        if any(t not in self.lists for t in terms):
            return np.empty(0, np.int64)
        at = self.lists[terms[0]]
        for term in terms[1:]:
            others, own = self.lists[term], self.document(at)
            low = np.maximum(at - distance, self.starts[own])
            high = np.minimum(at + distance, self.starts[own + 1] - 1)
            at = at[np.searchsorted(others, low) < np.searchsorted(others, high, "right")]
        return at

    def document(self, at: np.ndarray) -> np.ndarray:
        """The number in the block of the document that holds each position."""
        return np.searchsorted(self.starts, at, "right") - 1


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every row: words within benchmark windows, and the items they are from.

    A window is ``window`` consecutive words of an item's text, or the whole of a shorter item. Null texts and
    items without words have none. ``items`` is the array of item ids in order as strings. Every task gets the
    windows of the benchmark, which is cut into parts of about ``WORDS_AT_ONCE`` words; each part has an index
    and a search of its own.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    parts = 1 + size // WORDS_AT_ONCE
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        one = _search(docs, [(r.item, words((r.text or "").encode())) for r in rows], id_col, text_col, window)
        found = one if found is None else found.unionByName(one)
    if parts > 1:
        found = found.groupBy("block", "doc", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
    return found.select("doc_id", "n_words", F.size(F.array_distinct("hits")).cast("long").alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def _search(docs: DataFrame, items: list[tuple[str | None, list[bytes]]], id_col: str, text_col: str, window: int) -> DataFrame:
    """For every document the word positions that the items' windows cover, and these items."""
    phrases: dict[tuple[bytes, ...], set[str]] = {}
    for item, found in items:
        for at in range(max(1, len(found) - window + 1) if found else 0):
            phrases.setdefault(tuple(found[at:at + window]), set()).update([item] if item is not None else [])
    index = materialize(positional_index(docs, sorted({t for p in phrases for t in p}), id_col, text_col), "phrase-index")
    totals = {bytes(r.term): r.total for r in index.groupBy("term").agg(F.sum("n").alias("total")).collect()}
    by_rarest: dict[bytes, list[tuple]] = {}
    for phrase, names in phrases.items():
        if all(t in totals for t in phrase):
            order = sorted(range(len(phrase)), key=lambda k: totals[phrase[k]])
            by_rarest.setdefault(phrase[order[0]], []).append((phrase, order, names))
    wanted = docs.sparkSession.sparkContext.broadcast(by_rarest)

    def search(table: pa.Table) -> pa.Table:
        block = Block(table.column("term").to_pylist(), table.column("positions").to_pylist())
        hits: dict[int, list[np.ndarray]] = {}
        items: dict[int, set[str]] = {}
        for phrase, order, names in (p for term in block.lists for p in wanted.value.get(term, ())):
            at = block.phrase(phrase, order)
            for doc, start in zip(block.document(at).tolist(), at.tolist()):
                hits.setdefault(doc, []).append(np.arange(start, start + len(phrase)) - block.starts[doc])
                items.setdefault(doc, set()).update(names)
        n = len(block.ids)
        covered = [np.unique(np.concatenate(hits[d])).tolist() if d in hits else [] for d in range(n)]
        return pa.table({
            "block": pa.array(np.full(n, table.column("block")[0].as_py())), "doc": pa.array(np.arange(n)),
            "doc_id": pa.array(block.ids, mask=~block.known), "n_words": pa.array(block.lengths),
            "hits": pa.array(covered, pa.list_(pa.int32())),
            "items": pa.array([sorted(items.get(d, ())) for d in range(n)], pa.list_(pa.string()))})

    return index.groupBy("block").applyInArrow(
        search, "block long, doc long, doc_id long, n_words long, hits array<int>, items array<string>")


def near_matches(docs: DataFrame, searches: list[list[str]], distance: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, search, position)``: where a search's first word has all its others within ``distance`` words.

    ``search`` is the number of the search in ``searches``, and ``position`` that of the word in its document, both from 0.
    Case does not matter. Documents without a match have no row; rows without an id are searched too. A search without
    words finds nothing.
    """
    terms = [words(" ".join(s).encode()) for s in searches]
    index = positional_index(docs, sorted({t for s in terms for t in s}), id_col, text_col)

    def search(table: pa.Table) -> pa.Table:
        block = Block(table.column("term").to_pylist(), table.column("positions").to_pylist())
        found = [block.near(s, distance) if s else np.empty(0, np.int64) for s in terms]
        at = np.concatenate([np.empty(0, np.int64), *found])
        doc = block.document(at)
        return pa.table({"doc_id": pa.array(block.ids[doc], mask=~block.known[doc]),
                         "search": pa.array(np.repeat(np.arange(len(found), dtype=np.int32), list(map(len, found)))),
                         "position": pa.array(at - block.starts[doc])})

    return index.groupBy("block").applyInArrow(search, "doc_id long, search int, position long")


def is_contaminated() -> Column:
    """Whether a row of ``contamination`` has at least ``CONTAMINATED_PERCENT`` of its words in benchmark windows."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= CONTAMINATED_PERCENT * F.col("n_words"))
