"""Groups documents whose sets of word shingles are nearly equal, by bottom-k sketches.

One hash function maps every shingle to 64 bits, and a document's sketch keeps the ``SKETCH`` smallest values of its
set. Equal sets are one node from there on.

1. Inverted lists map each retained value to the nodes that keep it. Two similar sets share at least half of their
   sketches (for a similarity of 0.8, fewer shared values have a chance of about 1 to 100 million), so a node only
   enters the lists of just over half of its values. These are the rarest ones, which keeps values that many documents
   share out of the lists of all but those that consist of such values.
2. First, every node of a list is compared with one node of that list. This joins large groups of copies with a number
   of comparisons in proportion to their size. Then, only pairs of a list that are still in different groups are compared,
   those of long lists within tasks that return few links.
3. For each pair, the sketch of the union of both sets estimates their similarity. Pairs that may be similar enough are
   compared by their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.common import map_batches, open_fs, text_bytes
from adtide.operators.components import connected_components
from adtide.session import materialize, scratch_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCH = 64
#: Pairs whose estimated similarity is below this share of the required one are not compared in full.
MARGIN = 0.625
#: So many different nodes are tried as the one that others of their lists are compared with.
LEADERS = 4
#: Lists of more nodes than this are compared in tiles of about so many nodes.
LIST = 64
TILE = 512
#: monotonically_increasing_id() has a task's number above these lowest bits.
TASK_BITS = 33


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted hashes of the distinct word shingles of the lower-cased text; with fewer words, of all of them as one."""
    found = text.lower().split()
    if not found:
        return np.empty(0, "<u8")
    line = b" ".join(found)
    stops = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate(([0], stops[:-1])).tolist()
    ends = (stops[min(words, len(found)) - 1:] - 1).tolist()
    view, digest = memoryview(line), xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(view[a:b]) for a, b in zip(starts, ends)], "<u8"))


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``(row, doc_id, text, n_shingles, digest, sketch)`` per row: a digest of its whole set, and its smallest hashes."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(t, words) for t in text_bytes(batch.column(2))]
        return pa.RecordBatch.from_arrays([
            *batch.columns, pa.array(map(len, sets), pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets]),
            pa.array([s[:SKETCH].view("<i8") for s in sets], pa.list_(pa.int64()))],
            names=["row", "doc_id", "text", "n_shingles", "digest", "sketch"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, make, "row long, doc_id long, text string, n_shingles long, digest binary, sketch array<long>", 256)


def shingle_sets(prints: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """``(row, hashes)``: all hashes of the texts of ``prints`` whose number is in ``rows``.

    A number tells which task gave it out, in its upper bits. The wanted numbers are stored by that, so that a task looks up those of
    its own part of the table and no other text has to be read by the join, or moved.
    """
    folder = scratch_path(rows.sparkSession, "wanted-rows")
    rows.select("row", F.shiftright("row", TASK_BITS).alias("task")).repartition("task").write.partitionBy("task").parquet(folder)

    def wanted(task: int) -> pa.Array:
        system, path = open_fs(f"{folder}/task={task}")
        if system.get_file_info(path).type == fs.FileType.NotFound:
            return pa.array([], pa.int64())
        return parquet.read_table(path, columns=["row"], filesystem=system, partitioning=None).column("row").combine_chunks()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, pa.Array] = {}
        for batch in batches:
            tasks = np.unique(batch.column(0).to_numpy() >> TASK_BITS).tolist()
            known = {t: known[t] if t in known else wanted(t) for t in tasks}
            batch = batch.filter(pc.is_in(batch.column(0), pa.concat_arrays(known.values())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shingle_set(t, words).tobytes() for t in text_bytes(batch.column(1))], pa.binary())],
                                             names=["row", "hashes"])

    return prints.select("row", "text").mapInArrow(pick, "row long, hashes binary")


def inverted_lists(nodes: DataFrame) -> DataFrame:
    """``(value, node, n)``: the nodes that share a retained value, each only under the rarest of its values."""
    values = nodes.select("node", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").count().where("count > 1")
    own = values.join(shared, "value").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("own"))
    own = own.join(nodes.select("node", "n", F.size("sketch").alias("kept")), "node")
    # Values that no other node has are the rarest of all.
    listed = F.floor(F.col("kept") / 2) + 1 - (F.col("kept") - F.size("own"))
    own = own.withColumn("listed", listed.cast("int")).where("listed > 0")
    return own.select(F.explode(F.slice("own.value", F.lit(1), F.col("listed"))).alias("value"), "node", "n")


def compared(pairs: DataFrame, nodes: DataFrame, column: str, keep: Callable[[bytes, bytes], bool]) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose values in ``column`` of ``nodes`` satisfy ``keep``."""
    first, second = (nodes.select(F.col("node").alias(c), F.col(column).alias(f"of_{c}")) for c in ("a", "b"))

    def test(batch: pa.RecordBatch) -> pa.RecordBatch:
        good = [keep(x.values.to_numpy(), y.values.to_numpy()) if column == "sketch" else keep(np.frombuffer(x.as_py(), "<u8"), np.frombuffer(y.as_py(), "<u8"))
                for x, y in zip(batch.column(2), batch.column(3))]
        return batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return map_batches(pairs.join(first, "a").join(second, "b").select("a", "b", "of_a", "of_b"), test, "a long, b long", 256)


def similar_links(pairs: DataFrame, nodes: DataFrame, prints: DataFrame, words: int, similarity: float) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose full sets are similar enough."""

    def maybe(x: np.ndarray, y: np.ndarray) -> bool:
        x, y = x.view("<u8"), y.view("<u8")
        union = np.union1d(x, y)[:SKETCH]
        both = np.intersect1d(x, y, assume_unique=True)
        return np.count_nonzero(both <= union[-1]) >= MARGIN * similarity * len(union)

    def surely(x: np.ndarray, y: np.ndarray) -> bool:
        both = len(np.intersect1d(x, y, assume_unique=True))
        # In whole hundredths, since 0.8 times a number may come out just above the exact product.
        return 100 * both >= round(100 * similarity) * (len(x) + len(y) - both)

    likely = materialize(compared(pairs, nodes, "sketch", maybe), "likely-pairs")
    full = shingle_sets(prints, likely.select(F.explode(F.array("a", "b")).alias("row")).distinct(), words)
    return compared(likely, materialize(full.withColumnRenamed("row", "node"), "shingle-sets"), "hashes", surely)


def near_links(nodes: DataFrame, prints: DataFrame, words: int, similarity: float) -> DataFrame:
    """``(a, b)`` links between similar nodes, which are numbers of rows with different sets; every similar pair is a link itself or joined by a chain of links."""
    lists = materialize(inverted_lists(nodes), "inverted-lists")
    close = F.least("n", "other_n") >= F.greatest("n", "other_n") * similarity - 1e-6
    pair = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")]

    order = F.xxhash64("node", F.pmod("value", F.lit(LEADERS)))
    leaders = lists.groupBy("value").agg(F.min(F.struct(order, F.col("node").alias("other"), F.col("n").alias("other_n"))).alias("leader"))
    tried = lists.join(leaders.select("value", "leader.other", "leader.other_n"), "value").where(close & (F.col("node") != F.col("other")))
    tried = materialize(tried.select(*pair).distinct(), "first-pairs")
    links = materialize(similar_links(tried, nodes, prints, words, similarity), "first-links")

    groups = connected_components(links, "a", "b")
    grouped = lists.join(groups, "node", "left").select("value", "node", "n", F.coalesce("component", "node").alias("component"))
    grouped = materialize(grouped, "grouped-lists")
    sizes = grouped.groupBy("value", "component").count().groupBy("value").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components"), F.sum("count").alias("size"))
    split = materialize(grouped.join(sizes.where("components > 1"), "value"), "split-lists")
    short = split.where(F.col("size") <= LIST)
    others = short.select("value", F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("component").alias("other_component"))
    left = short.join(others, "value").where(close & (F.col("component") != F.col("other_component")) & (F.col("node") < F.col("other")))
    left = materialize(left.select(*pair).distinct().join(tried, ["a", "b"], "left_anti"), "further-pairs")
    long = split.where(F.col("size") > LIST).select(F.col("largest").alias("around"), "node", "component").distinct()
    return links.unionByName(similar_links(left, nodes, prints, words, similarity)).unionByName(
        tile_links(materialize(long, "long-lists"), prints, words, similarity))


def tile_links(rows: DataFrame, prints: DataFrame, words: int, similarity: float) -> DataFrame:
    """``(a, b)`` links from nodes outside of a large group to the nodes that share its lists, whether these are in the group or not.

    ``rows`` has ``(around, node, component)``: the group that most of a node's list is in, and the node's own. Both sides are dealt into
    tiles, and the sets of two tiles are compared in one task, which returns no more than one link from a node to each group.
    """
    outside = rows.where("component != around")
    tiles = rows.groupBy("around").agg(F.ceil(F.count("*") / TILE).cast("int").alias("all_tiles"),
                                       F.ceil(F.count_if(F.col("component") != F.col("around")) / TILE).cast("int").alias("outer_tiles"))

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asked = outside.join(tiles, "around").select("around", "node", "component", F.lit(True).alias("asks"), own("outer_tiles").alias("i"), every("all_tiles").alias("j"))
    held = rows.join(tiles.where("outer_tiles > 0"), "around").select(
        "around", "node", "component", F.lit(False).alias("asks"), every("outer_tiles").alias("i"), own("all_tiles").alias("j"))
    sets = materialize(shingle_sets(prints, rows.select(F.col("node").alias("row")).distinct(), words).withColumnRenamed("row", "node"), "shingle-sets")
    percent = round(100 * similarity)

    def compare(table: pa.Table) -> pa.Table:
        nodes, groups, asks = (table.column(c).to_numpy() for c in ("node", "component", "asks"))
        hashes = [np.frombuffer(x, "<u8") for x in table.column("hashes").to_pylist()]
        held = np.flatnonzero(~asks)
        sizes = np.array([len(hashes[i]) for i in held])
        found = []
        if len(held):
            kept, whole = ((np.concatenate([hashes[i][:n] for i in held]), np.repeat(np.arange(len(held)), np.minimum(sizes, n)))
                           for n in (SKETCH, sizes.max()))
        for i in np.flatnonzero(asks) if len(held) else ():
            x = hashes[i]
            likely = shared(x[:SKETCH], *kept, len(held)) >= MARGIN * similarity * np.minimum(min(len(x), SKETCH), sizes)
            if likely.any():
                both = shared(x, *whole, len(held))
                near = held[likely & (100 * both >= percent * (len(x) + sizes - both)) & (groups[held] != groups[i])]
                found += [(nodes[i], nodes[near[k]]) for k in np.unique(groups[near], return_index=True)[1]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    def shared(x: np.ndarray, values: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
        return np.bincount(owner[x[np.minimum(np.searchsorted(x, values), len(x) - 1)] == values], minlength=owners)

    return asked.unionByName(held).join(sets, "node").groupBy("around", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two rows are linked if the intersection of their shingle sets holds at least ``similarity`` (in hundredths) of the union.
    ``component_id`` is the smallest id that a chain of links reaches, the row's own included. Null texts and texts without
    words have an empty set and no links. Rows without an id take part; a group of only such rows has a null ``component_id``.
    """
    prints = materialize(sketches(docs, id_col, text_col, shingle_words), "set-sketches")
    sets = prints.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"))
    nodes = materialize(sets.join(prints.select(F.col("row").alias("node"), F.col("n_shingles").alias("n"), "sketch"), "node"), "distinct-sets")
    groups = connected_components(near_links(nodes, prints, shingle_words, similarity), "a", "b")
    grouped = materialize(nodes.select("node", "digest", "first_id").join(groups, "node", "left").select(
        "digest", "first_id", F.coalesce("component", "node").alias("component")), "set-groups")
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("digest", "component_id")
    found = prints.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
