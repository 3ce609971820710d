"""Finds what conversations have in common from their first turn on, by a prefix trie.

Every distinct sequence of first turns is a node. The conversations are sorted by their turns, equal ones counted once,
and dealt into ranges. A task packs each range into a double array, a trie in two arrays: from the node in slot s, the turn
with the dense number t leads to slot BASE[s] + t if CHECK[BASE[s] + t] is s.

All conversations below a node are neighbours in the sorted order. A range thus has all that belongs to its nodes, except
for those on the paths of its first and last conversation. These open nodes are merged over all ranges by a digest of their
path. There are at most two paths of them per range, and the sums below them are added up along these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.session import materialize

#: A turn is stored as 16 bytes of a digest of its role and text, and the length of its text in 4 bytes.
TURN = 20
#: A range that a task packs at a time ends after so many turns.
RANGE_TURNS = 200_000
#: Conversation ids are joined in texts of up to so many ids before one task digests them.
IDS = 4096
NODE = ("open boolean, chain long, depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, last_bytes long, ends_sha256 string")
NO_IDS = hashlib.sha256(b"").hexdigest()


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: a conversation's turns in order, ``TURN`` bytes each."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.left(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(32))
    code = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), code.alias("code"))))
    # array_sort puts structs with a null turn first.
    paths = turns.groupBy("conv_id").agg(F.unhex(F.array_join(ordered["code"], "")).alias("path"))
    if conversations is None:
        return paths
    return conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """``(path, n, conv_id, ends_sha256)``: how many conversations have exactly these turns, the smallest, and a digest of all."""
    ids = F.array_sort(F.collect_list("conv_id"))
    parts = paths.groupBy("path", F.floor(F.col("conv_id") / IDS).alias("part")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.array_join(ids.cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = None
        for batch in batches:
            done = []
            for at, n, conv_id, ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if at == path:
                    total += n
                    text.update(b"," + ids.encode())
                    continue
                if path is not None:
                    done.append((path, total, first, text.hexdigest()))
                path, total, first, text = at, n, conv_id, hashlib.sha256(ids.encode())
            yield rows(done)
        if path is not None:
            yield rows([(path, total, first, text.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else ((), (), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.string()))],
                                          names=["path", "n", "conv_id", "ends_sha256"])

    ordered = parts.repartition("path").sortWithinPartitions("path", "part")
    return ordered.select("path", "n", "conv_id", "ids").mapInArrow(digest, "path binary, n long, conv_id long, ends_sha256 string")


class DoubleArray:
    """The trie of sorted, distinct paths; slot 0 is the root.

    ``order`` has the used slots, each after its parent, and ``spans`` the range of paths and the depth of each.
    """

    def __init__(self, paths: list[bytes]):
        self.base, self.check = [0], [0]
        self.order, self.spans = [0], {0: (0, len(paths), 0)}
        self.free = 1
        turns: dict[bytes, int] = {}
        for slot in self.order:  # grows meanwhile
            low, high, depth = self.spans[slot]
            low += len(paths[low]) == depth * TURN
            codes, spans = [], []
            while low < high:
                turn = paths[low][depth * TURN:(depth + 1) * TURN]
                start, low = low, low + 1
                while low < high and paths[low].startswith(turn, depth * TURN):
                    low += 1
                codes.append(turns.setdefault(turn, len(turns)))
                spans.append((start, low, depth + 1))
            if codes:
                self.base[slot] = base = self.room(codes)
                for code, span in zip(codes, spans):
                    self.check[base + code] = slot
                    self.order.append(base + code)
                    self.spans[base + code] = span

    def room(self, codes: list[int]) -> int:
        """A base with free slots for all ``codes``, near the first free slot."""
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        low, high, slot = min(codes), max(codes), self.free
        while any(slot - low + c < len(self.check) and self.check[slot - low + c] >= 0 for c in codes):
            slot += 1
        grown = slot - low + high + 1 - len(self.check)
        self.base += [0] * grown
        self.check += [-1] * grown
        return slot - low

    def child(self, slot: int, code: int) -> int | None:
        """The slot that the turn numbered ``code`` leads to from ``slot``."""
        at = self.base[slot] + code
        return at if 0 < at < len(self.check) and self.check[at] == slot else None


def path_keys(path: bytes) -> list[bytes]:
    """A digest for each number of first turns of the path, from none to all."""
    state, keys = hashlib.sha256(), []
    for at in range(0, len(path) + 1, TURN):
        keys.append(state.digest()[:16])
        state.update(path[at:at + TURN])
    return keys


def range_nodes(rows: list[tuple[bytes, int, int, str]], chain: int) -> Iterator[dict]:
    """The nodes of a sorted range of :func:`distinct_paths`.

    Rows with ``open`` set are on one of the range's two outer paths, which have the numbers ``chain`` and ``chain`` + 1. Their
    children, leaves and savings only count what is not open; a node on both paths has its figures in the first row alone.
    """
    paths = [r[0] for r in rows]
    trie = DoubleArray(paths)
    outer = path_keys(paths[0]), path_keys(paths[-1])
    nodes = {}
    for slot in trie.order:
        low, high, depth = trie.spans[slot]
        path, n, conv_id, ends = rows[low]
        here = len(path) == depth * TURN
        edge = low == 0 or high == len(rows)
        nodes[slot] = {
            "open": edge, "chain": None, "depth": depth, "key": outer[low > 0][depth] if edge else None, "parent_key": None,
            "conv_id": conv_id if here else None, "parent_conv_id": None, "n_convs": n if here else 0, "n_children": 0, "n_leaves": 0,
            "saved_tokens": 0, "last_bytes": int.from_bytes(path[depth * TURN - 4:depth * TURN]) if depth else 0, "ends_sha256": ends if here else None}
    for slot in reversed(trie.order):
        node, parent = nodes[slot], nodes[trie.check[slot]]
        if not node["open"]:
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * node["last_bytes"]
            for column in ("n_leaves", "saved_tokens"):
                parent[column] += node[column]
            parent["n_children"] += 1
        if slot:
            parent["n_convs"] += node["n_convs"]
            parent["conv_id"] = node["conv_id"] if parent["conv_id"] is None else min(parent["conv_id"], node["conv_id"])
    told = set()
    for slot in trie.order:
        node, parent = nodes[slot], nodes[trie.check[slot]]
        if slot and parent["open"]:
            node["parent_key"] = parent["key"]
        elif slot:
            node["parent_conv_id"] = parent["conv_id"]
        if not node["open"]:
            yield node | {"ends_sha256": node["ends_sha256"] or NO_IDS, "last_bytes": None}
        else:
            told.add(node["key"])
            low, high, _ = trie.spans[slot]
            if low == 0:
                yield node | {"chain": chain}
            if high == len(rows):
                yield node | {"chain": chain + 1} | ({"n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0} if low == 0 else {})


def all_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every range of a task."""
    chain = TaskContext.get().partitionId() << 32
    schema = pa.schema([(c, {"boolean": pa.bool_(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[t])
                        for c, t in (x.split() for x in NODE.split(", "))])
    rows, turns = [], 0

    def found() -> Iterator[pa.RecordBatch]:
        part = []
        for node in range_nodes(rows, chain):
            part.append(node)
            if len(part) == 10_000:
                yield pa.RecordBatch.from_pylist(part, schema)
                part = []
        yield pa.RecordBatch.from_pylist(part, schema)

    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
            rows.append(row)
            turns += len(row[0]) // TURN
            if turns >= RANGE_TURNS:
                yield from found()
                rows, turns, chain = [], 0, chain + 2
    if rows:
        yield from found()


def merged_open_nodes(rows: DataFrame) -> DataFrame:
    """The open nodes of all ranges, each once and with everything below it."""
    def total(column: str) -> Column:
        return F.sum(column).alias(column)

    nodes = rows.groupBy("key").agg(
        F.min("chain").alias("owner"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        total("n_convs"), total("n_children"), total("n_leaves"), total("saved_tokens"), F.first("last_bytes").alias("last_bytes"),
        F.max("ends_sha256").alias("ends_sha256"))
    below = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("open_children"))
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("open_children", F.lit(0)))
    nodes = materialize(nodes, "open-nodes")

    # What a node adds to itself and to all above it enters one of its paths, and each node of this path gets the sum from there down.
    own = nodes.select("key", F.col("owner").alias("chain"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
                       (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("last_bytes")).alias("saved"))
    path = rows.select("key", "chain", "depth").join(own, ["key", "chain"], "left")
    down = Window.partitionBy("chain").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = path.select("key", F.sum("leaves").over(down).alias("n_leaves"), F.sum("saved").over(down).alias("saved_tokens"))
    sums = sums.groupBy("key").agg(total("n_leaves"), total("saved_tokens"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("n_leaves", "saved_tokens").join(sums, "key").join(parents, "parent_key", "left")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``(conv_id, turn, role, text)``. Turns are equal if role and text are; null counts as empty. They are ordered by
    ``turn``, null first, then by role and a digest. ``conversations`` may name further ``conv_id`` that have no turns. No id is null.

    ``conv_id`` is the smallest conversation that starts so, ``parent_conv_id`` that of the node one turn shorter, ``n_convs`` their
    number, and ``n_children`` and ``n_leaves`` the nodes one turn longer and the childless ones from here on. ``saved_tokens`` is what
    storing each node's last text once saves, in bytes, summed from here on. ``ends_sha256`` digests the ids of the conversations
    that end here, in order and joined by commas. Without conversations there are no nodes.
    """
    paths = distinct_paths(turn_paths(turns, conversations))
    ranges = materialize(paths, "distinct-paths").repartitionByRange("path").sortWithinPartitions("path")
    rows = materialize(ranges.select("path", "n", "conv_id", "ends_sha256").mapInArrow(all_ranges, NODE), "trie-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    upper = materialize(merged_open_nodes(rows.where("open")), "upper-nodes")
    lower = rows.where("not open")
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper_id"))
    attached = lower.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("upper_id"))
    shown = upper.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS)))
    return lower.where("parent_key is null").select(columns).unionByName(attached.select(columns)).unionByName(shown.select(columns))
