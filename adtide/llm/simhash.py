"""Groups near-duplicate documents by SimHash fingerprints, without missing a link.

All pairs of 64-bit fingerprints within ``max_bits`` differing bits are found by
the generalised pigeonhole principle. The bits are dealt into partitions, and
each partition p gets a threshold t(p) such that the sum of t(p) + 1 over the
partitions is ``max_bits`` + 1. Two fingerprints within ``max_bits`` then differ
in at most t(p) bits in some partition p, so probing each partition for values
within its threshold finds them. A partition with threshold -1 is not probed.

Correlated bits go into the same partition, which keeps the values of the others
spread out. Dynamic programming then chooses the thresholds, and with them the
number of partitions, from the estimated number of probes and candidates.

Equal fingerprints are one node. Values that many fingerprints share are compared
in tiles of bounded size that return a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.common import map_batches, numbered, text_bytes
from adtide.operators.components import connected_components
from adtide.session import materialize

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Comparing two fingerprints costs this share of sending one to be probed.
CANDIDATE_COST = 0.2
#: Values shared by more fingerprints than this are compared in tiles.
TILE = 256
TILE_ROWS = 2048


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the lower-cased text's word shingles, as a signed 64-bit number; 0 without words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, repeated shingles included.
    """
    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    stops = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate(([0], stops[:-1])).tolist()
    ends = (stops[min(words, len(found)) - 1:] - 1).tolist()
    view, digest = memoryview(line), xxhash.xxh64_intdigest
    hashes = np.array([digest(view[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; null texts have no words."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), make,
                       "doc_id long, fingerprint long")


def bit_statistics(values: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            column = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            for at in range(0, len(column), 8192):
                part = np.ascontiguousarray(column[at:at + 8192]).view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(part, axis=1, bitorder="little").astype(np.float32)
                both += (bits.T @ bits).astype(np.int64)
            total += len(column)
        cells = np.append(both.ravel(), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "n"])

    rows = values.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    cells = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in rows:
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_partitions(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits into ``parts`` partitions of nearly equal size, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tie = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(left.pop(int(np.argmax(tie[np.ix_(group, left)].sum(0)))))
        out.append(sorted(group))
    return out


def thresholds(n: int, share: np.ndarray, groups: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """The cheapest thresholds for the partitions, and their estimated cost.

    The chance that two fingerprints differ in k bits of a partition follows from how often each bit is set.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        differ = np.array([1.0])
        for bit in group:
            q = 2 * share[bit] * (1 - share[bit])
            differ = np.convolve(differ, [1 - q, q])
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, max_bits - spent + 1):
                probes = sum(comb(len(group), k) for k in range(t + 1))
                total = cost + n * probes + CANDIDATE_COST * n * n / 2 * differ[:t + 1].sum()
                if total < reached.get(spent + t + 1, (np.inf,))[0]:
                    reached[spent + t + 1] = (total, [*chosen, t])
        best = reached
    return best[max_bits + 1]


def probe_plan(n: int, both: np.ndarray, max_bits: int) -> list[tuple[int, list[int]]]:
    """``(mask, flips)`` of each probed partition: its bits, and what to flip in them to reach its threshold."""
    n = max(n, 1)
    share = np.diag(both) / n
    plans = []
    for parts in range(1, max_bits + 2):
        groups = correlated_partitions(n, both, parts)
        cost, chosen = thresholds(n, share, groups, max_bits)
        plans.append((cost, parts, groups, chosen))
    _, _, groups, chosen = min(plans)
    signed = lambda bits: int(np.uint64(sum(1 << b for b in bits)).astype(np.int64))
    return [(signed(g), [signed(c) for k in range(t + 1) for c in combinations(g, k)])
            for g, t in zip(groups, chosen) if t >= 0]


def forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all values which chains of steps of up to ``max_bits`` bits connect; fewer than values."""
    # Unsigned, since bits of negative numbers would be counted by their absolute value.
    left, links = np.unique(values).view(np.uint64), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            links += [(int(at.view(np.int64)), x) for x in left[near].view(np.int64).tolist()]
            queue += list(left[near])
            left = left[~near]
    return links


def near_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links that connect all distinct ``fingerprint`` values within ``max_bits`` bits of each other.

    Every pair within the distance is either a link itself or joined by a chain of links.
    """
    n, both = bit_statistics(values)
    plan = probe_plan(n, both, max_bits)
    value = F.col("fingerprint")
    stored = values.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(p).alias("part"), value.bitwiseAND(F.lit(mask)).alias("key"))
        for p, (mask, _) in enumerate(plan)])).alias("at")).select("at.*", "fingerprint")
    probes = None
    for p, (mask, flips) in enumerate(plan):
        key = value.bitwiseAND(F.lit(mask))
        own = values.select("fingerprint", F.explode(F.lit(flips).cast("array<bigint>")).alias("flip")).select(
            F.lit(p).alias("part"), key.bitwiseXOR(F.col("flip")).alias("key"), F.col("fingerprint").alias("probe"))
        probes = own if probes is None else probes.unionByName(own)

    shared = materialize(stored.groupBy("part", "key").count().where(F.col("count") > TILE).select(
        "part", "key", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("tiles")), "shared-values")
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("probe"))) <= max_bits
    few = stored.join(shared, ["part", "key"], "left_anti").join(probes, ["part", "key"]).where(
        (F.col("fingerprint") < F.col("probe")) & apart).select(
        F.col("fingerprint").alias("a"), F.col("probe").alias("b"))

    def tile(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.col("tiles")).cast("int")

    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    held = stored.join(shared, ["part", "key"]).withColumn("i", tile("fingerprint")).withColumn("j", every)
    asked = probes.join(shared, ["part", "key"]).withColumn("j", tile("probe")).withColumn("i", every)
    tiles = held.select("part", "key", "i", "j", "fingerprint").unionByName(
        asked.select("part", "key", "i", "j", F.col("probe").alias("fingerprint")))

    def join_tile(table: pa.Table) -> pa.Table:
        links = forest(table.column("fingerprint").to_numpy(), max_bits)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    many = tiles.groupBy("part", "key", "i", "j").applyInArrow(join_tile, "a long, b long")
    return few.unionByName(many)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that a chain of fingerprints within ``max_bits`` bits reaches, the row's
    own included. Texts without words have fingerprint 0 and link like any other. Rows without an id take part;
    a group of only such rows has a null ``component_id``. Repeated rows get equal results.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes.select("fingerprint"), max_bits), "a", "b").withColumnRenamed(
        "node", "fingerprint")
    grouped = nodes.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    grouped = materialize(grouped, "fingerprint-groups")
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(grouped.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint-labels")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, or any without an id if none has one."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select("row", F.col("doc")[text_col].alias("text")), "row", "text", shingle_words, max_bits)
    ids = rows.select("row", F.col("doc")[id_col].alias("id"))
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    first = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy("component_id").agg(
        F.min(order).alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").select("doc.*")
