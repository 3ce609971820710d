"""Shards of nearly equal size whose rows lie close together in their metadata.

A k-d tree halves the rows again and again, always along the dimension in which the rows
of a part spread widest, at the weighted median of their sizes. Each leaf is a shard, so
readers that filter on metadata can pass over most shards.

Each dimension is scaled to ``STEPS`` steps between its least and greatest value. All parts
of a level are cut together: one grouped sum over the steps finds the step that holds the
median, and one over hashes of the rows in that step finds how far into it the cut goes.
What a cut needs is thus bounded, however many rows share a value. All of it runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.session import materialize

STEPS = 4096
HASHES = 65_536
#: Extra bytes that a stored row takes.
ROW_BYTES = 8
#: About as many rows are numbered in one window.
NUMBERED_ROWS = 50_000


def ordered_numbers(rows: DataFrame, column: str) -> DataFrame:
    """``(column, number)``: the distinct values numbered in their order from 0 without gaps.

    They are sorted in parallel. Each task numbers its own, and the tasks' counts give where each begins.
    """
    values = rows.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    values = materialize(values.select(column, F.monotonically_increasing_id().alias("id")), "ordered-values").select(
        column, F.shiftright("id", 33).alias("task"), F.col("id").bitwiseAND(F.lit((1 << 33) - 1)).alias("within"))
    counts = values.groupBy("task").count()
    begins = counts.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("begin"))
    return values.join(begins, "task").select(column, (F.col("begin") + F.col("within")).alias("number"))


def kd_shards(rows: DataFrame, dimensions: list[str], size: str, key: str, shards: int) -> DataFrame:
    """``rows`` with a column ``shard`` from 0 to ``shards`` - 1, in which the sums of ``size`` are nearly equal.

    ``dimensions`` name numeric columns; null counts as the least value. ``key`` names the column whose hash splits
    rows with equal values; rows with equal keys stay together. ``rows`` is read several times, so it should be a
    stored table. An empty table gives an empty one; with fewer rows than shards, some shards are empty.
    """
    ends = rows.agg(*[f(d).cast("double").alias(f"{n}{i}") for i, d in enumerate(dimensions)
                      for n, f in (("low", F.min), ("high", F.max))]).first()
    steps = []
    for i, d in enumerate(dimensions):
        low, high = ends[f"low{i}"] or 0.0, ends[f"high{i}"] or 0.0
        steps.append(F.coalesce(F.floor((F.col(d) - low) / ((high - low) or 1.0) * (STEPS - 1)), F.lit(0)).cast("int"))
    # A part is known by its first shard; it also has its number of shards.
    parts = rows.select(F.struct("*").alias("row"), F.col(size).alias("size"), F.array(*steps).alias("at"),
                        F.pmod(F.xxhash64(key), F.lit(HASHES)).alias("hash"), F.lit(0).alias("part"), F.lit(shards).alias("leaves"))
    widest = shards
    while widest > 1:
        parts = _halve(parts)
        widest = (widest + 1) // 2
    return parts.select("row.*", F.col("part").alias("shard"))


def _halve(parts: DataFrame) -> DataFrame:
    """Cuts every part with more than one leaf in two."""
    open_parts = parts.where("leaves > 1")
    sums = materialize(open_parts.select("part", "leaves", "size", F.posexplode("at").alias("dimension", "step")).groupBy(
        "part", "leaves", "dimension", "step").agg(F.sum("size").alias("size")), "shard-steps")
    spread = sums.groupBy("part", "dimension").agg((F.max("step") - F.min("step")).alias("spread"))
    chosen = spread.groupBy("part").agg(F.max_by("dimension", F.struct("spread", -F.col("dimension"))).alias("dimension"))
    by_step = Window.partitionBy("part").orderBy("step")
    reached = sums.join(chosen, ["part", "dimension"]).select(
        "*", F.sum("size").over(by_step).alias("upto"), F.sum("size").over(Window.partitionBy("part")).alias("total"))
    goal = F.col("total") * F.floor(F.col("leaves") / 2) / F.col("leaves")
    cuts = materialize(reached.where(F.col("upto") >= goal).groupBy("part").agg(
        F.min_by(F.struct("dimension", "step", goal.alias("goal"), (F.col("upto") - F.col("size")).alias("below")), "step").alias("cut")),
        "shard-cuts")
    step = F.element_at("at", F.col("cut.dimension") + 1)
    inside = open_parts.join(F.broadcast(cuts), "part").where(step == F.col("cut.step")).groupBy("part", "cut", "hash").agg(
        F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("part").orderBy("hash")) + F.col("cut.below")
    # The cut is before or after the hash that crosses the goal, whichever is nearer.
    over = (upto - F.col("cut.goal")) * 2 > F.col("size")
    crossed = inside.select("part", "cut", (F.col("hash") - F.when(over, 1).otherwise(0)).alias("last"), upto.alias("upto"), "hash")
    last = materialize(crossed.where(F.col("upto") >= F.col("cut.goal")).groupBy("part", "cut").agg(
        F.min_by("last", "hash").alias("last")), "shard-cuts")
    left = F.floor(F.col("leaves") / 2).cast("int")
    beyond = (step > F.col("cut.step")) | ((step == F.col("cut.step")) & (F.col("hash") > F.col("last")))
    beyond = F.coalesce(beyond, F.lit(False))
    halves = parts.join(F.broadcast(last), "part", "left")
    return halves.select(
        "row", "size", "at", "hash", F.when(beyond, F.col("part") + left).otherwise(F.col("part")).alias("part"),
        F.when(F.col("leaves") == 1, 1).when(beyond, F.col("leaves") - left).otherwise(left).alias("leaves"))


def with_slots(rows: DataFrame, shard: str, key: str) -> DataFrame:
    """``rows`` with a column ``slot`` that numbers each shard's rows from 0 without gaps.

    Rows are numbered within buckets of about ``NUMBERED_ROWS`` rows, and the buckets' sizes give where each begins.
    """
    buckets = rows.groupBy(shard).count().agg(F.max("count")).first()[0] or 0
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(1 + buckets // NUMBERED_ROWS)))
    sizes = rows.groupBy(shard, "bucket").count()
    begins = sizes.select(shard, "bucket", (F.sum("count").over(Window.partitionBy(shard).orderBy("bucket")) - F.col("count")).alias("begin"))
    within = F.row_number().over(Window.partitionBy(shard, "bucket").orderBy(key))
    return rows.withColumn("within", within).join(materialize(begins, "shard-buckets"), [shard, "bucket"]).withColumn(
        "slot", F.col("begin") + F.col("within") - 1).drop("bucket", "within", "begin")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row, by language, source and size of the text.

    ``size`` is the text's bytes in UTF-8 and ``ROW_BYTES`` more; null texts have none. Repeated rows each have a slot.
    """
    text = F.coalesce(text_col, F.lit(""))
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    rows = materialize(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), size.alias("size"), F.crc32(text).alias("text_crc32"),
        "lang", "source", F.log2(size).alias("length")), "shard-rows")
    for column in ("lang", "source"):
        rows = rows.join(ordered_numbers(rows, column), column, "left").drop(column).withColumnRenamed("number", column)
    rows = materialize(rows, "shard-rows")
    placed = kd_shards(rows, ["lang", "source", "length"], "size", "doc_id", shards)
    return with_slots(placed.select("doc_id", "size", "text_crc32", "shard"), "shard", "doc_id")
