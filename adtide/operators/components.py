"""Connected components over links between numbers.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) link every node to the smallest
number of its component after a logarithmic number of rounds.

A round's links and its smallest neighbour per node are written to the shared
checkpoint folder and read back before they are joined. Both sides of the join
then come straight from a shuffle, which is what Spark needs to split the
partition of a node that a large share of all links meet in. A lost executor
costs a part of one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.session import remove_scratch, write_scratch

MAX_ROUNDS = 64


def _with_lowest(links: DataFrame, lowest: DataFrame) -> tuple[DataFrame, str]:
    """``links`` with the smallest neighbour ``m`` of ``u``; also the folder that holds these."""
    path = write_scratch(lowest, "components-lowest")
    return links.join(links.sparkSession.read.parquet(path), "u"), path


def _checksum(links: DataFrame) -> tuple:
    """Equal for equal sets of links; different sets agree with a probability of about 2**-64."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, src: str, dst: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node, component)`` for both ends of every link; the component is its smallest node.

    ``src`` and ``dst`` are long columns; links with a null end are left out. A node linked only to itself is
    a component of its own. Raises an error instead of returning a partial answer after ``max_rounds`` rounds.
    """
    spark = links.sparkSession
    start = write_scratch(links.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct(), "components-links")
    path = write_scratch(spark.read.parquet(start).where("u != v"), "components-round")
    seen = _checksum(spark.read.parquet(path))
    for _ in range(max_rounds):
        edges = spark.read.parquet(path)
        # Large star: neighbours above a node go to the smallest node in its neighbourhood.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up, lowest_path = _with_lowest(both.where("v > u"), lowest)
        large = write_scratch(up.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "components-large")
        # Small star: a node and its neighbours below it go to the smallest of them.
        edges = spark.read.parquet(large)
        down, down_path = _with_lowest(edges, edges.groupBy("u").agg(F.min("v").alias("m")))
        small = down.select(F.explode(F.array("v", "u")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        after = write_scratch(small, "components-round")
        for done in (path, lowest_path, large, down_path):
            remove_scratch(spark, done)
        path, before, seen = after, seen, _checksum(spark.read.parquet(after))
        if seen == before:
            break
    else:
        raise RuntimeError(f"connected components need more than {max_rounds} rounds")
    labels = spark.read.parquet(path).groupBy("u").agg(F.min("v").alias("component"))
    nodes = spark.read.parquet(start)
    nodes = nodes.select(F.explode(F.array("u", "v")).alias("u")).distinct()
    return nodes.join(labels, "u", "left").select(
        F.col("u").alias("node"), F.coalesce("component", "u").alias("component"))
