"""Cheap approximate answers for large logs: distinct users, price quantiles, heavy hitters.

- Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): exact while a
  group is small, about 0.8% relative standard error beyond. Sketches can be
  built per fine key, joined to side tables and unioned by a coarser key.
- The reach of several groups together comes from theta sketches, which can also be intersected. The estimated number of members
  that two groups share is off by about 0.8% of the number that either has.
- Quantiles use Spark's Greenwald-Khanna based ``percentile_approx`` with rank
  error at most ``n / accuracy``.
- Heavy hitters use Misra-Gries summaries of ``k`` counters built per task over
  Arrow batches; summing the summaries of all tasks undercounts each item by at
  most ``T / (k + 1)`` for ``T`` items in total, so no exact per-item shuffle is
  needed.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.session import materialize

# HLL sketches with 2^14 buckets: about 0.8% relative standard error; small groups stay exact.
HLL_LG_K = 14
# Theta sketches keep up to 2^14 hashes of 8 bytes; groups of fewer members stay exact.
THETA_LG_K = 14


def distinct_sketches(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One mergeable HLL sketch of ``value`` per group of ``keys`` (column ``sketch``)."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(value, HLL_LG_K).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: list[str], out: str = "users") -> DataFrame:
    """Unions sketches per group of ``keys`` and returns the distinct-count estimate as double."""
    merged = sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*keys, F.hll_sketch_estimate("sketch").cast("double").alias(out))


def approx_distinct(df: DataFrame, keys: list[str], value: str, out: str = "users") -> DataFrame:
    """Estimated distinct ``value`` per group of ``keys`` (null keys are groups), as double."""
    return distinct_sketches(df, keys, value).select(
        *keys, F.hll_sketch_estimate("sketch").cast("double").alias(out))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: list[float],
                     names: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count ``n`` and approximate quantiles of ``value`` per group (rank error <= n/accuracy)."""
    pct = F.percentile_approx(value, quantiles, accuracy).alias("_q")
    r = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct)
    return r.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"]
            total += len(items)
            counts = items.value_counts()
            counters = counters.add(counts, fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.values.astype("int64"),
                            "total": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [0], "total": [total]})],
                        ignore_index=True)
    return summarize


def heavy_hitters(items: DataFrame, column: str, share: float, k: int = 1000) -> DataFrame:
    """Items making up at least ``share`` of all items, with estimated counts.

    Every item with true count >= share*T is returned and none below
    (share - 2/(k+1))*T; estimates are low by at most T/(k+1).
    """
    err = 1.0 / (k + 1)
    summaries = items.select(F.col(column).alias("item")).mapInPandas(
        _misra_gries(k), "item string, count long, total long")
    # Summaries hold at most k + 1 rows per task; keep them so the total and the
    # estimates come from one pass over the items.
    summaries = materialize(summaries, "heavy-hitter-summaries")
    grand_total = summaries.agg(F.sum("total")).first()[0] or 0
    merged = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("est"))
    keep = merged.where(F.col("est") >= F.lit((share - err) * grand_total))
    return keep.select(F.col("item").alias(column), F.col("est").cast("double").alias("occurrences"))


def member_sketches(members: DataFrame, key: str, member: str) -> DataFrame:
    """``(key, sketch)``: a theta sketch of the distinct ``member`` of each ``key``, small enough to store."""
    return members.groupBy(key).agg(F.theta_sketch_agg(member, THETA_LG_K).alias("sketch"))


def common_members(sketches: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row with the estimated ``members`` that all of ``values`` have in common; 0 if one of them has no sketch."""
    found = sketches.where(F.col(key).isin(values)).agg(F.count("*").alias("n"), F.theta_intersection_agg("sketch").alias("sketch"))
    return found.select(F.when(F.col("n") == len(set(values)), F.theta_sketch_estimate("sketch")).otherwise(F.lit(0)).cast("long").alias("members"))


def pair_members(sketches: DataFrame, key: str, values: list[str]) -> DataFrame:
    """``(first, second, both, either)``: estimated members in common and in total, for each of a few ``values`` with every other key."""
    few = F.broadcast(sketches.where(F.col(key).isin(values)).select(F.col(key).alias("first"), F.col("sketch").alias("first_sketch")))
    pairs = few.join(sketches, few["first"] != sketches[key])
    return pairs.select("first", F.col(key).alias("second"),
                        F.theta_sketch_estimate(F.theta_intersection("first_sketch", "sketch")).cast("long").alias("both"),
                        F.theta_sketch_estimate(F.theta_union("first_sketch", "sketch", THETA_LG_K)).cast("long").alias("either"))
