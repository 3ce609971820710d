"""Quality rules on text statistics, with a robust multivariate outlier test per language and source.

Every document gets five statistics on a scale where ordinary texts spread evenly.
For each language and source, a minimum-covariance-determinant estimate gives the
centre and spread of its typical documents: starting from medians, each step keeps
the ``SUPPORT`` share of rows nearest to the estimate and computes the next estimate
from them. A group keeps its estimate with the lowest determinant and is done when the
next one is no lower. Documents whose Mahalanobis distance
is beyond ``CUTOFF`` are rejected.

A step sums moments per group and distance bin, so a group of any size shrinks to a
few hundred rows inside the tasks. The nearest rows are whole bins, at least the
wanted share of them.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.common import map_batches
from adtide.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of a group's rows that an estimate rests on.
SUPPORT = 0.6
#: 0.9999 quantile and median of the chi-squared distribution with five degrees of freedom.
CUTOFF, CHI2_MEDIAN = 25.74, 4.351
#: Groups with fewer rows share one estimate per language, and languages with fewer share one for all.
MIN_GROUP_ROWS = 200
#: A determinant has fallen if its logarithm is lower by this much.
LEAST_FALL = 0.01

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Each statistic and the least standard deviation it is judged by. Most texts have no symbols and repeat nothing, so
#: their own spread is 0 and would reject every text with a single repeated line. Each statistic can still reject
#: a text by itself: where the others have none, half a percent of symbols, 7 repeated lines or 41 % repeated words do.
STATISTICS = {
    "ln(1 + n_words)": 0.5,
    "ln(word_chars / n_words)": 0.1,
    "ln(1 + 1000 * n_symbols / word_chars)": 0.35,
    "ln(1 + n_dup_lines)": 0.4,
    "n_repeat_words / n_words": 0.08,
}
DIMENSIONS = len(STATISTICS)
PAIRS = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated three-word windows."""
    words = WORD.findall(text)
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), -1
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 2 - max(covered, at - 1)
                covered = at + 2
    return (len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), sum(lines.values()) - len(lines), repeated)


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The document's id, language and source with the counts of its whole text; null texts have none."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([text_counts(t or "") for t in batch.column(3).to_pylist()], np.int64).T
        return pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, found)], names=["doc_id", "lang", "source", *COUNTS])

    return map_batches(docs.select("doc_id", "lang", "source", text_col), make,
                       "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _groups(rows: DataFrame) -> DataFrame:
    """The group of each language and source: ``(lang, source, group)``; null counts as a value of its own."""
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < MIN_GROUP_ROWS
    by_lang = sizes.groupBy("lang").agg(F.sum(F.when(small, F.col("n"))).alias("rest"))
    key = F.when(~small, F.to_json(F.struct("lang", "source"))).when(
        F.col("rest") >= MIN_GROUP_ROWS, F.to_json(F.struct("lang"))).otherwise("{}")
    sizes = sizes.withColumnRenamed("lang", "own").join(by_lang, F.col("own").eqNullSafe(F.col("lang")))
    return sizes.select("lang", "source", key.alias("group"))


def _distance() -> Column:
    """Squared Mahalanobis distance of the row's ``x`` from its group's ``centre`` by ``precision``."""
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(DIMENSIONS)]
    terms = [F.col("precision")[k] * away[i] * away[j] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)]
    return sum(terms[1:], terms[0])


FLOOR = np.diag(np.square(list(STATISTICS.values())))
ESTIMATE = "group string, centre array<double>, precision array<double>, log_det double, scale double"


def _estimate(group: str, centre: np.ndarray, spread: np.ndarray, middle: float) -> pd.DataFrame:
    spread = spread + FLOOR
    precision = np.linalg.inv(spread)
    return pd.DataFrame({"group": [group], "centre": [centre.tolist()], "precision": [[precision[i, j] for i, j in PAIRS]],
                         "log_det": [np.linalg.slogdet(spread)[1]], "scale": [max(1.0, middle / CHI2_MEDIAN)]})


def _from_medians(rows: DataFrame) -> DataFrame:
    """First estimates: medians, and standard deviations from the quartiles."""
    quartiles = rows.groupBy("group").agg(F.array(*[
        F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000) for i in range(DIMENSIONS)]).alias("q"))

    def first(tables):
        for table in tables:
            for group, q in zip(table["group"], table["q"]):
                q = np.array([list(x) for x in q])
                yield _estimate(group, q[:, 1], np.diag(np.square((q[:, 2] - q[:, 0]) / 1.349)), 0.0)

    return quartiles.mapInPandas(first, ESTIMATE)


def _next_estimate(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates from each group's nearest rows, whole distance bins of about 5 percent."""
    x = [F.col("x")[i] for i in range(DIMENSIONS)]
    far = rows.join(estimates, "group").select("group", "x", _distance().alias("d"))
    bins = far.groupBy("group", F.floor(20 * F.log(F.col("d") + 0.01)).alias("bin")).agg(
        F.count("*").alias("n"), F.max("d").alias("d"), F.array(*[F.sum(c) for c in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in PAIRS]).alias("squares"))

    def concentrate(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("bin")
        reached = table["n"].cumsum().to_numpy()
        near = table.iloc[:int(np.searchsorted(reached, SUPPORT * reached[-1])) + 1]
        n = near["n"].sum()
        centre = np.sum(near["sums"].tolist(), axis=0) / n
        spread = np.zeros((DIMENSIONS, DIMENSIONS))
        for (i, j), total in zip(PAIRS, np.sum(near["squares"].tolist(), axis=0)):
            spread[i, j] = spread[j, i] = total / n - centre[i] * centre[j]
        middle = table["d"].iloc[int(np.searchsorted(reached, reached[-1] / 2))]
        return _estimate(table["group"].iloc[0], centre, spread, float(middle))

    return bins.groupBy("group").applyInPandas(concentrate, ESTIMATE)


def _lower(now: DataFrame, after: DataFrame) -> DataFrame:
    """Of both estimates of a group the one with the lower determinant; ``falls`` tells that it is the later one."""
    both = now.alias("now").join(after.alias("after"), "group", "left")
    falls = F.coalesce(F.col("after.log_det") < F.col("now.log_det") - LEAST_FALL, F.lit(False))
    return both.select("group", *[F.when(falls, F.col(f"after.{c}")).otherwise(F.col(f"now.{c}")).alias(c)
                                  for c in ("centre", "precision", "log_det", "scale")], falls.alias("falls"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """The estimate with the lowest determinant for every ``group`` of ``rows``, whose statistics are in the array ``x``.

    Only groups whose determinant still falls take part in a step. It can't fall for ever, since the floors bound it.
    """
    medians = materialize(_from_medians(rows), "outlier-estimates")
    best = materialize(_next_estimate(rows, medians).withColumn("falls", F.lit(True)), "outlier-estimates")
    while not (falling := best.where("falls")).isEmpty():
        best = materialize(_lower(best, _next_estimate(rows, falling)), "outlier-estimates")
    return best.drop("falls")


def quality_verdicts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Counts and verdict for every row: ``doc_id``, the ``COUNTS``, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``MIN_WORDS`` words or with over half of their words in repeated
    three-word windows. They take no part in the estimates, have no ``distance`` and are not kept. Null and
    empty texts have no words. Repeated rows count each time.
    """
    n, repeats = F.col("n_words"), F.col("n_repeat_words")
    rows = with_counts(docs, text_col).withColumn(
        "base_failed", (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n))
    rows = rows.withColumn("x", F.when(~F.col("base_failed"), F.array(*map(F.expr, STATISTICS))))
    rows = materialize(rows, "text-counts")
    passed = rows.where("not base_failed")
    groups = materialize(_groups(passed), "outlier-groups").withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    estimates = robust_estimates(materialize(passed.join(groups, same).select("group", "x"), "outlier-rows"))
    judged = rows.join(groups, same, "left").join(estimates, "group", "left")
    distance = F.when(~F.col("base_failed"), F.sqrt(_distance() / F.col("scale")))
    return judged.select("doc_id", *COUNTS, "base_failed", distance.alias("distance")).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF ** 0.5, F.lit(True)))
