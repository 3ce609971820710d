"""Raw log ingest: comma-separated lines of the 85 fields to the typed log.

Every comma separates (no quoting, no header handling) and empty fields are
kept. One trailing carriage return is dropped first. Lines with fewer than 85
fields are rejected; extra fields are ignored. String fields are kept exactly,
numeric fields go through the lenient parsers, so ingest yields no nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.numbers import (
    DOUBLE_PATTERN,
    INT_PATTERN,
    lenient_double,
    lenient_int,
)
from adtide.schema import AD_LOG_FIELDS, FIELD_COUNT


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text files as one ``value`` row per line."""
    return spark.read.text(path)


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``fields`` (the split line) and ``field_count`` to a ``value`` column of lines."""
    line = F.regexp_replace(F.col("value"), r"\r\z", "")
    return lines.withColumn("fields", F.split(line, ",", -1)).withColumn(
        "field_count", F.size("fields").cast("int")
    )


def typed_log(lines: DataFrame) -> DataFrame:
    """Keeps lines of at least 85 fields and types them into the ad log's columns."""
    split = with_fields(lines).where(F.col("field_count") >= FIELD_COUNT)
    cols = []
    for i, (name, kind) in enumerate(AD_LOG_FIELDS):
        raw = F.get(F.col("fields"), i)
        if kind == "s":
            cols.append(raw.alias(name))
        elif kind == "i":
            cols.append(lenient_int(raw).alias(name))
        else:
            cols.append(lenient_double(raw).alias(name))
    return split.select(*cols)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines ingest drops, with their field counts, as a quarantine table."""
    return (with_fields(lines).where(F.col("field_count") < FIELD_COUNT)
            .select("value", "field_count"))


def parse_failures(lines: DataFrame) -> DataFrame:
    """Per numeric column: how many kept lines had it empty, and how many unreadable (stored as 0)."""
    split = with_fields(lines).where(F.col("field_count") >= FIELD_COUNT)
    aggs = []
    names = []
    for i, (name, kind) in enumerate(AD_LOG_FIELDS):
        if kind == "s":
            continue
        raw = F.get(F.col("fields"), i)
        valid = raw.rlike(INT_PATTERN) & raw.try_cast("int").isNotNull() if kind == "i" else raw.rlike(DOUBLE_PATTERN)
        aggs.append(F.count_if(raw == "").alias(f"e{len(names)}"))
        aggs.append(F.count_if((raw != "") & ~F.coalesce(valid, F.lit(False))).alias(f"b{len(names)}"))
        names.append(name)
    totals = split.agg(*aggs)
    stack = ", ".join(f"'{n}', e{k}, b{k}" for k, n in enumerate(names))
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (column_name, empty_values, bad_values)")


def ingest_raw_log(lines: DataFrame) -> DataFrame:
    """The typed ad log from raw lines (alias of :func:`typed_log`)."""
    return typed_log(lines)
