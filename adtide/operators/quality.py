"""Data-quality profile of the log: nulls, blanks or zeros, and distinct values per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.text import is_blank


def _value_text(field: T.StructField):
    """A text form that is equal exactly when the values are equal as Spark compares them; zero is "0" in every number column."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c
    # -0.0 equals 0.0 and NaN equals NaN in Spark's grouping; casts give NaN one text, but not zero.
    return F.when(c == 0, F.lit("0")).otherwise(c.cast("string"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: null count, blank (string) or zero (number) count, distinct non-null values.

    Each row is unpivoted to ``(column, value)`` in one pass; a partial
    aggregation keeps the shuffle to the distinct values per task, and a second
    aggregation per column sums the counts. Only distinct values are tested for
    blanks.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = df.select(*[_value_text(f).alias(f.name) for f in df.schema.fields]).unpivot([], df.columns, "column_name", "value")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    blank = value.isNotNull() & F.when(F.col("column_name").isin(texts), is_blank(value)).otherwise(value == "0")
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), n).otherwise(0)).cast("long").alias("null_count"),
        F.sum(F.when(blank, n).otherwise(0)).cast("long").alias("blank_count"),
        F.count("value").alias("distinct_count"))
