"""Writers for the typed log and for reports.

- The typed log is Snappy Parquet partitioned by province and city. A rebalance
  on those columns before the write keeps file counts low while adaptive
  execution splits a skewed city across tasks.
- Reports go out as JSON lines, to a database table over JDBC, or as the
  comma-joined text lines downstream tools read.
Writers that create a path fail if it already exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.kpi import KPI_COLUMNS
from adtide.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA

LOG_PARTITION_COLUMNS = ["provincename", "cityname"]


def write_log(log: DataFrame, path: str) -> None:
    """Writes the typed log partitioned by province and city; fails if ``path`` exists."""
    (log.hint("rebalance", *LOG_PARTITION_COLUMNS)
        .write.mode("errorifexists").option("compression", "snappy")
        .partitionBy(*LOG_PARTITION_COLUMNS).parquet(path))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Reads a log written by :func:`write_log` with the log's own schema and column order.

    Empty partition values come back as null from the directory names; ingest
    never produces null strings, so they are restored to ''.
    """
    df = spark.read.schema(AD_LOG_SCHEMA).parquet(path)
    restored = {c: F.coalesce(F.col(c), F.lit("")) for c in LOG_PARTITION_COLUMNS}
    return df.withColumns(restored).select(*AD_LOG_COLUMNS)


def register_log(spark: SparkSession, path: str, view: str = "log") -> DataFrame:
    """Opens the written log and exposes it to SQL under ``view``."""
    df = read_log(spark, path)
    df.createOrReplaceTempView(view)
    return df


def write_report_json(report: DataFrame, path: str) -> None:
    """Writes a report as JSON lines; fails if ``path`` exists."""
    report.write.mode("errorifexists").json(path)


def write_report_jdbc(report: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replaces a database table with the report's rows."""
    report.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))


def report_text_lines(report: DataFrame, key_columns: list[str], value_columns: list[str] | None = None) -> DataFrame:
    """Report rows as ``value`` text lines: keys, then each value as a double, comma-joined.

    Counts print as doubles (``3.0``); a null key prints as ``null``.
    """
    values = value_columns or KPI_COLUMNS
    parts: list[Column] = [F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in key_columns]
    parts += [F.coalesce(F.col(v).cast("double").cast("string"), F.lit("null")) for v in values]
    return report.select(F.concat_ws(",", *parts).alias("value"))


def write_report_text(report: DataFrame, path: str, key_columns: list[str],
                      value_columns: list[str] | None = None, single_file: bool = True) -> None:
    """Writes :func:`report_text_lines` without a header; one file unless ``single_file`` is off.

    Reports are already aggregated, so one file costs one small shuffle; the
    aggregation before it keeps its parallelism.
    """
    lines = report_text_lines(report, key_columns, value_columns)
    if single_file:
        lines = lines.repartition(1)
    lines.write.mode("errorifexists").text(path)
