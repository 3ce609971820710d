"""Reading the job's tables from a folder of Parquet tables (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtide.schema import AD_LOG_COLUMNS, AD_LOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ad log with its fixed schema and column order."""
    return spark.read.schema(AD_LOG_SCHEMA).parquet(table_path(tables_dir, "ad_log")).select(*AD_LOG_COLUMNS)
