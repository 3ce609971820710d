"""Keyed stores kept as Parquet tables: profiles by date, and the area lookup.

The profile store holds one row per user and date, partitioned by ``date``. A
daily upsert replaces the run date's rows for the users it rebuilt and leaves
every other user and date alone. The new partition is staged first, then
swapped in with a dynamic partition overwrite, so a failed write never leaves a
half-written date and a rerun is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.session import scratch_path

PROFILE_STORE_COLUMNS = ["user_id", "date", "tags", "tag_weights"]


def merge_profiles(store: DataFrame, profiles: DataFrame, date: str) -> DataFrame:
    """The store after upserting ``profiles`` (``user_id, tags, tag_weights``) under ``date``."""
    new = profiles.select("user_id", F.lit(date).alias("date"), "tags", "tag_weights")
    kept = store.join(new.select("user_id", "date"), ["user_id", "date"], "left_anti")
    return kept.select(*PROFILE_STORE_COLUMNS).unionByName(new.select(*PROFILE_STORE_COLUMNS))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored profiles, ``user_id, date, tags, tag_weights``."""
    schema = ("user_id string, tags string, tag_weights array<struct<tag:string,weight:bigint>>, "
              "date string")
    return spark.read.schema(schema).parquet(path).select(*PROFILE_STORE_COLUMNS)


def upsert_profiles(spark: SparkSession, store_path: str, profiles: DataFrame, date: str) -> None:
    """Stores ``profiles`` under ``date`` in the store at ``store_path`` (created if missing)."""
    new = profiles.select("user_id", F.lit(date).alias("date"), "tags", "tag_weights")
    if _path_exists(spark, store_path):
        old_day = read_profile_store(spark, store_path).where(F.col("date") == date)
        day = merge_profiles(old_day, profiles, date)
    else:
        day = new
    staged = scratch_path(spark, "profile-upsert")
    day.select(*PROFILE_STORE_COLUMNS).write.mode("errorifexists").parquet(staged)
    (spark.read.parquet(staged).select(*PROFILE_STORE_COLUMNS)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("date").parquet(store_path))


def write_area_lookup(lookup: DataFrame, path: str) -> None:
    """Writes a refreshed business-area lookup as a new table version at ``path``."""
    lookup.select("geohash", "business_area").write.mode("errorifexists").parquet(path)
