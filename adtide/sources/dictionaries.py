"""Side inputs: the tab-separated app dictionary and the stop-word list.

App dictionary lines have at least five tab-separated fields; field 4 (from 0)
is the app ID and field 1 the name, both exact. When an ID is listed again the
later line wins, so every line carries its position (``line_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_app_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Dictionary text files as ``(line_no, value)``; ``line_no`` orders lines as written.

    The order key is a struct of file, block and position in the block, which
    sorts lines as written even when a file is read in several splits.
    """
    return spark.read.text(path).select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("line_no"),
        "value",
    )


def dictionary_entries(lines: DataFrame) -> DataFrame:
    """Kept lines as ``(line_no, appid, appname)``."""
    fields = F.split(F.col("value"), "\t", -1)
    return (lines.select("line_no", fields.alias("f"))
            .where(F.size("f") >= 5)
            .select("line_no", F.get(F.col("f"), 4).alias("appid"), F.get(F.col("f"), 1).alias("appname")))


def app_dictionary(lines: DataFrame) -> DataFrame:
    """One name per app ID; the line with the greatest ``line_no`` wins."""
    return (dictionary_entries(lines).groupBy("appid")
            .agg(F.max_by("appname", "line_no").alias("appname")))


def app_dictionary_conflicts(lines: DataFrame) -> DataFrame:
    """App IDs listed under two or more names, with the sorted names and the winner."""
    return (dictionary_entries(lines).groupBy("appid")
            .agg(F.array_sort(F.collect_set("appname")).alias("names"),
                 F.max_by("appname", "line_no").alias("winning_name"))
            .where(F.size("names") >= 2))


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word file as one untrimmed ``word`` per line."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def read_app_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """``(appid, appname)`` from dictionary text files, the later line winning."""
    return app_dictionary(read_app_dictionary_lines(spark, path))


def stop_word_set(words: DataFrame) -> DataFrame:
    """The distinct entries, exactly as written."""
    return words.select("word").distinct()
