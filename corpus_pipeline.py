"""Prepares a corpus for training: from raw documents to checked token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of ``docs``; its
result is written as Parquet under the session's checkpoint folder and read by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import jobs, language_id, phrase_index, simhash, substring_dedup
from adtide.llm.common import numbered
from adtide.session import materialize
from adtide.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose language can be told; all of them if none says its language, so that there is nothing to learn from."""
    model = language_id.train(docs)
    if not model.languages:
        return docs
    found = language_id.identify(docs, model, F.col("text"), F.col("lang"), F.col("source"))
    return found.where(language_id.is_identified()).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes passages out of documents that another document, or the same one before, holds too.

    Documents are told apart by id and text together, since ids can be missing or shared. One copy of each passage stays.
    """
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in new])
    rows = docs.select(F.xxhash64("doc_id", "text").alias("of"), "text", rest.alias("doc"))
    return substring_dedup.remove_repeats(rows, "of").select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents with passages of the benchmark."""
    rows = numbered(docs)
    found = phrase_index.contamination(rows.select("row", "doc.text"), read_table(spark, tables_dir, "benchmark"), "row")
    bad = materialize(found.where(phrase_index.is_contaminated()).select(F.col("doc_id").alias("row")), "contaminated")
    return rows.join(bad, "row", "left_anti").select("doc.*")


def encode_and_decode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the documents into SentencePiece ids and decodes these."""
    return jobs.encoded_and_decoded(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("contamination", drop_contaminated),
    ("pieces", encode_and_decode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's result for the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
