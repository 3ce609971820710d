"""The text operators applied to a folder of tables, one job per operator.

Tokenizer files are read from ``tokenizer_dir``, by default the folder that the environment
variable TOKENIZER_DIR names; the folder must exist on every executor.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import (bottom_k, kd_shards, language_id, outliers, phrase_index, pieces, sharded_kmeans, simhash, substring_dedup,
                        token_counts, token_records, warc)
from adtide.session import materialize, scratch_path
from adtide.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"
MAX_TOKENS = 4096
END_ID = 0
SHARDS = 24
VECTOR_SIZE = 64
CLUSTERS = 40
CLUSTER_ROUNDS = 5
PAIR_WORDS = 2


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document or the same one already holds, and the bytes taken out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs, removed_col="n_removed")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics per document, and whether it passes the base rules and the outlier test of its kind."""
    return outliers.quality_verdicts(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens per document, and whether it is longer than a training sequence."""
    docs = read_table(spark, tables_dir, "documents")
    counts = token_counts.token_counts(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group per document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_and_decoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    both = pieces.round_trip(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document into SentencePiece ids and decodes these."""
    return encoded_and_decoded(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark, and of which items."""
    found = phrase_index.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        phrase_index.is_contaminated().alias("contaminated"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.train(docs), F.col("text"), F.col("lang"), F.col("source"))
    return found.select("doc_id", "identified.language", "identified.confidence",
                        language_id.is_identified().alias("kept"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, its html element, and its host and address suffix."""
    pages = read_table(spark, tables_dir, "pages")
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    found = language_id.identify(pages, language_id.train(read_table(spark, tables_dir, "documents")), text,
                                 language_id.declared_in(F.col("html")), language_id.host_of(F.col("url")))
    return found.select("page_id", "url", "identified.language", "identified.confidence",
                        language_id.is_identified().alias("kept"))


def token_record_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                       folder: str | None = None) -> DataFrame:
    """Writes every document's token ids to record files, by default in the checkpoint folder, and reads them back."""
    model = tokenizer_file(BYTE_MODEL, tokenizer_dir)
    index = token_records.write_records(read_table(spark, tables_dir, "documents"),
                                        folder or scratch_path(spark, "token-records"), model, END_ID)
    records = token_records.read_records(index, model)
    return records.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places every document in one of ``SHARDS`` shards of nearly equal bytes."""
    placed = kd_shards.shard_documents(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def web_archive(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes every page to web archives, by default in the checkpoint folder, and reads them back.

    Raises an error if a stored payload is not what its headers say.
    """
    folder = folder or scratch_path(spark, "web-archive")
    warc.write_pages(read_table(spark, tables_dir, "pages"), folder)
    warc.register(spark)
    columns = "record_id string, type string, payload_digest string, refers_to string, payload_bytes long, payload binary"
    records = spark.read.format("warc").schema(columns).load(folder)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    digest = F.regexp_replace("payload_digest", "^sha256:", "")
    whole = (F.col("type") == "revisit") | ((F.sha2("payload", 256) == digest) & (F.octet_length("payload") == F.col("payload_bytes")))
    checked = F.when(whole, digest).otherwise(F.raise_error(F.concat(F.lit("damaged payload in "), "record_id")))
    return records.select(page("record_id").alias("page_id"), "payload_bytes", checked.alias("payload_digest"),
                          F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters the embeddings by Lloyd's method in whole numbers, from starting points that depend on ids alone.

    Components are rounded down to 1/256. Vectors of another size, or with components that are no numbers, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    vectors = read_table(spark, tables_dir, "embeddings").where((F.size("embedding") == VECTOR_SIZE) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    vectors = materialize(vectors, "whole-vectors")
    lot = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(lot.asc_nulls_last(), "vector").limit(CLUSTERS).select("vector").collect()
    start = np.array([r.vector for r in first], np.int64).reshape(-1, VECTOR_SIZE)
    found, centroids = sharded_kmeans.cluster_vectors(vectors, start, CLUSTER_ROUNDS)
    found = materialize(found, "clustered-vectors")

    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest())
                for c, x in enumerate(centroids)]
    clusters = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document whose word pairs are those of another by at least 80 %, and whether it stays."""
    found = bottom_k.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=PAIR_WORDS)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
