"""The corpus pipeline and every text job on empty, unlabelled and odd tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adtide.llm import jobs, kd_shards, token_records

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "benchmark": "item_id string, text string",
          "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int"}
JOBS = [jobs.repeated_passages_removed, jobs.text_quality, jobs.document_token_counts, jobs.near_duplicate_groups, jobs.piece_round_trip,
        jobs.benchmark_contamination, jobs.document_languages, jobs.page_languages, jobs.token_record_files, jobs.document_shards, jobs.web_archive,
        jobs.embedding_clusters, jobs.similar_documents, corpus_pipeline.run]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


def tables(spark, folder: str, docs: list[tuple]) -> str:
    for name, schema in TABLES.items():
        spark.createDataFrame(docs if name == "documents" else [], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return tables(spark, str(tmp_path_factory.mktemp("empty")), [])


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_documents_without_languages(spark, tmp_path):
    rng = random.Random(2)
    folder = tables(spark, str(tmp_path), [(i, words(rng, 60), None, None, 0) for i in range(40)])
    assert jobs.document_languages(spark, folder).where("language is null and not kept").count() == 40
    assert corpus_pipeline.run(spark, folder).count() == 40


def test_passages_stay_in_documents_that_share_an_id_with_others(spark):
    rng = random.Random(3)
    passage, clean = words(rng, 80), "日本語の文章です。" * 60
    rows = [(1, f"{words(rng, 50)} {passage}", "en", "s", 0), (7, f"{passage} {words(rng, 50)}", "en", "s", 0), (7, clean, "ja", "s", 0), (None, words(rng, 90), "en", "s", 0)]
    docs = spark.createDataFrame(rows, TABLES["documents"]).withColumn("of", F.lit("clash"))
    out = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert out.columns == docs.columns
    texts = {r.text for r in out.collect()}
    assert {clean, rows[3][1]} < texts and len({rows[0][1], rows[1][1]} & texts) == 1


def test_sources_with_a_long_common_start_are_split(spark):
    docs = spark.createDataFrame([(i, "x" * 90, "en", f"https://www.example.org/{i % 4}") for i in range(400)], "doc_id long, text string, lang string, source string")
    placed = kd_shards.shard_documents(docs, 4).withColumn("source", F.col("doc_id") % 4)
    assert [r.n for r in placed.groupBy("shard").agg(F.count_distinct("source").alias("n")).collect()] == [1] * 4


def test_record_index_is_found_beside_the_files(spark, tmp_path):
    model = jobs.tokenizer_file(jobs.BYTE_MODEL)
    docs = spark.createDataFrame([(2, "two words"), (1, None)], "doc_id long, text string")
    token_records.write_records(docs, str(tmp_path / "records"), model, 0)
    found = token_records.read_records(token_records.stored_index(spark, str(tmp_path / "records")), model).collect()
    assert sorted((r.doc_id, r.start, len(r.ids) // 4) for r in found) == [(1, 0, 1), (2, 1, 3)]
