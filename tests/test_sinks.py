"""Round trips for the writers, each in a fresh temporary folder."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adtide.operators import reports
from adtide.plans import geo as geo_jobs
from adtide.plans import ingest, profiles
from adtide.sources import sinks, stores
from adtide.sources.tables import read_ad_log
from tests.conftest import assert_same_rows, rows_of_spark


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="adtide-sink-"), name)


def test_log_round_trip_keeps_rows_types_and_empty_places(spark, sf001):
    log = ingest.ingest_raw_log(spark, sf001)
    path = fresh("log")
    sinks.write_log(log, path)
    back = sinks.read_log(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in log.schema]
    assert_same_rows(rows_of_spark(back), rows_of_spark(log))
    with pytest.raises(Exception):
        sinks.write_log(log, path)


def test_report_from_written_log_matches_report_from_table(spark, sf001):
    log = ingest.ingest_raw_log(spark, sf001)
    path = fresh("log")
    sinks.write_log(log, path)
    view = sinks.register_log(spark, path)
    assert spark.table("log").count() == view.count()
    assert_same_rows(rows_of_spark(reports.location_report(view)), rows_of_spark(reports.location_report(log)))


def test_json_report_round_trip(spark, sf001):
    path = fresh("counts")
    r = reports.location_counts(read_ad_log(spark, sf001))
    sinks.write_report_json(r, path)
    back = spark.read.schema("provincename string, cityname string, ct bigint").json(path)
    assert_same_rows(rows_of_spark(back), rows_of_spark(r))
    with pytest.raises(Exception):
        sinks.write_report_json(r, path)


def test_text_report_is_one_file_of_doubles(spark):
    r = spark.createDataFrame([("a", None, 3, 2.5), (None, "c", 0, 0.0)], "k1 string, k2 string, n bigint, m double")
    path = fresh("text")
    sinks.write_report_text(r, path, ["k1", "k2"], ["n", "m"])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    lines = sorted(open(os.path.join(path, parts[0]), encoding="utf-8").read().splitlines())
    assert lines == sorted(["a,null,3.0,2.5", "null,c,0.0,0.0"])


def _store_rows(spark, path):
    return sorted((r.user_id, r.date, r.tags) for r in stores.read_profile_store(spark, path).collect())


def test_profile_store_upsert_is_idempotent_and_keeps_others(spark, sf001):
    store = fresh("store")
    seed = spark.read.parquet(f"{sf001}/profile_store.parquet")
    seed.write.partitionBy("date").parquet(store)
    before = _store_rows(spark, store)
    profiles.device_profiles_daily(spark, sf001, store_path=store, date="20261107")
    once = _store_rows(spark, store)
    profiles.device_profiles_daily(spark, sf001, store_path=store, date="20261107")
    assert _store_rows(spark, store) == once
    # Other dates are untouched.
    assert [r for r in once if r[1] != "20261107"] == [r for r in before if r[1] != "20261107"]
    # A new table gets the same rows as a store that is changed in place.
    for merged in (profiles.profile_store_upsert(spark, sf001), profiles.profile_store_upsert(spark, sf001, store_path=store)):
        assert once == sorted((r.user_id, r.date, r.tags) for r in merged.collect())


def test_partial_rerun_keeps_users_it_did_not_rebuild(spark):
    store = fresh("store")
    first = spark.createDataFrame([("u1", "a,1", [("a", 1)]), ("u2", "b,2", [("b", 2)])],
                                  "user_id string, tags string, tag_weights array<struct<tag:string,weight:bigint>>")
    stores.upsert_profiles(spark, store, first, "20261107")
    stores.upsert_profiles(spark, store, first, "20261106")
    rerun = spark.createDataFrame([("u1", "c,5", [("c", 5)])],
                                  "user_id string, tags string, tag_weights array<struct<tag:string,weight:bigint>>")
    stores.upsert_profiles(spark, store, rerun, "20261107")
    assert _store_rows(spark, store) == sorted([("u1", "20261107", "c,5"), ("u2", "20261107", "b,2"),
                                                ("u1", "20261106", "a,1"), ("u2", "20261106", "b,2")])


def test_area_lookup_written_as_new_table(spark, sf001):
    path = fresh("areas")
    lookup = geo_jobs.business_area_lookup_build(spark, sf001, output_path=path)
    back = spark.read.parquet(path)
    assert_same_rows(rows_of_spark(back), rows_of_spark(lookup))
    assert back.groupBy("geohash").count().where(F.col("count") > 1).count() == 0


def test_app_dictionary_from_text_files_keeps_the_later_line(spark):
    from adtide.sources.dictionaries import read_app_dictionary, read_stop_words, stop_word_set
    folder = tempfile.mkdtemp(prefix="adtide-dict-")
    lines = ["1\tOld\tx\ty\ta1", "short\tline", "", "2\tOther\tx\ty\ta2"] + [f"{i}\tFill{i}\tx\ty\tf{i}" for i in range(2000)]
    lines += ["3\tNew\tx\ty\ta1\textra"]
    with open(os.path.join(folder, "apps.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    got = {r.appid: r.appname for r in read_app_dictionary(spark, folder).collect()}
    assert got["a1"] == "New" and got["a2"] == "Other" and len(got) == 2002
    with open(os.path.join(folder, "stop.txt"), "w", encoding="utf-8") as f:
        f.write(" 免费\n免费\n免费\n的\n")
    words = {r.word for r in stop_word_set(read_stop_words(spark, os.path.join(folder, "stop.txt"))).collect()}
    assert words == {" 免费", "免费", "的"}


def test_reports_are_written_without_a_path(spark, tiny):
    import glob
    from adtide.plans import profiles, reports
    from adtide.session import checkpoint_root
    root = checkpoint_root(spark).removeprefix("file:")
    jobs = {"location-counts-json": reports.location_count_report, "location-report-text": reports.location_kpi_report_cumulative,
            "app-report-text": reports.app_kpi_report, "business-areas": profiles.unified_profiles_daily}
    for name, job in jobs.items():
        before = set(glob.glob(f"{root}/{name}-*"))
        rows = job(spark, tiny).count()
        (new,) = set(glob.glob(f"{root}/{name}-*")) - before
        written = spark.read.parquet(new) if name == "business-areas" else spark.read.text(new)
        assert written.count() == rows or name == "business-areas" and written.count() > 0
