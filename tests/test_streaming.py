"""Streaming jobs: fed in several micro-batches across a restart, they end equal to the batch jobs."""

import glob
import os
import shutil
import tempfile

import pytest

from adtide.plans import activity, identity, profiles, reports
from adtide.plans import streaming as S
from adtide.streaming import sinks
from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_golden import make_log

PARTS = 6


@pytest.fixture(scope="module")
def log_parts(spark, sf001):
    """The sf0.01 log split into several Parquet files, to arrive one by one."""
    d = tempfile.mkdtemp(prefix="adtide-stream-parts-")
    spark.read.parquet(f"{sf001}/ad_log.parquet").repartition(PARTS).write.parquet(f"{d}/all")
    return sorted(glob.glob(f"{d}/all/part-*.parquet"))


def _run_in_two_stages(spark, sf001, log_parts, job):
    src = tempfile.mkdtemp(prefix="adtide-stream-src-")
    work = tempfile.mkdtemp(prefix="adtide-stream-work-")
    for p in log_parts[:3]:
        shutil.copy(p, src)
    job(spark, sf001, work_dir=work, source=src, max_files=1)
    for p in log_parts[3:]:
        shutil.copy(p, src)
    # Second run restarts from the checkpoint and must read only the new files.
    return job(spark, sf001, work_dir=work, source=src, max_files=1)


CASES = [
    (S.streaming_location_kpis, reports.location_kpi_report),
    (S.streaming_hourly_kpis, reports.hourly_kpi_report),
    (S.streaming_advertiser_spend, activity.advertiser_daily_spend),
    (S.streaming_device_profiles, profiles.device_user_profiles),
    (S.streaming_identity_components, identity.identity_components),
]


@pytest.mark.parametrize("stream_job,batch_job", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, sf001, log_parts, stream_job, batch_job):
    got = _run_in_two_stages(spark, sf001, log_parts, stream_job)
    want = batch_job(spark, sf001)
    if stream_job is S.streaming_hourly_kpis:
        want = want.where("hour is not null")
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


def test_merged_changelog_after_a_restart(spark, sf001, log_parts, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    got = _run_in_two_stages(spark, sf001, log_parts, S.streaming_location_kpis)
    assert_same_rows(rows_of_spark(got), rows_of_spark(reports.location_kpi_report(spark, sf001).select(*got.columns)))


def test_a_repeated_batch_does_not_change_a_merged_changelog(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    sink = sinks.ChangelogSink(str(tmp_path / "log"), ["k"])
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("a", 4), ("c", 4)], [("b", 5)]]
    for at in [0, 1, 1, 2, 3, 3, 4]:
        sink(spark.createDataFrame(batches[at], "k string, n int"), at)
    assert sorted(map(tuple, sink.read(spark).collect())) == [("a", 4), ("b", 5), ("c", 4)]
    assert sorted(map(tuple, sink.read(spark, before=3).collect())) == [("a", 2), ("b", 1), ("c", 3)]
    # Batches that a merged table covers are no longer read, so a row put there does not appear.
    spark.createDataFrame([("late", 9)], "k string, n int").write.mode("overwrite").parquet(f"{sink.path}/_batch=0")
    assert sink.read(spark).count() == 3


def test_links_to_a_large_identity_do_not_write_its_members_again(spark, tmp_path):
    # Made-up devices: 200 share a placeholder; then one more joins them, and a smaller ID takes over the label.
    store = sinks.IdentityStore(str(tmp_path / "ids"))
    first = [{"imei": "000", "mac": f"m{i}"} for i in range(200)] + [{"imei": "9", "mac": "apart"}]
    later = [{"imei": "000", "idfa": "new"}, {"imei": "9", "mac": "m7"}, {"imei": "8", "mac": "apart"}, {"imei": "-", "mac": "m3"}]
    last = [{"imei": "!", "idfa": "new"}]
    for at, rows in [(0, first), (1, later), (1, later), (2, last)]:
        store(make_log(spark, rows), at)
    assert_same_rows(rows_of_spark(store.read(spark)), rows_of_spark(identity.I.identity_components(make_log(spark, first + later + last))))
    written = spark.read.parquet(store.ids.path).where("_batch > 0").count() + spark.read.parquet(store.moves.path).count()
    assert written < 12


def test_stream_session_funnel(spark, sf001, log_parts):
    got = _run_in_two_stages(spark, sf001, log_parts, S.streaming_session_funnel)
    log = spark.read.parquet(f"{sf001}/ad_log.parquet")
    from adtide.operators.activity import session_flags
    assert_same_rows(rows_of_spark(got), rows_of_spark(session_flags(log)))


def test_watermarked_hours_are_final_and_complete(spark, sf001, log_parts):
    got = _run_in_two_stages(spark, sf001, log_parts, S.streaming_hourly_kpis_watermarked)
    hours = [r.hour for r in got.select("hour").collect()]
    assert len(hours) == len(set(hours))
    full = {r.hour: r for r in reports.hourly_kpi_report(spark, sf001).collect()}
    for r in got.collect():
        # An emitted hour never holds more than the whole log has for it.
        assert r.primeval_req <= full[r.hour].primeval_req


def test_watermark_drops_rows_arriving_after_their_hour_closed(spark, sf001):
    src = tempfile.mkdtemp(prefix="adtide-late-src-")
    work = tempfile.mkdtemp(prefix="adtide-late-work-")
    req = {"requestmode": 1, "processnode": 1}
    # Made-up arrivals: two requests in hour 09, then one at 12:30 that moves the
    # watermark (2 h delay) past 10:00, then a late request stamped 09:40.
    batches = [
        [dict(req, requestdate="2026-11-03 09:05:00"), dict(req, requestdate="2026-11-03 09:20:00")],
        [dict(req, requestdate="2026-11-03 12:30:00")],
        [dict(req, requestdate="2026-11-03 09:40:00"), dict(req, requestdate="2026-11-03 12:40:00")],
    ]
    for i, rows in enumerate(batches):
        stage = tempfile.mkdtemp(prefix="adtide-late-stage-")
        make_log(spark, rows).coalesce(1).write.parquet(f"{stage}/b")
        for f in glob.glob(f"{stage}/b/part-*.parquet"):
            shutil.copy(f, f"{src}/batch{i}.parquet")
        S.streaming_hourly_kpis_watermarked(spark, sf001, work_dir=work, source=src, max_files=1)
    got = {r.hour.strftime("%H"): r.primeval_req for r in
           S.streaming_hourly_kpis_watermarked(spark, sf001, work_dir=work, source=src, max_files=1).collect()}
    assert got == {"09": 2}
