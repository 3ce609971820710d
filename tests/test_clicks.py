"""Delivery, click and daily report jobs: against SQL on the test tables, and on small logs worked out by hand.

The log rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adtide.operators import clicks, identity, profiles, sketches
from adtide.plans import clicks as click_jobs
from adtide.plans import daily, identity as identity_jobs, profiles as profile_jobs
from tests.conftest import assert_matches_sql, data_root
from tests.test_golden import make_log

CASES = [
    (click_jobs.campaign_delivery_report, click_jobs.CAMPAIGN_DELIVERY_REPORT_SQL),
    (click_jobs.invalid_click_report, click_jobs.INVALID_CLICK_REPORT_SQL),
    (click_jobs.click_attribution, click_jobs.CLICK_ATTRIBUTION_SQL),
    (click_jobs.frequency_cap_report, click_jobs.FREQUENCY_CAP_REPORT_SQL),
    (daily.daily_reports_from_raw_log, daily.DAILY_REPORTS_FROM_RAW_LOG_SQL),
    (profile_jobs.clicker_tag_index, profile_jobs.CLICKER_TAG_INDEX_SQL),
    (identity_jobs.stable_identity_keys, identity_jobs.STABLE_IDENTITY_KEYS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    assert_matches_sql(job(spark, folder), folder, sql)


WIN = {"iseffective": 1, "isbilling": 1, "iswin": 1}
SHOWN, CLICKED = {"requestmode": 2, "iseffective": 1}, {"requestmode": 3, "iseffective": 1}


def test_an_auction_counts_for_every_order_that_won_in_it(spark):
    log = make_log(spark, [
        WIN | {"sessionid": "a", "adorderid": 1, "winprice": 500.0}, WIN | {"sessionid": "a", "adorderid": 2, "winprice": 1500.0},
        SHOWN | {"sessionid": "a", "imei": "u"}, SHOWN | {"sessionid": "a", "imei": " "}, CLICKED | {"sessionid": "a"},
        WIN | {"sessionid": "b", "adorderid": 1, "winprice": None}, WIN | {"sessionid": "c", "adorderid": 0, "winprice": 9.0}])
    got = {r.adorderid: tuple(r)[1:] for r in clicks.campaign_delivery(log).collect()}
    assert got == {1: (2, 1, 1, 1, 0.5, 0.5), 2: (1, 1, 1, 1, 1.5, 1.5)}


def test_clicks_are_repeated_unshown_or_valid(spark):
    log = make_log(spark, [CLICKED | {"appid": "x", "sessionid": s} for s in "aab"] + [SHOWN | {"appid": "y", "sessionid": "a"}])
    assert [tuple(r) for r in clicks.invalid_clicks(log).collect()] == [("x", 3, 1, 1, 1, 2 / 3)]


def test_clicks_are_credited_across_days_and_devices(spark):
    def row(kind, day, time, session, **ids):
        return kind | {"requestdate": f"2026-11-0{day} {time}", "sessionid": session} | ids

    log = make_log(spark, [
        row(SHOWN, 1, "09:00:00", "s1", imei="i"), row(SHOWN, 1, "10:00:00", "s2", imei="i", mac="m"), row(SHOWN, 1, "10:00:00", "s0", mac="m"),
        row(CLICKED, 3, "08:00:00", "k1", mac="m"), row(CLICKED, 1, "10:00:00", "k2", imei="i"), row(CLICKED, 1, "08:00:00", "k0", imei="i")])
    events = clicks.person_events(log, identity.identity_components_without_placeholders(log))
    got = {r.click_sessionid: r.shown_sessionid for r in clicks.attributed_clicks(events).collect()}
    assert got == {"k1": "s2", "k2": "s2", "k0": None}


def test_tag_index_without_clickers(spark):
    tags = spark.createDataFrame([("u", "t", 3)], "user_id string, tag string, weight long")
    none = spark.createDataFrame([], "user_id string")
    assert [tuple(r) for r in profiles.clicker_tag_index(tags, none).collect()] == [("t", 1, 0, None)]


def test_a_merged_identity_keeps_the_key_of_its_largest_part(spark):
    earlier = spark.createDataFrame([("a", "a"), ("b", "b"), ("c", "b"), ("z", "z")], "id string, unified_id string")
    present = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "a"), ("z", "y"), ("y", "y"), ("n", "n")], "id string, unified_id string")
    got = {r.id: (r.stable_id, r.previous_id) for r in identity.keep_keys(present, earlier).collect()}
    assert got == {"a": ("b", "a"), "b": ("b", "b"), "c": ("b", "b"), "z": ("z", "z"), "y": ("z", None), "n": ("n", None)}


def test_tag_reach_is_close_to_exact_counts(spark, sf001, tmp_path):
    got = profile_jobs.tag_pair_reach(spark, sf001, str(tmp_path / "sketches")).collect()
    tags = profile_jobs.device_user_profiles(spark, sf001).toPandas().groupby("tag").user_id.apply(set)
    codes = {r.device_tag for r in got}
    assert len(got) == len({(r.device_tag, r.tag) for r in got}) == len(codes) * (len(tags) - 1) and len(codes) > 8
    for r in got:
        either = len(tags[r.device_tag] | tags[r.tag])
        assert abs(r.any_users - either) <= 0.05 * either and abs(r.both_users - len(tags[r.device_tag] & tags[r.tag])) <= 0.05 * either
    chosen = sorted(codes)[:1] + list(tags.index[tags.map(len).argsort()[-2:]])
    stored = spark.read.parquet(str(tmp_path / "sketches"))
    want = len(set.intersection(*tags[chosen]))
    assert abs(sketches.common_members(stored, "tag", chosen).first().members - want) <= 0.05 * max(map(len, tags[chosen]))
    assert sketches.common_members(stored, "tag", [chosen[0], "no such tag"]).first().members == 0


def test_sketches_of_large_groups_stay_close(spark):
    rows = spark.range(60_000).select(F.col("id").cast("string").alias("user_id"), F.explode(F.when(F.col("id") < 40_000, F.array(F.lit("a"), F.lit("b"))).otherwise(F.array(F.lit("a")))).alias("tag"))
    row = sketches.pair_members(sketches.member_sketches(rows, "tag", "user_id"), "tag", ["a"]).first()
    assert abs(row.both - 40_000) < 3000 and abs(row.either - 60_000) < 3000
