"""Physical plan checks: pruned scans, pushed filters, one shuffle per report, no Python in SQL-like jobs."""

import re

import pytest

from adtide.plans import activity, identity, ingest, profiles, reports, tagging


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


REPORTS = [reports.location_count_report, reports.location_kpi_report, reports.isp_kpi_report,
           reports.client_os_kpi_report, reports.device_type_kpi_report, reports.ad_platform_kpi_report,
           reports.location_kpi_report_cumulative, reports.hourly_kpi_report]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_report_is_one_shuffle_over_a_pruned_scan(spark, sf001, job):
    text = formatted(job(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert read_schema.count(":") < 15


PYTHON_FREE = [reports.app_kpi_report, tagging.event_tags, profiles.device_user_profiles,
               identity.identity_edges, ingest.ingest_raw_log, reports.business_area_kpi_report]


@pytest.mark.parametrize("job", PYTHON_FREE, ids=[j.__name__ for j in PYTHON_FREE])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_identity_jobs_push_the_id_filter_to_the_scan(spark, sf001):
    text = formatted(identity.primary_user_event_counts(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    assert "Or(" in pushed and "imei" in pushed


def test_top_tags_limit_runs_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(profiles.top_tags_per_user(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job, node", [(reports.app_kpi_report, "Join"), (reports.business_area_kpi_report, "Join"),
                                       (reports.kpi_cube_device, "Expand"), (reports.location_kpi_rollup, "Expand")])
def test_log_is_aggregated_before_rows_are_joined_or_multiplied(spark, sf001, job, node):
    lines = plan_text(job(spark, sf001)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "iseffective" in line)
    top = next(i for i, line in enumerate(lines) if node in line)
    assert any("HashAggregate" in line and "partial_count" in line for line in lines[top:scan])


def test_spend_filter_reaches_the_scan(spark, sf001):
    assert "EqualTo(iswin,1)" in formatted(activity.advertiser_daily_spend(spark, sf001))


def test_profile_sums_values_before_it_looks_for_blanks(spark, sf001):
    lines = plan_text(ingest.log_column_profile(spark, sf001)).splitlines()
    summed = max(i for i, line in enumerate(lines) if "HashAggregate" in line)
    assert not any("RLIKE" in line or "Generate" in line for line in lines[summed + 1:])
