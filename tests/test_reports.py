"""Report jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from adtide.plans import reports as R
from tests.conftest import assert_matches_sql

CASES = [
    (R.location_count_report, R.LOCATION_COUNT_REPORT_SQL),
    (R.location_kpi_report, R.LOCATION_KPI_REPORT_SQL),
    (R.isp_kpi_report, R.ISP_KPI_REPORT_SQL),
    (R.client_os_kpi_report, R.CLIENT_OS_KPI_REPORT_SQL),
    (R.device_type_kpi_report, R.DEVICE_TYPE_KPI_REPORT_SQL),
    (R.ad_platform_kpi_report, R.AD_PLATFORM_KPI_REPORT_SQL),
    (R.location_kpi_report_cumulative, R.LOCATION_KPI_REPORT_CUMULATIVE_SQL),
    (R.app_kpi_report, R.APP_KPI_REPORT_SQL),
    (R.hourly_kpi_report, R.HOURLY_KPI_REPORT_SQL),
    (R.location_kpi_rollup, R.LOCATION_KPI_ROLLUP_SQL),
    (R.kpi_cube_device, R.KPI_CUBE_DEVICE_SQL),
    (R.channel_funnel_rates, R.CHANNEL_FUNNEL_RATES_SQL),
    (R.channel_share_by_province, R.CHANNEL_SHARE_BY_PROVINCE_SQL),
    (R.city_rank_by_shows, R.CITY_RANK_BY_SHOWS_SQL),
    (R.hourly_request_moving_avg, R.HOURLY_REQUEST_MOVING_AVG_SQL),
    (R.top_apps_by_spend, R.TOP_APPS_BY_SPEND_SQL),
    (R.business_area_kpi_report, R.BUSINESS_AREA_KPI_REPORT_SQL),
    (R.network_kpi_report, R.NETWORK_KPI_REPORT_SQL),
    (R.ad_space_kpi_report, R.AD_SPACE_KPI_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
