"""KPI report jobs over the ad log.

Database-bound reports replace their table when given a JDBC URL; file-bound
reports write JSON lines or text lines to a path, by default a new folder under
the checkpoint folder. All of them return the report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtide.operators import reports
from adtide.plans import sqlparts as q
from adtide.session import scratch_path
from adtide.sources.dictionaries import app_dictionary
from adtide.sources.sinks import report_text_lines, write_report_jdbc, write_report_json, write_report_text
from adtide.sources.tables import read_ad_log, read_table


def _jdbc(report: DataFrame, url: str | None, table: str, properties: dict | None) -> DataFrame:
    if url:
        write_report_jdbc(report, url, table, properties)
    return report


def location_count_report(spark: SparkSession, tables_dir: str, json_path: str | None = None) -> DataFrame:
    """Events per province and city, written as JSON lines to ``json_path``."""
    r = reports.location_counts(read_ad_log(spark, tables_dir))
    write_report_json(r, json_path or scratch_path(spark, "location-counts-json"))
    return r


LOCATION_COUNT_REPORT_SQL = """
SELECT provincename, cityname, count(*)::BIGINT AS ct FROM ad_log GROUP BY ALL
"""


def location_kpi_report(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                        jdbc_properties: dict | None = None) -> DataFrame:
    """Standard KPIs per province and city (database table ``rpt_location``)."""
    return _jdbc(reports.location_report(read_ad_log(spark, tables_dir)), jdbc_url, "rpt_location", jdbc_properties)


LOCATION_KPI_REPORT_SQL = f"SELECT provincename, cityname, {q.kpis()} FROM ad_log GROUP BY ALL"


def isp_kpi_report(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                   jdbc_properties: dict | None = None) -> DataFrame:
    """Standard KPIs per carrier name (database table ``rpt_isp``)."""
    return _jdbc(reports.isp_report(read_ad_log(spark, tables_dir)), jdbc_url, "rpt_isp", jdbc_properties)


ISP_KPI_REPORT_SQL = f"SELECT ispname, {q.kpis()} FROM ad_log GROUP BY ALL"


def client_os_kpi_report(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                         jdbc_properties: dict | None = None) -> DataFrame:
    """Standard KPIs per OS code, labelled (database table ``rpt_client_os``)."""
    return _jdbc(reports.client_os_report(read_ad_log(spark, tables_dir)), jdbc_url, "rpt_client_os",
                 jdbc_properties)


CLIENT_OS_KPI_REPORT_SQL = f"""
SELECT CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE '其他' END AS client,
       * EXCLUDE (client)
FROM (SELECT client, {q.kpis()} FROM ad_log GROUP BY client)
"""


def device_type_kpi_report(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                           jdbc_properties: dict | None = None) -> DataFrame:
    """Standard KPIs per device type, labelled (database table ``rpt_network``)."""
    return _jdbc(reports.device_type_report(read_ad_log(spark, tables_dir)), jdbc_url, "rpt_network",
                 jdbc_properties)


DEVICE_TYPE_KPI_REPORT_SQL = f"""
SELECT CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS devicetype,
       * EXCLUDE (devicetype)
FROM (SELECT devicetype, {q.kpis()} FROM ad_log GROUP BY devicetype)
"""


def ad_platform_kpi_report(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                           jdbc_properties: dict | None = None) -> DataFrame:
    """Standard KPIs per channel (database table ``rpt_ad_platform_provider``)."""
    return _jdbc(reports.ad_platform_report(read_ad_log(spark, tables_dir)), jdbc_url,
                 "rpt_ad_platform_provider", jdbc_properties)


AD_PLATFORM_KPI_REPORT_SQL = (f"SELECT adplatformproviderid AS ad_platform_provider_id, {q.kpis()} "
                              "FROM ad_log GROUP BY ALL")


def location_kpi_report_cumulative(spark: SparkSession, tables_dir: str, text_path: str | None = None) -> DataFrame:
    """Cumulative KPIs per province and city; written as one text file to ``text_path``."""
    r = reports.location_report(read_ad_log(spark, tables_dir), "cumulative")
    write_report_text(r, text_path or scratch_path(spark, "location-report-text"), ["provincename", "cityname"])
    return r


LOCATION_KPI_REPORT_CUMULATIVE_SQL = (f"SELECT provincename, cityname, {q.kpis('cumulative')} "
                                      "FROM ad_log GROUP BY ALL")


def _app_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = app_dictionary(read_table(spark, tables_dir, "app_dict_lines"))
    return reports.app_report(read_ad_log(spark, tables_dir), apps)


def app_kpi_report(spark: SparkSession, tables_dir: str, text_path: str | None = None) -> DataFrame:
    """Cumulative KPIs per app name (blank names from the dictionary), written as one text file to ``text_path``."""
    r = _app_report(spark, tables_dir)
    write_report_text(r, text_path or scratch_path(spark, "app-report-text"), ["appname"])
    return r


APP_KPI_REPORT_SQL = f"SELECT app_name AS appname, {q.kpis('cumulative')} FROM {q.app_name()} GROUP BY ALL"


def app_report_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-app cumulative report as its text lines: name, then nine values as doubles."""
    return report_text_lines(_app_report(spark, tables_dir), ["appname"])


def hourly_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard KPIs per UTC clock hour of request time (null hour for rows without a time)."""
    return reports.hourly_report(read_ad_log(spark, tables_dir))


HOURLY_KPI_REPORT_SQL = f"SELECT date_trunc('hour', {q.req_time()}) AS hour, {q.kpis()} FROM ad_log GROUP BY ALL"


def location_kpi_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard KPIs per city, with province subtotals and a grand total."""
    return reports.location_rollup(read_ad_log(spark, tables_dir))


LOCATION_KPI_ROLLUP_SQL = f"""
SELECT CASE grouping(provincename, cityname) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'total' END AS level,
       provincename, cityname, {q.kpis()}
FROM ad_log GROUP BY ROLLUP (provincename, cityname)
"""


def kpi_cube_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard KPIs for every subset of (client, devicetype, ispname)."""
    return reports.device_cube(read_ad_log(spark, tables_dir))


KPI_CUBE_DEVICE_SQL = f"""
SELECT grouping(client, devicetype, ispname)::INTEGER AS rolled_up, client, devicetype, ispname, {q.kpis()}
FROM ad_log GROUP BY CUBE (client, devicetype, ispname)
"""


def channel_funnel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: bids, wins, impressions, clicks, win rate and click-through rate."""
    return reports.channel_funnel_rates(read_ad_log(spark, tables_dir))


CHANNEL_FUNNEL_RATES_SQL = f"""
SELECT *, CASE WHEN in_bid <> 0 THEN success_bid / in_bid END AS win_rate,
       CASE WHEN shows <> 0 THEN clicks / shows END AS click_rate
FROM (SELECT adplatformproviderid,
  count_if({q.z('iseffective')} = 1 AND {q.z('isbilling')} = 1 AND {q.z('isbid')} = 1)::BIGINT AS in_bid,
  count_if({q.WIN} AND {q.z('adorderid')} <> 0)::BIGINT AS success_bid,
  count_if({q.z('requestmode')} = 2 AND {q.z('iseffective')} = 1)::BIGINT AS shows,
  count_if({q.z('requestmode')} = 3 AND {q.z('iseffective')} = 1)::BIGINT AS clicks
  FROM ad_log GROUP BY ALL)
"""


def channel_share_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's share of its province's impressions."""
    return reports.channel_share_by_province(read_ad_log(spark, tables_dir))


CHANNEL_SHARE_BY_PROVINCE_SQL = f"""
SELECT provincename, adplatformproviderid, shows,
       CASE WHEN sum(shows) OVER (PARTITION BY provincename) <> 0
            THEN shows / sum(shows) OVER (PARTITION BY provincename) END AS share
FROM (SELECT provincename, adplatformproviderid,
      count_if({q.z('requestmode')} = 2 AND {q.z('iseffective')} = 1)::BIGINT AS shows
      FROM ad_log GROUP BY ALL)
"""


def city_rank_by_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked within their province by impressions."""
    return reports.city_rank_by_shows(read_ad_log(spark, tables_dir))


CITY_RANK_BY_SHOWS_SQL = f"""
SELECT provincename, cityname, shows,
       (rank() OVER (PARTITION BY provincename ORDER BY shows DESC))::INTEGER AS city_rank
FROM (SELECT provincename, cityname,
      count_if({q.z('requestmode')} = 2 AND {q.z('iseffective')} = 1)::BIGINT AS shows
      FROM ad_log GROUP BY ALL)
"""


def hourly_request_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province and hour: requests and the trailing three-hour mean."""
    return reports.hourly_request_moving_avg(read_ad_log(spark, tables_dir))


HOURLY_REQUEST_MOVING_AVG_SQL = f"""
WITH h AS (
  SELECT provincename, date_trunc('hour', {q.req_time()}) AS hour,
         count_if({q.z('requestmode')} = 1 AND {q.z('processnode')} >= 1)::BIGINT AS requests
  FROM ad_log WHERE {q.req_time()} IS NOT NULL GROUP BY ALL)
SELECT a.provincename, a.hour, a.requests,
  (SELECT sum(b.requests) FROM h b WHERE b.provincename IS NOT DISTINCT FROM a.provincename
     AND b.hour BETWEEN a.hour - INTERVAL 2 HOUR AND a.hour) / 3.0 AS avg_3h
FROM h a
"""


def top_apps_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 app names with the most spend."""
    apps = app_dictionary(read_table(spark, tables_dir, "app_dict_lines"))
    return reports.top_apps_by_spend(read_ad_log(spark, tables_dir), apps, 20)


TOP_APPS_BY_SPEND_SQL = f"""
SELECT (row_number() OVER (ORDER BY dsp_consume DESC, appname ASC))::INTEGER AS spend_rank, *
FROM (SELECT app_name AS appname, {q.money('winprice', q.WIN)} AS dsp_consume,
      count_if({q.WIN} AND {q.z('adorderid')} <> 0)::BIGINT AS success_bid
      FROM {q.app_name()} GROUP BY ALL)
ORDER BY dsp_consume DESC, appname ASC LIMIT 20
"""


def business_area_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard KPIs per business area of the events' map cells."""
    log = read_ad_log(spark, tables_dir)
    areas = read_table(spark, tables_dir, "business_areas")
    return reports.business_area_report(log, areas)


BUSINESS_AREA_KPI_REPORT_SQL = f"""
SELECT a.business_area, {q.kpis()}
FROM (SELECT *, {q.cell()} AS cell FROM ad_log) l
JOIN business_areas a ON l.cell = a.geohash
WHERE {q.not_blank('a.business_area')}
GROUP BY a.business_area
"""


def network_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard KPIs per network type name (exact strings, null a group of its own)."""
    return reports.kpi_report(read_ad_log(spark, tables_dir), ["networkmannername"])


NETWORK_KPI_REPORT_SQL = f"SELECT networkmannername, {q.kpis()} FROM ad_log GROUP BY ALL"


def ad_space_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard KPIs per ad-space type code and name."""
    return reports.kpi_report(read_ad_log(spark, tables_dir), ["adspacetype", "adspacetypename"])


AD_SPACE_KPI_REPORT_SQL = f"SELECT adspacetype, adspacetypename, {q.kpis()} FROM ad_log GROUP BY ALL"
