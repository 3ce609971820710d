"""Activity jobs over request time and cheap estimates for large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.kpi import billable_win
from adtide.operators import activity as A
from adtide.operators import sketches as S
from adtide.operators.identity import with_primary_user
from adtide.operators.reports import with_app_name
from adtide.plans import sqlparts as q
from adtide.sources.dictionaries import app_dictionary
from adtide.sources.tables import read_ad_log, read_table


def session_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auctions per combination of request / impression / click reached."""
    return A.session_funnel_counts(read_ad_log(spark, tables_dir))


SESSION_FUNNEL_COUNTS_SQL = """
SELECT has_request, has_show, has_click, count(*)::BIGINT AS sessions FROM (
  SELECT sessionid, coalesce(bool_or(requestmode = 1), false) AS has_request,
         coalesce(bool_or(requestmode = 2), false) AS has_show, coalesce(bool_or(requestmode = 3), false) AS has_click
  FROM ad_log GROUP BY sessionid) GROUP BY ALL
"""

_USER_TIMES = f"""(SELECT {q.primary_user()} AS user_id, {q.req_time()} AS ts, {q.req_time()}::DATE AS day
FROM ad_log WHERE {q.primary_user()} IS NOT NULL)"""


def user_visits_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each device user: runs of activity with gaps of at most 30 minutes."""
    return A.user_visits(read_ad_log(spark, tables_dir))


USER_VISITS_BY_GAP_SQL = f"""
WITH t AS (SELECT user_id, ts FROM {_USER_TIMES} WHERE ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                  OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM t),
v AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*)::BIGINT AS events FROM v GROUP BY user_id, visit
"""


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct device users per UTC day."""
    return A.daily_active_users(read_ad_log(spark, tables_dir))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT day, count(DISTINCT user_id)::BIGINT AS users FROM {_USER_TIMES} WHERE day IS NOT NULL GROUP BY day
"""


def user_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device user's first and last activity, rows and active days."""
    return A.user_first_last_seen(read_ad_log(spark, tables_dir))


USER_FIRST_LAST_SEEN_SQL = f"""
SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS events,
       count(DISTINCT day)::BIGINT AS active_days FROM {_USER_TIMES} GROUP BY user_id
"""


def next_day_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's active device users who come back the next day."""
    return A.next_day_retention(read_ad_log(spark, tables_dir))


NEXT_DAY_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, day FROM {_USER_TIMES} WHERE day IS NOT NULL)
SELECT a.day, count(*)::BIGINT AS users, count(b.user_id)::BIGINT AS retained, count(b.user_id) / count(*) AS retention
FROM a LEFT JOIN a b ON a.user_id = b.user_id AND b.day = a.day + 1 GROUP BY a.day
"""


def advertiser_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each advertiser's won, billable spend and cost per day."""
    return A.advertiser_daily_spend(read_ad_log(spark, tables_dir))


ADVERTISER_DAILY_SPEND_SQL = f"""
SELECT advertisersid, {q.req_time()}::DATE AS day, count(*)::BIGINT AS wins,
       {q.money('winprice', 'true')} AS dsp_consume, {q.money('adpayment', 'true')} AS dsp_cost
FROM ad_log WHERE {q.WIN} GROUP BY ALL
"""


def approx_users_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct device users per app name.

    Sketches are built per (app ID, app name), named through the dictionary on
    that small result, and unioned per resolved name.
    """
    apps = app_dictionary(read_table(spark, tables_dir, "app_dict_lines"))
    users = with_primary_user(read_ad_log(spark, tables_dir))
    sketches = S.distinct_sketches(users, ["appid", "appname"], "user_id")
    named = with_app_name(sketches, apps).drop("appname").withColumnRenamed("app_name", "appname")
    return S.merge_sketches(named, ["appname"])


def approx_reach_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct device users per province and city (HyperLogLog++)."""
    users = with_primary_user(read_ad_log(spark, tables_dir))
    return S.approx_distinct(users, ["provincename", "cityname"], "user_id")


def winprice_quantiles_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile winning price per channel, with exact win counts."""
    log = read_ad_log(spark, tables_dir)
    won = log.where(billable_win() & F.col("winprice").isNotNull() & ~F.isnan("winprice"))
    r = S.approx_quantiles(won, ["adplatformproviderid"], "winprice", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return r.withColumnRenamed("n", "wins")
