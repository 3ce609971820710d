"""Jobs on what impressions and clicks were worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtide.operators import clicks as C
from adtide.operators import identity as I
from adtide.plans import sqlparts as q
from adtide.plans.identity import IDENTITY_COMPONENTS_WITHOUT_PLACEHOLDERS_SQL
from adtide.sources.tables import read_ad_log

_SHOWN = "requestmode = 2 AND iseffective = 1"
_CLICKED = "requestmode = 3 AND iseffective = 1"


def campaign_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each ad order got for its money: auctions won, shown and clicked, users reached, spend and cost per click."""
    return C.campaign_delivery(read_ad_log(spark, tables_dir))


CAMPAIGN_DELIVERY_REPORT_SQL = f"""
WITH w AS (SELECT adorderid, sessionid, winprice FROM ad_log WHERE {q.WIN} AND adorderid <> 0),
a AS (SELECT DISTINCT adorderid, sessionid FROM w)
SELECT *, CASE WHEN clicked <> 0 THEN dsp_consume / clicked END AS cost_per_click FROM (SELECT adorderid, count(*)::BIGINT AS won,
  count_if(sessionid IN (SELECT sessionid FROM ad_log WHERE {_SHOWN}))::BIGINT AS shown,
  count_if(sessionid IN (SELECT sessionid FROM ad_log WHERE {_CLICKED}))::BIGINT AS clicked,
  (SELECT count(DISTINCT {q.primary_user()}) FROM ad_log l JOIN a b ON l.sessionid = b.sessionid
   WHERE {_SHOWN} AND b.adorderid = a.adorderid)::BIGINT AS users,
  (SELECT {q.money('winprice', 'true')} FROM w WHERE w.adorderid = a.adorderid) AS dsp_consume
FROM a GROUP BY adorderid)
"""


def invalid_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, the clicks that should not be paid for, because they repeat or follow no impression."""
    return C.invalid_clicks(read_ad_log(spark, tables_dir))


INVALID_CLICK_REPORT_SQL = f"""
SELECT appid, count(*)::BIGINT AS clicks, (count(*) - count(DISTINCT sessionid))::BIGINT AS repeated_clicks,
  (count(DISTINCT sessionid) - count(DISTINCT CASE WHEN seen THEN sessionid END))::BIGINT AS unshown_clicks,
  count(DISTINCT CASE WHEN seen THEN sessionid END)::BIGINT AS valid_clicks,
  (repeated_clicks + unshown_clicks) / clicks AS invalid_share
FROM (SELECT appid, sessionid, sessionid IN (SELECT sessionid FROM ad_log WHERE {_SHOWN}) AS seen FROM ad_log WHERE {_CLICKED})
GROUP BY appid
"""


def _person_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_ad_log(spark, tables_dir)
    return C.person_events(log, I.identity_components_without_placeholders(log))


_PERSON_EVENTS_SQL = f"""
WITH c AS ({IDENTITY_COMPONENTS_WITHOUT_PLACEHOLDERS_SQL}),
l AS (SELECT DISTINCT {q.id_list()} AS ids, {q.req_time()} AS ts, sessionid, requestmode = 3 AS is_click
      FROM ad_log WHERE ({_SHOWN} OR {_CLICKED}) AND {q.req_time()} IS NOT NULL),
e AS (SELECT DISTINCT unified_id AS person_id, ts, sessionid, is_click FROM (SELECT *, unnest(ids) AS id FROM l) x JOIN c ON x.id = c.id)
"""


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits each click to the last impression that the same person saw before it, on whichever auction or device ID."""
    return C.attributed_clicks(_person_events(spark, tables_dir))


CLICK_ATTRIBUTION_SQL = _PERSON_EVENTS_SQL + """
SELECT person_id, ts AS clicked_at, sessionid AS click_sessionid, best.ts AS shown_at, best.sessionid AS shown_sessionid
FROM (SELECT k.person_id, k.ts, k.sessionid, max({'ts': s.ts, 'sessionid': s.sessionid}) FILTER (WHERE s.ts IS NOT NULL) AS best
      FROM e k LEFT JOIN e s ON s.person_id = k.person_id AND NOT s.is_click AND s.ts <= k.ts
      WHERE k.is_click GROUP BY ALL)
"""


def frequency_cap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate of a person's first, second, third impression and so on, to choose how often to show ads."""
    return C.click_rate_by_frequency(_person_events(spark, tables_dir), read_ad_log(spark, tables_dir))


FREQUENCY_CAP_REPORT_SQL = _PERSON_EVENTS_SQL + f"""
SELECT impression_number, count(*)::BIGINT AS impressions,
  count_if(sessionid IN (SELECT sessionid FROM ad_log WHERE {_CLICKED}))::BIGINT AS clicked, clicked / impressions AS click_rate
FROM (SELECT sessionid, row_number() OVER (PARTITION BY person_id ORDER BY min(ts), sessionid) AS impression_number
      FROM e WHERE NOT is_click GROUP BY person_id, sessionid)
GROUP BY impression_number
"""
