"""Profile jobs: device and unified tag profiles, daily packing and the profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.operators import geo as G
from adtide.operators import identity as I
from adtide.operators import profiles as P
from adtide.operators import sketches as S
from adtide.operators import tags as T
from adtide.operators.clicks import is_click
from adtide.plans import sqlparts as q
from adtide.plans.tagging import _AD_SPACE, _APP, _CHANNEL, _DEVICE, _KEYWORDS, _LOCATION, _AREA, _STOP
from adtide.plans.identity import IDENTITY_COMPONENTS_SQL
from adtide.schema import CARRIER_OTHER_TAG, CARRIER_TAGS, CLIENT_OTHER_TAG, CLIENT_TAGS, NETWORK_OTHER_TAG, NETWORK_TAGS
from adtide.session import materialize, scratch_path
from adtide.sources.dictionaries import app_dictionary
from adtide.sources.stores import merge_profiles, read_profile_store, upsert_profiles
from adtide.sources.tables import read_ad_log, read_table

RUN_DATE = "20261107"


def _device_taggers(spark: SparkSession, tables_dir: str) -> list:
    apps = app_dictionary(read_table(spark, tables_dir, "app_dict_lines"))
    return T.standard_taggers(apps, T.stop_characters(read_table(spark, tables_dir, "stop_words")))


def device_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_id, tag, weight)`` from six taggers over each device user's events."""
    return P.device_user_profiles(read_ad_log(spark, tables_dir), _device_taggers(spark, tables_dir))


_DEVICE_LISTS = f"list_concat({_AD_SPACE}, {_APP}, {_CHANNEL}, {_DEVICE}, {_KEYWORDS}, {_LOCATION})"
DEVICE_USER_PROFILES_SQL = f"""
SELECT user_id, tag, count(*)::BIGINT AS weight FROM (
  SELECT l.user_id, unnest(list_filter({_DEVICE_LISTS}, lambda x: x IS NOT NULL)) AS tag
  FROM (SELECT *, {q.primary_user()} AS user_id FROM ad_log) l
  LEFT JOIN {q.APP_DICTIONARY} d ON l.appid = d.appid, {_STOP} s
  WHERE l.user_id IS NOT NULL)
GROUP BY user_id, tag
"""


def _upsert(spark: SparkSession, tables_dir: str, packed: DataFrame, date: str, store_path: str | None) -> DataFrame:
    """Stores packed profiles under ``date`` and returns the store."""
    if store_path:
        upsert_profiles(spark, store_path, packed, date)
        return read_profile_store(spark, store_path)
    return materialize(merge_profiles(read_table(spark, tables_dir, "profile_store"), packed, date), "profile-store")


def device_profiles_daily(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                          date: str = RUN_DATE) -> DataFrame:
    """Every device user's packed profile for the run ``date``, which is also upserted as by :func:`profile_store_upsert`."""
    packed = materialize(P.pack_profiles(device_user_profiles(spark, tables_dir)), "device-profiles")
    _upsert(spark, tables_dir, packed, date, store_path)
    return packed.select("user_id", "tags", "tag_weights", F.lit(date).alias("date"))


DEVICE_PROFILES_DAILY_SQL = f"""
SELECT user_id, string_agg(tag || ',' || weight, ';' ORDER BY tag) AS tags,
       list({{'tag': tag, 'weight': weight}} ORDER BY tag) AS tag_weights, '{RUN_DATE}' AS date
FROM ({DEVICE_USER_PROFILES_SQL}) GROUP BY user_id
"""


def profile_store_upsert(spark: SparkSession, tables_dir: str, date: str = RUN_DATE,
                         store_path: str | None = None) -> DataFrame:
    """The profile store after upserting the run date's rebuilt device profiles.

    Changes the store in ``store_path`` in place. Without one, the merge with the table ``profile_store`` is
    written as a new table under the session's checkpoint folder.
    """
    packed = materialize(P.pack_profiles(device_user_profiles(spark, tables_dir)), "device-profiles")
    return _upsert(spark, tables_dir, packed, date, store_path)


PROFILE_STORE_UPSERT_SQL = f"""
WITH n AS ({DEVICE_PROFILES_DAILY_SQL})
SELECT user_id, date, tags, tag_weights FROM profile_store s
WHERE NOT (s.date = '{RUN_DATE}' AND s.user_id IN (SELECT user_id FROM n))
UNION ALL SELECT user_id, date, tags, tag_weights FROM n
"""


def _unified_taggers(spark: SparkSession, tables_dir: str, areas: DataFrame) -> list:
    return _device_taggers(spark, tables_dir) + [T.business_area_tagger(areas)]


def unified_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(unified_id, tag, weight)``: each event's seven taggers credited to its identity once."""
    log = read_ad_log(spark, tables_dir)
    taggers = _unified_taggers(spark, tables_dir, read_table(spark, tables_dir, "business_areas"))
    return P.unified_user_profiles(log, taggers, I.identity_components(log))


_ALL_LISTS = f"list_concat({_AD_SPACE}, {_APP}, {_CHANNEL}, {_DEVICE}, {_KEYWORDS}, {_LOCATION}, {_AREA})"


def _unified_sql(areas: str) -> str:
    return f"""
WITH c AS ({IDENTITY_COMPONENTS_SQL}),
ev AS (SELECT l.ids, list_filter({_ALL_LISTS}, lambda x: x IS NOT NULL) AS t
       FROM (SELECT *, {q.id_list()} AS ids, {q.cell()} AS cell FROM ad_log) l
       LEFT JOIN {q.APP_DICTIONARY} d ON l.appid = d.appid
       LEFT JOIN {areas} a ON l.cell = a.geohash, {_STOP} s
       WHERE len(l.ids) > 0),
credits AS (SELECT ids[1] AS first_id, unnest(t) AS tag, 1 AS w FROM ev
            UNION ALL SELECT ids[1], unnest(ids), 0 FROM ev)
SELECT c.unified_id, tag, sum(w)::BIGINT AS weight FROM credits JOIN c ON credits.first_id = c.id
GROUP BY c.unified_id, tag
"""


UNIFIED_USER_PROFILES_SQL = _unified_sql("business_areas")


def unified_profiles_daily(spark: SparkSession, tables_dir: str, areas_path: str | None = None) -> DataFrame:
    """Packed unified profiles, tagging areas from the lookup refreshed with the current log.

    The refreshed lookup is stored at ``areas_path``, by default in a new folder under the checkpoint folder.
    """
    log = read_ad_log(spark, tables_dir)
    fresh = G.business_area_table(log, read_table(spark, tables_dir, "geocoder_responses"))
    areas_path = areas_path or scratch_path(spark, "business-areas")
    G.refresh_area_lookup(fresh, read_table(spark, tables_dir, "business_areas")).write.mode("errorifexists").parquet(areas_path)
    areas = spark.read.parquet(areas_path)
    profiles = P.unified_user_profiles(log, _unified_taggers(spark, tables_dir, areas), I.identity_components(log))
    return P.pack_profiles(profiles, "unified_id")


def _refreshed_areas_sql() -> str:
    from adtide.plans.geo import BUSINESS_AREA_LOOKUP_BUILD_SQL
    return f"({BUSINESS_AREA_LOOKUP_BUILD_SQL})"


UNIFIED_PROFILES_DAILY_SQL = f"""
SELECT unified_id, string_agg(tag || ',' || weight, ';' ORDER BY tag) AS tags,
       list({{'tag': tag, 'weight': weight}} ORDER BY tag) AS tag_weights
FROM ({_unified_sql(_refreshed_areas_sql())}) GROUP BY unified_id
"""


def profile_tags_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored user's tag weights summed across all stored dates."""
    return P.store_tag_totals(read_table(spark, tables_dir, "profile_store"))


PROFILE_TAGS_ALL_DATES_SQL = """
SELECT user_id, p.tag AS tag, sum(coalesce(p.weight, 0))::BIGINT AS weight, count(DISTINCT date)::BIGINT AS dates
FROM (SELECT user_id, date, unnest(tag_weights) AS p FROM profile_store)
WHERE p IS NOT NULL AND p.tag IS NOT NULL GROUP BY user_id, p.tag
"""


def top_tags_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device user's five heaviest tags."""
    return P.top_tags_per_user(device_user_profiles(spark, tables_dir), 5)


TOP_TAGS_PER_USER_SQL = f"""
SELECT user_id, tag_rank::INTEGER AS tag_rank, tag, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, tag) AS tag_rank
  FROM ({DEVICE_USER_PROFILES_SQL})) WHERE tag_rank <= 5
"""


def tag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct device users and total weight per tag."""
    return P.tag_reach(device_user_profiles(spark, tables_dir))


TAG_REACH_SQL = f"""
SELECT tag, count(*)::BIGINT AS users, sum(weight)::BIGINT AS events_weight FROM ({DEVICE_USER_PROFILES_SQL})
GROUP BY tag
"""

AUDIENCE_TAGS = ("D00010001", "D00020001")


def audience_by_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified identities holding both the Android and the WIFI tag."""
    return P.audience_by_tags(unified_user_profiles(spark, tables_dir), *AUDIENCE_TAGS)


AUDIENCE_BY_TAGS_SQL = f"""
SELECT unified_id, max(weight) FILTER (WHERE tag = '{AUDIENCE_TAGS[0]}') AS weight_a,
       max(weight) FILTER (WHERE tag = '{AUDIENCE_TAGS[1]}') AS weight_b
FROM ({UNIFIED_USER_PROFILES_SQL}) WHERE tag IN ('{AUDIENCE_TAGS[0]}', '{AUDIENCE_TAGS[1]}') AND weight > 0
GROUP BY unified_id HAVING weight_a IS NOT NULL AND weight_b IS NOT NULL
"""

CHANGE_DATES = ("20261030", "20261031")


def profile_changes_between_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags stored users gained or lost from one date to the next."""
    return P.profile_changes(read_table(spark, tables_dir, "profile_store"), *CHANGE_DATES)


PROFILE_CHANGES_BETWEEN_DATES_SQL = f"""
WITH t AS (SELECT DISTINCT user_id, date, p.tag AS tag FROM (
             SELECT user_id, date, unnest(tag_weights) AS p FROM profile_store
             WHERE date IN ('{CHANGE_DATES[0]}', '{CHANGE_DATES[1]}')) WHERE p.tag IS NOT NULL),
u AS (SELECT user_id FROM profile_store WHERE date IN ('{CHANGE_DATES[0]}', '{CHANGE_DATES[1]}')
      GROUP BY user_id HAVING count(DISTINCT date) = 2)
SELECT user_id, tag, CASE WHEN max(date) = '{CHANGE_DATES[1]}' THEN 'added' ELSE 'removed' END AS change
FROM t WHERE user_id IN (SELECT user_id FROM u) GROUP BY user_id, tag HAVING count(*) = 1
"""


def clicker_tag_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which profile tags are more common among users who click than among all users."""
    clickers = I.with_primary_user(read_ad_log(spark, tables_dir).where(is_click())).select("user_id").distinct()
    return P.clicker_tag_index(device_user_profiles(spark, tables_dir), clickers)


CLICKER_TAG_INDEX_SQL = f"""
WITH p AS ({DEVICE_USER_PROFILES_SQL}),
c AS (SELECT DISTINCT {q.primary_user()} AS user_id FROM ad_log WHERE requestmode = 3 AND iseffective = 1),
m AS (SELECT user_id, tag, user_id IN (SELECT user_id FROM c WHERE user_id IS NOT NULL) AS clicks FROM p)
SELECT tag, count(*)::BIGINT AS users, count_if(clicks)::BIGINT AS clickers,
  (count_if(clicks) / (SELECT nullif(count(DISTINCT user_id), 0) FROM m WHERE clicks)) / (count(*) / (SELECT count(DISTINCT user_id) FROM m)) AS click_index
FROM m GROUP BY tag
"""


def tag_pair_reach(spark: SparkSession, tables_dir: str, sketch_path: str | None = None) -> DataFrame:
    """Estimates how many users hold a device tag and another tag, both or either of them.

    One sketch per tag is stored at ``sketch_path``, by default in a new folder under the checkpoint folder. From there,
    :func:`adtide.operators.sketches.common_members` answers for any other tags without reading the log.
    """
    path = sketch_path or scratch_path(spark, "tag-sketches")
    S.member_sketches(device_user_profiles(spark, tables_dir), "tag", "user_id").write.mode("errorifexists").parquet(path)
    codes = [code for _, code in CLIENT_TAGS + NETWORK_TAGS + CARRIER_TAGS] + [CLIENT_OTHER_TAG, NETWORK_OTHER_TAG, CARRIER_OTHER_TAG]
    return S.pair_members(spark.read.parquet(path), "tag", codes).toDF("device_tag", "tag", "both_users", "any_users")
