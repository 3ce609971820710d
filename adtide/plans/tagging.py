"""Event tagging jobs: one tag row per emitted tag, ``(sessionid, requestmode, tag, weight)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.operators import tags as T
from adtide.operators.sketches import heavy_hitters
from adtide.plans import sqlparts as q
from adtide.sources.dictionaries import app_dictionary
from adtide.sources.tables import read_ad_log, read_table


def _apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return app_dictionary(read_table(spark, tables_dir, "app_dict_lines"))


def _stop_chars(spark: SparkSession, tables_dir: str) -> str:
    return T.stop_characters(read_table(spark, tables_dir, "stop_words"))


def _tag(spark: SparkSession, tables_dir: str, taggers: list) -> DataFrame:
    return T.event_tags(read_ad_log(spark, tables_dir), taggers)


def ad_space_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-space type code and name tags of every event."""
    return _tag(spark, tables_dir, [T.ad_space_tagger])


def app_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App name tags of every event, blank names filled from the dictionary."""
    return _tag(spark, tables_dir, [T.app_tagger(_apps(spark, tables_dir))])


def channel_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel tag of every event."""
    return _tag(spark, tables_dir, [T.channel_tagger])


def device_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OS, network and carrier code tags of every event."""
    return _tag(spark, tables_dir, [T.device_tagger])


def keyword_tags_char(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword tags with stop characters deleted from each item."""
    return _tag(spark, tables_dir, [T.keyword_char_tagger(_stop_chars(spark, tables_dir))])


def keyword_tags_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword tags with items equal to a whole stop word dropped."""
    return T.keyword_word_tags(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "stop_words"))


def location_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province and city tags of every event."""
    return _tag(spark, tables_dir, [T.location_tagger])


def business_area_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-area tag of every event whose map cell has a stored area."""
    return _tag(spark, tables_dir, [T.business_area_tagger(read_table(spark, tables_dir, "business_areas"))])


def event_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven taggers in one scan."""
    taggers = T.standard_taggers(_apps(spark, tables_dir), _stop_chars(spark, tables_dir)) + [
        T.business_area_tagger(read_table(spark, tables_dir, "business_areas"))]
    return _tag(spark, tables_dir, taggers)


def top_keywords(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent keyword tags; ties by tag. A top-n report by design."""
    tags = keyword_tags_char(spark, tables_dir)
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("tag").asc()).limit(n)
    from pyspark.sql.window import Window
    w = Window.orderBy(F.col("occurrences").desc(), F.col("tag").asc())
    return top.select(F.row_number().over(w).cast("int").alias("keyword_rank"), "tag", "occurrences")


def keyword_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Keyword tags holding at least ``share`` of all keyword tags, from one sketch pass."""
    tags = keyword_tags_char(spark, tables_dir)
    return heavy_hitters(tags, "tag", share, k=1000)


# DuckDB statements of the same tag multisets.
_STOP = "(SELECT coalesce(string_agg(DISTINCT word, ''), '') AS sc FROM stop_words WHERE length(word) = 1)"
_AD_SPACE = (f"[CASE WHEN {q.z('adspacetype')} > 9 THEN 'LC' || {q.z('adspacetype')} "
             f"ELSE 'LC0' || {q.z('adspacetype')} END, "
             f"CASE WHEN {q.not_blank('adspacetypename')} THEN 'LN' || adspacetypename END]")
_CHANNEL = f"['CN' || {q.z('adplatformproviderid')}]"
_DEVICE = ("[CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' "
           "ELSE 'D00010004' END, CASE networkmannername WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002' "
           "WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END, "
           "CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' "
           "ELSE 'D00030004' END]")
_KEYWORDS = ("list_transform(list_filter(list_transform(coalesce(string_split(keywords, '|'), []), "
             "lambda x: translate(x, s.sc, '')), lambda x: length(x) BETWEEN 3 AND 8), lambda x: 'K' || x)")
_LOCATION = (f"[CASE WHEN {q.not_blank('provincename')} THEN provincename END, "
             f"CASE WHEN {q.not_blank('cityname')} THEN cityname END]")
_APP = (f"[CASE WHEN {q.not_blank('l.appname')} THEN 'APP' || l.appname "
        f"WHEN {q.not_blank('l.appid')} THEN 'APP' || coalesce(d.appname, l.appid) END]")
_AREA = "[CASE WHEN a.business_area IS NOT NULL AND " + q.not_blank("a.business_area") + " THEN a.business_area END]"


def _tags_sql(lists: str) -> str:
    return (f"SELECT sessionid, requestmode, unnest(t) AS tag, 1::BIGINT AS weight FROM ("
            f"SELECT l.sessionid, l.requestmode, list_filter({lists}, lambda x: x IS NOT NULL) AS t "
            f"FROM (SELECT *, {q.cell()} AS cell FROM ad_log) l "
            f"LEFT JOIN {q.APP_DICTIONARY} d ON l.appid = d.appid "
            f"LEFT JOIN business_areas a ON l.cell = a.geohash, {_STOP} s)")


AD_SPACE_TAGS_SQL = _tags_sql(_AD_SPACE)
APP_TAGS_SQL = _tags_sql(_APP)
CHANNEL_TAGS_SQL = _tags_sql(_CHANNEL)
DEVICE_TAGS_SQL = _tags_sql(_DEVICE)
KEYWORD_TAGS_CHAR_SQL = _tags_sql(_KEYWORDS)
LOCATION_TAGS_SQL = _tags_sql(_LOCATION)
BUSINESS_AREA_TAGS_SQL = _tags_sql(_AREA)
EVENT_TAGS_SQL = _tags_sql(f"list_concat({_AD_SPACE}, {_APP}, {_CHANNEL}, {_DEVICE}, {_KEYWORDS}, {_LOCATION}, {_AREA})")
KEYWORD_TAGS_WORD_SQL = """
SELECT sessionid, requestmode, 'K' || item AS tag, 1::BIGINT AS weight FROM (
  SELECT sessionid, requestmode, unnest(string_split(keywords, '|')) AS item FROM ad_log WHERE keywords IS NOT NULL)
WHERE length(item) BETWEEN 3 AND 8 AND item NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
"""
TOP_KEYWORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY occurrences DESC, tag))::INTEGER AS keyword_rank, tag, occurrences
FROM (SELECT tag, count(*)::BIGINT AS occurrences FROM ({KEYWORD_TAGS_CHAR_SQL}) GROUP BY tag)
ORDER BY occurrences DESC, tag LIMIT 50
"""
