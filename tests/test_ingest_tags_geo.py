"""Ingest, tagging and geo jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from adtide.plans import geo as G
from adtide.plans import ingest as I
from adtide.plans import tagging as T
from tests.conftest import assert_matches_sql

CASES = [
    (I.ingest_raw_log, I.INGEST_RAW_LOG_SQL),
    (I.raw_log_rejects, I.RAW_LOG_REJECTS_SQL),
    (I.raw_log_parse_failures, I.RAW_LOG_PARSE_FAILURES_SQL),
    (I.app_dictionary, I.APP_DICTIONARY_SQL),
    (I.app_dictionary_conflicts, I.APP_DICTIONARY_CONFLICTS_SQL),
    (I.stop_word_set, I.STOP_WORD_SET_SQL),
    (I.log_column_profile, I.LOG_COLUMN_PROFILE_SQL),
    (I.unknown_app_ids, I.UNKNOWN_APP_IDS_SQL),
    (T.ad_space_tags, T.AD_SPACE_TAGS_SQL),
    (T.app_tags, T.APP_TAGS_SQL),
    (T.channel_tags, T.CHANNEL_TAGS_SQL),
    (T.device_tags, T.DEVICE_TAGS_SQL),
    (T.keyword_tags_char, T.KEYWORD_TAGS_CHAR_SQL),
    (T.keyword_tags_word, T.KEYWORD_TAGS_WORD_SQL),
    (T.location_tags, T.LOCATION_TAGS_SQL),
    (T.business_area_tags, T.BUSINESS_AREA_TAGS_SQL),
    (T.event_tags, T.EVENT_TAGS_SQL),
    (T.top_keywords, T.TOP_KEYWORDS_SQL),
    (G.distinct_coordinates, G.DISTINCT_COORDINATES_SQL),
    (G.coordinate_geohash, G.COORDINATE_GEOHASH_SQL),
    (G.geocoder_area_extract, G.GEOCODER_AREA_EXTRACT_SQL),
    (G.business_area_table, G.BUSINESS_AREA_TABLE_SQL),
    (G.business_area_lookup_build, G.BUSINESS_AREA_LOOKUP_BUILD_SQL),
    (G.coordinates_to_geocode, G.COORDINATES_TO_GEOCODE_SQL),
    (G.invalid_coordinate_summary, G.INVALID_COORDINATE_SUMMARY_SQL),
    (G.busiest_cells, G.BUSIEST_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
