"""DataFrame-level entry points agree with the folder-level jobs built on them."""

from adtide.operators import geo, identity, profiles, reports, tags
from adtide.plans import geo as geo_jobs
from adtide.plans import profiles as profile_jobs
from adtide.plans import reports as report_jobs
from adtide.plans import tagging as tag_jobs
from adtide.sources.dictionaries import app_dictionary
from adtide.sources.tables import read_ad_log, read_table
from tests.conftest import assert_same_rows, rows_of_spark


def _same(a, b):
    assert_same_rows(rows_of_spark(a), rows_of_spark(b))


def test_dataframe_api_matches_jobs(spark, sf001):
    log = read_ad_log(spark, sf001)
    apps = app_dictionary(read_table(spark, sf001, "app_dict_lines"))
    stops = read_table(spark, sf001, "stop_words")
    areas = read_table(spark, sf001, "business_areas")
    _same(tags.keyword_tags(log, stops, "char"), tag_jobs.keyword_tags_char(spark, sf001))
    _same(tags.keyword_tags(log, stops, "word"), tag_jobs.keyword_tags_word(spark, sf001))
    _same(tags.business_area_tags(log, areas), tag_jobs.business_area_tags(spark, sf001))
    _same(reports.location_report_cumulative(log), report_jobs.location_kpi_report_cumulative(spark, sf001))
    _same(profiles.user_profiles(log, apps, stops), profile_jobs.device_user_profiles(spark, sf001))
    _same(profiles.unified_profiles(log, apps, stops, areas), profile_jobs.unified_user_profiles(spark, sf001))
    coords = geo.distinct_coordinates(log)
    _same(geo.assign_geohash(coords), geo_jobs.coordinate_geohash(spark, sf001))
    _same(identity.resolve_identities(identity.identity_edges(log)), identity.identity_components(log))
