"""Identity, profile and activity jobs against their DuckDB statements on the sf0.01 tables."""

import pytest

from adtide.plans import activity as A
from adtide.plans import identity as I
from adtide.plans import profiles as P
from tests.conftest import assert_matches_sql

CASES = [
    (I.primary_user_event_counts, I.PRIMARY_USER_EVENT_COUNTS_SQL),
    (I.identity_edges, I.IDENTITY_EDGES_SQL),
    (I.identity_components, I.IDENTITY_COMPONENTS_SQL),
    (I.identity_components_without_placeholders, I.IDENTITY_COMPONENTS_WITHOUT_PLACEHOLDERS_SQL),
    (I.identity_members, I.IDENTITY_MEMBERS_SQL),
    (I.identity_cluster_sizes, I.IDENTITY_CLUSTER_SIZES_SQL),
    (I.suspicious_hub_ids, I.SUSPICIOUS_HUB_IDS_SQL),
    (I.id_namespace_cooccurrence, I.ID_NAMESPACE_COOCCURRENCE_SQL),
    (I.identity_components_incremental, I.IDENTITY_COMPONENTS_SQL),
    (P.device_user_profiles, P.DEVICE_USER_PROFILES_SQL),
    (P.device_profiles_daily, P.DEVICE_PROFILES_DAILY_SQL),
    (P.profile_store_upsert, P.PROFILE_STORE_UPSERT_SQL),
    (P.unified_user_profiles, P.UNIFIED_USER_PROFILES_SQL),
    (P.unified_profiles_daily, P.UNIFIED_PROFILES_DAILY_SQL),
    (P.profile_tags_all_dates, P.PROFILE_TAGS_ALL_DATES_SQL),
    (P.top_tags_per_user, P.TOP_TAGS_PER_USER_SQL),
    (P.tag_reach, P.TAG_REACH_SQL),
    (P.audience_by_tags, P.AUDIENCE_BY_TAGS_SQL),
    (P.profile_changes_between_dates, P.PROFILE_CHANGES_BETWEEN_DATES_SQL),
    (A.session_funnel_counts, A.SESSION_FUNNEL_COUNTS_SQL),
    (A.user_visits_by_gap, A.USER_VISITS_BY_GAP_SQL),
    (A.daily_active_users, A.DAILY_ACTIVE_USERS_SQL),
    (A.user_first_last_seen, A.USER_FIRST_LAST_SEEN_SQL),
    (A.next_day_retention, A.NEXT_DAY_RETENTION_SQL),
    (A.advertiser_daily_spend, A.ADVERTISER_DAILY_SPEND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
