"""Properties that must hold between jobs, on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from adtide.functions.kpi import KPI_COUNT_COLUMNS
from adtide.plans import identity, profiles, reports, tagging
from tests.conftest import assert_same_rows, rows_of_spark


def _totals(df):
    row = df.agg(*[F.sum(c).alias(c) for c in KPI_COUNT_COLUMNS + ["dsp_consume", "dsp_cost"]]).first()
    return tuple(row)


def test_report_totals_agree_across_dimensions(spark, sf001):
    base = _totals(reports.location_kpi_report(spark, sf001))
    for job in (reports.isp_kpi_report, reports.client_os_kpi_report, reports.device_type_kpi_report,
                reports.ad_platform_kpi_report, reports.hourly_kpi_report, reports.network_kpi_report):
        assert _totals(job(spark, sf001)) == pytest.approx(base), job.__name__
    cumulative = _totals(reports.location_kpi_report_cumulative(spark, sf001))
    assert cumulative == pytest.approx(_totals(reports.app_kpi_report(spark, sf001)))


def test_cumulative_shows_are_standard_shows_plus_clicks(spark, sf001):
    std = reports.location_kpi_report(spark, sf001).agg(F.sum("shows"), F.sum("clicks")).first()
    cum = reports.location_kpi_report_cumulative(spark, sf001).agg(F.sum("shows")).first()
    assert cum[0] == std[0] + std[1]


def test_rollup_subtotals_are_sums_of_cities(spark, sf001):
    r = reports.location_kpi_rollup(spark, sf001)
    city = r.where("level = 'city'").groupBy("provincename").agg(F.sum("primeval_req").alias("s"))
    prov = r.where("level = 'province'").select("provincename", F.col("primeval_req").alias("p"))
    bad = city.join(prov, city.provincename.eqNullSafe(prov.provincename)).where("s != p")
    assert bad.count() == 0


def test_unified_profiles_conserve_tag_weight(spark, sf001):
    from adtide.operators.identity import id_list
    log = spark.read.parquet(f"{sf001}/ad_log.parquet")
    identified_rows = log.withColumn("_n", F.size(id_list())).where("_n > 0")
    expected = tagging.event_tags(spark, sf001).count()
    unified = profiles.unified_user_profiles(spark, sf001).agg(F.sum("weight")).first()[0]
    # Only events with an ID credit their tags, so the total is the tag count of identified events.
    from adtide.operators import tags as T
    from adtide.sources.dictionaries import app_dictionary
    apps = app_dictionary(spark.read.parquet(f"{sf001}/app_dict_lines.parquet"))
    taggers = T.standard_taggers(apps, T.stop_characters(spark.read.parquet(f"{sf001}/stop_words.parquet"))) + [
        T.business_area_tagger(spark.read.parquet(f"{sf001}/business_areas.parquet"))]
    identified_tags = T.event_tags(identified_rows.drop("_n"), taggers).count()
    assert unified == identified_tags <= expected


@pytest.mark.parametrize("job", [reports.location_kpi_report, identity.identity_components,
                                 profiles.device_user_profiles, reports.app_kpi_report])
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many, rel=0, abs_=0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_quarantine_account_for_every_line(spark, folder):
    import os
    from adtide.plans import ingest
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    total = spark.read.parquet(f"{d}/raw_log_lines.parquet").count()
    assert ingest.ingest_raw_log(spark, d).count() + ingest.raw_log_rejects(spark, d).count() == total
