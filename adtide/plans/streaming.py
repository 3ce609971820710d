"""Streaming jobs run over the log folder until everything available is processed.

Each job streams ``<tables_dir>/ad_log*.parquet``, keeps its checkpoint and
results in a fresh folder under the cluster's checkpoint folder unless given
``work_dir``, and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtide.operators import tags as T
from adtide.session import scratch_path
from adtide.sources.dictionaries import app_dictionary
from adtide.sources.tables import read_table
from adtide.streaming import jobs as J

HOURLY_SCHEMA = ("hour timestamp, primeval_req bigint, valid_req bigint, ad_req bigint, in_bid bigint, "
                 "success_bid bigint, shows bigint, clicks bigint, dsp_consume double, dsp_cost double")


def _source(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/ad_log*.parquet"


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or scratch_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def _run_aggregation(spark, tables_dir, name, build, keys, work_dir, source=None, max_files=None):
    out, ckpt = _dirs(spark, name, work_dir)
    stream = J.ad_log_stream(spark, source or _source(tables_dir), max_files)
    query, sink = J.start_aggregation(build(stream), keys, out, ckpt)
    query.awaitTermination()
    return sink.read(spark)


def streaming_location_kpis(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Standard KPIs per province and city, kept current as log files arrive."""
    return _run_aggregation(spark, tables_dir, "stream-location", J.location_kpis, ["provincename", "cityname"],
                            work_dir, source, max_files)


def streaming_hourly_kpis(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Standard KPIs per hour of request time, late rows counted in their own hour."""
    return _run_aggregation(spark, tables_dir, "stream-hourly", J.hourly_kpis, ["hour"], work_dir, source, max_files)


def streaming_advertiser_spend(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                               source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Won, billable spend per advertiser and day, kept current."""
    return _run_aggregation(spark, tables_dir, "stream-spend", J.advertiser_spend, ["advertisersid", "day"],
                            work_dir, source, max_files)


def streaming_session_funnel(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each auction's request / impression / click progress and rows, kept current."""
    return _run_aggregation(spark, tables_dir, "stream-sessions", J.session_funnel, ["sessionid"],
                            work_dir, source, max_files)


def streaming_device_profiles(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Device users' weighted tag profiles, kept current; dictionary and stop list are static."""
    apps = app_dictionary(read_table(spark, tables_dir, "app_dict_lines"))
    taggers = T.standard_taggers(apps, T.stop_characters(read_table(spark, tables_dir, "stop_words")))
    return _run_aggregation(spark, tables_dir, "stream-profiles", lambda s: J.device_profiles(s, taggers),
                            ["user_id", "tag"], work_dir, source, max_files)


def streaming_hourly_kpis_watermarked(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                      source: str | None = None, max_files: int | None = None,
                                      delay: str = "2 hours") -> DataFrame:
    """Final hourly KPIs emitted once the watermark passes each hour; later rows are dropped."""
    out, ckpt = _dirs(spark, "stream-hourly-final", work_dir)
    stream = J.ad_log_stream(spark, source or _source(tables_dir), max_files)
    query, sink = J.start_append(J.hourly_kpis_watermarked(stream, delay), out, ckpt)
    query.awaitTermination()
    return sink.read(spark, HOURLY_SCHEMA)


def streaming_identity_components(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                  source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Unified identities maintained as log files arrive, merging components a batch links."""
    out, ckpt = _dirs(spark, "stream-identity", work_dir)
    stream = J.ad_log_stream(spark, source or _source(tables_dir), max_files)
    query, updater = J.start_identity(stream, out, ckpt)
    query.awaitTermination()
    return updater.read(spark)
