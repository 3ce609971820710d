"""Streaming jobs over a folder of ad-log Parquet files.

Each ``start_*`` function builds and starts the streaming query and returns it
with the sink to read results from; ``run_*`` helpers process everything
available now and return the current result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtide.functions.kpi import billable_win, kpi_aggs, money_sum
from adtide.functions.time import request_day, request_hour, request_time
from adtide.operators.tags import Tagger, event_tags
from adtide.operators.identity import with_primary_user
from adtide.schema import AD_LOG_SCHEMA, ID_COLUMNS
from adtide.streaming.sinks import AppendSink, ChangelogSink, IdentityStore


def ad_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ad log as a stream of Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(AD_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def location_kpis(stream: DataFrame) -> DataFrame:
    return stream.groupBy("provincename", "cityname").agg(*kpi_aggs("standard"))


def hourly_kpis(stream: DataFrame) -> DataFrame:
    """Hourly KPIs kept for every hour, however late its rows arrive (no watermark)."""
    timed = stream.withColumn("hour", request_hour(F.col("requestdate"))).where(F.col("hour").isNotNull())
    return timed.groupBy("hour").agg(*kpi_aggs("standard"))


def hourly_kpis_watermarked(stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly KPIs emitted once the event-time watermark passes the hour; rows later than ``delay`` drop."""
    timed = stream.withColumn("ts", request_time(F.col("requestdate"))).where(F.col("ts").isNotNull())
    agg = timed.withWatermark("ts", delay).groupBy(F.window("ts", "1 hour").alias("w")).agg(*kpi_aggs("standard"))
    return agg.select(F.col("w.start").alias("hour"), *[c for c in agg.columns if c != "w"])


def advertiser_spend(stream: DataFrame) -> DataFrame:
    won = stream.where(billable_win())
    return won.groupBy("advertisersid", request_day(F.col("requestdate")).alias("day")).agg(
        F.count(F.lit(1)).alias("wins"), money_sum("winprice", F.lit(True)).alias("dsp_consume"),
        money_sum("adpayment", F.lit(True)).alias("dsp_cost"))


def session_funnel(stream: DataFrame) -> DataFrame:
    mode = F.col("requestmode")
    return stream.groupBy("sessionid").agg(
        F.max(F.coalesce(mode == 1, F.lit(False))).alias("has_request"),
        F.max(F.coalesce(mode == 2, F.lit(False))).alias("has_show"),
        F.max(F.coalesce(mode == 3, F.lit(False))).alias("has_click"),
        F.count(F.lit(1)).alias("rows"))


def device_profiles(stream: DataFrame, taggers: list[Tagger]) -> DataFrame:
    """Running ``(user_id, tag, weight)``; the dictionary join is a stream-static join."""
    tags = event_tags(with_primary_user(stream), taggers, keys=["user_id"])
    return tags.groupBy("user_id", "tag").agg(F.sum("weight").alias("weight"))


def start_aggregation(agg: DataFrame, keys: list[str], output: str, checkpoint: str,
                      available_now: bool = True) -> tuple[StreamingQuery, ChangelogSink]:
    """Runs a streaming aggregation in update mode into a changelog keyed by ``keys``."""
    sink = ChangelogSink(output, keys)
    return _start(agg, sink, checkpoint, "update", available_now), sink


def start_append(df: DataFrame, output: str, checkpoint: str,
                 available_now: bool = True) -> tuple[StreamingQuery, AppendSink]:
    sink = AppendSink(output)
    return _start(df, sink, checkpoint, "append", available_now), sink


def start_identity(stream: DataFrame, output: str, checkpoint: str,
                   available_now: bool = True) -> tuple[StreamingQuery, IdentityStore]:
    store = IdentityStore(output)
    ids = stream.select(*[c for c, _ in ID_COLUMNS])
    return _start(ids, store, checkpoint, "append", available_now), store
