"""KPI reports: funnel counts and spend by a dimension, in one aggregation.

Every report is ``kpi_report(log, dimensions, rules)``: one hash aggregation
with partial (map-side) aggregation, so the shuffle carries at most one row per
group per task whatever the skew of the dimension. Labels are applied after
grouping on the raw code, so several codes can share the label "other".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.functions.kpi import (
    billable_win, kpi_aggs, KPI_COLUMNS, kpi_conditions, kpi_merge_aggs, kpi_partial_aggs, merged_money, money_parts,
)
from adtide.functions.text import not_blank
from adtide.functions.time import request_hour
from adtide.operators.geo import event_cells, named_areas
from adtide.schema import CLIENT_LABELS, DEVICE_TYPE_LABELS, OTHER_LABEL, UNKNOWN_APP


def kpi_report(log: DataFrame, dimensions: list[str | Column], rules: str = "standard") -> DataFrame:
    """The nine KPIs per distinct value of ``dimensions`` (null is a group of its own)."""
    return log.groupBy(*dimensions).agg(*kpi_aggs(rules))


def location_counts(log: DataFrame) -> DataFrame:
    """Events per province and city, repeats included."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))


def location_report(log: DataFrame, rules: str = "standard") -> DataFrame:
    return kpi_report(log, ["provincename", "cityname"], rules)


def location_report_cumulative(log: DataFrame) -> DataFrame:
    """Cumulative KPIs per province and city."""
    return kpi_report(log, ["provincename", "cityname"], "cumulative")


def isp_report(log: DataFrame) -> DataFrame:
    return kpi_report(log, ["ispname"])


def _label(code: Column, labels: list[tuple[int, str]]) -> Column:
    expr = None
    for value, label in labels:
        expr = F.when(code == value, F.lit(label)) if expr is None else expr.when(code == value, F.lit(label))
    return expr.otherwise(F.lit(OTHER_LABEL))


def client_label() -> Column:
    """The name of the OS code in ``client``."""
    return _label(F.col("client"), CLIENT_LABELS)


def device_type_label() -> Column:
    """The name of the code in ``devicetype``."""
    return _label(F.col("devicetype"), DEVICE_TYPE_LABELS)


def client_os_report(log: DataFrame) -> DataFrame:
    """KPIs per OS code, labelled android, ios, wp or other."""
    r = kpi_report(log, ["client"])
    return r.select(client_label().alias("client"), *KPI_COLUMNS)


def device_type_report(log: DataFrame) -> DataFrame:
    """KPIs per device-type code, labelled phone, tablet or other."""
    r = kpi_report(log, ["devicetype"])
    return r.select(device_type_label().alias("devicetype"), *KPI_COLUMNS)


def ad_platform_report(log: DataFrame) -> DataFrame:
    """KPIs per ad platform (channel)."""
    return kpi_report(log, [F.col("adplatformproviderid").alias("ad_platform_provider_id")])


def with_app_name(log: DataFrame, apps: DataFrame, unknown: str = UNKNOWN_APP) -> DataFrame:
    """Adds ``app_name``: the log's name when not blank, else the dictionary's, else ``unknown``.

    The dictionary join is a plain left equi-join; adaptive execution broadcasts
    the dictionary when its measured size allows and shuffles otherwise.
    """
    d = apps.groupBy(F.col("appid").alias("_dict_appid")).agg(F.max("appname").alias("_dict_appname"))
    joined = log.join(d, log["appid"] == d["_dict_appid"], "left")
    name = F.when(not_blank("appname"), F.col("appname")).otherwise(
        F.coalesce(F.col("_dict_appname"), F.lit(unknown)))
    return joined.withColumn("app_name", name).drop("_dict_appid", "_dict_appname")


def app_report(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Cumulative KPIs per app name, blank names filled from the dictionary.

    The log is first reduced to one row per (app ID, app name) with mergeable
    partial KPIs; only those rows meet the dictionary, and a second aggregation
    merges them by resolved name. The join input is the number of distinct
    apps, not the number of events, and a hot app costs one row per task.
    """
    partial = log.groupBy("appid", "appname").agg(*kpi_partial_aggs("cumulative"))
    named = with_app_name(partial, apps)
    return named.groupBy(F.col("app_name").alias("appname")).agg(*kpi_merge_aggs())


def business_area_report(log: DataFrame, areas: DataFrame) -> DataFrame:
    """Standard KPIs per business area; events whose map cell has no area are left out.

    The log is aggregated per cell before it meets the areas, so a busy cell is a single row of the join.
    """
    cells = event_cells(log).where(F.col("geohash").isNotNull()).groupBy("geohash").agg(*kpi_partial_aggs("standard"))
    return cells.join(named_areas(areas), "geohash").groupBy("business_area").agg(*kpi_merge_aggs())


def hourly_report(log: DataFrame) -> DataFrame:
    """Standard KPIs per UTC clock hour of request time; rows without a time form a null hour."""
    return kpi_report(log, [request_hour(F.col("requestdate")).alias("hour")])


def location_rollup(log: DataFrame) -> DataFrame:
    """Standard KPIs per city, per province and in total; only the rows per city are rolled up."""
    cities = log.groupBy("provincename", "cityname").agg(*kpi_partial_aggs("standard"))
    r = cities.rollup("provincename", "cityname").agg(F.grouping_id().alias("_gid"), *kpi_merge_aggs())
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "province").otherwise("total")
    return r.select(level.alias("level"), "provincename", "cityname", *KPI_COLUMNS)


def device_cube(log: DataFrame) -> DataFrame:
    """Standard KPIs for every subset of (client, devicetype, ispname); ``rolled_up`` is the bitmask.

    The log is aggregated by all three first, so that the cube multiplies group rows instead of events.
    """
    keys = ["client", "devicetype", "ispname"]
    groups = log.groupBy(*keys).agg(*kpi_partial_aggs("standard"))
    r = groups.cube(*keys).agg(F.grouping_id().alias("_gid"), *kpi_merge_aggs())
    return r.select(F.col("_gid").cast("int").alias("rolled_up"), "client", "devicetype", "ispname",
                    *KPI_COLUMNS)


def channel_funnel_rates(log: DataFrame) -> DataFrame:
    """Per channel: bids, wins, impressions, clicks, win rate and click-through rate."""
    c = kpi_conditions("standard")
    r = log.groupBy("adplatformproviderid").agg(
        *[F.count_if(c[n]).alias(n) for n in ("in_bid", "success_bid", "shows", "clicks")])
    return r.select(
        "adplatformproviderid", "in_bid", "success_bid", "shows", "clicks",
        F.when(F.col("in_bid") != 0, F.col("success_bid") / F.col("in_bid")).alias("win_rate"),
        F.when(F.col("shows") != 0, F.col("clicks") / F.col("shows")).alias("click_rate"))


def channel_share_by_province(log: DataFrame) -> DataFrame:
    """Each channel's share of a province's impressions.

    The window runs over the aggregated (province, channel) rows, a few per
    province, never over raw events.
    """
    shows = kpi_conditions("standard")["shows"]
    r = log.groupBy("provincename", "adplatformproviderid").agg(F.count_if(shows).alias("shows"))
    total = F.sum("shows").over(Window.partitionBy("provincename"))
    return r.select("provincename", "adplatformproviderid", "shows",
                    F.when(total != 0, F.col("shows") / total).alias("share"))


def city_rank_by_shows(log: DataFrame) -> DataFrame:
    """Cities ranked within their province by impressions; ties share a rank."""
    shows = kpi_conditions("standard")["shows"]
    r = log.groupBy("provincename", "cityname").agg(F.count_if(shows).alias("shows"))
    w = Window.partitionBy("provincename").orderBy(F.col("shows").desc())
    return r.select("provincename", "cityname", "shows", F.rank().over(w).cast("int").alias("city_rank"))


def hourly_request_moving_avg(log: DataFrame) -> DataFrame:
    """Per province and hour: raw requests and their trailing three-hour mean (missing hours as 0).

    The range window runs over one row per (province, hour), so its partitions
    hold at most the number of hours in the data per province.
    """
    req = kpi_conditions("standard")["primeval_req"]
    hourly = (log.select("provincename", "requestmode", "processnode",
                         request_hour(F.col("requestdate")).alias("hour"))
              .where(F.col("hour").isNotNull())
              .groupBy("provincename", "hour").agg(F.count_if(req).alias("requests")))
    secs = F.col("hour").cast("long")
    w = Window.partitionBy("provincename").orderBy(secs).rangeBetween(-7200, 0)
    return hourly.select("provincename", "hour", "requests",
                         (F.sum("requests").over(w) / F.lit(3.0)).alias("avg_3h"))


def top_apps_by_spend(log: DataFrame, apps: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` app names with the most spend; ties by name. A top-n report by design.

    Spend is pre-aggregated per (app ID, app name) before the dictionary join,
    as in :func:`app_report`.
    """
    win = billable_win()
    partial = log.groupBy("appid", "appname").agg(
        *money_parts("winprice", win, "consume"),
        F.count_if(win & (F.coalesce(F.col("adorderid"), F.lit(0)) != 0)).alias("success_bid"))
    named = with_app_name(partial, apps)
    r = named.groupBy(F.col("app_name").alias("appname")).agg(
        merged_money("consume").alias("dsp_consume"),
        F.sum("success_bid").cast("long").alias("success_bid"))
    top = r.orderBy(F.col("dsp_consume").desc(), F.col("appname").asc()).limit(n)
    w = Window.orderBy(F.col("dsp_consume").desc(), F.col("appname").asc())
    return top.select(F.row_number().over(w).cast("int").alias("spend_rank"), "appname", "dsp_consume",
                      "success_bid")
