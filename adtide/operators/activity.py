"""User activity over request time: sessions, visits, daily actives, retention, spend per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.functions.kpi import billable_win, money_sum
from adtide.functions.text import not_blank
from adtide.functions.time import request_day, request_time
from adtide.operators.identity import with_primary_user
from adtide.schema import ID_COLUMNS

VISIT_GAP_SECONDS = 30 * 60


def session_flags(log: DataFrame) -> DataFrame:
    """Per auction (session ID): whether it saw a request, an impression and a click, and its rows."""
    mode = F.col("requestmode")
    return log.groupBy("sessionid").agg(
        F.max(F.coalesce(mode == 1, F.lit(False))).alias("has_request"),
        F.max(F.coalesce(mode == 2, F.lit(False))).alias("has_show"),
        F.max(F.coalesce(mode == 3, F.lit(False))).alias("has_click"),
        F.count(F.lit(1)).alias("rows"))


def session_funnel_counts(log: DataFrame) -> DataFrame:
    """Sessions per combination of request / impression / click flags."""
    return session_flags(log.select("sessionid", "requestmode")).groupBy(
        "has_request", "has_show", "has_click").agg(F.count(F.lit(1)).alias("sessions"))


def user_times(log: DataFrame) -> DataFrame:
    """Identified rows as ``(user_id, ts, day)``; ts and day are null without a valid time."""
    cols = [c for c, _ in ID_COLUMNS] + ["requestdate"]
    users = with_primary_user(log.select(*cols))
    return users.select("user_id", request_time(F.col("requestdate")).alias("ts"),
                        request_day(F.col("requestdate")).alias("day"))


def user_visits(log: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits: maximal runs of a user's rows at most ``gap_seconds`` apart.

    Rows are first reduced to distinct (user, second) with counts. Gaps are
    found within (user, day) partitions, and the link across midnight comes
    from a per-user window over one summary row per active day. No window ever
    holds more than one user-day of distinct seconds or one user's active
    days, so a user with a third of all rows is still spread over many tasks.
    """
    t = user_times(log).where(F.col("ts").isNotNull())
    secs = (t.groupBy("user_id", "day", "ts").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("s", F.col("ts").cast("long")))
    in_day = Window.partitionBy("user_id", "day").orderBy("s")
    secs = secs.withColumn("prev", F.lag("s").over(in_day))
    days = secs.groupBy("user_id", "day").agg(
        F.max("s").alias("day_last"),
        F.max(F.when(F.col("prev").isNotNull() & (F.col("s") - F.col("prev") > gap_seconds), F.col("s")))
        .alias("day_last_inner_start"),
        F.min("s").alias("day_first"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    prior = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("prev_day_last", F.lag("day_last").over(by_day))
    first_starts = F.col("prev_day_last").isNull() | (F.col("day_first") - F.col("prev_day_last") > gap_seconds)
    days = days.withColumn("day_last_start", F.coalesce(
        F.col("day_last_inner_start"), F.when(first_starts, F.col("day_first"))))
    days = days.withColumn("carry", F.max("day_last_start").over(prior))
    days = days.withColumn("day_first_is_start", first_starts)
    joined = secs.join(days.select("user_id", "day", "carry", "day_first_is_start", "day_first"), ["user_id", "day"])
    is_start = F.when(F.col("prev").isNull(), F.col("day_first_is_start")).otherwise(
        F.col("s") - F.col("prev") > gap_seconds)
    upto = Window.partitionBy("user_id", "day").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    joined = joined.withColumn("start_s", F.coalesce(F.max(F.when(is_start, F.col("s"))).over(upto), F.col("carry")))
    visits = joined.groupBy("user_id", "start_s").agg(
        F.max("ts").alias("visit_end"), F.sum("n").alias("events"))
    return visits.select("user_id", F.timestamp_seconds("start_s").alias("visit_start"), "visit_end",
                         F.col("events").cast("long"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct identified users per UTC day."""
    t = user_times(log).where(F.col("day").isNotNull())
    return t.groupBy("day").agg(F.count_distinct("user_id").alias("users"))


def user_first_last_seen(log: DataFrame) -> DataFrame:
    """Per user: first and last request time, rows, and distinct active days."""
    t = user_times(log)
    return t.groupBy("user_id").agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                                    F.count(F.lit(1)).alias("events"),
                                    F.count_distinct("day").alias("active_days"))


def next_day_retention(log: DataFrame) -> DataFrame:
    """Per day: active users, those active again the next day, and the share."""
    active = user_times(log).where(F.col("day").isNotNull()).select("user_id", "day").distinct()
    nxt = active.select("user_id", F.date_sub("day", 1).alias("day"), F.lit(1).alias("back"))
    joined = active.join(nxt, ["user_id", "day"], "left")
    r = joined.groupBy("day").agg(F.count(F.lit(1)).alias("users"),
                                  F.count(F.col("back")).alias("retained"))
    return r.select("day", "users", "retained", (F.col("retained") / F.col("users")).alias("retention"))


def advertiser_daily_spend(log: DataFrame) -> DataFrame:
    """Per advertiser and UTC day: won billable rows, spend and cost."""
    won = log.where(billable_win())
    return won.groupBy("advertisersid", request_day(F.col("requestdate")).alias("day")).agg(
        F.count(F.lit(1)).alias("wins"), money_sum("winprice", F.lit(True)).alias("dsp_consume"),
        money_sum("adpayment", F.lit(True)).alias("dsp_cost"))


def unknown_app_ids(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Non-blank app IDs the dictionary lacks, with their rows and blank-name rows."""
    seen = log.where(not_blank("appid")).groupBy("appid").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(~not_blank("appname")).alias("blank_name_events"))
    return seen.join(apps.select("appid"), "appid", "left_anti")
