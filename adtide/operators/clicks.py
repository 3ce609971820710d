"""What impressions and clicks were worth: delivery per order, clicks not to be paid for, and which impression led to a click.

A session ID is one auction. Its request, impression and click arrive as rows of their own, so the log is first reduced to one row
per auction (and order, app or user); only these rows are joined. Windows over a person's history run within one day at a time and
carry a single value from day to day, so that a person with a large share of the log is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.functions.kpi import billable_win, merged_money, money_parts
from adtide.functions.time import request_day, request_time
from adtide.operators.identity import id_list, primary_user_id
from adtide.session import materialize


def is_impression() -> Column:
    """An impression that counts. Null, which conditions treat like false, for some rows with null flags."""
    return (F.col("requestmode") == 2) & (F.col("iseffective") == 1)


def is_click() -> Column:
    """A click that counts; null as in :func:`is_impression`."""
    return (F.col("requestmode") == 3) & (F.col("iseffective") == 1)


def campaign_delivery(log: DataFrame) -> DataFrame:
    """Per ad order: auctions won, shown and clicked, users reached, spend and cost per click.

    An auction counts for every order that won a row of it, whichever order its impression and click rows name.
    """
    won = log.where(billable_win() & (F.col("adorderid") != 0)).groupBy("adorderid", "sessionid").agg(
        *money_parts("winprice", F.lit(True), "consume"))
    won = materialize(won, "won-auctions")
    seen = log.where(is_impression() | is_click()).groupBy("sessionid").agg(
        F.max(F.col("requestmode") == 2).alias("was_shown"), F.max(F.col("requestmode") == 3).alias("was_clicked"))
    orders = won.join(seen, "sessionid", "left").groupBy("adorderid").agg(
        F.count("*").alias("won"), F.count_if("was_shown").alias("shown"), F.count_if("was_clicked").alias("clicked"),
        merged_money("consume").alias("dsp_consume"))
    viewers = log.where(is_impression()).select("sessionid", primary_user_id().alias("user_id")).where("user_id is not null").distinct()
    users = won.select("adorderid", "sessionid").join(viewers, "sessionid").select("adorderid", "user_id").distinct()
    reach = users.groupBy("adorderid").agg(F.count("*").alias("users"))
    return orders.join(reach, "adorderid", "left").select(
        "adorderid", "won", "shown", "clicked", F.coalesce("users", F.lit(0)).alias("users"), "dsp_consume",
        F.when(F.col("clicked") != 0, F.col("dsp_consume") / F.col("clicked")).alias("cost_per_click"))


def invalid_clicks(log: DataFrame) -> DataFrame:
    """Per app ID: its clicks, and how many of them repeat another or belong to an auction without any impression."""
    clicked = log.where(is_click()).groupBy("appid", "sessionid").agg(F.count("*").alias("n"))
    shown = log.where(is_impression()).select("sessionid").distinct().withColumn("was_shown", F.lit(True))
    counts = clicked.join(shown, "sessionid", "left").groupBy("appid").agg(
        F.sum("n").alias("clicks"), (F.sum("n") - F.count("*")).alias("repeated_clicks"),
        F.count_if(F.col("was_shown").isNull()).alias("unshown_clicks"), F.count_if("was_shown").alias("valid_clicks"))
    return counts.withColumn("invalid_share", (F.col("repeated_clicks") + F.col("unshown_clicks")) / F.col("clicks"))


def person_events(log: DataFrame, identities: DataFrame) -> DataFrame:
    """Impressions and clicks as ``(person_id, day, ts, sessionid, is_click)``; rows without a person or a time are left out.

    A row's person is the identity in ``identities`` (``id, unified_id``) of the IDs that it holds there. These are looked up once
    per distinct list of IDs.
    """
    date = F.col("requestdate")
    rows = log.where(is_impression() | is_click()).select(
        id_list().alias("ids"), request_day(date).alias("day"), request_time(date).alias("ts"), "sessionid", (F.col("requestmode") == 3).alias("is_click"))
    rows = materialize(rows.where(F.col("ts").isNotNull() & (F.size("ids") > 0)).distinct(), "timed-events")
    lists = rows.select("ids").distinct()
    people = lists.select("ids", F.explode("ids").alias("id")).join(identities, "id").groupBy("ids").agg(F.min("unified_id").alias("person_id"))
    return rows.join(people, "ids").drop("ids").distinct()


def attributed_clicks(events: DataFrame) -> DataFrame:
    """Each distinct click of :func:`person_events` with the person's latest impression up to its time, or nulls if there is none.

    Among impressions of the same time, the one with the greatest session ID counts.
    """
    shown = F.when(~F.col("is_click"), F.struct("ts", "sessionid"))
    days = events.groupBy("person_id", "day").agg(F.max(shown).alias("last"))
    before = Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("person_id", "day", F.max("last").over(before).alias("earlier"))
    # A range frame takes in impressions of the click's own second, wherever the sort put them.
    today = Window.partitionBy("person_id", "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    clicks = events.withColumn("today", F.max(shown).over(today)).where("is_click").join(days, ["person_id", "day"])
    credited = F.coalesce("today", "earlier")
    return clicks.select("person_id", F.col("ts").alias("clicked_at"), F.col("sessionid").alias("click_sessionid"),
                         credited["ts"].alias("shown_at"), credited["sessionid"].alias("shown_sessionid"))


def click_rate_by_frequency(events: DataFrame, log: DataFrame) -> DataFrame:
    """How many impressions were a person's first, second, third and so on, and how many of these were clicked, by whomever."""
    shown = events.where("not is_click").groupBy("person_id", "sessionid").agg(F.min(F.struct("ts", "day")).alias("first")).select(
        "person_id", "sessionid", "first.*")
    earlier = Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = shown.groupBy("person_id", "day").agg(F.count("*").alias("n")).select(
        "person_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    today = F.row_number().over(Window.partitionBy("person_id", "day").orderBy("ts", "sessionid"))
    numbered = shown.withColumn("today", today).join(days, ["person_id", "day"]).select(
        "sessionid", (F.col("before") + F.col("today")).alias("impression_number"))
    clicked = log.where(is_click()).select("sessionid").distinct().withColumn("was_clicked", F.lit(True))
    counts = numbered.join(clicked, "sessionid", "left").groupBy("impression_number").agg(
        F.count("*").alias("impressions"), F.count_if("was_clicked").alias("clicked"))
    return counts.withColumn("click_rate", F.col("clicked") / F.col("impressions"))
