"""User profiles: event tags summed per device user or per unified identity.

Tags are exploded once and summed with partial aggregation, so a user with a
third of all events costs one pre-aggregated row per tag and task, not one row
per event. Packing a profile into one ``tag,weight;...`` string happens after
aggregation, over one row per (user, tag).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.operators.identity import id_list, with_primary_user
from adtide.operators.identity import identity_components
from adtide.operators.tags import Tagger, business_area_tagger, event_tags, standard_taggers, stop_characters, tag_array
from adtide.session import materialize


def device_user_profiles(log: DataFrame, taggers: list[Tagger]) -> DataFrame:
    """``(user_id, tag, weight)``: tags of each device user's events, summed."""
    users = with_primary_user(log)
    tags = event_tags(users, taggers, keys=["user_id"])
    return tags.groupBy("user_id", "tag").agg(F.sum("weight").alias("weight"))


def unified_user_profiles(log: DataFrame, taggers: list[Tagger], components: DataFrame) -> DataFrame:
    """``(unified_id, tag, weight)``: each event's tags credited once, to its first ID's identity.

    Every ID on an event also appears as a tag of weight 0. Tags are first summed
    per first ID, so the join to the identity mapping sees one row per ID and tag.
    """
    with_ids = log.withColumn("_ids", id_list()).where(F.size("_ids") > 0).withColumn("first_id", F.col("_ids")[0])
    tagged = tag_array(with_ids, taggers, "_tags")
    # One array per event: its tags at weight 1 and its IDs at weight 0, so the
    # log is scanned and tagged once and summed in a single aggregation.
    credits = F.concat(
        F.transform("_tags", lambda t: F.struct(t.alias("tag"), F.lit(1).cast("long").alias("weight"))),
        F.transform("_ids", lambda i: F.struct(i.alias("tag"), F.lit(0).cast("long").alias("weight"))))
    by_first = (tagged.select("first_id", F.inline(credits)).groupBy("first_id", "tag")
                .agg(F.sum("weight").alias("weight")))
    mapped = by_first.join(components.select(F.col("id").alias("first_id"), "unified_id"), "first_id")
    return mapped.groupBy("unified_id", "tag").agg(F.sum("weight").alias("weight"))


def user_profiles(log: DataFrame, apps: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Device profiles from the six standard taggers (no business areas)."""
    return device_user_profiles(log, standard_taggers(apps, stop_characters(stop_words)))


def unified_profiles(log: DataFrame, apps: DataFrame, stop_words: DataFrame, areas: DataFrame) -> DataFrame:
    """Identity profiles from all seven taggers, identities resolved over the same log."""
    taggers = standard_taggers(apps, stop_characters(stop_words)) + [business_area_tagger(areas)]
    return unified_user_profiles(log, taggers, identity_components(log))


def pack_profiles(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """One row per key: ``tags`` as ``tag,weight`` pairs joined by ``;`` in binary tag order,
    and ``tag_weights`` with the same pairs typed. Nothing is escaped, so tags containing
    ``;`` make the string ambiguous; readers use ``tag_weights``."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col("tag"), F.col("weight").cast("long").alias("weight"))))
    packed = profiles.groupBy(key).agg(pairs.alias("tag_weights"))
    text = F.array_join(F.transform("tag_weights", lambda p: F.concat(p["tag"], F.lit(","), p["weight"].cast("string"))), ";")
    return packed.select(key, text.alias("tags"), "tag_weights")


def top_tags_per_user(profiles: DataFrame, n: int = 5) -> DataFrame:
    """Each user's ``n`` heaviest tags, ties by tag; ``tag_rank`` from 1.

    ``row_number() <= n`` lets Spark apply a per-task group limit before the
    shuffle, so a user with millions of tags sends at most ``n`` rows per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("weight").desc(), F.col("tag").asc())
    ranked = profiles.select("user_id", "tag", "weight", F.row_number().over(w).alias("tag_rank"))
    return ranked.where(F.col("tag_rank") <= n).select(
        "user_id", F.col("tag_rank").cast("int").alias("tag_rank"), "tag", "weight")


def tag_reach(profiles: DataFrame) -> DataFrame:
    """Per tag: distinct users carrying it and the sum of their weights."""
    return profiles.groupBy("tag").agg(F.count(F.lit(1)).alias("users"), F.sum("weight").alias("events_weight"))


def audience_by_tags(profiles: DataFrame, tag_a: str, tag_b: str, key: str = "unified_id") -> DataFrame:
    """Identities holding both tags with positive weight."""
    sel = profiles.where(F.col("tag").isin(tag_a, tag_b) & (F.col("weight") > 0))
    r = sel.groupBy(key).agg(F.max(F.when(F.col("tag") == tag_a, F.col("weight"))).alias("weight_a"),
                             F.max(F.when(F.col("tag") == tag_b, F.col("weight"))).alias("weight_b"))
    return r.where(F.col("weight_a").isNotNull() & F.col("weight_b").isNotNull())


def store_tag_totals(store: DataFrame) -> DataFrame:
    """Per stored user and tag: weights summed over all dates, and the number of dates holding it."""
    el = store.select("user_id", "date", F.explode("tag_weights").alias("p")).where(
        F.col("p").isNotNull() & F.col("p.tag").isNotNull())
    return el.groupBy("user_id", F.col("p.tag").alias("tag")).agg(
        F.sum(F.coalesce(F.col("p.weight"), F.lit(0))).cast("long").alias("weight"),
        F.count_distinct("date").alias("dates"))


def profile_changes(store: DataFrame, before: str, after: str) -> DataFrame:
    """Tags each user gained (``added``) or lost (``removed``) between two stored dates."""
    days = store.where(F.col("date").isin(before, after))
    both = days.groupBy("user_id").agg(F.count_distinct("date").alias("n")).where(F.col("n") == 2).select("user_id")
    el = (days.join(both, "user_id", "left_semi")
          .select("user_id", "date", F.explode("tag_weights").alias("p"))
          .where(F.col("p.tag").isNotNull())
          .select("user_id", "date", F.col("p.tag").alias("tag")).distinct())
    flags = el.groupBy("user_id", "tag").agg(
        F.max((F.col("date") == before).cast("int")).alias("b"), F.max((F.col("date") == after).cast("int")).alias("a"))
    return flags.where(F.col("a") != F.col("b")).select(
        "user_id", "tag", F.when(F.col("a") == 1, "added").otherwise("removed").alias("change"))


def clicker_tag_index(profiles: DataFrame, clickers: DataFrame) -> DataFrame:
    """Per tag: users that hold it, clickers among them, and how much more common it is among clickers than among all users.

    ``profiles`` has one row per ``user_id`` and ``tag``, ``clickers`` one per ``user_id``. An index of 1 means equally common.
    """
    marked = profiles.select("user_id", "tag").join(clickers.select("user_id", F.lit(True).alias("clicks")), "user_id", "left")
    marked = materialize(marked, "marked-profiles")
    everyone = marked.groupBy("user_id").agg(F.max("clicks").alias("clicks")).agg(F.count("*").alias("users"), F.count_if("clicks").alias("clickers")).first()
    tags = marked.groupBy("tag").agg(F.count("*").alias("users"), F.count_if("clicks").alias("clickers"))
    if not everyone.clickers:
        return tags.withColumn("click_index", F.lit(None).cast("double"))
    return tags.withColumn("click_index", (F.col("clickers") / everyone.clickers) / (F.col("users") / everyone.users))
