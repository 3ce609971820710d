"""Event taggers: each turns a log row into a list of tag strings of weight 1.

A tagger is a function ``(log) -> (log', tags)`` returning the log (possibly
widened by a lookup join) and an ``array<string>`` column of that row's tags.
``event_tags`` runs any set of taggers, concatenates their arrays and explodes
once, so the log is scanned once however many taggers run.

Tag rules:

- ad space: ``LC`` + type when above 9, else ``LC0`` + type (null as 0), and
  ``LN`` + type name when the name is not blank;
- app: ``APP`` + name when not blank, else ``APP`` + the dictionary name of the
  app ID, or the ID itself when the dictionary lacks it; nothing for a blank ID;
- channel: ``CN`` + platform ID (null as 0);
- device: three codes for OS, network and carrier by exact match;
- keywords: ``|``-separated items; 3 to 8 characters after stop handling, ``K`` + item;
- location: province and city names, unprefixed, each when not blank;
- business area: the stored area string of the event's map cell, unsplit.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions.geohash import with_geohash
from adtide.functions.numbers import read_coordinate
from adtide.functions.text import not_blank
from adtide.schema import (
    CARRIER_OTHER_TAG, CARRIER_TAGS, CLIENT_OTHER_TAG, CLIENT_TAGS, NETWORK_OTHER_TAG, NETWORK_TAGS,
)

Tagger = Callable[[DataFrame], tuple[DataFrame, Column]]

# Upper bound on distinct one-character stop entries: every Unicode code point.
MAX_STOP_CHARACTERS = 0x110000


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def ad_space_tagger(log: DataFrame) -> tuple[DataFrame, Column]:
    t = _z("adspacetype")
    code = F.when(t > 9, F.concat(F.lit("LC"), t.cast("string"))).otherwise(
        F.concat(F.lit("LC0"), t.cast("string")))
    name = F.when(not_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))
    return log, F.array_compact(F.array(code, name))


def channel_tagger(log: DataFrame) -> tuple[DataFrame, Column]:
    return log, F.array(F.concat(F.lit("CN"), _z("adplatformproviderid").cast("string")))


def _match_chain(c: Column, table: list, other: str) -> Column:
    expr = None
    for value, tag in table:
        expr = F.when(c == value, F.lit(tag)) if expr is None else expr.when(c == value, F.lit(tag))
    return expr.otherwise(F.lit(other))


def device_tagger(log: DataFrame) -> tuple[DataFrame, Column]:
    return log, F.array(
        _match_chain(F.col("client"), CLIENT_TAGS, CLIENT_OTHER_TAG),
        _match_chain(F.col("networkmannername"), NETWORK_TAGS, NETWORK_OTHER_TAG),
        _match_chain(F.col("ispname"), CARRIER_TAGS, CARRIER_OTHER_TAG),
    )


def location_tagger(log: DataFrame) -> tuple[DataFrame, Column]:
    prov = F.when(not_blank("provincename"), F.col("provincename"))
    city = F.when(not_blank("cityname"), F.col("cityname"))
    return log, F.array_compact(F.array(prov, city))


SPREAD_COLUMNS = ("sessionid", "requestdate", "lat", "long")


def spread_key(log: DataFrame, key: Column, needed: Column) -> Column:
    """Join key that is ``key`` where a lookup is needed and a per-row value elsewhere.

    Rows that do not use the lookup would otherwise share one key (null, or a
    common value such as '') and land in one task of a shuffled join. Their
    stand-in is a hash of the row (deterministic, so a retried task sends rows
    to the same place) behind U+0000, which no looked-up key carries; even a
    match would be ignored, since those rows never read the looked-up value.
    """
    cols = [c for c in SPREAD_COLUMNS if c in log.columns] or log.columns
    filler = F.concat(F.lit("\u0000"), F.xxhash64(*cols).cast("string"))
    return F.when(needed, key).otherwise(filler)


def app_tagger(apps: DataFrame) -> Tagger:
    """App tagger over an ``(appid, appname)`` dictionary; only rows with a blank name look up."""
    # One row per ID, so a repeated key can never duplicate events.
    d = apps.groupBy(F.col("appid").alias("_tag_appid")).agg(F.max("appname").alias("_tag_dict_name"))

    def tagger(log: DataFrame) -> tuple[DataFrame, Column]:
        needed = ~not_blank("appname") & not_blank("appid")
        keyed = log.withColumn("_tag_app_key", spread_key(log, F.col("appid"), needed))
        joined = keyed.join(d, keyed["_tag_app_key"] == d["_tag_appid"], "left")
        tag = (F.when(not_blank("appname"), F.concat(F.lit("APP"), F.col("appname")))
               .when(not_blank("appid"),
                     F.concat(F.lit("APP"), F.coalesce(F.col("_tag_dict_name"), F.col("appid")))))
        return joined, F.array_compact(F.array(tag))
    return tagger


def stop_characters(stop_words: DataFrame) -> str:
    """The one-character stop entries as one string, for character deletion.

    Only single-character entries can equal a character, so the set is bounded
    by the size of Unicode whatever the length of the stop list; it is the only
    side input brought to the driver.
    """
    rows = (stop_words.where(F.length("word") == 1).select("word").distinct()
            .limit(MAX_STOP_CHARACTERS).collect())
    return "".join(sorted(r.word for r in rows))


def keyword_items(keywords: Column) -> Column:
    """Keyword items split on every ``|``, empty items kept; none for null keywords."""
    return F.coalesce(F.split(keywords, r"\|", -1), F.array().cast("array<string>"))


def keyword_char_tagger(stop_chars: str) -> Tagger:
    """Keyword tagger that deletes stop characters from each item before the length test."""

    def tagger(log: DataFrame) -> tuple[DataFrame, Column]:
        items = keyword_items(F.col("keywords"))
        if stop_chars:
            items = F.transform(items, lambda x: F.translate(x, stop_chars, ""))
        kept = F.filter(items, lambda x: (F.length(x) >= 3) & (F.length(x) <= 8))
        return log, F.transform(kept, lambda x: F.concat(F.lit("K"), x))
    return tagger


def business_area_tagger(areas: DataFrame) -> Tagger:
    """Tags an event with the stored area of its geohash cell, when that area is not blank."""
    # One row per cell, so a repeated cell can never duplicate events.
    a = (areas.where(not_blank("business_area"))
         .groupBy(F.col("geohash").alias("_tag_geohash")).agg(F.max("business_area").alias("_tag_area")))

    def tagger(log: DataFrame) -> tuple[DataFrame, Column]:
        celled = with_geohash(log, read_coordinate(F.col("lat")), read_coordinate(F.col("long")), "_tag_cell")
        keyed = celled.withColumn("_tag_cell_key", spread_key(log, F.col("_tag_cell"), F.col("_tag_cell").isNotNull()))
        joined = keyed.join(a, keyed["_tag_cell_key"] == a["_tag_geohash"], "left")
        return joined, F.array_compact(F.array(F.col("_tag_area")))
    return tagger


def standard_taggers(apps: DataFrame, stop_chars: str) -> list[Tagger]:
    """The six per-device taggers: ad space, app, channel, device, keywords, location."""
    return [ad_space_tagger, app_tagger(apps), channel_tagger, device_tagger,
            keyword_char_tagger(stop_chars), location_tagger]


def tag_array(log: DataFrame, taggers: list[Tagger], name: str = "tags") -> DataFrame:
    """Adds the concatenated tag array of ``taggers`` as column ``name``."""
    arrays = []
    for tagger in taggers:
        log, arr = tagger(log)
        arrays.append(arr)
    return log.withColumn(name, F.concat(*arrays) if len(arrays) > 1 else arrays[0])


def event_tags(log: DataFrame, taggers: list[Tagger], keys: list[str] | None = None) -> DataFrame:
    """One row per emitted tag: ``keys`` + ``tag`` + ``weight`` 1, repeats kept."""
    keys = keys if keys is not None else ["sessionid", "requestmode"]
    tagged = tag_array(log, taggers, "_tags")
    return tagged.select(*keys, F.explode("_tags").alias("tag"), F.lit(1).cast("long").alias("weight"))


def keyword_word_tags(log: DataFrame, stop_words: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keyword tags dropping items equal to a whole stop word (anti-join, any list size)."""
    keys = keys if keys is not None else ["sessionid", "requestmode"]
    items = log.select(*keys, F.explode(keyword_items(F.col("keywords"))).alias("item"))
    items = items.where((F.length("item") >= 3) & (F.length("item") <= 8))
    stops = stop_words.select(F.col("word").alias("item")).distinct()
    kept = items.join(stops, "item", "left_anti")
    return kept.select(*keys, F.concat(F.lit("K"), F.col("item")).alias("tag"),
                       F.lit(1).cast("long").alias("weight"))




def keyword_tags(log: DataFrame, stop_words: DataFrame, mode: str = "char",
                 keys: list[str] | None = None) -> DataFrame:
    """Keyword tag rows: ``char`` deletes stop characters from items, ``word`` drops whole stop words."""
    if mode == "char":
        return event_tags(log, [keyword_char_tagger(stop_characters(stop_words))], keys)
    if mode == "word":
        return keyword_word_tags(log, stop_words, keys)
    raise ValueError(f"unknown keyword mode {mode!r}; expected 'char' or 'word'")


def ad_space_tags(log: DataFrame) -> DataFrame:
    return event_tags(log, [ad_space_tagger])


def app_tags(log: DataFrame, apps: DataFrame) -> DataFrame:
    return event_tags(log, [app_tagger(apps)])


def channel_tags(log: DataFrame) -> DataFrame:
    return event_tags(log, [channel_tagger])


def device_tags(log: DataFrame) -> DataFrame:
    return event_tags(log, [device_tagger])


def location_tags(log: DataFrame) -> DataFrame:
    return event_tags(log, [location_tagger])


def business_area_tags(log: DataFrame, areas: DataFrame) -> DataFrame:
    return event_tags(log, [business_area_tagger(areas)])
