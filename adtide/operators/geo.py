"""Geographic enrichment: coordinates to map cells to business areas.

The log carries coordinates as device-written strings. Distinct in-box strings
are geocoded once (responses are stored in a table), each response yields an
area string, and areas are keyed by 8-character geohash cell so that nearby
fixes written with different precision share one lookup entry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtide.functions.geohash import cell_centre, is_geohash, with_geohash
from adtide.functions.numbers import read_coordinate
from adtide.functions.text import is_blank, not_blank
from adtide.schema import BOX_LAT, BOX_LONG
from adtide.session import materialize

RESPONSE_SCHEMA = "status: int, result: struct<business: string, pois: array<struct<tag: string>>>"
JSONP_PREFIX = "renderReverse&&renderReverse("


SERVICE_BOX = (BOX_LAT, BOX_LONG)
EARTH_KM = 6371.0
#: Characters of a map cell's geohash.
CELL_LENGTH = 8


def in_box(lat_d, lon_d, box=SERVICE_BOX):
    """Inclusive box test on numeric coordinates; ``box`` is ((lat_min, lat_max), (long_min, long_max))."""
    (lat_lo, lat_hi), (lon_lo, lon_hi) = box
    return lon_d.between(lon_lo, lon_hi) & lat_d.between(lat_lo, lat_hi)


def distinct_coordinates(log: DataFrame, box=SERVICE_BOX) -> DataFrame:
    """Distinct ``(lat, long)`` strings inside ``box``; ``39.9`` and ``39.90`` stay apart."""
    pairs = log.select("lat", "long").distinct()
    lat_d, lon_d = read_coordinate(F.col("lat")), read_coordinate(F.col("long"))
    return pairs.where(F.coalesce(in_box(lat_d, lon_d, box), F.lit(False)))


def coordinate_geohash(coords: DataFrame) -> DataFrame:
    """Adds each coordinate pair's 8-character cell."""
    return with_geohash(coords, read_coordinate(F.col("lat")), read_coordinate(F.col("long")))


def assign_geohash(df: DataFrame, precision: int = 8, lat: str = "lat", lon: str = "long") -> DataFrame:
    """Adds ``geohash``: the cell of the row's coordinate strings (null when unreadable or out of range)."""
    return with_geohash(df, read_coordinate(F.col(lat)), read_coordinate(F.col(lon)), "geohash", precision)


def extract_business_area(responses: DataFrame) -> DataFrame:
    """Area string per stored geocoder response (repeats kept).

    With HTTP 200 and a JSON body (optionally wrapped as JSONP) whose status is
    0: the ``business`` field with commas turned into ``;``, or when that is
    empty the distinct non-empty POI tags, sorted and ``;``-joined. Otherwise ''.
    """
    stripped = responses.withColumn(
        "_body", F.when(F.col("body").startswith(JSONP_PREFIX),
                        F.expr(f"substr(body, {len(JSONP_PREFIX) + 1})")).otherwise(F.col("body")))
    stripped = stripped.withColumn(
        "_body", F.when(F.col("_body").endswith(")"), F.expr("substr(_body, 1, length(_body) - 1)"))
        .otherwise(F.col("_body")))
    # As the only element of an array, a body with anything after its object is no JSON.
    stripped = stripped.withColumn("_parsed", F.from_json(
        F.concat(F.lit("["), "_body", F.lit("]")), f"array<struct<{RESPONSE_SCHEMA}>>", {"allowSingleQuotes": "false"}))
    parsed = F.when(F.size("_parsed") == 1, F.col("_parsed")[0])
    business = parsed["result"]["business"]
    poi_tags = F.array_join(F.array_sort(F.array_distinct(F.filter(
        F.transform(parsed["result"]["pois"], lambda p: p["tag"]),
        lambda t: t.isNotNull() & (t != "")))), ";")
    ok = (F.col("http_status") == 200) & (parsed["status"] == 0)
    area = F.when(ok, F.when(F.coalesce(business, F.lit("")) != "", F.replace(business, F.lit(","), F.lit(";")))
                  .otherwise(F.coalesce(poi_tags, F.lit(""))))
    return stripped.select("lat", "long", "http_status",
                            F.coalesce(area, F.lit("")).alias("business_area"))


def business_area_table(log: DataFrame, responses: DataFrame) -> DataFrame:
    """One area string per cell seen in the log, from the stored responses of its coordinates.

    A cell takes the non-empty area of its greatest ``(lat, long)`` pair (then the
    greatest area), or '' when every candidate is empty: deterministic whatever
    order responses arrive in.
    """
    coords = distinct_coordinates(log)
    areas = extract_business_area(responses).join(coords, ["lat", "long"], "left_semi")
    cells = coordinate_geohash(areas)
    pick = F.struct((F.col("business_area") != "").alias("nonempty"), "lat", "long", "business_area")
    return cells.groupBy("geohash").agg(F.max_by("business_area", pick).alias("business_area"))


def refresh_area_lookup(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored lookup with fresh cells replacing or adding rows; other stored cells kept."""
    kept = stored.select("geohash", "business_area").join(fresh.select("geohash"), "geohash", "left_anti")
    return fresh.select("geohash", "business_area").unionByName(kept)


def coordinates_to_geocode(log: DataFrame, responses: DataFrame) -> DataFrame:
    """In-box coordinates with no stored response yet, whatever the stored status."""
    return distinct_coordinates(log).join(responses.select("lat", "long"), ["lat", "long"], "left_anti")


def coordinate_class(lat, lon):
    """Quality class of a coordinate pair: blank, unreadable, out_of_range, outside_box or in_box."""
    lat_d, lon_d = read_coordinate(lat), read_coordinate(lon)
    return (F.when(is_blank(lat) | is_blank(lon), "blank")
            .when(lat_d.isNull() | lon_d.isNull(), "unreadable")
            .when((F.abs(lat_d) > 90) | (F.abs(lon_d) > 180), "out_of_range")
            .when(~in_box(lat_d, lon_d), "outside_box")
            .otherwise("in_box"))


def invalid_coordinate_summary(log: DataFrame) -> DataFrame:
    """Log rows per coordinate quality class."""
    return (log.select(coordinate_class(F.col("lat"), F.col("long")).alias("coordinate_class"))
            .groupBy("coordinate_class").agg(F.count(F.lit(1)).alias("rows")))


def event_cells(log: DataFrame) -> DataFrame:
    """Adds ``geohash``, the cell of each row's coordinates (null when unreadable or out of range)."""
    return with_geohash(log, read_coordinate(F.col("lat")), read_coordinate(F.col("long")))


def busiest_cells(log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` cells with the most events, ties by cell; a top-n report by design."""
    counts = (event_cells(log.select("lat", "long")).where(F.col("geohash").isNotNull())
              .groupBy("geohash").agg(F.count(F.lit(1)).alias("events")))
    top = counts.orderBy(F.col("events").desc(), F.col("geohash").asc()).limit(n)
    w = Window.orderBy(F.col("events").desc(), F.col("geohash").asc())
    return top.select(F.row_number().over(w).cast("int").alias("cell_rank"), "geohash", "events")


def named_areas(areas: DataFrame) -> DataFrame:
    """One row per cell that has a non-blank ``business_area``."""
    return areas.where(not_blank("business_area")).groupBy("geohash").agg(F.max("business_area").alias("business_area"))


def _areas_of(cells: DataFrame, length: int, side: str) -> DataFrame:
    """The map areas of ``length`` characters that hold ``cells``: ``side``, and its middle as a struct ``side_at`` in radians."""
    areas = cells.select(F.substring("geohash", 1, length).alias(side)).distinct()
    # The cell whose lower corner is the middle of an area continues its name with s0000...
    lat, lon = cell_centre(F.rpad(side, CELL_LENGTH, "s" + "0" * CELL_LENGTH))
    return areas.withColumn(f"{side}_at", F.struct(F.radians(lat).alias("lat"), F.radians(lon).alias("lon")))


def _spread(length: int) -> float:
    """No two cells in an area of ``length`` characters are further apart, in radians; with room for its middle being that of a cell."""
    def across(n: int) -> float:
        return math.hypot(math.pi / 2 ** (5 * n // 2), 2 * math.pi / 2 ** ((5 * n + 1) // 2))
    return across(length) + across(CELL_LENGTH)


def _arc(a: str, b: str) -> Column:
    """Great-circle distance of two points in radians."""
    h = F.pow(F.sin((F.col(f"{a}.lat") - F.col(f"{b}.lat")) / 2), 2) + F.cos(f"{a}.lat") * F.cos(f"{b}.lat") * F.pow(F.sin((F.col(f"{a}.lon") - F.col(f"{b}.lon")) / 2), 2)
    return 2 * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _keep_nearest(pairs: DataFrame, asker: str, by: list[str], slack: float) -> DataFrame:
    """The pairs whose ``held`` area is at most ``slack`` further from ``asker`` than the nearest one.

    With the spreads of both areas as ``slack``, the nearest known cell of every cell of ``asker`` stays in a pair.
    """
    pairs = pairs.withColumn("arc", _arc(f"{asker}_at", "held_at"))
    return pairs.withColumn("least", F.min("arc").over(Window.partitionBy(*by))).where(F.col("arc") <= F.col("least") + slack).drop("arc", "least")


def nearest_cells(cells: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct ``geohash`` of ``cells``, the nearest one of ``known`` (``geohash``, ``business_area``) and its distance in km.

    Distances are great-circle distances between centres. Those that are equal to the millimetre tie, and the smallest cell wins.
    Without known cells, or where ``geohash`` is no cell, the other columns are null.

    The first characters of a cell name the larger area around it. Whole areas of cells look for areas with known cells first, and
    keep those that may hold the nearest one of any of their cells. Only these are looked at again, one character finer, down to
    single cells. So a cell meets few known ones, however many there are and however far away.
    """
    known = materialize(known.where(is_geohash(F.col("geohash"))).select("geohash", "business_area"), "known-cells")
    cells = materialize(cells.select("geohash").where("geohash is not null").distinct(), "cells-without-area")
    asking = cells.where(is_geohash(F.col("geohash")))
    near = _areas_of(asking, 1, "asker").withColumn("around", F.lit(""))
    for length in range(1, CELL_LENGTH):
        held = _areas_of(known, length, "held").withColumn("around", F.substring("held", 1, length - 1))
        pairs = _keep_nearest(near.join(held, "around").drop("around"), "asker", ["asker"], 2 * _spread(length))
        finer = _areas_of(asking, length + 1, "finer").withColumn("asker", F.substring("finer", 1, length))
        pairs = _keep_nearest(pairs.drop("asker_at").join(finer, "asker"), "finer", ["asker", "finer"], _spread(length + 1) + _spread(length))
        near = pairs.select(F.col("finer").alias("asker"), F.col("finer_at").alias("asker_at"), F.col("held").alias("around"))
    held = _areas_of(known, CELL_LENGTH, "held").join(known.withColumnRenamed("geohash", "held"), "held")
    pairs = near.join(held.withColumn("around", F.substring("held", 1, CELL_LENGTH - 1)), "around").withColumn("km", EARTH_KM * _arc("asker_at", "held_at"))
    best = pairs.groupBy(F.col("asker").alias("geohash")).agg(F.min(F.struct(
        F.round(F.col("km") * 1e6).alias("mm"), F.col("held").alias("nearest_geohash"), "business_area", F.col("km").alias("distance_km"))).alias("best"))
    return cells.join(best, "geohash", "left").select("geohash", "best.nearest_geohash", "best.business_area", "best.distance_km")


def nearest_business_areas(log: DataFrame, areas: DataFrame) -> DataFrame:
    """For every map cell of the log without a business area, the nearest cell that has one."""
    known = named_areas(areas)
    cells = event_cells(log.select("lat", "long")).select("geohash").distinct().join(known, "geohash", "left_anti")
    return nearest_cells(cells, known)
