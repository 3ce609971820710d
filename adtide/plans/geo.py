"""Geographic jobs: coordinates to geocode, map cells, business-area extraction and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtide.operators import geo as G
from adtide.plans import sqlparts as q
from adtide.session import materialize, scratch_path
from adtide.sources.stores import write_area_lookup
from adtide.sources.tables import read_ad_log, read_table


def distinct_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in-box coordinate strings of the log."""
    return G.distinct_coordinates(read_ad_log(spark, tables_dir))


DISTINCT_COORDINATES_SQL = f"SELECT DISTINCT lat, long FROM ad_log WHERE {q.in_box()}"


def coordinate_geohash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct in-box coordinate with its 8-character cell."""
    return G.coordinate_geohash(G.distinct_coordinates(read_ad_log(spark, tables_dir)))


COORDINATE_GEOHASH_SQL = f"SELECT lat, long, {q.cell()} AS geohash FROM ({DISTINCT_COORDINATES_SQL})"


def geocoder_area_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area string of every stored geocoder response."""
    return G.extract_business_area(read_table(spark, tables_dir, "geocoder_responses"))


_B1 = ("CASE WHEN starts_with(body, 'renderReverse&&renderReverse(') "
       "THEN substr(body, 30) ELSE body END")
GEOCODER_AREA_EXTRACT_SQL = f"""
WITH u AS (SELECT lat, long, http_status,
             CASE WHEN suffix(b1, ')') THEN left(b1, length(b1) - 1) ELSE b1 END AS b
           FROM (SELECT *, {_B1} AS b1 FROM geocoder_responses)),
p AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(b) AND json_type(b) = 'OBJECT'
                      AND json_type(b, '$.status') IN ('UBIGINT', 'BIGINT')
                      AND (b ->> '$.status')::BIGINT = 0 THEN true ELSE false END AS ok FROM u)
SELECT lat, long, http_status,
  CASE WHEN NOT ok THEN ''
       WHEN coalesce(b ->> '$.result.business', '') <> '' THEN replace(b ->> '$.result.business', ',', ';')
       ELSE coalesce(array_to_string(list_sort(list_distinct(list_filter(
              json_extract_string(b, '$.result.pois[*].tag'), lambda x: x IS NOT NULL AND x <> ''))), ';'), '')
  END AS business_area
FROM p
"""


def business_area_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell to business area, from the log's coordinates and their stored responses."""
    return G.business_area_table(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "geocoder_responses"))


BUSINESS_AREA_TABLE_SQL = f"""
SELECT geohash, business_area FROM (
  SELECT {q.cell()} AS geohash, business_area,
         row_number() OVER (PARTITION BY {q.cell()} ORDER BY (business_area <> '') DESC, lat DESC, long DESC,
                            business_area DESC) AS rn
  FROM ({GEOCODER_AREA_EXTRACT_SQL}) e
  WHERE (lat, long) IN (SELECT (lat, long) FROM ({DISTINCT_COORDINATES_SQL})))
WHERE rn = 1
"""


def business_area_lookup_build(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Writes the stored lookup, refreshed with cells from the current log, as a new table and returns that.

    Without ``output_path`` the table goes to a new folder under the session's checkpoint folder.
    """
    fresh = G.business_area_table(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "geocoder_responses"))
    fresh = materialize(fresh, "fresh-areas")
    path = output_path or scratch_path(spark, "business-areas")
    write_area_lookup(G.refresh_area_lookup(fresh, read_table(spark, tables_dir, "business_areas")), path)
    return spark.read.parquet(path)


BUSINESS_AREA_LOOKUP_BUILD_SQL = f"""
WITH n AS ({BUSINESS_AREA_TABLE_SQL})
SELECT * FROM n UNION ALL
SELECT geohash, business_area FROM business_areas WHERE geohash NOT IN (SELECT geohash FROM n)
"""


def coordinates_to_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-box log coordinates with no stored response yet."""
    return G.coordinates_to_geocode(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "geocoder_responses"))


COORDINATES_TO_GEOCODE_SQL = f"""
SELECT lat, long FROM ({DISTINCT_COORDINATES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM geocoder_responses r WHERE r.lat = c.lat AND r.long = c.long)
"""


def invalid_coordinate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows per coordinate quality class."""
    return G.invalid_coordinate_summary(read_ad_log(spark, tables_dir))


INVALID_COORDINATE_SUMMARY_SQL = f"""
SELECT CASE WHEN {q.blank('lat')} OR {q.blank('long')} THEN 'blank'
            WHEN {q.coord('lat')} IS NULL OR {q.coord('long')} IS NULL THEN 'unreadable'
            WHEN abs({q.coord('lat')}) > 90 OR abs({q.coord('long')}) > 180 THEN 'out_of_range'
            WHEN NOT {q.in_box()} THEN 'outside_box' ELSE 'in_box' END AS coordinate_class,
       count(*)::BIGINT AS rows
FROM ad_log GROUP BY 1
"""


def busiest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 map cells with the most events."""
    return G.busiest_cells(read_ad_log(spark, tables_dir), 100)


BUSIEST_CELLS_SQL = f"""
SELECT (row_number() OVER (ORDER BY events DESC, geohash))::INTEGER AS cell_rank, geohash, events
FROM (SELECT {q.cell()} AS geohash, count(*)::BIGINT AS events FROM ad_log GROUP BY 1)
WHERE geohash IS NOT NULL ORDER BY events DESC, geohash LIMIT 100
"""


def nearest_business_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest known business area for every map cell of the log that has none."""
    return G.nearest_business_areas(read_ad_log(spark, tables_dir), read_table(spark, tables_dir, "business_areas"))
