"""Small results worked out by hand: unusual prices, hub nodes, placeholder IDs, geocoder bodies."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adtide.functions.kpi import kpi_merge_aggs, kpi_partial_aggs, money_sum
from adtide.operators import geo, identity, quality
from adtide.operators.components import connected_components
from adtide.schema import ID_COLUMNS


def test_every_price_counts(spark):
    prices = spark.createDataFrame([("a", 1e23), ("b", 4e-7), ("c", math.inf), ("d", math.nan), ("e", 1500.25), ("e", None)],
                                   "k string, winprice double")
    got = {r.k: r.s for r in prices.groupBy("k").agg(money_sum("winprice", F.lit(True)).alias("s")).collect()}
    assert got["a"] == pytest.approx(1e20) and got["b"] == pytest.approx(4e-10)
    assert got["c"] == math.inf and math.isnan(got["d"]) and got["e"] == 1.50025


def test_partial_sums_keep_every_price(spark):
    flags = "1 iseffective, 1 isbilling, 1 iswin, 1 isbid, 1 adorderid, 1 requestmode, 1 processnode"
    log = spark.range(1).selectExpr(*flags.split(", "), "explode(array(1e23D, 4e-7D)) winprice", "2D adpayment")
    row = log.groupBy("winprice").agg(*kpi_partial_aggs()).agg(*kpi_merge_aggs()).first()
    assert row.dsp_consume == pytest.approx(1e20) and row.dsp_cost == 0.004


def test_profile_tells_blanks_from_zeros(spark):
    rows = [("0", 0, 0.0), ("", 7, -0.0), ("\u3000\t", 0, math.nan), ("\u00a0", None, math.nan), (None, 7, 1e-300), ("0", -1, None)]
    log = spark.createDataFrame(rows * 2, "name string, whole int, price double")
    got = {r.column_name: (r.null_count, r.blank_count, r.distinct_count) for r in quality.column_profile(log).collect()}
    assert got == {"name": (2, 4, 4), "whole": (2, 4, 3), "price": (2, 4, 3)}
    assert quality.column_profile(log.limit(0)).count() == 0


def test_components_with_a_hub_and_lone_nodes(spark):
    links = spark.range(1, 5000).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    rows = connected_components(links.unionByName(spark.createDataFrame([(9000, 9001), (9002, 9002)], "a long, b long")), "a", "b")
    got = dict(rows.collect())
    assert len(got) == 5003 and {got[n] for n in range(5000)} == {0}
    assert (got[9001], got[9002]) == (9000, 9002)


def _log(spark, rows):
    names = [c for c, _ in ID_COLUMNS]
    return spark.createDataFrame([tuple(r.get(c, "") for c in names) for r in rows], ", ".join(f"{c} string" for c in names))


def test_devices_that_share_only_a_placeholder_stay_apart(spark):
    # Made-up identifiers: 25 devices send the same all-zero IMEI, and two rows belong to one device.
    rows = [{"imei": "000000000000000", "mac": f"m{i}"} for i in range(25)]
    rows += [{"mac": "m1", "idfa": "x"}, {"imei": "000000000000000"}]
    log = _log(spark, rows)
    merged = {r.unified_id for r in identity.identity_components(log).collect()}
    apart = {r.id: r.unified_id for r in identity.identity_components_without_placeholders(log).collect()}
    assert len(merged) == 1
    assert len(apart) == 26 and len(set(apart.values())) == 25
    assert not any("000000000000000" in x for x in [*apart, *apart.values()])


@pytest.mark.parametrize("body,area", [
    ('{"status":0,"result":{"business":"A,B"}}', "A;B"),
    ('renderReverse&&renderReverse({"status":0,"result":{"business":"A"}})', "A"),
    ('{"status":0,"result":{"business":"A"}} and more', ""),
    ('{"status":0,"result":{"business":"A"}}{"status":0}', ""),
    ('{"status":0,"result":{"business":"A"}},{"status":0}', ""),
    ("{'status':0,'result':{'business':'A'}}", ""),
    ('{"status":0,"result":{"business":"A"', ""),
    ("", ""), (None, ""),
])
def test_only_json_bodies_give_areas(spark, body, area):
    """The bodies are made up for this test; some are broken on purpose."""
    rows = spark.createDataFrame([("1", "2", 200, body)], "lat string, long string, http_status int, body string")
    assert geo.extract_business_area(rows).first().business_area == area
