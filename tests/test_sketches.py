"""Estimating jobs against exact answers: error bounds, not equality."""

import math

from adtide.operators.sketches import heavy_hitters
from adtide.plans import activity as A
from adtide.plans import sqlparts as q
from adtide.plans import tagging as T
from tests.conftest import duck


def test_approx_users_per_app_within_5_percent(spark, sf001):
    got = {r.appname: r.users for r in A.approx_users_per_app(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        f"SELECT app_name, count(DISTINCT {q.primary_user()}) FROM {q.app_name()} l "
        f"WHERE {q.primary_user()} IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_reach_by_city_within_5_percent(spark, sf001):
    got = {(r.provincename, r.cityname): r.users for r in A.approx_reach_by_city(spark, sf001).collect()}
    exact = {(a, b): n for a, b, n in duck(sf001).execute(
        f"SELECT provincename, cityname, count(DISTINCT {q.primary_user()}) FROM ad_log "
        f"WHERE {q.primary_user()} IS NOT NULL GROUP BY ALL").fetchall()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_winprice_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.adplatformproviderid: r for r in A.winprice_quantiles_by_channel(spark, sf001).collect()}
    rows = duck(sf001).execute(
        f"SELECT adplatformproviderid, list_sort(list(winprice)) FROM ad_log "
        f"WHERE {q.WIN} AND winprice IS NOT NULL AND NOT isnan(winprice) GROUP BY 1").fetchall()
    assert set(got) == {k for k, _ in rows}
    for k, prices in rows:
        n = len(prices)
        assert got[k].wins == n
        for qq, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(qq * n)
            v = getattr(got[k], name)
            positions = [i + 1 for i, p in enumerate(prices) if p == v]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)


def test_keyword_heavy_hitters_bounds(spark, sf001):
    got = {r.tag: r.occurrences for r in T.keyword_heavy_hitters(spark, sf001).collect()}
    counts = dict(duck(sf001).execute(f"SELECT tag, count(*) FROM ({T.KEYWORD_TAGS_CHAR_SQL}) GROUP BY tag").fetchall())
    total = sum(counts.values())
    for tag, c in counts.items():
        if c >= 0.01 * total:
            assert tag in got
    for tag, est in got.items():
        assert counts[tag] >= 0.008 * total
        assert abs(est - counts[tag]) <= 0.001 * total


def test_heavy_hitters_with_small_summaries_and_skew(spark):
    # Made-up stream: one item holds a third of all rows, the rest is a long tail.
    items = ["hot"] * 3000 + [f"t{i % 2500}" for i in range(6000)] + ["warm"] * 400
    df = spark.createDataFrame([(x,) for x in items], "tag string").repartition(7)
    got = {r.tag: r.occurrences for r in heavy_hitters(df, "tag", 0.04, k=50).collect()}
    total = len(items)
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 3000) <= total / 51
    assert all(t in ("hot", "warm") for t in got)
