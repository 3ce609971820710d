"""Golden cases on small rows built here, odd values included."""

from __future__ import annotations

import math

import pytest
from adtide.operators import geo, identity, reports, tags
from adtide.operators.profiles import device_user_profiles
from adtide.schema import AD_LOG_FIELDS, AD_LOG_SCHEMA
from adtide.sources import dictionaries, raw_log

DEFAULTS = {"s": "", "i": 0, "d": 0.0}


def make_log(spark, rows):
    """An ad log from partial rows; unspecified fields are '' or 0."""
    full = [tuple(r.get(n, DEFAULTS[k]) for n, k in AD_LOG_FIELDS) for r in rows]
    return spark.createDataFrame(full, AD_LOG_SCHEMA)


def raw_line(**fields):
    vals = [""] * 85
    index = {n: i for i, (n, _) in enumerate(AD_LOG_FIELDS)}
    for k, v in fields.items():
        vals[index[k]] = v
    return ",".join(vals)


def test_ingest_field_counts_and_quoting(spark):
    lines = [",".join([""] * 84), ",".join([""] * 85), ",".join(["x"] * 86), raw_line(title='"a,b"'),
             raw_line(sessionid="cr") + "\r", ""]
    # The quoted title adds a field: it shifts everything after it by one.
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    log = raw_log.typed_log(df).collect()
    assert len(log) == 4
    assert log[0].sessionid == "" and log[0].requestmode == 0 and log[0].winprice == 0.0
    assert log[1].sessionid == "x" and log[1].mediatype == 0
    assert log[2].title == '"a' and log[2].keywords == 'b"'
    assert log[3].sessionid == "cr" and log[3].mediatype == 0
    rejects = raw_log.rejected_lines(df).collect()
    assert sorted(r.field_count for r in rejects) == [1, 84]


@pytest.mark.parametrize("text,value", [("7", 7), ("+7", 7), ("007", 7), ("", 0), ("abc", 0), ("1.5", 0),
                                        ("1e3", 0), (" 7", 0), ("2147483648", 0), ("-2147483648", -2147483648)])
def test_ingest_int_fields(spark, text, value):
    df = spark.createDataFrame([(raw_line(requestmode=text),)], "value string")
    assert raw_log.typed_log(df).first().requestmode == value


@pytest.mark.parametrize("text,value", [(" 7", 7.0), ("1e3", 1000.0), ("1.5f", 1.5), (".5", 0.5), ("", 0.0),
                                        ("abc", 0.0), ("nan", 0.0), ("inf", 0.0), ("0x10", 0.0),
                                        ("Infinity", math.inf), ("1.", 1.0), ("-2.5D", -2.5)])
def test_ingest_double_fields(spark, text, value):
    df = spark.createDataFrame([(raw_line(winprice=text),)], "value string")
    assert raw_log.typed_log(df).first().winprice == value


def test_ingest_nan_field(spark):
    df = spark.createDataFrame([(raw_line(winprice="NaN"),)], "value string")
    assert math.isnan(raw_log.typed_log(df).first().winprice)


KPI_CASES = [
    # requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
    ((1, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 2, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 3, 1, 1, 1, 1, 9, 2000, 500), (1, 1, 1, 1, 1, 0, 0, 2, 0.5), (1, 1, 1, 1, 1, 0, 0, 2, 0.5)),
    ((1, 4, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((0, 0, 1, 1, 0, 1, 9, 1000, 0), (0, 0, 0, 0, 1, 0, 0, 1, 0), (0, 0, 0, 1, 1, 0, 0, 1, 0)),
    ((0, 0, 1, 1, 1, 1, 0, 1000, 250), (0, 0, 0, 1, 0, 0, 0, 1, 0.25), (0, 0, 0, 1, 0, 0, 0, 1, 0.25)),
    ((2, 0, 1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 1, 0, 0, 0), (0, 0, 0, 0, 0, 1, 0, 0, 0)),
    ((3, 0, 1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 1, 0, 0), (0, 0, 0, 0, 0, 1, 1, 0, 0)),
    ((3, 0, 0, 1, 1, 1, 9, 1000, 250), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
]
KPI_INPUT = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice",
             "adpayment"]


@pytest.mark.parametrize("rules", ["standard", "cumulative"])
def test_kpi_rules(spark, rules):
    rows = [dict(zip(KPI_INPUT, c[0]), sessionid=f"case{i}") for i, c in enumerate(KPI_CASES)]
    for r in rows:
        r["winprice"], r["adpayment"] = float(r["winprice"]), float(r["adpayment"])
    got = {r.sessionid: tuple(r)[1:] for r in reports.kpi_report(make_log(spark, rows), ["sessionid"], rules).collect()}
    for i, case in enumerate(KPI_CASES):
        want = case[1] if rules == "standard" else case[2]
        assert got[f"case{i}"] == pytest.approx(want), i


def test_null_fields_act_as_zero(spark):
    log = make_log(spark, [{"requestmode": None, "iseffective": None, "winprice": None}, {"requestmode": 2, "iseffective": 1}])
    r = reports.kpi_report(log, [], "standard").first()
    assert r.shows == 1 and r.dsp_consume == 0.0


def test_os_labels_group_on_code(spark):
    log = make_log(spark, [{"client": 1}, {"client": 0}, {"client": 4}, {"client": None}])
    labels = sorted(r.client for r in reports.client_os_report(log).collect())
    assert labels == sorted(["android", "其他", "其他", "其他"])


def test_app_names_from_dictionary(spark):
    lines = spark.createDataFrame([(1, "x\tOld\tc\td\ta1"), (2, "x\tNew\tc\td\ta1\textra"), (3, "short\tline"),
                                   (4, "")], "line_no bigint, value string")
    apps = dictionaries.app_dictionary(lines)
    assert {(r.appid, r.appname) for r in apps.collect()} == {("a1", "New")}
    log = make_log(spark, [{"appid": "a1", "appname": " ", "sessionid": "1"}, {"appid": "a9", "sessionid": "2"},
                           {"appid": "", "sessionid": "3"}, {"appid": "a1", "appname": "Mine", "sessionid": "4"}])
    names = {r.appname for r in reports.app_report(log, apps).collect()}
    assert names == {"New", "unknow", "Mine"}
    t = {(r.sessionid, r.tag) for r in tags.event_tags(log, [tags.app_tagger(apps)]).collect()}
    assert t == {("1", "APPNew"), ("2", "APPa9"), ("4", "APPMine")}


def _tag_list(spark, log, tagger):
    return sorted(r.tag for r in tags.event_tags(log, [tagger]).collect())


def test_ad_space_tags(spark):
    log = make_log(spark, [{"adspacetype": v} for v in (0, 9, 12, 123, -1)] + [{"adspacetype": None,
                                                                                "adspacetypename": "　"}])
    assert _tag_list(spark, log, tags.ad_space_tagger) == sorted(["LC00", "LC09", "LC12", "LC123", "LC0-1", "LC00"])
    named = make_log(spark, [{"adspacetypename": " banner"}, {"adspacetypename": " "}])
    assert _tag_list(spark, named, tags.ad_space_tagger) == sorted(["LC00", "LN banner", "LC00", "LN "])


def test_device_tags(spark):
    log = make_log(spark, [{"client": 2, "networkmannername": "4G", "ispname": "电信"},
                           {"client": 0, "networkmannername": "Wifi", "ispname": ""},
                           {"client": None, "networkmannername": None, "ispname": "中国移动"}])
    assert _tag_list(spark, log, tags.device_tagger) == sorted(
        ["D00010002", "D00020002", "D00030003", "D00010004", "D00020005", "D00030004", "D00010004", "D00020005",
         "D00030004"])


def test_keyword_tags_both_modes(spark):
    log = make_log(spark, [{"keywords": "ab|abc|abc|abcdefgh|abcdefghi"}, {"keywords": "电视剧"},
                           {"keywords": "a的bc"}, {"keywords": None}, {"keywords": "||x🎮yz|"}])
    stops = spark.createDataFrame([("电视剧",), ("的",)], "word string")
    chars = tags.stop_characters(stops)
    assert chars == "的"
    assert _tag_list(spark, log, tags.keyword_char_tagger(chars)) == sorted(
        ["Kabc", "Kabc", "Kabcdefgh", "K电视剧", "Kabc", "Kx🎮yz"])
    word = sorted(r.tag for r in tags.keyword_word_tags(log, stops).collect())
    assert word == sorted(["Kabc", "Kabc", "Kabcdefgh", "Ka的bc", "Kx🎮yz"])


def test_city_named_like_province_counts_twice(spark):
    log = make_log(spark, [{"provincename": "北京市", "cityname": "北京市", "imei": "a"}])
    prof = device_user_profiles(log, [tags.location_tagger]).collect()
    assert [(r.user_id, r.tag, r.weight) for r in prof] == [("IM:a", "北京市", 2)]


def test_box_keeps_corners_and_strings(spark):
    log = make_log(spark, [{"lat": "3", "long": "73"}, {"lat": "54", "long": "136"}, {"lat": "39.9", "long": "116.4"},
                           {"lat": "39.90", "long": "116.4"}, {"lat": "57.6", "long": "10.4"}, {"lat": "", "long": ""},
                           {"lat": "abc", "long": "116"}, {"lat": "1e400", "long": "116"}])
    got = sorted((r.lat, r.long) for r in geo.distinct_coordinates(log).collect())
    assert got == sorted([("3", "73"), ("54", "136"), ("39.9", "116.4"), ("39.90", "116.4")])


def test_area_extraction(spark):
    # Made-up geocoder responses in the shapes the service returns.
    pois = '{"status":0,"result":{"business":"","pois":[{"tag":"shop"},{"tag":""},{"tag":"food;cafe"},{"tag":"shop"}]}}'
    rows = [("1", "1", 200, '{"status":0,"result":{"business":"A,B"}}'),
            ("2", "2", 200, "renderReverse&&renderReverse(" + pois + ")"),
            ("3", "3", 200, '{"status":302,"result":{"business":"A"}}'),
            ("4", "4", 500, '{"status":0,"result":{"business":"A"}}'),
            ("5", "5", 200, '{"status":0,"result":{"busi'),
            ("6", "6", 200, "<html></html>"), ("7", "7", 200, "")]
    df = spark.createDataFrame(rows, "lat string, long string, http_status int, body string")
    got = {r.lat: r.business_area for r in geo.extract_business_area(df).collect()}
    assert got == {"1": "A;B", "2": "food;cafe;shop", "3": "", "4": "", "5": "", "6": "", "7": ""}


def test_identity_rows(spark):
    rows = [{"imei": "a", "mac": "m"}, {"mac": "m", "idfa": "f"}, {"idfa": "f"}, {"imeimd5": "a"},
            {"imei": "Aa"}, {"imei": "BB"}, {}, {"imei": " "}]
    log = make_log(spark, rows)
    primary = [r.user_id for r in log.select(identity.primary_user_id().alias("user_id")).collect()]
    assert primary == ["IM:a", "MC:m", "ID:f", "IMM:a", "IM:Aa", "IM:BB", None, None]
    comp = {r.id: r.unified_id for r in identity.identity_components(log).collect()}
    assert comp == {"IM:a": "ID:f", "MC:m": "ID:f", "ID:f": "ID:f", "IMM:a": "IMM:a", "IM:Aa": "IM:Aa",
                    "IM:BB": "IM:BB", "IM: ": "IM: "}


def test_components_on_long_chain_and_hub(spark):
    # A chain of 64 IDs and a hub shared by 300 otherwise separate devices.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(63)]
    hub = [("hub", f"d{i:03d}") for i in range(300)]
    lone = [("z", "z")]
    edges = spark.createDataFrame(chain + hub + lone, "src string, dst string")
    comp = {r.id: r.unified_id for r in identity.connected_components(edges).collect()}
    assert all(comp[f"n{i:03d}"] == "n000" for i in range(64))
    assert all(comp[f"d{i:03d}"] == "d000" for i in range(300)) and comp["hub"] == "d000"
    assert comp["z"] == "z" and len(comp) == 64 + 301 + 1


def test_incremental_update_equals_full(spark):
    first = spark.createDataFrame([("a", "b"), ("c", "d"), ("e", "e")], "src string, dst string")
    later = spark.createDataFrame([("b", "c"), ("x", "y")], "src string, dst string")
    mapping = identity.connected_components(first)
    updated = {r.id: r.unified_id for r in identity.update_components(mapping, later).collect()}
    full = {r.id: r.unified_id for r in identity.connected_components(first.unionByName(later)).collect()}
    assert updated == full


def test_taggers_accept_a_projected_log(spark):
    log = make_log(spark, [{"appid": "a1", "appname": "", "lat": "39.9042", "long": "116.4074"}])
    apps = spark.createDataFrame([("a1", "New")], "appid string, appname string")
    areas = spark.createDataFrame([("wx4g0bm6", "Area")], "geohash string, business_area string")
    small = log.select("appid", "appname", "lat", "long")
    out = tags.event_tags(small, [tags.app_tagger(apps), tags.business_area_tagger(areas)], keys=["appid"])
    assert sorted(r.tag for r in out.collect()) == ["APPNew", "Area"]


def test_repeated_lookup_keys_never_duplicate_events(spark):
    # Made-up side tables that list one key twice.
    log = make_log(spark, [{"appid": "a1", "lat": "39.9042", "long": "116.4074", "requestmode": 1, "processnode": 1}])
    apps = spark.createDataFrame([("a1", "X"), ("a1", "X")], "appid string, appname string")
    areas = spark.createDataFrame([("wx4g0bm6", "Area"), ("wx4g0bm6", "Area")], "geohash string, business_area string")
    out = tags.event_tags(log, [tags.app_tagger(apps), tags.business_area_tagger(areas), tags.channel_tagger])
    assert sorted(r.tag for r in out.collect()) == ["APPX", "Area", "CN0"]
    assert reports.app_report(log, apps).first().primeval_req == 1
    assert reports.business_area_report(log, areas).first().primeval_req == 1
