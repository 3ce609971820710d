"""SQL fragments shared by the DuckDB statements that check the jobs."""

from __future__ import annotations

from adtide.functions.geohash import geohash_sql
from adtide.functions.text import WHITESPACE_CLASS
from adtide.schema import ID_COLUMNS

COORD_RE = r"\A[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*\z"
TIME_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_matches({c}, '\\A{WHITESPACE_CLASS}*\\z'))"


def not_blank(c: str) -> str:
    return f"(NOT {blank(c)})"


def z(c: str) -> str:
    return f"coalesce({c}, 0)"


def coord(c: str) -> str:
    v = f"TRY_CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({c}, '{COORD_RE}') AND isfinite({v}) THEN {v} END)"


def cell(lat: str = "lat", lon: str = "long") -> str:
    return geohash_sql(coord(lat), coord(lon))


def in_box(lat: str = "lat", lon: str = "long") -> str:
    return f"coalesce({coord(lon)} BETWEEN 73 AND 136 AND {coord(lat)} BETWEEN 3 AND 54, false)"


def req_time(c: str = "requestdate") -> str:
    return f"(CASE WHEN regexp_matches({c}, '{TIME_RE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"


def primary_user() -> str:
    parts = ", ".join(f"CASE WHEN {not_blank(c)} THEN '{p}' || {c} END" for c, p in ID_COLUMNS)
    return f"coalesce({parts})"


def id_list() -> str:
    parts = ", ".join(f"CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN '{p}' || {c} END" for c, p in ID_COLUMNS)
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


def money(price: str, cond: str) -> str:
    return (f"coalesce(sum(CASE WHEN {cond} THEN TRY_CAST({price} AS DECIMAL(28,6)) END), 0)::DOUBLE / 1000.0")


WIN = f"{z('iseffective')} = 1 AND {z('isbilling')} = 1 AND {z('iswin')} = 1"


def kpis(rules: str = "standard") -> str:
    mode, node = z("requestmode"), z("processnode")
    eff, bill, bid = f"{z('iseffective')} = 1", f"{z('isbilling')} = 1", f"{z('isbid')} = 1"
    win, order = f"{z('iswin')} = 1", f"{z('adorderid')} <> 0"
    if rules == "standard":
        conds = [f"{mode} = 1 AND {node} >= 1", f"{mode} = 1 AND {node} >= 2", f"{mode} = 1 AND {node} = 3",
                 f"{eff} AND {bill} AND {bid}", f"{eff} AND {bill} AND {win} AND {order}",
                 f"{mode} = 2 AND {eff}", f"{mode} = 3 AND {eff}"]
    else:
        conds = [f"{mode} = 1 AND {node} >= 1", f"{mode} = 1 AND {node} IN (2, 3)", f"{mode} = 1 AND {node} = 3",
                 f"{eff} AND {bill} AND ({bid} OR ({win} AND {order}))",
                 f"{eff} AND {bill} AND {win} AND {order}",
                 f"{mode} IN (2, 3) AND {eff}", f"{mode} = 3 AND {eff}"]
    names = ["primeval_req", "valid_req", "ad_req", "in_bid", "success_bid", "shows", "clicks"]
    cols = [f"count_if({c})::BIGINT AS {n}" for c, n in zip(conds, names)]
    cols += [f"{money('winprice', WIN)} AS dsp_consume", f"{money('adpayment', WIN)} AS dsp_cost"]
    return ", ".join(cols)


APP_DICTIONARY = """(SELECT appid, arg_max(appname, line_no) AS appname FROM (
  SELECT line_no, f[5] AS appid, f[2] AS appname
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines) WHERE len(f) >= 5
) GROUP BY appid)"""


def app_name() -> str:
    """Log rows with ``app_name`` resolved; use as a FROM item aliased ``l``."""
    return (f"(SELECT l.*, CASE WHEN {not_blank('l.appname')} THEN l.appname "
            f"ELSE coalesce(d.appname, 'unknow') END AS app_name "
            f"FROM ad_log l LEFT JOIN {APP_DICTIONARY} d ON l.appid = d.appid)")
