"""Ingest and side-input jobs: raw lines to the typed log, quarantine, parse audit, dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtide.functions.numbers import DOUBLE_PATTERN, INT_PATTERN
from adtide.operators.activity import unknown_app_ids as _unknown_app_ids
from adtide.operators.quality import column_profile
from adtide.plans import sqlparts as q
from adtide.schema import AD_LOG_FIELDS, FIELD_COUNT
from adtide.sources import dictionaries as D
from adtide.sources import raw_log
from adtide.sources.sinks import write_log
from adtide.sources.tables import read_ad_log, read_table


def ingest_raw_log(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """The typed log from raw lines; written partitioned by province and city when ``log_path`` is given."""
    log = raw_log.typed_log(read_table(spark, tables_dir, "raw_log_lines"))
    if log_path:
        write_log(log, log_path)
    return log


_LINES = f"""(SELECT value, string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1)
  ELSE value END, ',') AS f FROM raw_log_lines)"""


def _typed_sql_column(i: int, name: str, kind: str) -> str:
    x = f"f[{i + 1}]"
    if kind == "s":
        return f"{x} AS {name}"
    if kind == "i":
        return (f"CASE WHEN regexp_matches({x}, '{INT_PATTERN}') THEN coalesce(TRY_CAST({x} AS INTEGER), 0) "
                f"ELSE 0 END AS {name}")
    core = f"regexp_replace({x}, '^[\\x00-\\x20]+|[fFdD]?[\\x00-\\x20]*$', '', 'g')"
    return (f"CASE WHEN regexp_matches({x}, '{DOUBLE_PATTERN}') THEN coalesce(TRY_CAST({core} AS DOUBLE), 0.0) "
            f"ELSE 0.0 END AS {name}")


INGEST_RAW_LOG_SQL = ("SELECT " + ", ".join(_typed_sql_column(i, n, k) for i, (n, k) in enumerate(AD_LOG_FIELDS))
                      + f" FROM {_LINES} WHERE len(f) >= {FIELD_COUNT}")


def raw_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with fewer than 85 fields, as stored, with their field counts."""
    return raw_log.rejected_lines(read_table(spark, tables_dir, "raw_log_lines"))


RAW_LOG_REJECTS_SQL = f"SELECT value, len(f)::INTEGER AS field_count FROM {_LINES} WHERE len(f) < {FIELD_COUNT}"


def raw_log_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column: empty fields and unreadable fields among kept raw lines."""
    return raw_log.parse_failures(read_table(spark, tables_dir, "raw_log_lines"))


def _failure_sql_row(i: int, name: str, kind: str) -> str:
    x = f"f[{i + 1}]"
    valid = (f"regexp_matches({x}, '{INT_PATTERN}') AND TRY_CAST({x} AS INTEGER) IS NOT NULL" if kind == "i"
             else f"regexp_matches({x}, '{DOUBLE_PATTERN}')")
    return (f"SELECT '{name}' AS column_name, count_if({x} = '')::BIGINT AS empty_values, "
            f"count_if({x} <> '' AND NOT ({valid}))::BIGINT AS bad_values FROM kept")


RAW_LOG_PARSE_FAILURES_SQL = (f"WITH kept AS (SELECT f FROM {_LINES} WHERE len(f) >= {FIELD_COUNT}) "
                              + " UNION ALL ".join(_failure_sql_row(i, n, k) for i, (n, k) in enumerate(AD_LOG_FIELDS)
                                                   if k != "s"))


def app_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per app ID from the tab-separated dictionary; later lines win."""
    return D.app_dictionary(read_table(spark, tables_dir, "app_dict_lines"))


APP_DICTIONARY_SQL = f"SELECT * FROM {q.APP_DICTIONARY}"


def app_dictionary_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App IDs listed under more than one name, with the winning name."""
    return D.app_dictionary_conflicts(read_table(spark, tables_dir, "app_dict_lines"))


APP_DICTIONARY_CONFLICTS_SQL = """
SELECT appid, list_sort(list(DISTINCT appname)) AS names, arg_max(appname, line_no) AS winning_name
FROM (SELECT line_no, f[5] AS appid, f[2] AS appname
      FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines) WHERE len(f) >= 5)
GROUP BY appid HAVING count(DISTINCT appname) >= 2
"""


def stop_word_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct stop-word entries, exactly as written."""
    return D.stop_word_set(read_table(spark, tables_dir, "stop_words"))


STOP_WORD_SET_SQL = "SELECT DISTINCT word FROM stop_words"


def log_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks or zeros, and distinct values of every log column."""
    return column_profile(read_ad_log(spark, tables_dir))


def _profile_sql_row(name: str, kind: str) -> str:
    c = f'"{name}"'
    blank = f"{c} IS NOT NULL AND {q.blank(c)}" if kind == "s" else f"{c} = 0"
    return (f"SELECT '{name}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count, "
            f"count_if({blank})::BIGINT AS blank_count, count(DISTINCT {c})::BIGINT AS distinct_count "
            "FROM ad_log")


LOG_COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql_row(n, k) for n, k in AD_LOG_FIELDS)


def unknown_app_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App IDs in the log that the dictionary lacks, with their traffic."""
    apps = D.app_dictionary(read_table(spark, tables_dir, "app_dict_lines"))
    return _unknown_app_ids(read_ad_log(spark, tables_dir), apps)


UNKNOWN_APP_IDS_SQL = f"""
SELECT appid, count(*)::BIGINT AS events, count_if({q.blank('appname')})::BIGINT AS blank_name_events
FROM ad_log WHERE {q.not_blank('appid')} AND appid NOT IN (SELECT appid FROM {q.APP_DICTIONARY} WHERE appid IS NOT NULL)
GROUP BY appid
"""
