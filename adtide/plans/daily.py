"""The daily chain from raw log lines to written reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.kpi import KPI_COLUMNS, kpi_merge_aggs, kpi_partial_aggs
from adtide.operators.reports import client_label, device_type_label
from adtide.plans import sqlparts as q
from adtide.plans.ingest import INGEST_RAW_LOG_SQL
from adtide.session import materialize, scratch_path
from adtide.sources.raw_log import rejected_lines, typed_log
from adtide.sources.sinks import read_log, write_log
from adtide.sources.tables import read_table

#: The columns that each report groups by.
REPORTS = {"location": ["provincename", "cityname"], "isp": ["ispname"], "client_os": ["client"], "device_type": ["devicetype"],
           "ad_platform": ["adplatformproviderid"]}


def daily_reports_from_raw_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Loads the raw lines and builds the five standard KPI reports from the loaded log.

    Writes ``log`` (partitioned by province and city), ``quarantine`` (lines with too few fields) and ``reports/<name>`` as Parquet
    to ``folder``, by default a new one under the checkpoint folder, and returns all rows of the reports. None of them may exist.

    The stored log is read once: it is summed up by the columns of all reports together, and each report adds up these sums.
    """
    folder = folder or scratch_path(spark, "daily-reports")
    lines = read_table(spark, tables_dir, "raw_log_lines")
    write_log(typed_log(lines), f"{folder}/log")
    rejected_lines(lines).write.mode("errorifexists").parquet(f"{folder}/quarantine")

    keys = [k for columns in REPORTS.values() for k in columns]
    sums = materialize(read_log(spark, f"{folder}/log").groupBy(*keys).agg(*kpi_partial_aggs()), "daily-sums")
    names = {"location": F.col("provincename"), "isp": F.col("ispname"), "client_os": client_label(), "device_type": device_type_label(),
             "ad_platform": F.col("adplatformproviderid").cast("string")}
    written = None
    for report, columns in REPORTS.items():
        city = F.col("cityname") if "cityname" in columns else F.lit(None).cast("string")
        rows = sums.groupBy(*columns).agg(*kpi_merge_aggs()).select(names[report].alias("name"), city.alias("cityname"), *KPI_COLUMNS)
        path = f"{folder}/reports/{report}"
        rows.write.mode("errorifexists").parquet(path)
        rows = spark.read.schema(rows.schema).parquet(path).select(F.lit(report).alias("report"), "*")
        written = rows if written is None else written.unionByName(rows)
    return written


DAILY_REPORTS_FROM_RAW_LOG_SQL = f"""
WITH ad_log AS ({INGEST_RAW_LOG_SQL})
SELECT 'location' AS report, provincename AS name, cityname, {q.kpis()} FROM ad_log GROUP BY provincename, cityname
UNION ALL SELECT 'isp', ispname, NULL, {q.kpis()} FROM ad_log GROUP BY ispname
UNION ALL SELECT 'client_os', CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE '其他' END, NULL, {q.kpis()}
FROM ad_log GROUP BY client
UNION ALL SELECT 'device_type', CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END, NULL, {q.kpis()}
FROM ad_log GROUP BY devicetype
UNION ALL SELECT 'ad_platform', adplatformproviderid::VARCHAR, NULL, {q.kpis()} FROM ad_log GROUP BY adplatformproviderid
"""
