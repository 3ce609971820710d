"""Identity jobs: primary IDs, co-occurrence links, unified identities and their health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.time import request_time
from adtide.operators import identity as I
from adtide.plans import sqlparts as q
from adtide.schema import ID_COLUMNS
from adtide.session import scratch_path
from adtide.sources.tables import read_ad_log
from adtide.streaming.sinks import IdentityStore

INCREMENTAL_SPLIT_DATE = "2026-11-05"


def primary_user_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per primary user ID (first non-blank ID with its namespace prefix)."""
    return I.primary_user_event_counts(read_ad_log(spark, tables_dir))


PRIMARY_USER_EVENT_COUNTS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS events FROM (SELECT {q.primary_user()} AS user_id FROM ad_log)
WHERE user_id IS NOT NULL GROUP BY user_id
"""


def identity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct links from each event's first ID to each of its IDs."""
    return I.identity_edges(read_ad_log(spark, tables_dir))


IDENTITY_EDGES_SQL = f"""
SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM (SELECT {q.id_list()} AS ids FROM ad_log) WHERE len(ids) > 0
"""


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified identity (smallest ID of the connected component) of every ID."""
    return I.identity_components(read_ad_log(spark, tables_dir))


IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM ({IDENTITY_EDGES_SQL}) UNION SELECT dst, src FROM ({IDENTITY_EDGES_SQL})),
reach(id, r) AS (SELECT a, b FROM e UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a)
SELECT id, min(r) AS unified_id FROM reach GROUP BY id
"""


def identity_components_without_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified identity of every ID that fewer than 20 others share events with; placeholders are left out."""
    return I.identity_components_without_placeholders(read_ad_log(spark, tables_dir), 20)


def identity_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member count and sorted members of every unified identity."""
    return I.identity_members(identity_components(spark, tables_dir))


IDENTITY_MEMBERS_SQL = f"""
SELECT unified_id, count(*)::BIGINT AS member_count, list_sort(list(id)) AS members
FROM ({IDENTITY_COMPONENTS_SQL}) GROUP BY unified_id
"""


def identity_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many identities have each size, exposing over-merged clusters."""
    return I.identity_cluster_sizes(identity_components(spark, tables_dir))


IDENTITY_CLUSTER_SIZES_SQL = f"""
SELECT size, count(*)::BIGINT AS identities, sum(size)::BIGINT AS ids
FROM (SELECT unified_id, count(*)::BIGINT AS size FROM ({IDENTITY_COMPONENTS_SQL}) GROUP BY unified_id) GROUP BY size
"""


def suspicious_hub_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs co-occurring with at least 20 distinct other IDs."""
    return I.suspicious_hub_ids(read_ad_log(spark, tables_dir), 20)


SUSPICIOUS_HUB_IDS_SQL = f"""
WITH l AS (SELECT {q.id_list()} AS ids FROM ad_log),
m AS (SELECT ids, unnest(ids) AS id FROM l WHERE len(ids) > 0),
p AS (SELECT id, count(DISTINCT partner)::BIGINT AS partners FROM (SELECT id, unnest(ids) AS partner FROM m)
      WHERE partner <> id GROUP BY id)
SELECT p.id, p.partners, r.rows FROM p JOIN (SELECT id, count(*)::BIGINT AS rows FROM m GROUP BY id) r ON p.id = r.id
WHERE p.partners >= 20
"""


IDENTITY_COMPONENTS_WITHOUT_PLACEHOLDERS_SQL = f"""
WITH RECURSIVE hubs AS (SELECT coalesce(list(id), []) AS found FROM ({SUSPICIOUS_HUB_IDS_SQL})),
l AS (SELECT DISTINCT list_filter(row_ids, lambda x: NOT list_contains(found, x)) AS ids
      FROM (SELECT {q.id_list()} AS row_ids FROM ad_log), hubs),
e AS (SELECT ids[1] AS a, unnest(ids) AS b FROM l WHERE len(ids) > 0
      UNION SELECT unnest(ids), ids[1] FROM l WHERE len(ids) > 0),
reach(id, r) AS (SELECT a, b FROM e UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a)
SELECT id, min(r) AS unified_id FROM reach GROUP BY id
"""


def id_namespace_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per pair of ID kinds seen together."""
    return I.id_namespace_cooccurrence(read_ad_log(spark, tables_dir))


ID_NAMESPACE_COOCCURRENCE_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS first_column, '{b}' AS second_column, "
    f"count_if({q.not_blank(a)} AND {q.not_blank(b)})::BIGINT AS rows FROM ad_log HAVING rows > 0"
    for i, (a, _) in enumerate(ID_COLUMNS) for (b, _) in ID_COLUMNS[i + 1:])


def identity_components_incremental(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                                    split_date: str = INCREMENTAL_SPLIT_DATE) -> DataFrame:
    """Resolves the log rows validly dated before ``split_date``, stores the mapping, then folds in the rest.

    The mapping is stored at ``store_path``, by default a new folder under the checkpoint folder. The second step adds new
    IDs and changed labels to it.
    """
    log = read_ad_log(spark, tables_dir)
    # Only well-formed dates can be early; empty and malformed ones go with the later rows.
    early = F.coalesce(request_time(F.col("requestdate")).isNotNull() & (F.col("requestdate") < F.lit(split_date)),
                       F.lit(False))
    store = IdentityStore(store_path or scratch_path(spark, "identity-mapping"))
    store(log.where(early), 0)
    store(log.where(~early), 1)
    return store.read(spark)


def stable_identity_keys(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         split_date: str = INCREMENTAL_SPLIT_DATE) -> DataFrame:
    """Daily job: the key of every ID's identity, which stays the same while new IDs join.

    Resolves the log rows validly dated before ``split_date`` and stores their keys, then names the identities of the whole log after
    them. Writes ``keys-before``, ``keys`` and ``retired-keys`` (each with its replacement) to ``folder``, by default a new one under
    the checkpoint folder.
    """
    folder = folder or scratch_path(spark, "identity-keys")
    log = read_ad_log(spark, tables_dir)
    early = request_time(F.col("requestdate")).isNotNull() & (F.col("requestdate") < split_date)
    I.identity_components(log.where(early)).write.mode("errorifexists").parquet(f"{folder}/keys-before")
    I.keep_keys(I.identity_components(log), spark.read.parquet(f"{folder}/keys-before")).write.mode("errorifexists").parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    keys.where("previous_id != stable_id").select(F.col("previous_id").alias("retired_id"), "stable_id").distinct().write.mode(
        "errorifexists").parquet(f"{folder}/retired-keys")
    return keys


STABLE_IDENTITY_KEYS_SQL = f"""
WITH p AS (SELECT * FROM ({IDENTITY_COMPONENTS_SQL.replace("FROM ad_log", f"FROM (SELECT * FROM ad_log WHERE {q.req_time()} < '{INCREMENTAL_SPLIT_DATE}')")})),
j AS (SELECT c.id, c.unified_id, p.unified_id AS previous_id FROM ({IDENTITY_COMPONENTS_SQL}) c LEFT JOIN p ON c.id = p.id),
k AS (SELECT unified_id, arg_min(previous_id, {{'n': -n, 'k': previous_id}}) AS kept
      FROM (SELECT unified_id, previous_id, count(*) AS n FROM j WHERE previous_id IS NOT NULL GROUP BY ALL) GROUP BY unified_id)
SELECT j.id, coalesce(k.kept, j.unified_id) AS stable_id, j.previous_id FROM j LEFT JOIN k ON j.unified_id = k.unified_id
"""


def split_merged_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified identities, split where a few weak links have merged the devices of several persons."""
    return I.split_merged_identities(read_ad_log(spark, tables_dir))
