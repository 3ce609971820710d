"""Micro-batch sinks that can repeat a batch: a changelog table, an appended table and an identity mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.operators.identity import current_identities, fold_links, identity_edges

BATCH_COLUMN = "_batch"
#: A changelog is merged after every so many batches, and readers start from the last merged table.
MERGE_EVERY = 50
#: Above every batch number.
ALL_BATCHES = 1 << 62


class ChangelogSink:
    """``foreachBatch`` writer keeping, per key, the row of the latest batch that changed it.

    Merged tables are in the folder ``<path>-merged``. Batch folders up to the last one are no longer read.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.merged = f"{self.path}-merged"
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            # A repeated batch writes its merged table again, so it must start from an earlier one.
            table = self._latest(batch.sparkSession, batch_id + 1, batch_id)
            table.write.mode("overwrite").parquet(f"{self.merged}/v={batch_id}")

    def read(self, spark: SparkSession, schema: str | None = None, before: int = ALL_BATCHES) -> DataFrame:
        """The table after all batches below ``before``: each key's row from its latest batch."""
        if not _exists(spark, self.path):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema)
        return self._latest(spark, before, before)

    def _latest(self, spark: SparkSession, before: int, merged_before: int) -> DataFrame:
        batch = F.col(BATCH_COLUMN)
        df = spark.read.parquet(self.path).withColumn(BATCH_COLUMN, batch.cast("long")).where(batch < before)
        start = latest_version(spark, self.merged, merged_before)
        if start is not None:
            table = spark.read.parquet(f"{self.merged}/v={start}").withColumn(BATCH_COLUMN, F.lit(start).cast("long"))
            df = df.where(batch > start).unionByName(table)
        values = [c for c in df.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = df.groupBy(*self.keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_row"))
        return latest.select(*self.keys, *[F.col("_row")[c].alias(c) for c in values])


class AppendSink:
    """``foreachBatch`` writer for append-mode output; a replayed batch overwrites its own folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read(self, spark: SparkSession, schema: str, before: int = ALL_BATCHES) -> DataFrame:
        """The rows of all batches below ``before``."""
        if not _exists(spark, self.path):
            return spark.createDataFrame([], schema)
        df = spark.read.schema(f"{schema}, {BATCH_COLUMN} long").parquet(self.path)
        return df.where(F.col(BATCH_COLUMN) < before).drop(BATCH_COLUMN)


class IdentityStore:
    """``foreachBatch`` step folding each batch's ID links into a stored identity mapping.

    A batch adds its new IDs and the labels that it changed; IDs stored before are not written again. A repeated batch starts
    from the batches before it and overwrites its own rows.
    """

    IDS, MOVES = "id string, label string", "label string, unified_id string"

    def __init__(self, path: str):
        self.ids = AppendSink(f"{path.rstrip('/')}/ids")
        self.moves = ChangelogSink(f"{path.rstrip('/')}/moves", ["label"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new, moves = fold_links(self.ids.read(spark, self.IDS, batch_id), self.moves.read(spark, self.MOVES, batch_id),
                                identity_edges(batch))
        self.ids(new, batch_id)
        self.moves(moves, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current ``(id, unified_id)``."""
        return current_identities(self.ids.read(spark, self.IDS), self.moves.read(spark, self.MOVES))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_version(spark: SparkSession, path: str, before: int) -> int | None:
    """The highest committed version below ``before`` of a versioned table, or None."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if v < before and (best is None or v > best):
                best = v
    return best
