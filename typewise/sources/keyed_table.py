"""Keyed tables that take upserts: the latest version of each key wins.

A table is a folder of Parquet files partitioned by ``batch``.  Merging a
batch writes only that batch's partition (dynamic partition overwrite), so a
merge costs the size of the batch, re-merging the same batch id is a no-op,
and merge order does not matter: reading keeps, per key, the row with the
greatest version column.  Rows equal in key and version are identical by
contract of the sources, so ties are harmless.  ``compact`` folds all
batches into one when reads get slow, or when keys must leave for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.sources.statuses import latest_versions

BATCH = "batch"
#: Folder of a table in which jobs record how far they got.
PROGRESS = "_progress"
COMPACTED = "-compacted"


def delivery_name(rows: DataFrame) -> str:
    """A name for a set of rows that depends on nothing but the rows, in whatever order they come."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    count, value = rows.agg(F.count(F.lit(1)), total).first()
    return f"{count}x{int(value or 0) % (1 << 64):016x}"


def stream_batch(batch: DataFrame, epoch: int) -> str:
    """The name of a micro-batch: the same when its stream restarts, another for every other stream."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query}-{epoch:012d}"


def merge_batch(batch: DataFrame, path: str, batch_id: str, subpartitions: list[str] | None = None) -> None:
    """Merge ``batch`` into the table at ``path`` under ``batch_id`` (idempotent).

    ``subpartitions`` are further partition columns inside a batch (for
    example an author bucket), which let readers prune by them.  Rows are
    gathered by them first, so that a batch has few files per subpartition;
    adaptive execution splits the large ones.
    """
    if subpartitions:
        batch = batch.hint("rebalance", *map(F.col, subpartitions))
    (batch.withColumn(BATCH, F.lit(str(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH, *(subpartitions or [])).parquet(path))


def merge_batches(rows: DataFrame, path: str, batch_col: str) -> None:
    """Merge many batches at once; ``batch_col`` names each row's batch."""
    (rows.withColumn(BATCH, F.col(batch_col).cast("string")).drop(batch_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_all(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, path: str, key: str | list[str], version: str,
                where=None) -> DataFrame:
    """Current rows: per key, the row with the greatest ``version``.

    ``where`` (a column predicate, typically on partition columns) is applied
    before de-duplication, so it prunes the files read.
    """
    rows = read_all(spark, path)
    if where is not None:
        rows = rows.where(where)
    return latest_versions(rows.drop(BATCH), key, version)


def merged_batches(spark: SparkSession, path: str) -> list[str]:
    """Batch ids present in the table (partition values only, no data scan)."""
    if not table_exists(spark, path):
        return []
    # Spark reads names made of digits as numbers.
    return sorted(r[0] for r in read_all(spark, path).select(F.col(BATCH).cast("string")).distinct().collect())


def compact(spark: SparkSession, path: str, out: str, key: str, version: str, subpartitions: list[str] | None = None,
            without: DataFrame | None = None) -> None:
    """Write the current rows of ``path`` as a single batch of a new table ``out``, with the recorded progress.

    Keys in ``without`` are left out.  The batch is named after the newest one
    that it holds, so jobs go on with ``out`` where they stopped with ``path``.
    """
    rows = read_latest(spark, path, key, version)
    if without is not None:
        rows = rows.join(without.select(key), key, "left_anti")
    merge_batch(rows, out, merged_batches(spark, path)[-1].removesuffix(COMPACTED) + COMPACTED, subpartitions)
    if table_exists(spark, f"{path}/{PROGRESS}"):
        spark.read.json(f"{path}/{PROGRESS}").write.mode("overwrite").json(f"{out}/{PROGRESS}")
