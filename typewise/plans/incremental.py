"""Upserts and incremental refreshes of the profile, post and feature tables.

All three are restart-safe: each step writes to a deterministic location in
overwrite mode and records its progress only after the write committed, so
running an interrupted job again converges to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.functions.numeric import utc_date, utc_instant
from typewise.operators import timeline
from typewise.plans.inputs import ProfilingData
from typewise.schema import DEFAULT_TRAIN_FILE, FEATURES
from typewise.session import cut_lineage, scratch_path
from typewise.sources import keyed_table
from typewise.sources.profiles import PROFILE_COLUMNS
from typewise.sources.statuses import POST_COLUMNS, flatten_statuses


# -- profiles -------------------------------------------------------------------

def upsert_profiles(spark: SparkSession, snapshots: DataFrame, table: str, batch_id: str | None = None) -> DataFrame:
    """Merge profile snapshots into the current-profile table and return its current rows.

    Without a ``batch_id`` the delivery is named by its content, so merging it
    again changes nothing and another delivery never takes its place.
    """
    rows = snapshots.withColumnRenamed("id", "user_id").select(*PROFILE_COLUMNS)
    keyed_table.merge_batch(rows, table, batch_id or keyed_table.delivery_name(rows))
    return current_profile_table(spark, table)


def current_profile_table(spark: SparkSession, table: str) -> DataFrame:
    return keyed_table.read_latest(spark, table, "user_id", "fetched_at").select(*PROFILE_COLUMNS)


# -- posts ----------------------------------------------------------------------

def last_merged(spark: SparkSession, table: str) -> str | None:
    """The newest batch recorded as merged into ``table`` (None before the first)."""
    path = f"{table}/{keyed_table.PROGRESS}"
    if not keyed_table.table_exists(spark, path):
        return None
    row = spark.read.json(path).agg(F.max("batch")).first()
    return row[0] if row else None


def _is_merged(spark: SparkSession, table: str, delivery: str) -> bool:
    """Was this delivery recorded, which happens only once all of it is written?"""
    path = f"{table}/{keyed_table.PROGRESS}"
    return keyed_table.table_exists(spark, path) and not (
        spark.read.schema("delivery string").json(path).where(F.col("delivery") == delivery).isEmpty())


def merge_statuses(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Merge raw statuses into the post table in batches by UTC fetch date.

    Every date of a delivery is its own partition, named by date and delivery.
    Once all are written, the delivery and its newest date are recorded.  A
    recorded delivery is skipped; one that was stopped halfway is merged again,
    over what it left.  So batches may arrive in any order, split in any way, or
    twice.  Returns the current post table.
    """
    rows = flatten_statuses(raw, keep_fetched_at=True)
    delivery = keyed_table.delivery_name(rows)
    if not _is_merged(spark, table, delivery):
        day = utc_date(F.col("fetched_at")).cast("string")
        keyed_table.merge_batches(rows.withColumn("_batch", F.concat_ws("-", day, F.lit(delivery))), table, "_batch")
        newest = rows.agg(F.max(day)).first()[0]
        (spark.createDataFrame([(newest, delivery)], "batch string, delivery string")
         .write.mode("append").json(f"{table}/{keyed_table.PROGRESS}"))
    return post_table_rows(spark, table)


def merge_status_batch(spark: SparkSession, raw_batch: DataFrame, table: str, batch_id: str) -> None:
    """Merge one batch of raw statuses (idempotent per ``batch_id``)."""
    keyed_table.merge_batch(flatten_statuses(raw_batch, keep_fetched_at=True), table, batch_id)


def post_table_rows(spark: SparkSession, table: str) -> DataFrame:
    return keyed_table.read_latest(spark, table, "post_id", "fetched_at").select(*POST_COLUMNS, "fetched_at")


def status_merge(spark: SparkSession, folder: str | ProfilingData, table: str | None = None) -> DataFrame:
    """Merge the whole status archive, by fetch date, into a post table."""
    d = ProfilingData.of(spark, folder)
    return merge_statuses(spark, d.statuses, table or scratch_path(spark, "post_table"))


# -- features -------------------------------------------------------------------

FEATURE_KEY, FEATURE_VERSION = "user_id", "_version"


def feature_table_rows(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of a keyed feature table (tombstoned authors left out)."""
    cur = keyed_table.read_latest(spark, table, FEATURE_KEY, FEATURE_VERSION)
    return cur.where(~F.col("_deleted")).select("user_id", "description", *FEATURES)


def _completed_version(spark: SparkSession, table: str) -> int:
    """The last version of a feature table that was written whole; -1 before the first."""
    path = f"{table}/{keyed_table.PROGRESS}"
    if not keyed_table.table_exists(spark, path):
        return -1
    newest = spark.read.schema("version long").json(path).agg(F.max("version")).first()[0]
    return -1 if newest is None else newest


def archived(statuses: DataFrame, accounts: DataFrame) -> DataFrame:
    """(user_id, archived): how many status versions and snapshots of each author there are, and a hash of which.

    It changes with every row that arrives, however late, and needs only ids and fetch times.
    """
    rows = (statuses.select(F.col("user.id").alias("user_id"), F.xxhash64(F.lit("status"), "id", "fetched_at").alias("row"))
            .unionByName(accounts.select(F.col("id").alias("user_id"), F.xxhash64(F.lit("profile"), "id", "fetched_at").alias("row"))))
    return rows.groupBy("user_id").agg(F.struct(F.count("*").alias("rows"), F.bit_xor("row").alias("hash")).alias("archived"))


def refresh_features(d: ProfilingData, requested: DataFrame, table: str, version: int) -> DataFrame:
    """Bring a feature table up to date with the archive, as ``version``; returns its current rows.

    Every row of the table keeps what was archived of its author when it was
    computed.  Public requested authors of whom something else is archived now
    are computed anew, as are those that the table lacks.  Stored authors that are
    no longer requested, public or left with posts get a tombstone; all others
    keep their rows.  Only versions before ``version`` count as stored, so running
    an interrupted refresh again rewrites the same batch.
    """
    if keyed_table.table_exists(d.spark, table):
        stored = keyed_table.read_latest(d.spark, table, FEATURE_KEY, FEATURE_VERSION, F.col(FEATURE_VERSION) < version)
    else:
        stored = d.spark.createDataFrame([], "user_id long, _deleted boolean, archived struct<rows: long, hash: long>")
    stored = stored.select("user_id", "_deleted", F.col("archived").alias("_stored"))
    public = timeline.public_profiles(requested, d.profiles).join(archived(d.statuses, d.accounts), "user_id")
    touched = cut_lineage(public.join(stored, "user_id", "left").where(~F.col("archived").eqNullSafe(F.col("_stored")))
                          .select("user_id", "mbti", "archived"), "touched")
    gone = (stored.where(~F.col("_deleted")).join(public, "user_id", "left_anti")
            .select("user_id", F.lit(None).cast(touched.schema["archived"].dataType).alias("archived")))
    fresh = d.features_of(touched.drop("archived")).withColumn("_found", F.lit(True))
    rows = (touched.drop("mbti").unionByName(gone).join(fresh, "user_id", "left")
            .withColumn("_deleted", F.col("_found").isNull()).drop("_found")
            .withColumn(FEATURE_VERSION, F.lit(version).cast("long")))
    keyed_table.merge_batch(rows, table, f"refresh-{version:09d}")
    (d.spark.createDataFrame([(version,)], "version long").write.mode("append").json(f"{table}/{keyed_table.PROGRESS}"))
    return feature_table_rows(d.spark, table)


def incremental_features(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                         since: str = "2020-10-01 00:00:00", output: str | None = None) -> DataFrame:
    """Keep the feature table of a source file up to date; returns its current rows.

    A new table is first built from statuses fetched up to ``since`` (UTC).
    Every run then refreshes the authors of whom anything has been archived since.
    """
    d = ProfilingData.of(spark, folder)
    table = output or scratch_path(spark, "incremental_features")
    requested = d.requested(source_file)
    if _completed_version(spark, table) < 0:
        refresh_features(d.with_frames(statuses=d.statuses.where(F.col("fetched_at") <= utc_instant(since))), requested, table, 0)
    return refresh_features(d, requested, table, _completed_version(spark, table) + 1)
