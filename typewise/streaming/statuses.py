"""Streams of archived statuses and profile snapshots.

Sources are file streams over the archive folders (new Parquet files are
picked up as they land).  Every query has its own checkpoint location, and
every sink is an idempotent upsert keyed by the micro-batch or a version, so a
query stopped at any point and started again produces the same final table.
No row is dropped for lateness: there are no watermarks, and what earlier
batches left is in the tables, not in the streams' state.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typewise.operators import centroid
from typewise.operators.sessions import posting_sessions
from typewise.plans.incremental import current_profile_table, merge_status_batch
from typewise.plans.inputs import ProfilingData
from typewise.schema import FEATURES, MAX_STATUS_ID, RAW_PROFILE_SCHEMA, RAW_STATUS_SCHEMA, TIMELINE_SIZE
from typewise.sources import keyed_table
from typewise.sources.profiles import PROFILE_COLUMNS
from typewise.sources.statuses import POST_COLUMNS, flatten_statuses, latest_versions


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def status_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, RAW_STATUS_SCHEMA, max_files_per_trigger)


def profile_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, RAW_PROFILE_SCHEMA, max_files_per_trigger)


def _start(df: DataFrame, sink, checkpoint: str, once: bool, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


# -- post table -------------------------------------------------------------------

def ingest_statuses(statuses: DataFrame, table: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Upsert each micro-batch of raw statuses into the post table (latest fetch wins)."""
    spark = statuses.sparkSession

    def sink(batch: DataFrame, epoch: int) -> None:
        merge_status_batch(spark, batch, table, keyed_table.stream_batch(batch, epoch))

    return _start(statuses, sink, checkpoint, once)


# -- running author counts ------------------------------------------------------------

def count_authors(statuses: DataFrame, table: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Keep what author counts need of every status: its author, fetch time and whether it is a repost.

    The stream itself holds no state; :func:`author_counts_table` counts the
    latest version of each status.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(F.col("id").alias("post_id"), F.col("user.id").alias("user_id"),
                            F.col("retweeted_status").isNotNull().alias("is_repost"), "fetched_at")
        keyed_table.merge_batch(latest_versions(rows, "post_id"), table, keyed_table.stream_batch(batch, epoch))

    return _start(statuses, sink, checkpoint, once)


def author_counts_table(spark: SparkSession, table: str, max_id: int = MAX_STATUS_ID) -> DataFrame:
    """Per author: distinct statuses, reposts, statuses at or before the cutoff, last fetch."""
    return keyed_table.read_latest(spark, table, "post_id", "fetched_at").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("statuses"), F.count_if("is_repost").alias("reposts"),
        F.count_if(F.col("post_id") <= F.lit(max_id)).alias("before_cutoff"),
        F.max("fetched_at").alias("last_fetched"))


# -- latest N per author ---------------------------------------------------------------

def _newest(ids: DataFrame, n: int) -> DataFrame:
    newest = Window.partitionBy("user_id").orderBy(F.col("post_id").desc())
    return (ids.withColumn("rank", F.dense_rank().over(newest)).where(F.col("rank") <= F.lit(n))
            .dropDuplicates(["user_id", "post_id"]))


def latest_posts_stream(statuses: DataFrame, table: str, checkpoint: str, max_id: int = MAX_STATUS_ID,
                        n: int = TIMELINE_SIZE, once: bool = False) -> StreamingQuery:
    """Keep the ``n`` greatest status ids at or below ``max_id`` of each author and micro-batch.

    What ranks among an author's ``n`` newest overall does so in its own
    micro-batch, so :func:`latest_posts_table` finds them all, late ones included.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        ids = batch.where(F.col("id") <= F.lit(max_id)).select(F.col("user.id").alias("user_id"), F.col("id").alias("post_id"))
        keyed_table.merge_batch(_newest(ids, n).drop("rank"), table, keyed_table.stream_batch(batch, epoch))

    return _start(statuses, sink, checkpoint, once)


def latest_posts_table(spark: SparkSession, table: str, n: int = TIMELINE_SIZE) -> DataFrame:
    """(user_id, post_id, rank) of each author's ``n`` newest statuses, at most the ``n`` of the stream."""
    return _newest(keyed_table.read_all(spark, table).select("user_id", "post_id"), n)


# -- posting sessions ----------------------------------------------------------------------

def sessions_stream(statuses: DataFrame, table: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Keep what sessions need of every status: its author and when it was written and fetched."""
    def sink(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(F.col("id").alias("post_id"), F.col("user.id").alias("user_id"), "created_at", "fetched_at")
        keyed_table.merge_batch(latest_versions(rows, "post_id"), table, keyed_table.stream_batch(batch, epoch))

    return _start(statuses, sink, checkpoint, once)


def sessions_table(spark: SparkSession, table: str, pause_minutes: float = 30) -> DataFrame:
    """Sessions of all statuses seen so far; a late one starts, lengthens or joins sessions like any other."""
    return posting_sessions(keyed_table.read_latest(spark, table, "post_id", "fetched_at"), pause_minutes)


# -- features and predictions ------------------------------------------------------------

def author_bucket(user_id, buckets: int):
    """The hash bucket of an author (Spark's hash, so stable across runs)."""
    return F.pmod(F.hash(user_id), F.lit(buckets))


class FeatureRefresher:
    """Recomputes the feature rows (and predictions) of authors touched by a batch.

    ``posts`` and ``profiles`` are keyed tables kept by the two streams.  The
    post table is partitioned by author bucket inside each batch, so a
    refresh reads only the buckets of the authors it recomputes.  Each
    refresh is stamped with the time it started reading; the newest stamp
    wins per author, so concurrent refreshes from the two streams settle on
    one that saw both tables' latest commits.  Authors that are no longer
    valid get a tombstone row.
    """

    # Author buckets of the post table; a refresh reads the touched ones.
    BUCKETS = 256

    def __init__(self, spark: SparkSession, folder: str, source_file: str, tables: str, model=None):
        self.spark = spark
        self.data = ProfilingData(spark, folder)
        self.source_file = source_file
        self.tables = tables
        self.model = model

    @property
    def posts_path(self) -> str:
        return f"{self.tables}/posts"

    @property
    def profiles_path(self) -> str:
        return f"{self.tables}/profiles"

    def _view(self, buckets: list[int]) -> ProfilingData:
        pruned = F.col("author_bucket").isin(buckets)
        posts = keyed_table.read_latest(self.spark, self.posts_path, "post_id", "fetched_at", pruned)
        return self.data.with_frames(posts=posts.select(*POST_COLUMNS, "fetched_at"),
                                     profiles=current_profile_table(self.spark, self.profiles_path))

    def ready(self) -> bool:
        return (keyed_table.table_exists(self.spark, self.posts_path)
                and keyed_table.table_exists(self.spark, self.profiles_path))

    def refresh(self, touched: DataFrame) -> None:
        if not self.ready():
            return
        # Later than every stored refresh, also when this machine's clock is behind.
        stored = keyed_table.merged_batches(self.spark, f"{self.tables}/features")
        version = max(time.time_ns() // 1000, *(int(batch.removesuffix(keyed_table.COMPACTED)) + 1 for batch in stored), 0)
        # At most BUCKETS values reach the driver.
        buckets = [r[0] for r in touched.select(author_bucket(F.col("user_id"), self.BUCKETS)).distinct().collect()]
        view = self._view(buckets)
        requested = view.requested(self.source_file).join(touched, "user_id", "left_semi")
        feats = view.features_of(requested)
        batch_id = f"{version:020d}"
        rows = (requested.select("user_id").join(feats, "user_id", "left")
                .withColumn("_deleted", F.col("description").isNull())
                .withColumn("_version", F.lit(version)))
        keyed_table.merge_batch(rows, f"{self.tables}/features", batch_id)
        if self.model is not None:
            preds = centroid.predict(feats, self.model, requested)
            out = (requested.select("user_id").join(preds, "user_id", "left")
                   .withColumn("_deleted", F.col("prediction").isNull())
                   .withColumn("_version", F.lit(version)))
            keyed_table.merge_batch(out, f"{self.tables}/predictions", batch_id)

    def status_sink(self):
        def sink(batch: DataFrame, epoch: int) -> None:
            rows = flatten_statuses(batch, keep_fetched_at=True).withColumn(
                "author_bucket", author_bucket(F.col("user_id"), self.BUCKETS))
            keyed_table.merge_batch(rows, self.posts_path, keyed_table.stream_batch(batch, epoch), ["author_bucket"])
            self.refresh(batch.select(F.col("user.id").alias("user_id")).distinct())
        return sink

    def profile_sink(self):
        def sink(batch: DataFrame, epoch: int) -> None:
            rows = batch.withColumnRenamed("id", "user_id").select(*PROFILE_COLUMNS)
            keyed_table.merge_batch(rows, self.profiles_path, keyed_table.stream_batch(batch, epoch))
            self.refresh(batch.select(F.col("id").alias("user_id")).distinct())
        return sink

    def features(self) -> DataFrame:
        cur = keyed_table.read_latest(self.spark, f"{self.tables}/features", "user_id", "_version")
        return cur.where(~F.col("_deleted")).select("user_id", "description", *FEATURES)

    def predictions(self) -> DataFrame:
        cur = keyed_table.read_latest(self.spark, f"{self.tables}/predictions", "user_id", "_version")
        return cur.where(~F.col("_deleted")).select("user_id", "prediction", "gold", "error")


def run_feature_streams(refresher: FeatureRefresher, statuses: DataFrame, profiles: DataFrame,
                        checkpoint: str, once: bool = False) -> list[StreamingQuery]:
    """Start the profile and status streams feeding ``refresher``.

    With ``once`` the profile stream drains first, then the status stream.
    """
    q1 = _start(profiles, refresher.profile_sink(), f"{checkpoint}/profiles", once)
    if once:
        q1.awaitTermination()
    q2 = _start(statuses, refresher.status_sink(), f"{checkpoint}/statuses", once)
    return [q1, q2]
