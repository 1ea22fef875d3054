"""Streaming jobs over a data folder, run until the archive is drained.

Each job treats the folder's table file as the stream source (new files
matching it are picked up on later runs), keeps its state and tables below
``output`` (a fresh folder in the shared work folder by default) and returns
the table it maintains.  Started again with the same ``output`` it resumes
from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typewise.operators import centroid
from typewise.plans.inputs import ProfilingData
from typewise.plans.incremental import post_table_rows
from typewise.schema import DEFAULT_BATCH_FILE, DEFAULT_MODEL, DEFAULT_TRAIN_FILE, MAX_STATUS_ID, TIMELINE_SIZE
from typewise.session import scratch_path
from typewise.sources.tables import table_path
from typewise.streaming import fetches
from typewise.streaming import statuses as st


def _source(folder: str, name: str) -> str:
    # A glob naming the table's file (file stream sources take folders or patterns).
    path = table_path(folder, name)
    head, tail = path.rsplit("/", 1)
    return f"{head}/{{{tail}}}"


def stream_status_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or scratch_path(spark, "stream_status_ingest")
    q = st.ingest_statuses(st.status_stream(spark, _source(folder, "statuses")), f"{out}/posts",
                           f"{out}/checkpoint", once=True)
    q.awaitTermination()
    return post_table_rows(spark, f"{out}/posts")


def stream_author_counts(spark: SparkSession, folder: str, max_id: int = MAX_STATUS_ID,
                         output: str | None = None) -> DataFrame:
    out = output or scratch_path(spark, "stream_author_counts")
    q = st.count_authors(st.status_stream(spark, _source(folder, "statuses")), f"{out}/versions",
                         f"{out}/checkpoint", once=True)
    q.awaitTermination()
    return st.author_counts_table(spark, f"{out}/versions", max_id)


def stream_latest_posts(spark: SparkSession, folder: str, max_id: int = MAX_STATUS_ID,
                        n: int = TIMELINE_SIZE, output: str | None = None) -> DataFrame:
    out = output or scratch_path(spark, "stream_latest_posts")
    q = st.latest_posts_stream(st.status_stream(spark, _source(folder, "statuses")), f"{out}/latest",
                               f"{out}/checkpoint", max_id, n, once=True)
    q.awaitTermination()
    return st.latest_posts_table(spark, f"{out}/latest", n)


#: What the default sessions are, in DuckDB SQL over the archive, for the tests.
POSTING_SESSIONS_SQL = """
WITH posts AS (SELECT id, "user".id AS user_id, created_at FROM statuses
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
gaps AS (SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, id) AS gap FROM posts),
numbered AS (SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY created_at, id) AS session FROM gaps)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS posts FROM numbered GROUP BY user_id, session"""


def stream_posting_sessions(spark: SparkSession, folder: str, pause_minutes: float = 30, output: str | None = None) -> DataFrame:
    """Sessions of each author's statuses, however late they arrive."""
    out = output or scratch_path(spark, "stream_posting_sessions")
    q = st.sessions_stream(st.status_stream(spark, _source(folder, "statuses")), f"{out}/posts", f"{out}/checkpoint", once=True)
    q.awaitTermination()
    return st.sessions_table(spark, f"{out}/posts", pause_minutes)


def _feature_streams(spark: SparkSession, folder: str, source_file: str, model, output: str | None):
    out = output or scratch_path(spark, "stream_features")
    refresher = st.FeatureRefresher(spark, folder, source_file, f"{out}/tables", model)
    qs = st.run_feature_streams(refresher, st.status_stream(spark, _source(folder, "statuses")),
                                st.profile_stream(spark, _source(folder, "accounts")),
                                f"{out}/checkpoint", once=True)
    for q in qs:
        q.awaitTermination()
    return refresher


def stream_author_features(spark: SparkSession, folder: str, source_file: str = DEFAULT_TRAIN_FILE,
                           output: str | None = None) -> DataFrame:
    return _feature_streams(spark, folder, source_file, None, output).features()


def stream_predictions(spark: SparkSession, folder: str, source_file: str = DEFAULT_BATCH_FILE,
                       model_name: str = DEFAULT_MODEL, output: str | None = None) -> DataFrame:
    d = ProfilingData(spark, folder)
    model = centroid.model_constant(centroid.select_model(d.class_models, model_name))
    return _feature_streams(spark, folder, source_file, model, output).predictions()


def stream_fetch_monitor(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    out = output or scratch_path(spark, "stream_fetch_monitor")
    q = fetches.monitor_fetches(fetches.attempt_stream(spark, _source(folder, "fetch_attempts")),
                                f"{out}/windows", f"{out}/checkpoint", once=True)
    q.awaitTermination()
    return fetches.fetch_monitor_table(spark, f"{out}/windows")
