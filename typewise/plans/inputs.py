"""Lazily derived inputs shared by the jobs of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.operators import annotate, features, timeline
from typewise.schema import MAX_STATUS_ID, TIMELINE_SIZE
from typewise.sources import corpus as corpus_src
from typewise.sources.profiles import current_profiles
from typewise.sources.statuses import flatten_statuses, post_table
from typewise.sources.tables import read_table


class ProfilingData:
    """Tables of one folder and the frames every job derives from them.

    Nothing is computed until an action runs; each property builds a lazy
    plan once per instance.
    """

    def __init__(self, spark: SparkSession, folder: str, max_id: int = MAX_STATUS_ID,
                 n: int | None = TIMELINE_SIZE):
        self.spark = spark
        self.folder = folder
        self.max_id = max_id
        self.n = n
        self._given: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "str | ProfilingData") -> "ProfilingData":
        """``source`` itself when it is loaded already, else the tables of that folder."""
        return source if isinstance(source, cls) else cls(spark, source)

    def limited(self, max_id: int, n: int | None) -> "ProfilingData":
        """The same tables with another snapshot cutoff and timeline size."""
        view = self.with_frames()
        view.max_id, view.n = max_id, n
        return view

    def with_frames(self, **frames: DataFrame) -> "ProfilingData":
        """The same folder with some tables or derived frames replaced.

        For example ``with_frames(statuses=early)`` computes everything from
        a subset of the archive, and ``with_frames(posts=..., profiles=...)``
        from tables kept up to date elsewhere.
        """
        view = ProfilingData(self.spark, self.folder, self.max_id, self.n)
        view._given = {**self._given, **frames}
        view.__dict__.update(view._given)
        return view

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def corpus(self) -> DataFrame:
        return self.table("corpus")

    @cached_property
    def statuses(self) -> DataFrame:
        return self.table("statuses")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("lexicon")

    @cached_property
    def class_models(self) -> DataFrame:
        return self.table("class_models")

    @cached_property
    def fetch_attempts(self) -> DataFrame:
        return self.table("fetch_attempts")

    @cached_property
    def posts(self) -> DataFrame:
        """Flattened statuses, one row per status id."""
        return post_table(self.statuses)

    @cached_property
    def post_versions(self) -> DataFrame:
        """Flattened statuses for timelines: a given post table, or every fetched version in the archive."""
        given = self._given.get("posts")
        return flatten_statuses(self.statuses, keep_fetched_at=True) if given is None else given

    @cached_property
    def profiles(self) -> DataFrame:
        """Current profiles, one row per account."""
        return current_profiles(self.accounts)

    def requested(self, source_file: str | None) -> DataFrame:
        """Requested authors of one file (or all files with None)."""
        return corpus_src.ingest_corpus(self.corpus, source_file)

    def requested_in(self, source_files: list[str]) -> DataFrame:
        """Distinct ids requested by any of ``source_files`` (label dropped)."""
        ingested = corpus_src.ingest_corpus(self.corpus.where(F.col("source_file").isin(source_files)))
        return ingested.select("user_id").distinct().withColumn("mbti", F.lit(None).cast("string"))

    def everyone(self) -> DataFrame:
        """Distinct ids requested by any source file (label dropped)."""
        return self.requested(None).select("user_id").distinct().withColumn("mbti", F.lit(None).cast("string"))

    @cached_property
    def profile_rows(self) -> DataFrame:
        """Profile features of the current profiles (with the protected flag).

        Both the public-account filter and the feature rows use this one
        frame, so the snapshot de-duplication runs once per plan.
        """
        return features.profile_features(self.profiles)

    def timeline(self, requested: DataFrame) -> DataFrame:
        return timeline.timeline(requested, self.profile_rows, self.post_versions, self.max_id, self.n)

    def annotations(self, timeline_posts: DataFrame) -> DataFrame:
        return annotate.token_annotations(timeline_posts, self.lexicon)

    def features_of(self, requested: DataFrame) -> DataFrame:
        """Feature rows of the valid authors among ``requested`` (one pass over the timeline)."""
        tl = self.timeline(requested)
        return features.author_features(self.profile_rows, tl, lexicon=self.lexicon)
