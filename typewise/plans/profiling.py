"""Jobs from requested authors to timelines, token tables and feature rows.

``folder`` holds the tables; loaded tables (:class:`ProfilingData`) can take its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.operators import activity, annotate, features, timeline
from typewise.plans.inputs import ProfilingData
from typewise.schema import DEFAULT_TRAIN_FILE, FEATURES, MAX_STATUS_ID, TIMELINE_SIZE
from typewise.session import cut_lineage, require_rows, scratch_path
from typewise.sources import corpus as corpus_src
from typewise.sources import statuses as status_src


# -- ingestion -----------------------------------------------------------------

def corpus_ingest(spark: SparkSession, folder: str | ProfilingData, source_file: str | None = None,
                  output: str | None = None) -> DataFrame:
    """Requested authors (and a quarantine of rejected rows) written and read back."""
    d = ProfilingData.of(spark, folder)
    out = output or scratch_path(spark, "corpus_ingest")
    corpus_src.write_corpus_ingest(d.corpus, out, source_file)
    back = spark.read.parquet(f"{out}/requested").select(*corpus_src.REQUESTED_COLUMNS)
    if source_file is not None:
        require_rows(back, f"source file {source_file!r} holds no valid author")
    return back


def profile_upsert(spark: SparkSession, folder: str | ProfilingData, table: str | None = None) -> DataFrame:
    """Merge all profile snapshots into a current-profile table and read it back."""
    from typewise.plans.incremental import upsert_profiles
    d = ProfilingData.of(spark, folder)
    return upsert_profiles(spark, d.accounts, table or scratch_path(spark, "profiles"))


def status_ingest(spark: SparkSession, folder: str | ProfilingData, output: str | None = None) -> DataFrame:
    """Flatten and de-duplicate raw statuses into the post table, written and read back.

    The counts of raw records that needed a default are written beside it
    (``output/defaults``); the posts go to ``output/posts``.
    """
    d = ProfilingData.of(spark, folder)
    out = output or scratch_path(spark, "status_ingest")
    status_src.record_defaults(d.statuses).write.mode("overwrite").parquet(f"{out}/defaults")
    return status_src.write_post_table(d.statuses, f"{out}/posts")


def record_defaults(spark: SparkSession, folder: str | ProfilingData) -> DataFrame:
    return status_src.record_defaults(ProfilingData.of(spark, folder).statuses)


def post_search(spark: SparkSession, folder: str | ProfilingData, query: str = "ü") -> DataFrame:
    return timeline.post_search(ProfilingData.of(spark, folder).posts, query)


# -- timelines -------------------------------------------------------------------

def public_profiles(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    return timeline.public_profiles(d.requested(source_file), d.profiles)


def snapshot_cutoff(spark: SparkSession, folder: str | ProfilingData, max_id: int = MAX_STATUS_ID) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    return timeline.snapshot_cutoff(d.posts, max_id).select("post_id", "user_id", "created_at", "is_repost")


def latest_posts(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                 max_id: int = MAX_STATUS_ID, n: int = TIMELINE_SIZE) -> DataFrame:
    d = ProfilingData.of(spark, folder).limited(max_id, n)
    public = timeline.public_profiles(d.requested(source_file), d.profiles)
    return timeline.latest_posts(public, d.post_versions, max_id, n).select(
        "user_id", "post_id", F.col("rank").cast("int"), "is_repost")


def original_posts(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                   max_id: int = MAX_STATUS_ID, n: int = TIMELINE_SIZE) -> DataFrame:
    d = ProfilingData.of(spark, folder).limited(max_id, n)
    return d.timeline(d.requested(source_file))


def valid_authors(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    req = d.requested(source_file)
    return timeline.valid_authors(req, d.timeline(req))


def dropped_authors(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    req = d.requested(source_file)
    return timeline.dropped_authors(req, d.profile_rows, d.timeline(req))


def timeline_coverage(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                      max_id: int = MAX_STATUS_ID, n: int = TIMELINE_SIZE) -> DataFrame:
    d = ProfilingData.of(spark, folder).limited(max_id, n)
    return timeline.timeline_coverage(d.requested(source_file), d.profiles, d.posts, max_id, n)


# -- annotation ------------------------------------------------------------------

def _annotations(spark: SparkSession, folder: str | ProfilingData, source_file: str) -> tuple[ProfilingData, DataFrame, DataFrame]:
    d = ProfilingData.of(spark, folder)
    tl = d.timeline(d.requested(source_file))
    return d, tl, d.annotations(tl)


def tokens(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    return annotate.tokens(d.timeline(d.requested(source_file))).select(
        "user_id", "post_id", F.col("idx").cast("int"), "token")


def token_classes(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    toks = annotate.with_token_class(annotate.tokens(d.timeline(d.requested(source_file))))
    return toks.select("post_id", F.col("idx").cast("int"), "class")


def sentences(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    toks = annotate.with_sentences(annotate.tokens(d.timeline(d.requested(source_file))))
    return toks.select("post_id", F.col("idx").cast("int"), "sent_id")


def lemmas(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    _, _, ann = _annotations(spark, folder, source_file)
    return ann.select("post_id", "idx", "lemma")


def pos_tags(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    _, _, ann = _annotations(spark, folder, source_file)
    return ann.select("post_id", "idx", "pos")


def entity_spans(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    _, _, ann = _annotations(spark, folder, source_file)
    return annotate.entity_spans(ann)


def token_annotations(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                      output: str | None = None) -> DataFrame:
    """The token table, written partitioned by author bucket and read back."""
    _, _, ann = _annotations(spark, folder, source_file)
    path = output or scratch_path(spark, "tokens")
    annotate.write_token_table(ann, path)
    return spark.read.parquet(path).select(*annotate.ANNOTATION_COLUMNS)


# -- features --------------------------------------------------------------------

def engagement_rates(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    return features.engagement_rates(d.timeline(d.requested(source_file)))


def post_type_shares(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    return features.post_type_shares(d.timeline(d.requested(source_file)))


def profile_features(spark: SparkSession, folder: str | ProfilingData) -> DataFrame:
    return features.profile_features(ProfilingData.of(spark, folder).profiles)


def linguistic_features(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d = ProfilingData.of(spark, folder)
    return features.linguistic_features(d.timeline(d.requested(source_file)), lexicon=d.lexicon)


def _linguistic_subset(columns: list[str]):
    def job(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
        return linguistic_features(spark, folder, source_file).select("user_id", *columns)
    return job


text_size = _linguistic_subset(["tokens_count", "tweet_length"])
text_size.__doc__ = "Tokens per post and characters per post."
word_length = _linguistic_subset(["word_length"])
word_length.__doc__ = "Letters in alphabetic tokens per post."
sentence_length = _linguistic_subset(["sent_length"])
sentence_length.__doc__ = "Mean over posts of tokens per sentence."
vocab_size = _linguistic_subset(["vocab_size"])
vocab_size.__doc__ = "Distinct alphabetic lemmas per post."
entity_rate = _linguistic_subset(["named_entities"])
entity_rate.__doc__ = "Entity spans per post."
adjective_rate = _linguistic_subset(["adjectives"])
adjective_rate.__doc__ = "Alphabetic adjectives per post."
token_class_rates = _linguistic_subset(["question_marks", "exclamation_marks", "numbers", "emoticons",
                                        "special_characters"])
token_class_rates.__doc__ = "Question marks, exclamation marks, numbers, emoticons and special tokens per post."


def author_activity(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                    max_id: int = MAX_STATUS_ID, n: int = TIMELINE_SIZE) -> DataFrame:
    """Posting rhythm of each valid author over the timeline (posts per active day,
    night and weekend shares, in UTC)."""
    d = ProfilingData.of(spark, folder).limited(max_id, n)
    public = timeline.public_profiles(d.requested(source_file), d.profile_rows)
    posts = timeline.latest_posts(public, d.post_versions, max_id, n).where(~F.col("is_repost"))
    return activity.author_activity(posts)


def approx_vocab_size(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                      n: int | None = TIMELINE_SIZE) -> DataFrame:
    """Approximate distinct lemmas per post; ``n`` None uses every status before the cutoff."""
    d = ProfilingData.of(spark, folder).limited(MAX_STATUS_ID, n)
    tl = d.timeline(d.requested(source_file))
    return features.approx_vocab_size(tl, d.lexicon)


def lexicon_coverage(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    d, _, ann = _annotations(spark, folder, source_file)
    return features.lexicon_coverage(ann, d.lexicon)


def oov_words(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE, k: int = 100) -> DataFrame:
    d, _, ann = _annotations(spark, folder, source_file)
    return features.oov_words(ann, d.lexicon, k)


def author_features(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE,
                    output: str | None = None) -> DataFrame:
    """The 24-column feature table of one source file, written and read back.

    Fails when no requested author is valid.
    """
    d = ProfilingData.of(spark, folder)
    feats = d.features_of(d.requested(source_file))
    path = output or scratch_path(spark, "features")
    feats.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    return require_rows(out, f"no valid author in {source_file!r}").select("user_id", "description", *FEATURES)


def custom_annotator(spark: SparkSession, folder: str | ProfilingData, source_file: str = DEFAULT_TRAIN_FILE) -> DataFrame:
    """Linguistic features from a caller-supplied annotator (here the plain
    Python annotator of :mod:`typewise.operators.plain_annotator`)."""
    from typewise.operators.plain_annotator import plain_annotator
    d = ProfilingData.of(spark, folder)
    tl = cut_lineage(d.timeline(d.requested(source_file)), "timeline")  # read by the annotator and by the features
    return features.linguistic_features(tl, annotations=annotate.custom_annotations(tl, plain_annotator))
