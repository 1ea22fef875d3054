"""Rule-based annotation of timeline posts: the token table.

Tokens are generated per post with ``posexplode`` of a regular-expression
split, so a post's tokens stay in the partition of its author.  Windows over
``(user_id, post_id)`` then number sentences and mark entity starts without a
shuffle: the timeline is already hash-partitioned by ``user_id``.  The lexicon
is joined on the lower-cased token: it is broadcast up to a number of words; past
that Spark shuffles by token and splits the most common words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typewise.functions.text import is_terminator, lookup_key, token_array, token_class
from typewise.session import broadcast_if_within

#: A lexicon of up to so many words is sent to every executor whole (some 100 bytes a word).
BROADCAST_WORDS = 500_000

ANNOTATION_COLUMNS = ["user_id", "post_id", "idx", "token", "class", "sent_id", "lemma", "pos",
                      "ent_type", "ent_start"]

ANNOTATION_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("token", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("sent_id", T.IntegerType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("ent_type", T.StringType()),
    T.StructField("ent_start", T.BooleanType()),
])


def tokens(timeline_posts: DataFrame, carry: list[str] | None = None, outer: bool = False) -> DataFrame:
    """One row per token: (user_id, post_id, idx, token), idx from 0 within a post.

    ``carry`` lists post columns repeated on each token row.  With ``outer`` a
    post without tokens yields one row whose idx and token are null.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return timeline_posts.select(
        "user_id", "post_id", *(carry or []), explode(token_array(F.col("text"))).alias("idx", "token"))


def with_token_class(toks: DataFrame) -> DataFrame:
    return toks.withColumn("class", token_class(F.col("token")))


def _post_window() -> Window:
    return Window.partitionBy("user_id", "post_id").orderBy("idx")


def with_sentences(toks: DataFrame) -> DataFrame:
    """Add sent_id: a sentence starts at the first token and at each non-terminator
    whose preceding token is a terminator."""
    w = _post_window()
    term = is_terminator(F.col("token"))
    start = F.when(F.col("idx") == 0, F.lit(1)).when(
        ~term & F.coalesce(F.lag(term).over(w), F.lit(False)), F.lit(1)).otherwise(F.lit(0))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (toks.withColumn("_start", start)
            .withColumn("sent_id", (F.sum("_start").over(run) - 1).cast("int"))
            .drop("_start"))


def sentence_count(toks: Column) -> Column:
    """Sentences in a post's array of tokens, by the rule of :func:`with_sentences` (1 for an empty array)."""
    begun = F.struct(F.lit(1).alias("n"), F.lit(False).alias("ended"))
    return F.aggregate(
        F.transform(toks, is_terminator), begun,
        lambda s, term: F.struct((s["n"] + (s["ended"] & ~term).cast("int")).alias("n"), term.alias("ended")),
        lambda s: s["n"])


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per word, whatever the lexicon holds; the lookup cannot multiply tokens."""
    return lexicon.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.min("lemma").alias("lex_lemma"), F.min("pos").alias("lex_pos"),
        F.min("ent_type").alias("lex_ent_type"))


def with_lexicon(toks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add lemma (lower-cased token when unknown), pos ('X' when unknown) and ent_type."""
    lex = broadcast_if_within(clean_lexicon(lexicon), BROADCAST_WORDS)
    keyed = toks.withColumn("_key", lookup_key(F.col("token")))
    joined = keyed.join(lex, keyed["_key"] == lex["word"], "left")
    return joined.select(
        *toks.columns,
        F.coalesce(F.col("lex_lemma"), F.col("_key")).alias("lemma"),
        F.coalesce(F.col("lex_pos"), F.lit("X")).alias("pos"),
        F.col("lex_ent_type").alias("ent_type"))


def with_entity_starts(toks: DataFrame) -> DataFrame:
    """ent_start: first token of a maximal run of one non-null entity type."""
    prev = F.lag("ent_type").over(_post_window())
    start = F.col("ent_type").isNotNull() & (prev.isNull() | (prev != F.col("ent_type")))
    return toks.withColumn("ent_start", F.coalesce(start, F.lit(False)))


def token_lookups(posts: DataFrame, lexicon: DataFrame, carry: list[str]) -> DataFrame:
    """Token rows with class, lemma, pos, ent_type and ent_start, without a sort.

    ``posts`` holds each post's tokens as the array ``_tokens``; ``carry`` lists
    the post columns repeated on each token row.  A post without tokens yields
    one row.  The token before is looked up as well, to see whether it belongs
    to the same entity.
    """
    toks = (posts.select("user_id", *carry, "_tokens", F.posexplode_outer("_tokens").alias("idx", "token"))
            .withColumn("_before", lookup_key(F.when(F.col("idx") > 0, F.get("_tokens", F.col("idx") - 1)))).drop("_tokens"))
    entities = broadcast_if_within(
        clean_lexicon(lexicon.where(F.col("ent_type").isNotNull())).select(
            F.col("word").alias("_before"), F.col("lex_ent_type").alias("_ent_before")), BROADCAST_WORDS)
    start = F.col("ent_type").isNotNull() & ~F.col("ent_type").eqNullSafe(F.col("_ent_before"))
    return (with_lexicon(with_token_class(toks), lexicon).join(entities, "_before", "left")
            .withColumn("ent_start", start).drop("_before", "_ent_before"))


def token_annotations(timeline_posts: DataFrame, lexicon: DataFrame, carry: list[str] | None = None,
                      outer: bool = False) -> DataFrame:
    """The token table: token, class, sentence, lemma, tag and entity start.

    ``carry`` and ``outer`` are as in :func:`tokens`; they let one pass over
    the token table also yield the per-post features.
    """
    toks = with_token_class(tokens(timeline_posts, carry, outer))
    annotated = with_entity_starts(with_sentences(with_lexicon(toks, lexicon)))
    return annotated.select(*ANNOTATION_COLUMNS, *(carry or []))


def entity_spans(annotations: DataFrame) -> DataFrame:
    """One row per entity span: (post_id, start_idx, ent_type, n_tokens)."""
    run = _post_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = annotations.withColumn("_span", F.sum(F.col("ent_start").cast("int")).over(run))
    return (spans.where(F.col("ent_type").isNotNull())
            .groupBy("user_id", "post_id", "_span")
            .agg(F.min("idx").alias("start_idx"), F.first("ent_type").alias("ent_type"),
                 F.count(F.lit(1)).cast("int").alias("n_tokens"))
            .select("post_id", "start_idx", "ent_type", "n_tokens"))


def write_token_table(annotations: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write the token table partitioned by author bucket.

    The bucket is ``pmod(hash(user_id), buckets)``, the function Spark uses
    to hash-partition by ``user_id``; with ``buckets`` equal to the shuffle
    partition count (the default) every task of the author-partitioned
    token table writes into one bucket folder, so the file count stays the
    task count, and readers select an author's bucket by partition pruning.
    """
    n = buckets or int(annotations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (annotations.withColumn("author_bucket", F.pmod(F.hash("user_id"), F.lit(n)))
     .write.mode("overwrite").partitionBy("author_bucket").parquet(path))


# -- pluggable annotators ----------------------------------------------------

Annotator = Callable[[pd.DataFrame], pd.DataFrame]


def custom_annotations(timeline_posts: DataFrame, annotate: Callable[[], Annotator]) -> DataFrame:
    """Run a caller's language model over the timeline in place of the rules.

    ``annotate`` is a zero-argument factory called once per Arrow batch stream
    in the Python worker (load the model there, not on the driver).  The
    function it returns maps a pandas frame of (user_id, post_id, text) to
    rows of the token table in :data:`ANNOTATION_SCHEMA`.  The result feeds
    the same aggregations as the rule-based table.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = annotate()
        for batch in batches:
            out = model(batch)
            yield out[ANNOTATION_COLUMNS]

    return (timeline_posts.select("user_id", "post_id", "text")
            .mapInPandas(run, ANNOTATION_SCHEMA))
