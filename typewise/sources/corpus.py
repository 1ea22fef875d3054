"""Author corpora: lists of account ids with optional personality labels.

A corpus row names an account (as text) and maybe a label.  Ingestion
validates both and yields the *requested authors*: one row per source file
and account id.  Rows that cannot be used go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typewise.functions.identifiers import normalise_label, parse_user_id
from typewise.schema import TYPE_PATTERN

REQUESTED_COLUMNS = ["source_file", "user_id", "mbti"]


def _parsed(corpus: DataFrame, source_file: str | None) -> DataFrame:
    if source_file is not None:
        corpus = corpus.where(F.col("source_file") == source_file)
    label = normalise_label(F.col("mbti"))
    return corpus.select(
        "source_file", "entry_key",
        F.col("user_id").alias("raw_user_id"),
        F.col("mbti").alias("raw_mbti"),
        parse_user_id(F.col("user_id")).alias("user_id"),
        label.alias("mbti"),
        (F.col("mbti").isNotNull() & ~F.coalesce(label.rlike(TYPE_PATTERN), F.lit(False)))
        .alias("bad_label"),
    )


def _listings(parsed: DataFrame) -> DataFrame:
    """Valid rows grouped per (file, user): the label range decides conflicts."""
    ok = parsed.where(F.col("user_id").isNotNull() & ~F.col("bad_label"))
    return ok.groupBy("source_file", "user_id").agg(
        F.min("mbti").alias("lo"), F.max("mbti").alias("hi"))


def ingest_corpus(corpus: DataFrame, source_file: str | None = None) -> DataFrame:
    """Requested authors: (source_file, user_id, mbti), one row per file and id.

    Ids are trimmed and must be decimal 64-bit integers; labels are trimmed,
    upper-cased and must be one of the 16 types (null means unlabelled).  A
    user whose valid listings in one file carry two different labels is left
    out; otherwise the one label wins over unlabelled listings.
    """
    g = _listings(_parsed(corpus, source_file))
    return (g.where(F.col("lo").isNull() | (F.col("lo") == F.col("hi")))
            .select("source_file", "user_id", F.col("hi").alias("mbti")))


def corpus_quarantine(corpus: DataFrame, source_file: str | None = None) -> DataFrame:
    """Corpus rows that yield no requested author, with the reason.

    reason: 'bad id', 'bad label' or 'conflicting label'.
    """
    parsed = _parsed(corpus, source_file)
    bad = parsed.where(F.col("user_id").isNull() | F.col("bad_label")).select(
        "source_file", "entry_key", "raw_user_id", "raw_mbti",
        F.when(F.col("user_id").isNull(), F.lit("bad id")).otherwise(F.lit("bad label")).alias("reason"))
    conflicts = _listings(parsed).where(F.col("lo") != F.col("hi")).select("source_file", "user_id")
    conflicting = (parsed.where(F.col("user_id").isNotNull() & ~F.col("bad_label"))
                   .join(conflicts, ["source_file", "user_id"], "left_semi")
                   .select("source_file", "entry_key", "raw_user_id", "raw_mbti",
                           F.lit("conflicting label").alias("reason")))
    return bad.unionByName(conflicting)


def requested_authors(corpus: DataFrame, source_file: str | None) -> DataFrame:
    """Requested authors of one file (or all files), failing when there are none."""
    out = ingest_corpus(corpus, source_file)
    if source_file is not None and out.isEmpty():
        raise ValueError(f"source file {source_file!r} holds no valid author")
    return out


def write_corpus_ingest(corpus: DataFrame, out_dir: str, source_file: str | None = None) -> None:
    """Write requested authors and the quarantine as Parquet below ``out_dir``."""
    requested = ingest_corpus(corpus, source_file)
    requested.write.mode("overwrite").parquet(f"{out_dir}/requested")
    corpus_quarantine(corpus, source_file).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


# -- corpus files ----------------------------------------------------------

_ENTRY = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("mbti", T.StringType()),
])


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read corpus files holding one JSON object ``{key: {user_id, mbti}, ...}``.

    Each file is one value, so each file is read by one task; large corpora
    should use JSON Lines (:func:`read_corpus_lines`).  Ids may be numbers or
    strings; they are kept as text for :func:`ingest_corpus` to validate.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("source_file"),
        F.from_json("value", T.MapType(T.StringType(), _ENTRY),
                    {"primitivesAsString": "true"}).alias("entries"))
    checked = raw.select(
        "source_file",
        F.when(F.col("entries").isNull(), F.raise_error(F.lit("unreadable corpus file")))
        .otherwise(F.col("entries")).alias("entries"))
    return checked.select("source_file", F.explode("entries").alias("entry_key", "e")).select(
        "source_file", "entry_key", F.col("e.user_id").alias("user_id"), F.col("e.mbti").alias("mbti"))


def read_corpus_lines(spark: SparkSession, path: str, source_file: str | None = None) -> DataFrame:
    """Read corpus records written one JSON object per line.

    ``source_file`` names the records' file; by default the name of the
    folder holding each part file is used.
    """
    df = spark.read.schema(T.StructType([
        T.StructField("entry_key", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("mbti", T.StringType()),
    ])).json(path)
    name = (F.lit(source_file) if source_file is not None
            else F.element_at(F.split(F.input_file_name(), "/"), -2))
    return df.select(name.alias("source_file"), "entry_key", "user_id", "mbti")


# Most entries per keyed-JSON object: one object is one file, read by one task.
KEYED_ENTRIES_PER_FILE = 50_000


def write_keyed_json(authors: DataFrame, path: str, entries_per_file: int = KEYED_ENTRIES_PER_FILE) -> None:
    """Write (user_id, mbti) rows as keyed-JSON corpus files ``{key: {user_id, mbti}}``.

    Rows are spread over enough hash buckets that no object holds much more
    than ``entries_per_file`` entries; each bucket becomes one object in its
    own file (folder ``bucket=<b>``), which :func:`read_keyed_json` reads back.  Ids are written as
    text so 64-bit ids survive any JSON reader; the key is the id.
    """
    n = authors.count()
    buckets = max(1, -(-n // entries_per_file))
    entry = F.struct(F.col("user_id").cast("string").alias("user_id"), F.col("mbti"))
    objects = (authors.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
               .groupBy("bucket")
               .agg(F.to_json(F.map_from_entries(F.collect_list(
                   F.struct(F.col("user_id").cast("string"), entry))), {"ignoreNullFields": "false"})
                    .alias("value")))
    # One folder per bucket: each bucket is a single row, so each file holds one object.
    objects.write.mode("overwrite").partitionBy("bucket").text(path)
