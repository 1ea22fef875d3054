"""From raw documents to token ids: quality, near copies, benchmark leaks, personal data, encoding.

``run(spark, folder)`` applies ``STAGES`` to the documents table of a folder.
Every stage is written as Parquet below the session's shared work folder and
read back by the next, so a lost executor never costs more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.llm.byte_bpe import encode_texts, read_ranks
from typewise.llm.decontamination import benchmark_passages, split_words
from typewise.llm.near_duplicates import near_duplicates
from typewise.llm.personal_data import replace_personal_data, surrogate_key
from typewise.llm.quality import quality_scores, train_quality_model
from typewise.llm.queries import vocabulary_path
from typewise.llm.text_columns import with_text_columns
from typewise.session import cut_lineage
from typewise.sources.tables import read_table

#: A benchmark item of fewer words, such as "yes", also stands in texts that never saw the benchmark, so it rejects none.
LEAST_ITEM_WORDS = 8


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, does not reject."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    scored = quality_scores(docs, train_quality_model(docs, labels))
    return scored.where("quality_score >= 0.5").drop("quality_score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; of rows repeated with id and text, one stays.

    Rows are told apart by a number of their own, since ids may be missing or shared by different texts.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, "_row").select("_row", "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row"))["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").drop("_row").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item of at least ``LEAST_ITEM_WORDS`` words."""
    count = lambda: lambda texts: ([len(split_words((t or "").encode())) for t in texts.to_pylist()],)
    items = with_text_columns(read_table(spark, folder, "benchmark"), "text", "_words int", count, keep=["item_id", "text"])
    found = benchmark_passages(docs, items.where(F.col("_words") >= LEAST_ITEM_WORDS))
    return found.where("size(passages) = 0").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data, and with the length of the new text."""
    hidden = replace_personal_data(docs, surrogate_key(spark))
    return hidden.selectExpr(*("cast(length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the token ids of their texts."""
    return encode_texts(docs, read_ranks(vocabulary_path()))


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("benchmark_leaks", drop_benchmark_leaks),
          ("personal_data", hide_personal_data), ("token_ids", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name)
    return docs
