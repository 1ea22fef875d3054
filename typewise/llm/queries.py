"""Jobs over the tables of a folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.llm.byte_bpe import decode_tokens, encode_texts, ids_digest, read_ranks
from typewise.llm.decontamination import benchmark_passages, covered
from typewise.llm.fragment_bpe import decoded_text, encode_fragments, packed_ids, read_tokenizer
from typewise.llm.language_crf import label_languages, train_language_model
from typewise.llm.lexical_search import rank_documents
from typewise.llm.near_duplicates import near_duplicates
from typewise.llm.nearest_neighbours import nearest_neighbours
from typewise.llm.personal_data import replace_personal_data, surrogate_key
from typewise.llm.quality import in_fold, quality_scores, train_quality_model
from typewise.llm.token_counts import length_histogram, token_lengths
from typewise.llm.url_rules import judge_urls
from typewise.sources.tables import read_table

#: Jobs that do nothing but encode can spend more memory on remembered pieces.
ENCODING_CACHE = 600_000
#: Where pages are taken from: host, path and verdict.
PAGE_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block"))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The multilingual rank file in a folder of tokenizer files (TOKENIZER_DIR, unless given)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, by four-word shingles, and which one stands for each group?"""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, threshold=0.8)


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of passages of benchmark items, and of which?"""
    found = benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    hit = covered(F.col("passages"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document of good quality? One document in three is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels").select("doc_id", "quality")
    held_out = in_fold("doc_id", 3, 1)
    model = train_quality_model(docs, labels.where(~held_out))
    return (quality_scores(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                    (F.col("quality_score") >= 0.5).cast("int").alias("predicted")))


def document_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document with a byte-level BPE vocabulary and decode it again; return digests of both."""
    ranks = read_ranks(vocabulary_path(tokenizer_dir))
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks,
                           cached_pieces=ENCODING_CACHE).drop("text")
    return decode_tokens(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), ids_digest().alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages do the url rules allow, and by which rule?"""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def document_length_histogram(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many documents have each length in tokens, and how much text would each context limit cut?"""
    ranks = read_ranks(vocabulary_path(tokenizer_dir))
    return length_histogram(token_lengths(read_table(spark, folder, "documents").select("text"), ranks,
                                          cached_pieces=ENCODING_CACHE))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document in? One document in four is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train_language_model(docs.where(~held_out))
    return (label_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_runs"))


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by surrogates of the same kind, by the session's secret key."""
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), surrogate_key(spark))


def document_fragment_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document with the tokenizer file byte_bpe_50k.json and decode it again; return digests of both."""
    vocabulary = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode_fragments(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(packed_ids("token_ids"), 256).alias("ids_sha256"),
                          F.sha2(decoded_text(encoded, vocabulary).cast("binary"), 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten documents match each benchmark item best by their words?"""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
