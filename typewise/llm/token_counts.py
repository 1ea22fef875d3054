"""Exact histogram of document lengths in tokens, and what it answers for every context limit."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.llm.byte_bpe import CACHED_PIECES, SPLIT_PATTERN, piece_cache, vocabulary_name
from typewise.llm.text_columns import with_text_columns
from typewise.session import cut_lineage

#: Neighbouring lengths summed together first, so that no task needs the whole histogram in order.
BLOCK = 4096


def token_lengths(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = SPLIT_PATTERN,
                  cached_pieces: int = CACHED_PIECES) -> DataFrame:
    """``docs`` with n_tokens, the length of each whole text in tokens (0 for null and empty texts)."""
    sent, name = docs.sparkSession.sparkContext.broadcast(ranks), vocabulary_name(ranks)

    def start():
        cache, split = piece_cache(name, sent.value, cached_pieces), regex.compile(pattern)
        return lambda texts: ([sum(map(len, map(cache.__getitem__, split.findall(t or "")))) // 4 for t in texts.to_pylist()],)

    return with_text_columns(docs, text_col, "n_tokens long", start)


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row per occurring length, with suffix sums.

    ``documents`` have exactly n_tokens tokens; ``documents_from`` and
    ``tokens_from`` are the number and the tokens of documents at least as long;
    ``truncated_tokens`` is what remains of all documents when each is cut to
    n_tokens.  Null lengths are ignored; an empty input has no rows.
    """
    # Written once: every sum below reads it, and texts are encoded a single time.
    counted = cut_lineage(lengths.select(F.col(length_col).cast("long").alias("n_tokens")).dropna()
                          .groupBy("n_tokens").agg(F.count("*").alias("documents")), "lengths")
    counts = (counted
              .withColumn("tokens", F.col("n_tokens") * F.col("documents")).withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    later = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).select(
        "block", F.coalesce(F.sum("documents").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("later_tokens"))
    total = counts.agg(F.sum("tokens").alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.col("n_tokens").desc())
    return (counts.join(blocks, "block").crossJoin(F.broadcast(total))
            .withColumn("documents_from", F.col("later_documents") + F.sum("documents").over(within))
            .withColumn("tokens_from", F.col("later_tokens") + F.sum("tokens").over(within))
            .select("n_tokens", "documents", "documents_from", "tokens_from",
                    (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens")))


def context_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Per limit: documents that are cut, tokens that are kept and tokens that are lost, from a histogram."""
    asked = F.array(*(F.lit(int(limit)).cast("long") for limit in limits))
    over = F.greatest(F.col("n_tokens") - F.col("limit"), F.lit(0))
    return (histogram.withColumn("limit", F.explode(asked)).groupBy("limit")
            .agg(F.sum(F.when(over > 0, F.col("documents")).otherwise(0)).alias("cut_documents"),
                 F.sum((F.col("n_tokens") - over) * F.col("documents")).alias("kept_tokens"),
                 F.sum(over * F.col("documents")).alias("lost_tokens")))


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Per share q: the smallest length that at least a share q of all documents does not exceed."""
    everyone = histogram.agg(F.max("documents_from").alias("everyone"))
    asked = F.array(*(F.lit(float(share)) for share in shares))
    up_to = F.col("everyone") - F.col("documents_from") + F.col("documents")
    return (histogram.crossJoin(F.broadcast(everyone)).withColumn("share", F.explode(asked))
            .where(up_to >= F.col("share") * F.col("everyone")).groupBy("share").agg(F.min("n_tokens").alias("n_tokens")))
