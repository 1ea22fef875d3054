"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_ids(labels: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id") -> tuple[DataFrame, dict]:
    """Per label, up to ``per_label`` ids in the order of a hash; and how frequent each label is.

    The chosen rows hold id, label and place, their number within the label from
    0.  Rows with a null id or label are not learned from.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    frequency = {r.label: r["count"] for r in known.groupBy("label").count().orderBy("label").collect()}
    chosen = [(r.id, label, place) for label in frequency for place, r in enumerate(
        known.where(F.col("label") == label).select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(per_label).collect())]
    return labels.sparkSession.createDataFrame(chosen, known.withColumn("place", F.lit(0)).schema), frequency


def texts_of(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chosen rows of ``labelled_ids`` with their whole texts, picked where they are; empty and null texts are left out."""
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("length(text) > 0")
    return found.join(F.broadcast(chosen), "id")  # at most per_label rows for each label


def spread_passages(text: Column, passages: int, length: int) -> Column:
    """Up to ``passages`` pieces of ``length`` characters, evenly spread from a text's start to its end.

    A text that fits into them is cut without gaps.
    """
    size = F.length(text)
    step = F.greatest(F.lit(float(length)), (size - length) / F.lit(float(max(passages - 1, 1))))
    places = F.filter(F.sequence(F.lit(0), F.lit(passages - 1)), lambda i: F.floor(i * step) < size)
    return F.transform(places, lambda i: F.substring(text, (F.floor(i * step) + 1).cast("int"), F.lit(length)))
