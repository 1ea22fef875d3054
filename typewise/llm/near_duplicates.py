"""Near-duplicate documents by bottom-k sketches from one hash function.

A document's set holds the distinct shingles of its whole text, and its sketch
the k smallest of their hash values.  Inverted lists of the retained values
gather documents that may overlap into blocks; inside a block, the sketch of
each union estimates the similarity, and the full sets confirm it.

How it stays cheap on hot groups:

* equal sets collapse to one representative before anything is compared;
* a pair similar enough shares many retained values, so every document indexes
  only its rarest ones, and documents with too few shared values drop out:
  passages that many documents quote create no candidates;
* inside a block, documents already connected are not compared again.  A first
  round compares a bounded set of pivots with the whole block; a second compares
  what is still outside the block's largest component with the whole block.
  Both run over parts of bounded size, so no task holds a whole hot group.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typewise.llm.components import connected_components
from typewise.llm.shingles import shingle_sets
from typewise.llm.text_columns import with_text_columns
from typewise.session import broadcast_if_within, cut_lineage

SKETCH_SIZE = 64
#: One side of a comparison task holds documents of about this weight: their shingles, and 200 for each document.
PART_WEIGHT = 1_000_000
#: Up to so many documents with possible copies (two numbers each), texts are picked where they are, without a shuffle.
BROADCAST_ROWS = 1_000_000
#: How far, in standard deviations, a sketch may fall below the threshold before a pair is given up.
DEVIATIONS = 6.0


def _weight() -> Column:
    return F.size("values") + 200


def _lowest_share(threshold: float, size: int) -> float:
    """Share of ``size`` sampled values that a pair at the threshold has in common, at the least."""
    return max(0.0, threshold - DEVIATIONS * math.sqrt(threshold * (1 - threshold) / size))


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    flat = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int, size: int) -> DataFrame:
    """(id, n_shingles, set_key, sketch) per row; ``set_key`` is equal exactly for equal sets, null for empty ones."""
    def start():
        def compute(texts: pa.Array):
            sets = list(shingle_sets(texts.to_pylist(), width))
            return ([len(s) for s in sets],
                    [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    _lists([s[:size] for s in sets]))
        return compute

    made = with_text_columns(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text",
                             "n_shingles long, set_key binary, sketch array<long>", start, keep=["id"])
    return made


def _candidate_blocks(sketched: DataFrame, threshold: float, size: int) -> DataFrame:
    """(node, component): blocks such that every pair of similar representatives lies in one block."""
    values = sketched.select("id", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    frequency = values.groupBy("value").agg(F.count("*").alias("frequency")).where("frequency > 1")
    needed = F.greatest(F.lit(1), F.when(F.col("kept") < size, F.ceil(F.col("kept") * (2 - 1 / threshold)))
                        .otherwise(math.floor(size * _lowest_share(threshold, size))))
    document = Window.partitionBy("id")
    indexed = (values.join(frequency, "value")
               .withColumn("rank", F.row_number().over(document.orderBy("frequency", "value")))
               .withColumn("shared", F.count("*").over(document))
               .where(F.col("rank") <= F.col("shared") - needed + 1)
               .select("id", "value"))
    indexed = cut_lineage(indexed, "inverted-lists")
    first = indexed.groupBy("value").agg(F.min("id").alias("b"))
    return connected_components(indexed.join(first, "value").select(F.col("id").alias("a"), "b").distinct())


class _Sketches:
    """Sketches of many sets, ready to estimate the similarity of another set with each of them."""

    def __init__(self, sets: list[np.ndarray], size: int):
        self.size, self.kept = size, np.array([min(len(s), size) for s in sets])
        self.values, codes = np.unique(np.concatenate([s[:size] for s in sets]), return_inverse=True)
        self.codes = np.full((len(sets), size), len(self.values))
        self.codes[np.arange(size) < self.kept[:, None]] = codes

    def estimate(self, other: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Share of common values in the sketch of each union with ``other``."""
        other, codes = other[:self.size], self.codes[rows]
        present = np.zeros(len(self.values) + 1, bool)
        at = np.searchsorted(self.values, other)
        present[at[self.values[np.minimum(at, len(self.values) - 1)] == other]] = True
        common = present[codes]
        below = np.searchsorted(other, self.values)  # values of the other sketch below each value
        rank = np.arange(self.size) + np.append(below, len(other))[codes] - (np.cumsum(common, axis=1) - common)
        union = np.minimum(self.size, self.kept[rows] + len(other) - common.sum(axis=1))
        return (common & (rank < union[:, None])).sum(axis=1) / union


def similar_links(pivots: list[np.ndarray], rows: list[np.ndarray], groups: np.ndarray, threshold: float,
                  size: int) -> np.ndarray:
    """Labels of the pivots and then the rows, equal for those that similar pairs connect.

    ``groups`` holds such labels of what is known to be connected; these pairs are not compared again.
    """
    groups = groups.copy()
    length = np.array([len(s) for s in rows])
    known, codes = np.unique(np.concatenate(rows), return_inverse=True)
    codes = np.split(codes, np.cumsum(length)[:-1])
    sketched, lowest = _Sketches(rows, size), _lowest_share(threshold, size)
    present = np.zeros(len(known), bool)
    for p, pivot in enumerate(pivots):
        near = np.flatnonzero((groups[len(pivots):] != groups[p]) & (length >= threshold * len(pivot) - 1)
                              & (threshold * length <= len(pivot) + 1))
        if len(near):
            near = near[sketched.estimate(pivot, near) >= lowest]
        if not len(near):
            continue
        at = np.searchsorted(known, pivot)
        at = at[known[np.minimum(at, len(known) - 1)] == pivot]
        present[at] = True
        both = np.add.reduceat(present[np.concatenate([codes[i] for i in near])], np.cumsum([0, *length[near][:-1]]), dtype=np.int64)
        present[at] = False
        for i in near[both >= threshold * (len(pivot) + length[near] - both) - 1e-9]:
            if groups[len(pivots) + i] != groups[p]:
                groups[groups == groups[len(pivots) + i]] = groups[p]
    return groups


def _compare(pivots: DataFrame, rows: DataFrame, threshold: float, size: int) -> DataFrame:
    """Links (a, b) that connect similar pivots and rows of a block, in tasks of bounded parts of either side."""
    def parted(df: DataFrame, part: str) -> tuple[DataFrame, DataFrame]:
        parts = df.groupBy("block").agg(F.ceil(F.sum(_weight()) / PART_WEIGHT).cast("int").alias(f"{part}_parts"))
        return df.join(parts, "block").withColumn(part, F.pmod(F.xxhash64("id"), f"{part}_parts").cast("int")), parts

    (left, left_parts), (right, right_parts) = parted(pivots, "i"), parted(rows, "j")
    columns = ("block", "i", "j", "id", "label", "values")
    spread = lambda df, parts, part: df.join(parts, "block").withColumn(
        part, F.explode(F.sequence(F.lit(0), F.col(f"{part}_parts") - 1))).select(*columns).toDF(*columns)

    def link(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        groups = pd.factorize(np.concatenate([left["label"], right["label"]]))[0]
        found = similar_links([np.asarray(v).view(np.uint64) for v in left["values"]],
                              [np.asarray(v).view(np.uint64) for v in right["values"]], groups, threshold, size)
        linked = pd.DataFrame({"a": np.concatenate([left["id"], right["id"]]), "found": found})
        linked["b"] = linked.groupby("found")["a"].transform("min")
        return linked.loc[linked["a"] != linked["b"], ["a", "b"]].drop_duplicates()

    keys = ("block", "i", "j")
    return (spread(left, right_parts, "j").groupBy(*keys).cogroup(spread(right, left_parts, "i").groupBy(*keys))
            .applyInPandas(link, "a long, b long"))


def _linked_in_blocks(members: DataFrame, threshold: float, size: int) -> DataFrame:
    """(node, component) over the representatives in ``members`` (block, id, values)."""
    order = Window.partitionBy("block").orderBy(F.xxhash64("id"), "id")
    volume = F.sum("weight").over(order.rowsBetween(Window.unboundedPreceding, 0))
    chosen = (members.select("block", "id", _weight().alias("weight")).withColumn("volume", volume)
              .where((F.col("volume") <= PART_WEIGHT) | (F.col("volume") == F.col("weight")))
              .select("block", "id"))
    chosen = cut_lineage(chosen, "pivots")
    labelled = members.withColumn("label", F.col("id"))
    first = _compare(labelled.join(chosen, ["block", "id"], "left_semi"), labelled, threshold, size)
    linked = cut_lineage(connected_components(first), "linked")

    labels = (members.select("block", "id").join(linked, F.col("id") == F.col("node"), "left")
              .select("block", "id", F.coalesce("component", "id").alias("label")))
    largest = (labels.groupBy("block", "label").count().groupBy("block")
               .agg(F.max_by("label", F.struct("count", "label")).alias("largest")))
    open_ids = cut_lineage(labels.join(chosen, ["block", "id"], "left_anti").join(largest, "block")
                           .where("label <> largest").select("block", "id"), "open")
    if open_ids.isEmpty():
        return linked
    rows = members.join(open_ids.select("block").distinct(), "block", "left_semi").join(labels, ["block", "id"])
    more = _compare(rows.join(open_ids, ["block", "id"], "left_semi"), rows, threshold, size)
    return connected_components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    threshold: float = 0.8, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One row per row of ``docs``: its id, n_shingles, component_id and kept.

    Documents whose shingle sets have a Jaccard similarity of at least
    ``threshold`` are linked; ``component_id`` is the smallest id that a
    document reaches over links, and ``kept`` marks the document that bears it.
    Ids are long integers.  A null or empty text, or one without words, has no
    shingles and is linked with nothing.  Repeated rows of an id stay repeated
    rows with one component; a row without an id has no component and is kept.
    Other columns of ``docs`` play no part.
    """
    signed = cut_lineage(sketches(docs, id_col, text_col, shingle_words, sketch_size), "sketches")
    usable = signed.where("set_key is not null and id is not null")
    classes = usable.groupBy("set_key").agg(F.min("id").alias("id"))
    distinct = usable.join(classes, ["set_key", "id"], "left_semi").dropDuplicates(["set_key", "id"])
    blocks = cut_lineage(_candidate_blocks(distinct, threshold, sketch_size), "blocks")

    def start():
        return lambda texts: (_lists(list(shingle_sets(texts.to_pylist(), shingle_words))),)

    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(broadcast_if_within(blocks.select(F.col("node").alias("id"), F.col("component").alias("block")),
                                       BROADCAST_ROWS), "id"))
    members = cut_lineage(with_text_columns(texts, "text", "values array<long>", start, keep=["id", "block"])
                          .where(F.size("values") > 0), "members")
    linked = _linked_in_blocks(members, threshold, sketch_size)
    named = (classes.join(linked, F.col("id") == F.col("node"), "left")
             .select("set_key", F.coalesce("component", "id").alias("class_component")))
    component = F.coalesce("class_component", "id")
    return (signed.join(named, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), component).alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
