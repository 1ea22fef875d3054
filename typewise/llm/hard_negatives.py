"""Hard negatives by angular triangle filtering.

For every anchor, its nearest rows of the same label are positives; its hard
negatives are rows of another label that score a little less than a positive.
Each row stores its angles to a few reference directions.  By the triangle
inequality, they bound the angle between an anchor and a row, and with both
lengths their score.  Rows with similar angles lie side by side in windows, and
only windows whose bounds reach what an anchor looks for are scored, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typewise.session import cut_lineage, scratch_path

REFERENCES, WINDOW_ROWS = 12, 256
#: Anchors that are sent to all tasks at once, with one search for each of their positives.
BLOCK_ANCHORS = 4096
#: Rows, picked by a hash, that give the reference directions and first lower limits for what is worth scoring.
SAMPLE_ROWS = 2048


@dataclass
class Searches:
    """What to look for: the ``k`` best scores from ``low`` to ``high`` with rows of the same label, or of another."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


def exact_rows(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector) with integer components floor(scale * x), one row per id.

    Left out are rows without id or label, with a missing vector or component, a
    component that is not finite, and vectors of length 2^31 or more, whose
    scores would not fit in 64 bits.  Of rows that share an id, the one with the
    least label and vector stays.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(F.col("vector"), lambda x: F.floor(scale * x))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector")).dropna()
            .where(F.forall("vector", finite)).withColumn("vector", whole).where(length < 2.0 ** 31)
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))


def _matrix(vectors: Iterable, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    made = np.zeros((len(vectors), width), np.int64)
    for line, v in zip(made, vectors):
        line[:len(v)] = v
    return made


def angles_to(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle between each vector and each reference direction; a right angle for a vector of zeros."""
    length = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return np.arccos(np.clip(vectors / np.where(length, length, 1) @ references.T, -1, 1))


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors of up to ``count`` rows, each as far as possible from those before it."""
    length = np.linalg.norm(vectors.astype(float), axis=1)
    unit = vectors[length > 0] / length[length > 0, None]
    if not len(unit):
        return np.eye(1, vectors.shape[1])
    chosen, nearest = [unit[0]], unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(unit[nearest.argmin()])
        nearest = np.maximum(nearest, unit @ chosen[-1])
    return np.stack(chosen)


def score_bounds(angles: np.ndarray, lengths: np.ndarray, least_angle: np.ndarray, most_angle: np.ndarray,
                 least_length: float, most_length: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of vectors (angles, lengths) with any row of a window, wide enough for rounding.

    With angles a and b to one reference, two vectors are at least |a - b| and at
    most a + b or 2 pi - a - b apart.
    """
    near = np.maximum(0, np.maximum(angles - most_angle, least_angle - angles)).max(axis=1)
    far = np.where(angles + most_angle <= np.pi, angles + most_angle,
                   np.where(angles + least_angle >= np.pi, 2 * np.pi - angles - least_angle, np.pi)).min(axis=1)
    high, low = np.cos(near), np.cos(np.maximum(far, near))
    room = 1 + 1e-6 * lengths * most_length
    return (lengths * low * np.where(low > 0, least_length, most_length) - room,
            lengths * high * np.where(high > 0, most_length, least_length) + room)


def _best(search: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k greatest scores of each search, ties to the smaller id."""
    order = np.lexsort((ids, -scores, search))
    first = np.flatnonzero(np.diff(search[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return order[rank < k]


def find_best(searches: Searches, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, angles: np.ndarray,
              least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(search, id, score) of the best rows of each search.

    ``least`` holds the least score that is worth finding for each search; it is
    raised in place as better ones are found.
    """
    search, seen, scores = (np.empty(0, np.int64) for _ in range(3))
    lengths, own = (np.linalg.norm(v.astype(float), axis=1) for v in (vectors, searches.vectors))
    # Products and partial sums stay whole numbers as floats, unless vectors are very long.
    kind = float if own.max(initial=0) * lengths.max(initial=0) < 2 ** 52 else np.int64
    asked, rows = searches.vectors.astype(kind), vectors.astype(kind)
    for at in range(0, len(ids), WINDOW_ROWS):
        w = slice(at, at + WINDOW_ROWS)
        low, high = score_bounds(searches.angles, own, angles[w].min(axis=0), angles[w].max(axis=0), lengths[w].min(), lengths[w].max())
        reached = (high >= np.maximum(searches.low, least)) & (low <= searches.high)
        if searches.same_label:
            reached &= (searches.labels >= labels[w].min()) & (searches.labels <= labels[w].max())
        elif labels[w].min() == labels[w].max():
            reached &= searches.labels != labels[at]
        opened = np.flatnonzero(reached)
        exact = (asked[opened] @ rows[w].T).astype(np.int64)
        fits = ((searches.labels[opened, None] == labels[w]) == searches.same_label) & (searches.ids[opened, None] != ids[w])
        fits &= (exact >= np.maximum(searches.low, least)[opened, None]) & (exact <= searches.high[opened, None])
        i, j = np.nonzero(fits)
        if len(i):
            search, seen, scores = np.append(search, opened[i]), np.append(seen, ids[w][j]), np.append(scores, exact[i, j])
            best = _best(search, scores, seen, searches.k)
            search, seen, scores = search[best], seen[best], scores[best]
            full = np.flatnonzero(np.bincount(search, minlength=len(least)) == searches.k)
            last = np.searchsorted(search, full, side="right") - 1
            least[full] = np.maximum(least[full], scores[last])
    return search, seen, scores


def _run(table: DataFrame, searches: Searches, sample: pd.DataFrame, width: int) -> DataFrame:
    """(search, id, score, rank) of the best rows of the whole table for each search."""
    least = np.full(len(searches.ids), np.iinfo(np.int64).min)
    if len(sample):
        find_best(searches, *_arrays(sample, width), least)
    sent = table.sparkSession.sparkContext.broadcast((searches, least))

    def look(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searches, least = sent.value[0], sent.value[1].copy()
        for frame in frames:
            if len(frame):
                yield pd.DataFrame(dict(zip(("search", "id", "score"), find_best(searches, *_arrays(frame, width), least))))

    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return (table.mapInPandas(look, "search long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= searches.k))


def _arrays(frame: pd.DataFrame, width: int) -> tuple[np.ndarray, ...]:
    return frame["id"].to_numpy(), frame["label"].to_numpy(), _matrix(frame["vector"], width), np.stack(frame["angles"].to_list())


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: int = 256, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """Hard negatives of each anchor and each of its positives, by exact integer inner products.

    ``is_anchor`` is a condition on ``id``.  Components count as floor(scale * x).
    An anchor's positives are the ``positives`` best other rows of its label.  For
    each of them, the ``negatives`` best rows of other labels are returned whose
    score is ``least_percent`` to ``most_percent`` of the positive's, as anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Ties go to the smaller id.  A positive that scores below 0 has no negatives.
    ``exact_rows`` says which rows take part; vectors shorter than others count
    as if they ended in zeros.

    Anchors are searched in blocks of bounded size, each against the whole table
    where it lies; only what may still be among the best is shuffled.
    """
    spark = rows.sparkSession
    given = cut_lineage(exact_rows(rows, id_col, label_col, vector_col, scale), "exact_vectors")
    size = given.agg(F.max(F.size("vector")).alias("width"), F.count(F.when(is_anchor, 1)).alias("anchors")).first()
    width = max(size.width or 0, 1)
    sample = given.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    references = far_apart(_matrix(sample["vector"], width), REFERENCES)

    def add_angles(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            angles = angles_to(_matrix(frame["vector"], width), references)
            nearest = angles.argmin(axis=1)
            yield frame.assign(angles=list(angles), nearest=nearest, angle=angles[np.arange(len(angles)), nearest])

    columns = "id long, label long, vector array<long>, angles array<double>"
    table = cut_lineage(given.mapInPandas(add_angles, f"{columns}, nearest int, angle double")
                        .sortWithinPartitions("label", "nearest", "angle").drop("nearest", "angle"), "vector_angles")
    sample["angles"] = list(angles_to(_matrix(sample["vector"], width), references))
    path, blocks = scratch_path(spark, "hard_negatives"), math.ceil(size.anchors / BLOCK_ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        anchors = table.where(is_anchor & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).orderBy("id").toPandas()
        if not len(anchors):
            continue
        ids, labels, vectors, angles = _arrays(anchors, width)
        any_score = np.iinfo(np.int64)
        wanted = Searches(ids, labels, vectors, angles, np.full(len(ids), any_score.min), np.full(len(ids), any_score.max), True, positives)
        near = _run(table, wanted, sample, width).orderBy("search", "rank").toPandas()  # at most ``positives`` rows an anchor
        near["low"] = -(-least_percent * near["score"] // 100)
        near["high"] = most_percent * near["score"] // 100
        near = near[near["low"] <= near["high"]].reset_index(drop=True)
        if not len(near):
            continue
        at = near["search"].to_numpy()
        hard = _run(table, Searches(ids[at], labels[at], vectors[at], angles[at], near["low"].to_numpy(), near["high"].to_numpy(),
                                    False, negatives), sample, width)
        asked = spark.createDataFrame(pd.DataFrame({"search": near.index, "anchor_id": ids[at], "positive_id": near["id"],
                                                    "positive_score": near["score"]}))
        (hard.join(asked, "search")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)
