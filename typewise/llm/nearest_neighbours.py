"""Approximate nearest neighbours with a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample and splits the space until its leaves
are small; every vector belongs to one leaf.  A query keeps the branches that it
has seen in a priority queue, descends from the most promising one, and visits
leaf after leaf.  How many leaves it visits is calibrated: on a sample of the
queries, compared with all rows exactly, widening stops once recall is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.session import cut_lineage

#: Vectors that one side of a comparison task holds.
PART_ROWS = 4096
BRANCHES = 8


class KMeansTree:
    """Centres of a k-means tree; node 0 is the root, leaves are numbered in order of creation."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, seed: int = 7):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(sample, max(2, leaf_rows), np.random.default_rng(seed))

    def _grow(self, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> int:
        node = len(self.children)
        self.children.append([])
        self.leaf.append(-1)
        self.centres.append(rows.mean(axis=0) if len(rows) else np.zeros(rows.shape[1]))
        part = self._split(rows, rng) if len(rows) > leaf_rows else None
        if part is None:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        else:
            self.children[node] = [self._grow(rows[part == k], leaf_rows, rng) for k in np.unique(part)]
        return node

    @staticmethod
    def _split(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray | None:
        centres = rows[rng.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
        for _ in range(8):
            part = _nearest(rows, centres)
            centres = np.stack([rows[part == k].mean(axis=0) if (part == k).any() else c for k, c in enumerate(centres)])
        part = _nearest(rows, centres)
        return part if part.min() < part.max() else None  # equal rows stay together

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each row: down the tree, always to the nearest centre."""
        found, waiting = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            if not self.children[node]:
                found[at] = self.leaf[node]
            elif len(at):
                part = _nearest(rows[at], np.stack([self.centres[c] for c in self.children[node]]))
                waiting += [(child, at[part == k]) for k, child in enumerate(self.children[node])]
        return found

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search, by inner product with the centres."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-float(query @ self.centres[child]), child))
            else:
                yield self.leaf[node]


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(rows @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k rows of largest inner product for each query, its own id apart; ties to the smaller id."""
    q, r = np.stack(queries["vector"].to_list()), np.stack(rows["vector"].to_list())
    ids, own = rows["id"].to_numpy(), queries["id"].to_numpy()
    found = []
    for at in range(0, len(q), 256):
        scores = np.einsum("qd,rd->qr", q[at:at + 256], r)  # one order of summation for every pair, so ties are exact
        for i, line in enumerate(scores, at):
            line[ids == own[i]] = -np.inf
            line = np.where(np.isnan(line), -np.inf, line)
            keep = np.flatnonzero(line >= np.partition(line, -k)[-k]) if len(line) > k else np.arange(len(line))
            keep = keep[line[keep] > -np.inf]
            keep = keep[np.lexsort((ids[keep], -line[keep]))][:k]
            found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[keep], "score": line[keep]}))
    return pd.concat(found, ignore_index=True)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows with an id and a non-zero vector of finite numbers, one row per id.

    Vectors of another length than most of the table's take no part either.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where("id is not null and vector is not null")
            .where(F.forall("vector", number) & F.exists("vector", lambda x: x != 0)))
    usual = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return good.where(F.size("vector") == (usual.length if usual else 0)).dropDuplicates(["id"])


def _calibrated_visits(tree: KMeansTree, vectors: DataFrame, chosen: pd.DataFrame, k: int, recall: float) -> int:
    """Fewest leaves to visit so that the chosen queries find a share ``recall`` of their true neighbours."""
    sent = vectors.sparkSession.sparkContext.broadcast((tree, chosen))

    def exact(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, chosen = sent.value
        for rows in frames:
            best = _best(chosen, rows, k)
            leaf = pd.Series(tree.assign(np.stack(rows["vector"].to_list())), index=rows["id"])
            yield best.assign(leaf=leaf[best["vec_id"]].to_numpy())

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (vectors.select("id", "vector").mapInPandas(exact, "query_id long, vec_id long, score double, leaf long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "leaf").toPandas())
    place = {q: {leaf: n for n, leaf in enumerate(tree.visit(v), 1)} for q, v in zip(chosen["id"], chosen["vector"])}
    needed = np.sort([place[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"])])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1


def nearest_neighbours(rows: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       recall: float = 0.97, sample_rows: int = 20_000, leaf_rows: int = 64,
                       calibration_queries: int = 200) -> DataFrame:
    """The ``k`` nearest other rows of each query row, by inner product in double precision.

    ``is_query`` is a condition on ``id``.  Returns query_id, rank (from 1), vec_id
    and score, nearest first, ties to the smaller id.  The tree is fitted on at
    most ``sample_rows`` rows picked by a hash, and all rows are indexed.
    ``recall`` is reached on at most ``calibration_queries`` queries picked the
    same way.  Rows that ``usable_vectors`` leaves out are neither found nor
    asked for; with a single usable row, or none, the result is empty.  Rows
    repeated with one id count once.
    """
    vectors = cut_lineage(usable_vectors(rows, id_col, vector_col), "vectors")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return rows.sparkSession.createDataFrame([], schema)
    tree = KMeansTree(np.stack(sample["vector"].to_list()), leaf_rows)
    chosen = vectors.where(is_query).orderBy(F.xxhash64("id"), "id").limit(calibration_queries).toPandas()
    visits = _calibrated_visits(tree, vectors, chosen, k, recall) if len(chosen) else 1
    sent = rows.sparkSession.sparkContext.broadcast(tree)

    def to_leaf(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(leaf=sent.value.assign(np.stack(frame["vector"].to_list())) if len(frame) else [])

    def to_visits(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaves = [[leaf for leaf, _ in zip(sent.value.visit(v), range(visits))] for v in frame["vector"]]
            yield frame.assign(leaf=leaves)

    # Leaves and the queries that visit them are compared in parts of bounded size, however full a leaf is.
    indexed = cut_lineage(vectors.mapInPandas(to_leaf, "id long, vector array<double>, leaf long"), "leaves")
    asked = cut_lineage(vectors.where(is_query).mapInPandas(to_visits, "id long, vector array<double>, leaf array<long>")
                        .withColumn("leaf", F.explode("leaf")), "visits")

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
        return (df.join(parts(indexed, "row_parts"), "leaf").join(parts(asked, "query_parts"), "leaf")
                .withColumn(own, F.pmod(F.xxhash64("id"), f"{own}s").cast("int")).withColumn(other, every)
                .select("leaf", "row_part", "query_part", "id", "vector").toDF("leaf", "row_part", "query_part", "id", "vector"))

    def compare(queries: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(near):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(queries, near, k)

    keys = ("leaf", "row_part", "query_part")
    found = (dealt(asked, "query_part", "row_part").groupBy(*keys).cogroup(dealt(indexed, "row_part", "query_part").groupBy(*keys))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
