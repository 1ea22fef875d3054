"""Ranked lexical search with a K2-treap over the grid of terms and documents.

A grid cell holds the impact of a term in a document.  The K2-treap is a
quadtree over the grid that leaves out empty quarters and stores in every node
the greatest impact below it.  A query descends the paths of all its terms
together over ever smaller ranges of documents, the most promising range first;
the weighted maxima bound what any document of a range can score, so most
ranges are never opened and the results are still exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.llm.text_columns import with_text_columns
from typewise.session import cut_lineage

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_SEGMENT = 1 << 20
#: Bytes of the terms of items that are searched in one pass over the documents.
PASS_BYTES = 16 << 20
#: Grid cells that one tree holds, and table entries that a search keeps waiting.
TREE_CELLS, WAITING_ENTRIES = 2_000_000, 16_000_000


def _segments(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of bounded size, cut between terms."""
    at = 0
    while len(text) - at > _SEGMENT and (end := text.find(b" ", at + _SEGMENT)) >= 0:
        yield text[at:end]
        at = end
    yield text[at:]


def count_terms(text: str | bytes | None) -> Counter:
    """How often each term occurs in a whole text."""
    counts: Counter = Counter()
    raw = text.encode() if isinstance(text, str) else text or b""
    for part in _segments(raw.translate(_TERM_BYTES)):
        counts.update(part.split())
    return counts


class K2Treap:
    """Impacts of (row, column) cells; ``top`` finds the columns with the greatest weighted sums over some rows."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        """Every cell is given once, with an impact above 0."""
        self.height = max(int(rows.max(initial=0)), int(columns.max(initial=0))).bit_length()
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            code |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(code)
        code, greatest = code[order], impacts[order].astype(np.int32)
        levels = [(np.zeros(len(code), np.int32), np.zeros(len(code), np.uint8), greatest)]
        for _ in range(self.height):
            first = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            quarters = np.bitwise_or.reduceat(np.uint8(1) << (code & 3).astype(np.uint8), first) if len(first) else np.empty(0, np.uint8)
            greatest = np.maximum.reduceat(greatest, first) if len(first) else greatest
            code = code[first] >> 2
            levels.append((first.astype(np.int32), quarters, greatest))
        # Node 0 stands for all empty quarters; then come the levels, the single cells first.
        starts = np.cumsum([1, *(len(greatest) for _, _, greatest in levels)])
        self.first = np.concatenate([[0], levels[0][0], *(f + starts[i] for i, (f, _, _) in enumerate(levels[1:]))]).astype(np.int32)
        self.quarters = np.concatenate([np.zeros(1, np.uint8), *(q for _, q, _ in levels)])
        self.greatest = np.concatenate([np.zeros(1, np.int32), *(g for _, _, g in levels)])
        self.root = len(self.first) - 1

    #: Place of each existing quarter among a node's children, by the node's quarters and the one asked for.
    _place = np.array([[bin(held & (1 << q) - 1).count("1") if held >> q & 1 else -1 for q in range(4)] for held in range(16)], np.int8)

    def _child(self, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        place = self._place[self.quarters[nodes], quarter]
        return np.where(place >= 0, self.first[nodes] + place, 0)

    def top(self, rows: np.ndarray, weights: np.ndarray, k: int, above: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Columns and sums of the k greatest sums over ``above``, greatest first, ties to the smaller column.

        A sum that equals the k-th is among the results only if its column is smaller.
        """
        scores, columns = np.empty(0, np.int64), np.empty(0, np.int64)
        nodes = np.full((1, len(rows)), self.root, np.int32)
        bounds, levels, starts = np.array([int(weights.sum()) * int(self.greatest[-1])]), np.array([self.height]), np.array([0])
        at_once, most = max(1, (1 << 15) // len(rows)), max(1, WAITING_ENTRIES // len(rows))
        least = above + 1
        while len(bounds):
            # The most promising ranges; with too many waiting, the smallest ones, so that the queue shrinks.
            urgency = bounds if len(bounds) <= most else -levels
            chosen = np.argpartition(-urgency, at_once - 1)[:at_once] if len(bounds) > at_once else np.arange(len(bounds))
            left = np.ones(len(bounds), bool)
            left[chosen] = False
            opened, level, start = nodes[chosen], levels[chosen], starts[chosen]
            nodes, bounds, levels, starts = nodes[left], bounds[left], levels[left], starts[left]
            if self.height:
                row_bit = (rows >> (level - 1)[:, None] & 1) * 2
                opened = np.concatenate([self._child(opened, row_bit), self._child(opened, row_bit + 1)])
                start = np.concatenate([start, start + (1 << level - 1)])
                level = np.concatenate([level, level]) - 1
            bound = self.greatest[opened].astype(np.int64) @ weights
            single = level == 0
            if (found := single & (bound >= least)).any():
                scores, columns = np.concatenate([scores, bound[found]]), np.concatenate([columns, start[found]])
                best = np.lexsort((columns, -scores))[:k]
                scores, columns = scores[best], columns[best]
                if len(scores) == k:
                    least = max(least, int(scores[-1]))
                    stay = bounds >= least
                    nodes, bounds, levels, starts = nodes[stay], bounds[stay], levels[stay], starts[stay]
            wait = ~single & (bound >= least)
            nodes, bounds = np.concatenate([nodes, opened[wait]]), np.concatenate([bounds, bound[wait]])
            levels, starts = np.concatenate([levels, level[wait]]), np.concatenate([starts, start[wait]])
        return columns, scores


@dataclass
class Query:
    """One item: rows of the grid and their weights."""

    item: int
    rows: np.ndarray
    weights: np.ndarray


def term_weight(documents: int, frequency: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency + 1)))


def _passes(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items and their terms, in groups of bounded size."""
    group, size = [], 0
    for item in items.select(id_col, text_col).toLocalIterator():
        terms = sorted(count_terms(item[1]))
        size += sum(map(len, terms)) + 64 * len(terms)
        if group and size > PASS_BYTES:
            yield group
            group, size = [], 0
        group.append((item[0], terms))
    yield group


def _count_documents(docs: DataFrame, terms: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, terms_in_all, found, times) of each document: its length, and which of ``terms`` it holds how often."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def start():
        rows = sent.value

        def compute(texts: pa.Array):
            length, ends, found, times = [], [0], [], []
            for text in texts.cast(pa.binary()).to_pylist():
                counts = count_terms(text)
                length.append(sum(counts.values()))
                held = counts.keys() & rows.keys()
                found += map(rows.__getitem__, held)
                times += map(counts.__getitem__, held)
                ends.append(len(found))
            return (pa.array(length, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int64())))
        return compute

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return with_text_columns(source, "text", "terms_in_all long, found array<int>, times array<long>", start, keep=["id"])


def _flat(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def _search(counted: DataFrame, queries: list[Query], k: int) -> DataFrame:
    """The k best documents of every query among those of each task, as (item, id, score)."""
    sent = counted.sparkSession.sparkContext.broadcast(queries)
    names = ["item", "id", "score"]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        best = {q.item: (np.empty(0, np.int64), np.empty(0, np.int64)) for q in queries}
        for ids, rows, columns, impacts in _grids(batches):
            tree = K2Treap(rows, columns, impacts)
            for q in queries:
                seen, scores = best[q.item]
                # Equal scores may still win by their id, so only lesser ones are left out.
                found, new = tree.top(q.rows, q.weights, k, int(scores[-1]) - 1 if len(scores) == k else 0)
                seen, scores = np.concatenate([seen, ids[found]]), np.concatenate([scores, new])
                first = np.lexsort((seen, -scores))[:k]
                best[q.item] = seen[first], scores[first]
        for item, (seen, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), item, np.int64)), pa.array(seen), pa.array(scores)], names=names)

    return counted.mapInArrow(search, "item long, id long, score long")


def _grids(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Document ids in ascending order, and the cells (row, column, impact) of their grid, for groups of bounded size."""
    waiting, cells = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            waiting.append(part)
            cells += len(part.column(1).flatten())
            if cells >= TREE_CELLS:
                yield _grid(waiting)
                waiting, cells = [], 0
    if cells:
        yield _grid(waiting)


def _grid(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(parts).combine_chunks().sort_by("id")
    ids, found, impacts = (table.column(i).combine_chunks() for i in range(3))
    columns = np.repeat(np.arange(len(ids)), np.diff(found.offsets.to_numpy()))
    return ids.to_numpy(), _flat(found).astype(np.int64), columns, _flat(impacts)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id and score.

    With N documents that hold terms, L terms in them, and df documents that hold
    a term, the term weighs w = floor(1000 ln((2N + 2) / (2df + 1))).  A document of
    n terms has m = 10 + 90nN div L and scores w (10^9 tf div (1000 tf + 8m)) for
    each different term of the item that it holds tf times.  Equal scores are
    ranked by id.  Documents that score 0 are not listed, so items without terms
    have no rows.  Rows without an id count in N, L and df, but are not listed;
    rows that share an id are ranked one by one, and so are repeated items.

    Items are searched in passes of bounded size; a pass reads the texts once and
    then only the counts of the terms that its items hold.
    """
    spark = docs.sparkSession
    schema = f"{item_col} {items.schema[item_col].dataType.simpleString()}"
    results = []
    for group in _passes(items, item_col, item_text_col):
        rows = {t: i for i, t in enumerate(sorted({t for _, terms in group for t in terms}))}
        counted = cut_lineage(_count_documents(docs, rows, id_col, text_col), "term_counts")
        size = counted.where("terms_in_all > 0").agg(F.count("*").alias("n"), F.sum("terms_in_all").alias("all")).first()
        frequency = dict(counted.select(F.explode("found").alias("row")).groupBy("row").count().collect())  # one row a term of the pass
        weight = np.array([term_weight(size.n, frequency.get(i, 0)) for i in range(len(rows))], np.int64)
        queries = []
        for at, (_, terms) in enumerate(group):
            held = np.array([rows[t] for t in terms if rows[t] in frequency], np.int64)
            if len(held):
                queries.append(Query(at, held, weight[held]))
        length = F.lit(10) + F.expr(f"(90 * terms_in_all * {size.n}L) div {size.all or 1}L")
        impact = F.transform("times", lambda tf: F.call_function("div", 1_000_000_000 * tf, 1000 * tf + 8 * F.col("length")))
        impacts = (counted.where("id is not null and size(found) > 0").withColumn("length", length)
                   .select("id", "found", impact.alias("impacts")))
        names = spark.createDataFrame([(at, item) for at, (item, _) in enumerate(group)], f"item long, {schema}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        best = _search(impacts, queries, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results.append(best.join(names, "item").select(item_col, "rank", F.col("id").alias(id_col), "score"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
