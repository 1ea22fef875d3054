"""Ranked lexical search against a plain scan of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from typewise.llm import lexical_search
from typewise.llm.lexical_search import K2Treap, rank_documents
from typewise.llm.queries import benchmark_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranking(docs, items, k=10):
    held = [(i, _terms(t)) for i, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in _terms(text)}
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // total if total else 0
            score = sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            scores += [(-score, i)] if score and i is not None else []
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def _found(frame):
    return sorted(map(tuple, frame.collect()))


def test_ranking_equals_a_plain_scan(spark, monkeypatch):
    rng = random.Random(4)
    words = ["Haus", "haus", "der", "die", "Ä1", "x-y", "№", "!", "seven", *(f"w{i}" for i in range(40))]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 30, 400])))) for i in range(150)]
    docs += [(150, None), (None, "der w1"), (151, docs[4][1]), (151, docs[4][1]), (152, "-" * 9), (153, "w1 " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 20])))) for i in range(12)] + [(12, None), (13, "unseen"), (14, "")]
    given = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_ranking(docs, items)
    assert _found(rank_documents(given, asked)) == expected
    # Small trees, few waiting ranges, several passes and cut texts change nothing.
    for name, value in {"TREE_CELLS": 300, "WAITING_ENTRIES": 8, "PASS_BYTES": 900, "_SEGMENT": 64}.items():
        monkeypatch.setattr(lexical_search, name, value)
    assert _found(rank_documents(given, asked)) == expected


def test_treap_finds_the_greatest_weighted_sums():
    rng = np.random.default_rng(1)
    for shape in [(1, 1), (1, 40), (40, 1), (13, 70)]:
        grid = rng.integers(0, 6, shape) * (rng.random(shape) < 0.4)
        rows, columns = np.nonzero(grid)
        if not len(rows):
            continue
        weights = rng.integers(0, 9, shape[0])
        found, sums = K2Treap(rows, columns, grid[rows, columns]).top(np.arange(shape[0]), weights, 5)
        best = sorted((-int(s), c) for c, s in enumerate(weights @ grid) if s)[:5]
        assert [(-int(s), int(c)) for c, s in zip(found, sums)] == best


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id string, text string")
    some = spark.createDataFrame([(1, "a", "word")], none.schema)
    assert rank_documents(none, some).collect() == rank_documents(some, none).collect() == []


def test_query_ranks_every_benchmark_item(spark, odd):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{odd}/{name}.parquet").collect()]
    assert _found(benchmark_search(spark, odd)) == plain_ranking(read("documents", "doc_id"), read("benchmark", "item_id"))
