"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

Patterns are all windows of consecutive benchmark words.  Reading a document,
the last two words under the search window say how far it can move without
missing a pattern (for most pairs almost a whole window); where it cannot
move, the same two words select a bucket of patterns, and comparing the words
decides.
"""

from __future__ import annotations

import uuid
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typewise.llm.text_columns import with_text_columns, worker_cache

#: Benchmark text that one pass over the documents searches for; more text means more passes.
PASS_BYTES = 16 << 20
_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
               for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, ASCII letters and all characters beyond ASCII."""
    return text.translate(_WORDS).split()


class WordPatterns:
    """Wu-Manber tables for the word sequences of one length in a list of texts, kept in flat arrays.

    A pattern is a slice of the texts, whose words are joined by single spaces.
    Shifts are stored by a hash of the last two words: where two pairs share a
    place the smaller shift holds, so the search may stop in vain but passes over
    nothing.  Patterns are sorted by bucket (the same hash) and then by a hash of
    all their words, and every occurrence is confirmed on the words themselves.
    """

    def __init__(self, length: int, texts: Sequence[list[bytes]], items: Sequence[int]):
        self.length, self.block = length, min(2, length)
        self.widest = length - self.block + 1
        self.mask = (1 << max(8, (8 * sum(map(len, texts))).bit_length())) - 1
        self.shift = bytearray([min(self.widest, 255)]) * (self.mask + 1)
        self.text = b" ".join(b" ".join(words) for words in texts)
        keys, starts, ends, owners, at = array("Q"), array("I"), array("I"), array("I"), 0
        for words, item in zip(texts, items, strict=True):
            size = len(words)
            for last in range(self.block, size + 1):
                # With enough words before it, the pair ends a pattern; else the first pattern goes on behind it.
                place = self._place(words, last)
                self.shift[place] = min(self.shift[place], max(0, length - last))
            offsets = list(accumulate(map(len, words), lambda so_far, n: so_far + n + 1, initial=at))
            for first in range(size - length + 1):
                start, end = offsets[first], offsets[first + length] - 1
                keys.append(self._key(self._place(words, first + length), self.text[start:end]))
                starts.append(start)
                ends.append(end)
                owners.append(item)
            at = offsets[-1]
        order = np.argsort(np.frombuffer(keys, np.uint64), kind="stable")
        self.keys = array("Q", np.frombuffer(keys, np.uint64)[order].tobytes())
        self.starts, self.ends, self.owners = (np.frombuffer(a, np.uint32)[order] for a in (starts, ends, owners))

    def _place(self, words: Sequence[bytes], end: int) -> int:
        return hash(tuple(words[end - self.block:end])) & self.mask

    @staticmethod
    def _key(place: int, pattern: bytes) -> int:
        return place << 32 | hash(pattern) & 0xFFFFFFFF

    def _items(self, place: int, pattern: bytes) -> list[int]:
        key = self._key(place, pattern)
        at, found = bisect_left(self.keys, key), []
        while at < len(self.keys) and self.keys[at] == key:
            if self.text[self.starts[at]:self.ends[at]] == pattern and self.owners[at] not in found[-1:]:
                found.append(int(self.owners[at]))
            at += 1
        return found

    def find(self, words: Sequence[bytes]) -> Iterator[tuple[int, list[int]]]:
        """(position of the first word, items) of every occurrence."""
        end, total, block, shift, mask = self.length, len(words), self.block, self.shift, self.mask
        while end <= total:
            place = hash(tuple(words[end - block:end])) & mask
            move = shift[place]
            if not move:
                items = self._items(place, b" ".join(words[end - self.length:end]))
                if items:
                    yield end - self.length, items
                move = 1
            end += move


def item_patterns(texts: Iterable[str | None], window: int) -> list[WordPatterns]:
    """Tables for the windows of all items; an item of fewer words is one window of its own length."""
    known: dict[bytes, bytes] = {}  # one object for each different word
    by_length: dict[int, tuple[list, list]] = defaultdict(lambda: ([], []))
    for item, text in enumerate(texts):
        words = [known.setdefault(w, w) for w in split_words((text or "").encode())]
        if words:
            sequences, items = by_length[min(window, len(words))]
            sequences.append(words)
            items.append(item)
    return [WordPatterns(length, sequences, items) for length, (sequences, items) in by_length.items()]


def merged_spans(occurrences: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    spans: list[list[int]] = []
    for start, end in sorted(occurrences):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [tuple(s) for s in spans]


def covered(spans: Column) -> Column:
    """Number of words inside spans (start, end) that may overlap."""
    step = lambda so_far, span: F.struct(
        F.greatest(so_far["end"], span["end"]).alias("end"),
        (so_far["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(so_far["end"], span["start"]))).alias("words"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), step,
                       lambda so_far: so_far["words"].cast("long"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with n_words, passages (word spans shared with the benchmark) and leaked_items (ids as strings).

    A passage is an occurrence of ``window`` consecutive words of an item, or of
    a whole item that is shorter; overlapping occurrences form one span (start,
    end).  The benchmark is searched for in passes of at most ``PASS_BYTES`` of
    its text, so its size is no limit; documents are never shuffled.  Null or
    empty texts have no words and no passages; items without words or without an
    id match nothing; rows repeated in either table change no result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found, benchmark_name = docs, uuid.uuid4().hex
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).distinct().orderBy("item", "text").collect()
        sent = spark.sparkContext.broadcast([tuple(r) for r in part])

        def start(sent=sent, name=f"{benchmark_name} {k}"):
            names, tables = worker_cache.get(name, lambda: ([item for item, _ in sent.value],
                                                            item_patterns((text for _, text in sent.value), window)))

            def compute(texts: pa.Array):
                counts, spans, leaked = [], [], []
                for text in texts.cast(pa.binary()).to_pylist():
                    words = split_words(text or b"")
                    hits = [(at, at + t.length, items) for t in tables for at, items in t.find(words)]
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in merged_spans((a, b) for a, b, _ in hits)])
                    leaked.append(sorted({names[i] for _, _, items in hits for i in items}))
                return counts, spans, leaked
            return compute

        found = with_text_columns(found, text_col, f"n_words long, _passages_{k} array<struct<start:int,end:int>>, "
                                  f"_items_{k} array<string>", start)
    gathered = lambda name: F.flatten(F.array(*(F.col(f"_{name}_{k}") for k in range(passes))))
    return found.select(*(c for c in docs.columns if c not in ("n_words", "passages", "leaked_items")), "n_words",
                        gathered("passages").alias("passages"),
                        F.array_sort(F.array_distinct(gathered("items"))).alias("leaked_items"))
