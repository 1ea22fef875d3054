"""Byte-level BPE that cuts each piece of text at forced boundaries.

Two bytes that stand next to each other in no token can never be joined.  So the
border between them is certain before any merge is tried: a piece is cut at all
such borders, each fragment is encoded by itself, and the results are put in a
row.  Fragments are short and need nothing from each other, so thousands of them
are merged at once with array operations.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typewise.llm.text_columns import text_values, with_text_columns

#: How byte-level tokenizer files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a task remembers, at about 0.2 kB each.
REMEMBERED = 600_000
#: Longest fragment, in bytes, that is merged in a table together with others; longer pieces are not remembered.
SIDE_BY_SIDE = 48
#: Characters of a text that are split at once; a longer text is read in segments cut before white space.
SEGMENT = 1 << 20


@dataclass(frozen=True)
class MergeVocabulary:
    """Tokens by id, merges of two ids as {left << 32 | right: (order, joined id)}, and special tokens as {text: id}."""

    tokens: dict[int, bytes]
    merges: dict[int, tuple[int, int]]
    special: dict[str, int]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in tokenizer files: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_tokenizer(path: str) -> MergeVocabulary:
    """The vocabulary of a byte-level BPE tokenizer file (JSON).

    Truncation and padding are not applied.  Raises ``ValueError`` for files
    whose results this module would not reproduce.
    """
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    model, before = found["model"], found.get("pre_tokenizer") or {}
    plain = not any(model.get(o) for o in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    if (model.get("type", "BPE") != "BPE" or not plain or found.get("normalizer") or before.get("type") != "ByteLevel"
            or before.get("add_prefix_space") or not before.get("use_regex", True)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    added = found.get("added_tokens") or []
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    letters, ids = byte_letters(), model["vocab"]
    if missing := [c for c in letters if c not in ids]:
        raise ValueError(f"{path} has no token for {len(missing)} single bytes")
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    special = {t["content"]: t["id"] for t in added}
    tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in special}
    return MergeVocabulary(tokens | {i: t.encode() for t, i in special.items()},
                           {ids[a] << 32 | ids[b]: (order, ids[a + b]) for order, (a, b) in enumerate(pairs)}, special)


class FragmentMerger:
    """Encodes many pieces at once: cut at forced boundaries, then merged side by side in arrays."""

    def __init__(self, vocabulary: MergeVocabulary):
        plain = {i: t for i, t in vocabulary.tokens.items() if i not in vocabulary.special.values()}
        self.single = np.zeros(256, np.int64)
        #: Whether any token holds two given bytes side by side.
        self.joinable = np.zeros((256, 256), bool)
        for i, token in plain.items():
            if len(token) == 1:
                self.single[token[0]] = i
            held = np.frombuffer(token, np.uint8)
            self.joinable[held[:-1], held[1:]] = True
        self.merges = vocabulary.merges
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.orders = np.array([self.merges[p][0] for p in self.pairs.tolist()], np.int64)
        #: The id that each merge makes, by its order; one past the last merge stands for none.
        self.none = int(self.orders.max(initial=-1)) + 1
        self.made = np.zeros(self.none + 1, np.int64)
        self.made[self.orders] = [self.merges[p][1] for p in self.pairs.tolist()]

    def cuts(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where fragments begin in ``raw``: at ``starts``, and between two bytes that no token holds side by side."""
        first = np.zeros(len(raw), bool)
        first[1:] = ~self.joinable[raw[:-1], raw[1:]]
        first[starts] = True
        return np.flatnonzero(first)

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each (non-empty) piece as the bytes of 32-bit numbers."""
        encoded = [p.encode() for p in pieces]
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum([len(e) for e in encoded])
        starts = self.cuts(raw, np.concatenate([[0], ends[:-1]]))
        # Ids are written over the bytes that they stand for, so all stay in place; -1 marks what was joined away.
        ids = np.full(len(raw), -1, np.int32)
        lengths = np.diff(starts, append=len(raw))
        for at in np.flatnonzero(lengths > SIDE_BY_SIDE):
            merged = self.merge_long(self.single[raw[starts[at]:starts[at] + lengths[at]]].tolist())
            ids[starts[at]:starts[at] + len(merged)] = merged
        self._merge_short(raw, starts, lengths, ids)
        kept = ids >= 0
        bounds = np.concatenate([[0], np.cumsum(kept)[ends - 1]]) * 4
        packed = ids[kept].tobytes()
        return [packed[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    def _order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Order of the merge of two ids; ``none`` if there is no such merge."""
        if not len(self.pairs):
            return np.full(left.shape, self.none)
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.orders[at], self.none)

    def _merge_short(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Merge all short fragments, the longest first.

        A row of a table holds one fragment.  Every round makes one merge in each
        row, the earliest and then the leftmost, so rows lose one column together
        and are joined by the fragments that were that short from the start.
        """
        widest = int(lengths[lengths <= SIDE_BY_SIDE].max(initial=0))
        home, table, order = np.empty(0, np.int64), np.empty((0, widest), np.int64), np.empty((0, widest - 1), np.int64)
        for width in range(widest, 0, -1):
            new = starts[lengths == width]
            bytes_ = self.single[raw[new[:, None] + np.arange(width)]]
            home, table = np.concatenate([home, new]), np.concatenate([table, bytes_])
            order = np.concatenate([order, self._order(bytes_[:, :-1], bytes_[:, 1:])])
            if width == 1:
                break
            at = order.argmin(axis=1)
            rank = order[np.arange(len(at)), at]
            done = rank == self.none
            ids[home[done, None] + np.arange(width)] = table[done]
            home, table, order, at, rank = (x[~done] for x in (home, table, order, at, rank))
            rows, columns = np.arange(len(at)), np.arange(width - 1)
            table = np.take_along_axis(table, columns + (columns > at[:, None]), axis=1)
            table[rows, at] = self.made[rank]
            order = np.take_along_axis(order, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            for left in (at - 1, at):
                has = (left >= 0) & (left < width - 2)
                order[rows[has], left[has]] = self._order(table[rows[has], left[has]], table[rows[has], left[has] + 1])
        ids[home] = table[:, 0]

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same for one fragment of any length, with a queue of its possible merges."""
        merges, end = self.merges, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(found[0], at) for at in range(end - 1) if (found := merges.get(ids[at] << 32 | ids[at + 1]))]
        heapq.heapify(waiting)
        while waiting:
            order, at = heapq.heappop(waiting)
            right = after[at]
            if ids[at] < 0 or right == end or (found := merges.get(ids[at] << 32 | ids[right])) is None or found[0] != order:
                continue  # one of the two has been joined with another neighbour since
            ids[at], ids[right], after[at] = found[1], -1, after[right]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end and (found := merges.get(ids[left] << 32 | ids[after[left]])):
                    heapq.heappush(waiting, (found[0], left))
        return [i for i in ids if i >= 0]


class TextEncoder:
    """Encodes whole texts and remembers the pieces seen."""

    _pause = regex.compile(r"\S\s")

    def __init__(self, vocabulary: MergeVocabulary, remembered: int = REMEMBERED):
        self.merger, self.remembered, self.split = FragmentMerger(vocabulary), remembered, regex.compile(SPLIT_PATTERN)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.special = {text: array("i", [i]).tobytes() for text, i in vocabulary.special.items()}
        self.known = dict(self.special)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as the bytes of 32-bit numbers."""
        if len(texts) == 1 and len(texts[0]) > SEGMENT:
            return [b"".join(self._encode([part])[0] for part in self._segments(texts[0]))]
        return self._encode(texts)

    def _segments(self, text: str) -> Iterator[str]:
        """Parts of a long text that are encoded one by one; cuts before white space and at special tokens change nothing."""
        for part in self.marks.split(text) if self.marks else [text]:
            at = 0
            while len(part) - at > SEGMENT and (stop := self._pause.search(part, at + SEGMENT)):
                yield part[at:stop.start() + 1]
                at = stop.start() + 1
            yield part[at:]

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [self._pieces(t, self.split.findall) for t in texts]
        seen = set(chain.from_iterable(split))
        # Characters that this Python does not know yet may be letters to the pattern, but not to the tokenizers library.
        if unsettled := {c for c in set("".join(p for p in seen.difference(self.known) if not p.isascii())) if category(c) == "Cn"}:
            split = [pieces if unsettled.isdisjoint(t) else self._pieces(t, _library_pieces) for t, pieces in zip(texts, split)]
            seen = set(chain.from_iterable(split))
        missing = seen.difference(self.known)
        if len(self.known) + len(missing) > self.remembered:
            self.known = dict(self.special)
            missing = seen.difference(self.known)
        self.known.update(zip(missing, self.merger.encode(list(missing))) if missing else ())
        encoded = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in missing:
            if len(piece) > SIDE_BY_SIDE or not unsettled.isdisjoint(piece):
                del self.known[piece]
        return encoded

    def _pieces(self, text: str, split: Callable[[str], list[str]]) -> list[str]:
        if not any(mark in text for mark in self.special):
            return split(text)
        return [p for i, part in enumerate(self.marks.split(text)) for p in ([part] if i % 2 else split(part))]


def _library_pieces(text: str) -> list[str]:
    from tokenizers.pre_tokenizers import ByteLevel

    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


def encode_fragments(docs: DataFrame, vocabulary: MergeVocabulary, text_col: str = "text", remembered: int = REMEMBERED) -> DataFrame:
    """``docs`` with token_ids, the encoding of each whole text.

    The string of a special token in a text becomes that token.  A null or empty
    text has no tokens; bytes that are not UTF-8 are read as U+FFFD.  A column
    token_ids that ``docs`` already has is replaced.  ``remembered`` pieces save
    time and cost memory in each Python worker, until its task ends.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        encoder = TextEncoder(sent.value, remembered)

        def compute(texts: pa.Array):
            encoded = encoder.encode([t or "" for t in text_values(texts)])
            ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
            return (pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32))),)
        return compute

    return with_text_columns(docs, text_col, "token_ids array<int>", start)


def _rows(ids: pa.Array) -> Iterator[np.ndarray]:
    for row in ids:
        yield row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0, np.int32)


def decoded_text(docs: DataFrame, vocabulary: MergeVocabulary, ids_col: str = "token_ids") -> Column:
    """The text that token ids stand for, special tokens included; cut characters become U+FFFD, null ids no text."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = sent.value
        return pa.array([b"".join(map(tokens.__getitem__, row.tolist())).decode("utf-8", "replace") for row in _rows(ids)], pa.string())

    return decode(docs[ids_col])


def packed_ids(ids: Column | str) -> Column:
    """Token ids as bytes, each as an unsigned 32-bit number with the lowest byte first."""
    @F.arrow_udf("binary")
    def pack(ids: pa.Array) -> pa.Array:
        return pa.array([row.astype("<u4").tobytes() for row in _rows(ids)], pa.binary())

    return pack(ids)
