"""Word shingles as 64-bit values, computed with array operations over whole texts.

A word is a run of bytes other than ASCII white space; A-Z are lower-cased.  A
word's value is a polynomial hash, read off running sums, so no word is ever
built as a Python object.  Long inputs are hashed in segments cut between
words, which bounds the memory whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: tuple[np.ndarray, np.ndarray] = (np.empty(0, np.uint64), np.empty(0, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        _powers = tuple(
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]))
            for b in (_BASE, _INVERSE))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that small values are a random sample."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word of ``raw``."""
    data = np.frombuffer(raw, np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + _SEGMENT, len(data))
        while end < len(data):  # extend to the next white space, so that no word is cut
            gap = np.flatnonzero(_SPACE[data[end:end + 4096]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + 4096, len(data))
        part = data[at:end]
        word = np.concatenate([[False], ~_SPACE[part], [False]])
        edge = np.flatnonzero(word[1:] != word[:-1])
        first, last = edge[::2], edge[1::2]
        power, inverse = _power_tables(max(len(part), 1) + 1)
        total = np.concatenate([[np.uint64(0)], np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)])])
        starts.append(first + at)
        hashes.append(mix((total[last] - total[first]) * inverse[first]))
        at = end
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct values of its ``width``-word shingles.

    A text of fewer words gives its whole sequence as one shingle; a null text
    or one without words gives an empty array.
    """
    texts = [(t or "").encode().lower() for t in texts]
    offset = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    start, value = _words(b" ".join(texts))
    bound = np.searchsorted(start, offset)
    weight = [mix(np.array([j + 1], np.uint64))[0] | np.uint64(1) for j in range(width)]
    rolled = np.zeros(max(len(value) - width + 1, 0), np.uint64)
    for j in range(width):
        rolled += value[j:len(value) - width + 1 + j] * weight[j] if len(rolled) else np.uint64(0)
    rolled = mix(rolled)
    for a, b in zip(bound[:-1], bound[1:]):
        if b - a >= width:
            yield np.unique(rolled[a:b - width + 1])
        elif b > a:
            whole = (value[a:b] * np.array(weight[:b - a], np.uint64)).sum(dtype=np.uint64)
            yield mix(np.array([whole ^ np.uint64(b - a)], np.uint64))
        else:
            yield np.empty(0, np.uint64)
