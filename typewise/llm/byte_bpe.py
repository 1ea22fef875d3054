"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has one BPE encoding, and so one last token.  It
is the token that ends the prefix and stands next to the last token of the
rest, where BPE would keep the two apart.  Storing that token for each prefix
gives the encoding by walking back, makes appends exact, and limits the work
after an edit to the bytes near it.
"""

from __future__ import annotations

import base64
import hashlib
import math
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typewise.llm.text_columns import with_text_columns, worker_cache

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encodings of pieces that a Python worker remembers between tasks, at about 0.4 kB each with what belongs to them.
CACHED_PIECES = 250_000
STEM_BYTES = 8


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Which tokens may follow each other in an encoding."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = CACHED_PIECES):
        self.ranks, self.remembered = ranks, remembered
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._edges: dict[int, tuple | None] = {}
        #: Last tokens of all prefixes of the first bytes that many pieces share.
        self.stems: dict[bytes, list[int]] = {}
        self.pairs: dict[int, bool] = {}
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            lengths.setdefault(token[-3:], set()).add(len(token))
        #: Lengths of the longer tokens that end in given three bytes, longest first; then two and one.
        self.lengths = {end: (*sorted(found, reverse=True), 2, 1) for end, found in lengths.items() if len(end) == 3}

    def edges(self, token: int) -> tuple[list, list] | None:
        """Parts at the start and at the end of a token while BPE builds it, each with the rank that joins it further.

        None if BPE would never build the token from its bytes.
        """
        if token not in self._edges:
            parts = [bytes([b]) for b in self.tokens[token]]
            first, last = [(parts[0], math.inf)], [(parts[-1], math.inf)]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == math.inf:
                    break
                joined = parts[at] + parts[at + 1]
                for edge, touched in ((first, at == 0), (last, at == len(parts) - 2)):
                    if touched:
                        edge[-1:] = [(edge[-1][0], rank), (joined, math.inf)]
                parts[at:at + 2] = [joined]
            self._edges[token] = (first, last) if len(parts) == 1 else None
        return self._edges[token]

    def apart(self, left: int, right: int) -> bool:
        """Does BPE encode the bytes of two tokens as exactly these two? (-1 on the left: nothing)

        Joins happen in the order of their ranks, so following the parts on both
        sides of the border shows whether any two of them are joined across it.
        """
        after = self.edges(right)
        if after is None or left < 0:
            return after is not None
        before, after, i, j, ranks = self.edges(left)[1], after[0], 0, 0, self.ranks
        while True:
            (a, next_a), (b, next_b) = before[i], after[j]
            across = ranks.get(a + b)
            if across is not None and across < next_a and across <= next_b:
                return False
            if next_a <= next_b:
                if next_a == math.inf:
                    return True
                i += 1
            else:
                j += 1


class Encoding:
    """The encoding of one piece of text, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary, self.text, self.last = vocabulary, b"", [-1]
        self.append(text)

    def append(self, more: bytes) -> None:
        """Extend the text; the prefixes already known stay as they are."""
        stems, stem = self.vocabulary.stems, more[:STEM_BYTES]
        if not self.text and stem in stems:
            self.text, self.last = more, stems[stem].copy()
        else:
            self.text += more
        while len(self.last) <= len(self.text):
            self.last.append(self._last_token(len(self.last)))
        if len(self.text) >= STEM_BYTES and stem == self.text[:STEM_BYTES] and stem not in stems:
            if len(stems) >= self.vocabulary.remembered // 3:
                stems.clear()
            stems[stem] = self.last[:STEM_BYTES + 1]

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace text[start:end]; only prefixes that end near the edit are computed anew.

        Once as many neighbouring prefixes as the longest token has bytes end in
        the tokens that they had before, so do all that follow.
        """
        old, rest = self.last, len(self.text) - end
        self.text = self.text[:start] + new + self.text[end:]
        self.last, same = old[:start + 1], 0
        while len(self.last) <= len(self.text):
            at = len(self.last)
            self.last.append(self._last_token(at))
            before = len(old) - 1 - (len(self.text) - at)
            same = same + 1 if at > len(self.text) - rest and self.last[-1] == old[before] else 0
            if same >= self.vocabulary.longest:
                self.last += old[before + 1:]

    def _last_token(self, end: int) -> int:
        text, last, vocabulary = self.text, self.last, self.vocabulary
        ranks, pairs = vocabulary.ranks, vocabulary.pairs
        for length in vocabulary.lengths.get(text[max(0, end - 3):end], (2, 1)):
            if length <= end and (token := ranks.get(text[end - length:end])) is not None:
                pair = last[end - length] << 32 | token
                apart = pairs.get(pair)
                if apart is None:
                    if len(pairs) >= vocabulary.remembered * 2 // 3:
                        pairs.clear()
                    apart = pairs[pair] = vocabulary.apart(last[end - length], token)
                if apart:
                    return token
        raise ValueError(f"no token ends in byte {text[end - 1]}")

    def tokens(self) -> list[int]:
        found, end = [], len(self.text)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class PieceCache(dict):
    """Encodings of pieces, as the bytes of 32-bit ids; a missing one is computed."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = CACHED_PIECES):
        super().__init__()
        self.vocabulary = Vocabulary(ranks, remembered)

    def __missing__(self, piece: str) -> bytes:
        made = array("i", Encoding(self.vocabulary, piece.encode()).tokens()).tobytes()
        if len(self) >= self.vocabulary.remembered:
            self.clear()
        if len(piece) <= 64:
            self[piece] = made
        return made


def piece_cache(name: str, ranks: dict[bytes, int], remembered: int = CACHED_PIECES) -> PieceCache:
    """The cache for the vocabulary called ``name``; a Python worker keeps it while its tasks ask for it."""
    return worker_cache.get(f"{name} {remembered}", lambda: PieceCache(ranks, remembered))


def vocabulary_name(ranks: dict[bytes, int]) -> str:
    return hashlib.blake2b(repr(sorted(ranks.items())).encode(), digest_size=16).hexdigest()


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = SPLIT_PATTERN,
                 cached_pieces: int = CACHED_PIECES) -> DataFrame:
    """``docs`` with token_ids, the encoding of each whole text without special tokens.

    Each match of ``pattern`` is encoded by itself.  A null or empty text has no
    tokens.  More ``cached_pieces`` save time and cost memory in each Python worker.
    """
    sent, name = docs.sparkSession.sparkContext.broadcast(ranks), vocabulary_name(ranks)

    def start():
        cache, split = piece_cache(name, sent.value, cached_pieces), regex.compile(pattern)

        def compute(texts: pa.Array):
            encoded = [b"".join(map(cache.__getitem__, split.findall(t or ""))) for t in texts.to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])]).astype(np.int32)
            return (pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32))),)
        return compute

    return with_text_columns(docs, text_col, "token_ids array<int>", start)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with decoded, the bytes that its token ids stand for; null ids decode to no bytes.

    Bytes, because a cut in the ids may fall inside a character.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(ranks)
    at = encoded.columns.index(ids_col)
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        tokens = np.zeros(max(sent.value.values(), default=0) + 1, object)
        tokens[list(sent.value.values())] = list(sent.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [b"".join(tokens[ids.values.to_numpy(zero_copy_only=False)].tolist()) if ids.is_valid else b""
                         for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.binary())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def ids_digest(ids_col: str = "token_ids"):
    """SHA-256 of the ids as decimal numbers joined by commas."""
    return F.sha2(F.array_join(F.col(ids_col).cast("array<string>"), ",").cast("binary"), 256)
