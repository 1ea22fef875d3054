"""Language of every word in a text, by a linear-chain conditional random field.

Each word is described by its affixes, its character n-grams and itself as an
entry of a learned lexicon; learned transitions say how rarely a text changes
its language.  Forward-backward gives the probability of each language for each
word, so a code-switched text is labelled piece by piece.  All steps are array
operations over many texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.llm.samples import labelled_ids, spread_passages, texts_of
from typewise.llm.shingles import mix
from typewise.llm.text_columns import with_text_columns

#: Hashed features: n-grams of one to four bytes (those that touch a word's ends are its affixes), and words.
FEATURES = 1 << 18
LONGEST_GRAM = 4
UNKNOWN = "und"
_LETTER = np.array([b >= 0x80 or 0x61 <= b <= 0x7A for b in range(256)])
_SPACED = bytes(b if _LETTER[b] else 0x20 for b in range(256))


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word count per text, first feature of each word, and all features in the order of the words."""
    raw = [f" {t.lower()} ".encode().translate(_SPACED) for t in texts]
    data = np.frombuffer(b"".join(raw) + b" " * LONGEST_GRAM, np.uint8)
    size = len(data) - LONGEST_GRAM
    inside = data != 0x20
    first = np.flatnonzero(inside[1:size + 1] & ~inside[:size]) + 1
    last = np.flatnonzero(inside[:size] & ~inside[1:size + 1])
    counts = np.diff(np.searchsorted(first, np.concatenate([[0], np.cumsum([len(r) for r in raw])])))
    # Grams start at the space before a word or at one of its bytes, and end at the space after it at the latest.
    width = last - first + 2
    start = np.repeat(first - 1 - np.concatenate([[0], np.cumsum(width)[:-1]]).astype(np.int64), width) + np.arange(width.sum())
    end = np.repeat(last + 1, width)
    grams, value = [], np.zeros(len(start), np.uint64)
    for n in range(LONGEST_GRAM):
        value = value * np.uint64(257) + data[start + n] + np.uint64(1)
        hashed = (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int32)
        grams.append(np.where(start + n <= end, hashed, 0))
    begins = np.concatenate([[0], np.cumsum(width)]).astype(np.int64)
    weight = np.cumsum((data[start].astype(np.uint64) + np.uint64(1)) * mix((start - np.repeat(first, width)).astype(np.uint64)), dtype=np.uint64)
    weight = np.concatenate([[np.uint64(0)], weight])
    word = (mix(weight[begins[1:]] - weight[begins[:-1]]) >> np.uint64(46)).astype(np.int32)
    return counts, begins, np.concatenate([np.stack(grams, axis=1).ravel(), word]) if len(first) else np.empty(0, np.int32)


def _emissions(weights: np.ndarray, begins: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Score of each language for each word."""
    words = len(begins) - 1
    if not words:
        return np.zeros((0, weights.shape[1]), weights.dtype)
    grams, lexicon = features[:-words], features[-words:]
    return np.add.reduceat(weights[grams], begins[:-1] * LONGEST_GRAM, axis=0) + weights[lexicon]


def _posteriors(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each language for each word, by scaled forward-backward.

    Also returns what reaches each word from its left, and from itself and its
    right.  All texts advance together, longest first, so that each step is one product.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step, left, right = np.exp(transitions), np.ones_like(local), local.copy()
    for t, n in enumerate(active[1:], 1):
        at = first[:n] + t
        state = (left[at - 1] * local[at - 1]) @ step
        left[at] = state / state.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = first[:active[t + 1]] + t
        state = right[at + 1] @ step.T
        right[at] *= state / state.sum(axis=1, keepdims=True)
    both = left * right
    return both / both.sum(axis=1, keepdims=True), left, right


def _expected_transitions(before: np.ndarray, right: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of each transition, over pairs of neighbouring words."""
    step = np.exp(transitions)
    total = ((before @ step) * right).sum(axis=1, keepdims=True)
    return step * ((before / total).T @ right)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words per text, and the probability of each language for each word."""
        counts, begins, features = _features(texts)
        return counts, _posteriors(_emissions(self.weights, begins, features), counts, self.transitions)[0]


def fit(texts: list[list[tuple[str, int]]], languages: tuple[str, ...], steps: int = 40, rate: float = 0.2) -> LanguageModel:
    """Learn from texts given as runs of (text, language), by gradient ascent on their likelihood."""
    counts, begins, features = _features([t for runs in texts for t, _ in runs])
    gold = np.repeat([label for runs in texts for _, label in runs], counts)
    counts = np.add.reduceat(counts, np.cumsum([0, *map(len, texts)])[:-1])
    kinds = len(languages)
    inner = np.ones(len(gold), bool)
    inner[(np.cumsum(counts) - counts)[counts > 0]] = False
    seen = np.zeros((kinds, kinds))
    np.add.at(seen, (gold[:-1][inner[1:]], gold[1:][inner[1:]]), 1)
    grams, lexicon = features[:-len(gold)], features[-len(gold):]
    spread = np.repeat(np.arange(len(gold)), np.diff(begins) * LONGEST_GRAM)
    weights, transitions = np.zeros((FEATURES, kinds)), np.zeros((kinds, kinds))
    power, power_between = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(steps):
        scores = _emissions(weights, begins, features)
        found, left, right = _posteriors(scores, counts, transitions)
        before = (left * np.exp(scores - scores.max(axis=1, keepdims=True)))[:-1][inner[1:]]
        pairs = _expected_transitions(before, right[1:][inner[1:]], transitions)
        missing = np.eye(kinds)[gold] - found
        slope = np.stack([np.bincount(grams, missing[spread, k], FEATURES) + np.bincount(lexicon, missing[:, k], FEATURES)
                          for k in range(kinds)], axis=1) - 0.01 * weights
        power += slope ** 2
        weights += rate * slope / np.sqrt(power)
        between = seen - pairs - 0.01 * transitions
        power_between += between ** 2
        transitions += rate * between / np.sqrt(power_between)
    return LanguageModel(languages, weights.astype(np.float32), transitions.astype(np.float32))


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                         documents_per_language: int = 300, passages: int = 4, passage_length: int = 300) -> LanguageModel | None:
    """Learn from at most ``documents_per_language`` documents of each language, picked by a hash.

    Of a long text, ``passages`` passages of ``passage_length`` characters are
    taken, spread from its start to its end.  A quarter of the examples join
    texts of two languages, so that changes of language are learned too.  Without
    any labelled text the model is None.
    """
    chosen, _ = labelled_ids(labelled, lang_col, documents_per_language, id_col)
    texts: dict[str, list[list[str]]] = {}
    for r in texts_of(labelled, chosen, id_col, text_col).select("label", spread_passages(F.col("text"), passages, passage_length).alias(
            "passages")).orderBy("label", F.xxhash64("passages"), "passages").collect():
        texts.setdefault(r.label, []).append(_whole_words(r.passages))
    languages, pieces = tuple(texts), list(texts.values())
    rng, examples = np.random.default_rng(7), []
    for label, own in enumerate(pieces):
        for i, text in enumerate(own):
            runs = [(passage, label) for passage in text]
            if i % 4 == 0 and len(languages) > 1:
                other = int(rng.choice([x for x in range(len(languages)) if x != label]))
                runs += [(passage, other) for passage in pieces[other][int(rng.integers(len(pieces[other])))]]
            examples.append(runs)
    if not examples or not _features([t for runs in examples for t, _ in runs])[0].sum():
        return None
    return fit(examples, languages)


def _whole_words(passages: list[str]) -> list[str]:
    """Passages without the pieces of words at their cut ends, if spaces tell where these end."""
    last = len(passages) - 1
    return [p[p.find(" ") + 1 if i else 0:p.rfind(" ") if i < last and " " in p[p.find(" ") + 1:] else len(p)]
            for i, p in enumerate(passages)]


def label_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", min_run: int = 5) -> DataFrame:
    """``docs`` with lang_pred, lang_score and lang_runs.

    ``lang_pred`` is the language with the largest share of a whole text's words,
    ``lang_score`` that share (0 to 1), each word counted by its probabilities.
    ``lang_runs`` lists stretches of at least ``min_run`` words of one language
    (first word, number of words, language).  A text that is null or has no
    letter is ``und`` with score 0, as is everything without a model.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = sent.value

        def compute(texts: pa.Array):
            texts = [t or "" for t in texts.to_pylist()]
            named, scores, runs = [], [], []
            counts, found = model.label(texts) if model else (np.zeros(len(texts), int), np.empty((0, 1)))
            for text, end, n in zip(texts, np.cumsum(counts), counts):
                # Bytes beyond ASCII pass for letters among words; alone, they must include a real one.
                if not n or not (text.isascii() or any(map(str.isalpha, text))):
                    named.append(UNKNOWN), scores.append(0.0), runs.append([])
                    continue
                share = found[end - n:end].mean(axis=0)
                best = found[end - n:end].argmax(axis=1)
                edge = np.flatnonzero(np.diff(best, prepend=-1, append=-1))
                named.append(model.languages[share.argmax()])
                scores.append(min(1.0, float(share.max())))
                runs.append([{"first_word": int(a), "words": int(b - a), "lang": model.languages[best[a]]}
                             for a, b in zip(edge[:-1], edge[1:]) if b - a >= min_run])
            return named, scores, runs
        return compute

    return with_text_columns(docs, text_col, "lang_pred string, lang_score double, "
                             "lang_runs array<struct<first_word:int,words:int,lang:string>>", start)
