"""Text quality from compression: which labelled texts does a document compress with?

Two zstandard dictionaries are built from passages of good and of bad
documents.  A document is compressed passage by passage with either; the
difference of the sizes, as a share of their sum, is turned into a probability
by logistic calibration on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typewise.llm.samples import labelled_ids, spread_passages, texts_of
from typewise.llm.text_columns import with_text_columns

#: Passages are compressed on their own: in a longer run the text itself would replace the dictionary.
PASSAGE_BYTES = 1024
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
SHORT_BYTES = 100


def _passages(text: bytes) -> list[bytes]:
    return [text[i:i + PASSAGE_BYTES] for i in range(0, len(text), PASSAGE_BYTES)]


class CompressedSizes:
    """What the compressed sizes of a text's passages say: three numbers, all 0 for an empty text.

    The mean and the lowest normalised difference (positive: nearer to good
    texts), and how far the most repetitive passage shrinks beyond the usual,
    which neither dictionary has a part in.
    """

    def __init__(self, good: bytes, bad: bytes):
        self.packers = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d),
                                                 write_content_size=False, write_dict_id=False) for d in (good, bad)]

    def __call__(self, text: bytes) -> tuple[float, float, float]:
        if not text:
            return 0.0, 0.0, 0.0
        passages = _passages(text)
        good, bad = (np.array([len(p.compress(x)) for x in passages], float) for p in self.packers)
        difference, total = bad - good, bad + good + SHORT_BYTES  # a short passage says little
        share = total / (2 * np.array([len(x) for x in passages]) + SHORT_BYTES)
        return float(difference.sum() / total.sum()), float((difference / total).min()), float(min(0.0, np.log(share.min() / 0.2)))


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self):
        sizes = CompressedSizes(self.good, self.bad)

        def score(text: bytes | None) -> float:
            z = self.weights[0] + float(np.dot(self.weights[1:], sizes(text or b"")))
            return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))
        return score


#: Scores every text one half.
UNTRAINED = QualityModel(b"", b"", (0.0,) * 4)


def _calibrate(features: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Weighted logistic regression by Newton steps, with a slight pull to zero that keeps separable data finite."""
    x = np.column_stack([np.ones(len(features)), features])
    pull, w = np.full(x.shape[1], 1e-3), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (weight * (good - p)) - pull * w)
        w += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(float(v) for v in w)


def train_quality_model(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality",
                        id_col: str = "doc_id", documents_per_class: int = 1500, passages: int = 16) -> QualityModel:
    """Fit on at most ``documents_per_class`` documents of either label (1 good, 0 bad), picked by a hash of the id.

    Two thirds of them build the dictionaries, from up to ``passages`` passages
    spread over each text.  The rest calibrates: these texts are compressed whole,
    as in scoring, and weighted as frequent as the labels are.  With fewer than
    eight documents of a label nothing can be learned, and every text scores one half.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).join(docs.select(id_col), id_col, "left_semi")
    chosen, frequency = labelled_ids(known, label_col, documents_per_class, id_col)
    building = texts_of(docs, chosen.where("place % 3 > 0"), id_col, text_col).select(
        "label", spread_passages(F.col("text"), passages, PASSAGE_BYTES).alias("passages"))
    texts: dict[int, list[list[str]]] = {1: [], 0: []}
    for r in building.orderBy(F.xxhash64("passages"), "passages").collect():
        texts[r.label].append(r.passages)
    if min(map(len, texts.values())) < 5:  # of eight documents, five build
        return UNTRAINED
    good, bad = (_dictionary([p.encode() for t in texts[label] for p in t]) for label in (1, 0))
    measured = _measure(texts_of(docs, chosen.where("place % 3 = 0"), id_col, text_col), good, bad).orderBy("label", "sizes").collect()
    count = {label: sum(r.label == label for r in measured) for label in (1, 0)}
    if not all(count.values()):
        return UNTRAINED
    weight = np.array([frequency[r.label] / count[r.label] for r in measured])
    return QualityModel(good, bad, _calibrate(np.array([r.sizes for r in measured]), np.array([float(r.label) for r in measured]),
                                              weight * len(weight) / weight.sum()))


def _measure(texts: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """The label of each text and what its compressed sizes say."""
    def start():
        sizes = CompressedSizes(good, bad)
        return lambda column: ([list(sizes(t)) for t in column.cast(pa.binary()).to_pylist()],)

    return with_text_columns(texts, "text", "sizes array<double>", start, keep=["label"])


def _dictionary(texts: list[bytes]) -> bytes:
    passages = [p for t in texts for p in _passages(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, passages).as_bytes()
    except zstandard.ZstdError:  # too little text to select from: all of it serves as the dictionary
        return b"".join(passages)[-DICTIONARY_BYTES:]


def quality_scores(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with quality_score, the probability (0 to 1) that a whole text is good.

    Null and empty texts take the score of no evidence.  Nothing but the text is read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = sent.value.scorer()
        return lambda texts: ([score(t) for t in texts.cast(pa.binary()).to_pylist()],)

    return with_text_columns(docs, text_col, "quality_score double", start)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Is the row in one of ``folds`` parts dealt by the CRC of its id's digits?"""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
