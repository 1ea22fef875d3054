"""A lexicon-free annotator written in plain Python, for the pluggable path.

It applies the same token, class and sentence rules as the Spark
expressions, in the Python worker, and has no lemmatiser, tagger or entity
model: the lemma is the lower-cased token, every tag is 'X' and no token
starts an entity.  It serves as the example of a caller-supplied language
model and as an independent implementation of the token rules.
"""

from __future__ import annotations

import pandas as pd
import regex

from typewise.functions.text import TOKEN_PATTERN

_TOKEN = regex.compile(TOKEN_PATTERN.replace(r"\z", r"\Z"))
_ALPHA = regex.compile(r"\p{L}+")
_PUNCT = regex.compile(r"\p{P}+")
_NUMBER = regex.compile(r"\p{Nd}+(?:/\p{Nd}+)?")
_TERMINATOR = regex.compile(r"[.!?]+")


def classify(token: str) -> str:
    if _ALPHA.fullmatch(token):
        return "alpha"
    if _PUNCT.fullmatch(token):
        if token == "?":
            return "question"
        if token == "!":
            return "exclamation"
        if len(token) > 1 and ":" in token:
            return "emoticon"
        return "punct"
    stripped = token[1:] if token[:1] in "+-±~" else token
    if _NUMBER.fullmatch(stripped.replace(".", "").replace(",", "")):
        return "number"
    if any(ord(ch) > 127 for ch in token):
        return "special"
    return "other"


def annotate_text(text: str | None) -> list[tuple[int, str, str, int]]:
    """(idx, token, class, sent_id) for one text."""
    if not text:
        return []
    toks = _TOKEN.findall(text)
    out, sent, prev_term = [], -1, False
    for i, tok in enumerate(toks):
        term = _TERMINATOR.fullmatch(tok) is not None
        if i == 0 or (not term and prev_term):
            sent += 1
        out.append((i, tok, classify(tok), sent))
        prev_term = term
    return out


def _annotate_batch(batch: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for user_id, post_id, text in zip(batch["user_id"], batch["post_id"], batch["text"]):
        for idx, tok, cls, sent in annotate_text(text):
            rows.append((user_id, post_id, idx, tok, cls, sent, tok.lower(), "X", None, False))
    return pd.DataFrame(rows, columns=["user_id", "post_id", "idx", "token", "class", "sent_id",
                                       "lemma", "pos", "ent_type", "ent_start"])


def plain_annotator():
    """Factory for :func:`typewise.operators.annotate.custom_annotations`."""
    return _annotate_batch
