"""Spark's token rules agree with an independent Python implementation on random texts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import rows as R
from typewise.operators import annotate
from typewise.operators.plain_annotator import annotate_text

# Made-up text material: words, umlauts, a combining diaeresis, digits and joiners,
# punctuation, emoticon parts, emoji, a variation selector, links, mentions and blanks.
PIECES = ["Haus", "grün", "Grüße", "ü", "Zwei", "3", "3,5", "1.000", "1/2", "-4", "+", "~", "±",
          ".", "..", "...", "!", "?", "?!", ",", ":", ";", "(", ")", "'", "-", ":)", ";-(", ":D", "„", "“",
          "€", "😀", "❤️", "#tag", "@max_1", "https://t.example/a?b=1", "http://x.y", "ß",
          "İ", "é", " ", " ", " ", " ", "\t", "\n", "\r\n", "x2", "²"]

texts = st.lists(st.sampled_from(PIECES), min_size=0, max_size=25).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=60, max_size=60))
def test_spark_and_python_token_rules_agree(spark, batch):
    tl = R.timeline(spark, [(1, i, t) for i, t in enumerate(batch)])
    ann = annotate.token_annotations(tl, R.lexicon(spark, []))
    got = sorted((r.post_id, r.idx, r.token, r["class"], r.sent_id, r.lemma) for r in ann.collect())
    expected = sorted((i, idx, tok, cls, sent, tok.lower())
                      for i, t in enumerate(batch) for idx, tok, cls, sent in annotate_text(t))
    assert got == expected
