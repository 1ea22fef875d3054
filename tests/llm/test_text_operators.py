"""Operators over whole texts, against plain versions on small invented rows."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from typewise.llm import byte_bpe as bpe
from typewise.llm.decontamination import benchmark_passages, covered, item_patterns, split_words
from typewise.llm.language_crf import label_languages, train_language_model
from typewise.llm.personal_data import Surrogates, find_personal_data, replace_personal_data, surrogate_key
from typewise.llm.quality import quality_scores, train_quality_model
from typewise.llm.queries import vocabulary_path
from typewise.llm.samples import spread_passages
from typewise.llm.token_counts import context_limits, length_histogram, length_quantiles

ODD_TEXTS = [None, "", " ", "\n\t", "!!", "é", "the the the the the", "a\u0000b", "x" * 70_000, "日本語 text"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(vocabulary_path())


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


# -- byte-level BPE -----------------------------------------------------------------

def test_encoding_equals_tiktoken_and_decodes_back(spark, ranks):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices("abcdehnoinrst \n\t!=-äß中é012'", k=rng.randint(1, 80))) for _ in range(300)]
    expected = tiktoken.Encoding("same", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_tokens(bpe.encode_texts(_docs(spark, texts), ranks), ranks).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert row.token_ids == expected.encode_ordinary(text or "")
        assert bytes(row.decoded).decode() == (text or "")


def test_appends_and_edits_equal_a_new_encoding(ranks):
    vocabulary, rng = bpe.Vocabulary(ranks), random.Random(5)
    letters = "abcdeinorst éö"
    for _ in range(60):
        grown = bpe.Encoding(vocabulary, "".join(rng.choices(letters, k=rng.randint(0, 300))).encode())
        for _ in range(4):
            start = rng.randint(0, len(grown.text))
            end = rng.randint(start, min(len(grown.text), start + 5))
            grown.replace(start, end, "".join(rng.choices(letters, k=rng.randint(0, 4))).encode())
            grown.append(b"ing")
            assert grown.tokens() == bpe.Encoding(vocabulary, grown.text).tokens()


# -- lengths --------------------------------------------------------------------------

def test_histogram_answers_limits_and_quantiles(spark):
    lengths = [0, 0, 3, 5, 5, 5000, 9000, 9000]
    frame = spark.createDataFrame([(n,) for n in lengths] + [(None,)], "n_tokens long")
    histogram = length_histogram(frame)
    for r in histogram.collect():
        assert r.documents == lengths.count(r.n_tokens)
        assert r.documents_from == sum(n >= r.n_tokens for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
    limits = {r.limit: (r.cut_documents, r.kept_tokens, r.lost_tokens) for r in context_limits(histogram, [4, 8192]).collect()}
    assert limits == {4: (5, 23, sum(lengths) - 23), 8192: (2, 3 + 10 + 5000 + 2 * 8192, 2 * (9000 - 8192))}
    assert {r.share: r.n_tokens for r in length_quantiles(histogram, [0.25, 0.5, 1.0]).collect()} == {0.25: 0, 0.5: 5, 1.0: 9000}
    assert length_histogram(frame.limit(0)).count() == 0


# -- benchmark passages -------------------------------------------------------------

def test_pattern_search_equals_comparing_every_position():
    rng = random.Random(1)
    words = lambda n: [rng.choice("abc").encode() for _ in range(n)]
    for _ in range(200):
        items, window = [b" ".join(words(rng.randint(0, 7))).decode() for _ in range(6)], rng.randint(1, 4)
        text = words(rng.randint(0, 40))
        found = {(at, t.length, i) for t in item_patterns(items, window) for at, hit in t.find(text) for i in hit}
        expected = set()
        for i, item in enumerate(items):
            pattern = split_words(item.encode())
            n = min(window, len(pattern))
            windows = {tuple(pattern[k:k + n]) for k in range(len(pattern) - n + 1)} if pattern else set()
            expected |= {(at, n, i) for at in range(len(text) - n + 1) if n and tuple(text[at:at + n]) in windows}
        assert found == expected


def test_pattern_tables_stay_small():
    rng = random.Random(2)
    words = [f"{rng.getrandbits(24):x}" for _ in range(20_000)]
    items = [" ".join(rng.choices(words, k=1000)) for _ in range(150)]
    tracemalloc.start()
    tables = item_patterns(items, 10)
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 12 * sum(map(len, items))  # 16 MB of benchmark text stay below 200 MB
    assert list(tables[0].find(split_words(items[7].encode())[100:110])) == [(0, [7])]


def test_passages_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    items = spark.createDataFrame([(1, "one two three four"), (2, "Two, three FOUR five"), (3, "six"), (4, None), (None, "seven"), (2, "eight")],
                                  "item_id long, text string")
    docs = _docs(spark, ["zero one two three four five six", "seven", None, "", "six SIX", "two three"])
    first = benchmark_passages(docs, items, window=3)
    monkeypatch.setattr("typewise.llm.decontamination.PASS_BYTES", 20)
    again = benchmark_passages(docs, items, window=3)
    result = lambda df: [(r.n_words, r.hit, r.leaked_items) for r in
                         df.select("doc_id", "n_words", covered(df["passages"]).alias("hit"), "leaked_items").orderBy("doc_id").collect()]
    assert result(first) == result(again) == [(7, 6, ["1", "2", "3"]), (1, 0, []), (0, 0, []), (0, 0, []), (2, 2, ["3"]), (2, 0, [])]


# -- personal data (all values below are made up) --------------------------------------

PERSONAL = ["mail to ann.lee@mail.example.org now", "call +1 (212) 555-0147.", "host 10.20.30.40!!", "card 4539578763621486",
            'token = "a94a8fe5ccb19ba61c4c0873d391e987982fbbd3"', "IBAN DE89 3704 0044 0532 0130 00", "Frau Maria Weber kam"]


def test_surrogates_keep_type_and_format(spark):
    rows = replace_personal_data(_docs(spark, PERSONAL + ODD_TEXTS), "a test key").orderBy("doc_id").collect()
    for text, row in zip(PERSONAL, rows):
        (start, end, kind), = find_personal_data(text)
        new, = row.entities
        assert text[start:end] not in row.text and new.type == kind
        assert row.text[:start] == text[:start] and row.text[new.end:] == text[end:]
        assert [k for _, _, k in find_personal_data(row.text)] == [kind]
    assert [r.text for r in rows[len(PERSONAL):]] == ODD_TEXTS


def test_surrogates_are_distinct_stable_and_keyed():
    one, other = Surrogates("k1"), Surrogates("k2")
    cards = [f"{n:010d}" for n in range(3000)]
    made = [one("number", c) for c in cards]
    assert len(set(made)) == len(cards) and all(a != b for a, b in zip(cards, made))
    assert made == [Surrogates("k1")("number", c) for c in cards] != [other("number", c) for c in cards]
    names = [a + b for a in "AB" for b in ("da", "na", "la", "ra")]
    assert len({one("name", n) for n in names}) == len(names)


def _hidden(text):
    return [text[start:end] for start, end, _ in find_personal_data(text)]


def test_every_mention_of_a_titled_person_gets_the_same_surrogate(spark):
    text = "Smith wrote. Mr John Michael Smith came. Smith left, John's SMITH sign stayed; Smithson and smith too."
    row, = replace_personal_data(_docs(spark, [text]), "a test key").collect()
    one = Surrogates("a test key")
    john, michael, smith = (one("name", n) for n in ("John", "Michael", "Smith"))
    assert row.text == (f"{smith} wrote. Mr {john} {michael} {smith} came. {smith} left, {john}'s {smith.upper()} sign stayed; "
                        "Smithson and smith too.")
    assert [row.text[e.start:e.end] for e in row.entities] == [smith, f"{john} {michael} {smith}", smith, john, smith.upper()]


def test_people_who_give_their_own_name():
    assert _hidden("Hello, my name is John Smith and I work here.") == ["John Smith"]
    assert _hidden("Mein Name ist Dr. Weber. Fragen an Weber.") == ["Weber", "Weber"]
    assert _hidden("My name is on the list.") == _hidden("Kein Name ist Gold wert, kein Name ist Schall.") == []


def test_the_key_comes_from_the_session(spark):
    assert surrogate_key(spark) != surrogate_key(spark)
    spark.conf.set("spark.typewise.surrogateKey", "a test key")
    try:
        assert surrogate_key(spark) == "a test key"
    finally:
        spark.conf.unset("spark.typewise.surrogateKey")


def test_names_after_titles():
    for title, name in [("Mr", "J. Smith"), ("Dr.", "Smith"), ("Prof. Dr.", "Anna Weber"), ("Mr", "J.R. Smith"), ("Mrs.", "Mary O'Brien"),
                        ("Frau", "Maria Weber-Lang"), ("Herr", "Jan van der Berg"), ("Sra.", "Lucia Ruiz"), ("Доктор", "Иван Петров"), ("Mr", "He")]:
        assert _hidden(f"then {title} {name} came") == [name]
        assert Surrogates("k")("name", name) != name
    for text in ["Er liebt seine Frau. Der Mann kam.", "Wenn eine Frau Kinder hat", "Ask the Doctor. The river rose."]:
        assert _hidden(text) == []
    assert _hidden("I met Mr K. The river rose. The end.") == ["K."]


@pytest.mark.parametrize("kind, value", [
    *(("phone", n) for n in ["212 555 0147", "1 212 555 0147", "030 1234567", "0171 2345678", "0171/2345678", "(030) 1234567", "020 7946 0018",
                             "01 42 00 53 00", "01.42.00.53.00", "0049 30 1234567", "8 912 345-67-89", "612 34 56 78", "+49 30 1234567"]),
    *(("number", n) for n in ["3782 822463 10005", "3782-822463-10005", "4539 5787 6362 1486"]),
    *(("ipv6", n) for n in ["2001:db8::1", "2001:DB8:0:12::8A2E:370", "fe80::1ff:fe23:4567:890a", "2001:0db8:0000:0000:0000:ff00:0042:8329", "2001:db8::"])])
def test_number_formats_are_found_and_kept(kind, value):
    made = Surrogates("k")(kind, value)
    for number in (value, made):
        text = f"Reach {number}, or not"
        assert [(text[a:b], k) for a, b, k in find_personal_data(text)] == [(number, kind)]
    assert made != value and [c.isalnum() for c in made] == [c.isalnum() for c in value]


def test_ordinary_numbers_stay():
    for text in ["12 500 000 people", "100 200 3000", "912 345 678 in all", "from 1914 to 1918", "at 12:30:45 on 2024-01-02", "on 01 02 2024", "01-02-2024 12:30", "05/12/2024 10 people", "0 1 2 3 4 5",
                 "x[1::2] and std::abs", "a::b", "ratio 16:9:4", "mac 00:1b:44:11:3a:b7", "3.14159 26535", "007 is back", "pages 212 555", "0.171 2345678"]:
        assert _hidden(text) == []


# -- quality and language -----------------------------------------------------------

def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(2)
    good = ["the river ran past quiet houses", "people walked home in the evening", "a letter came from the coast"]
    texts = [(i, _prose(rng, good, 30) if i % 2 else _prose(rng, ["BUY NOW!!!", "CLICK $$$", "FREE %%% WIN"], 60)) for i in range(120)]
    docs = spark.createDataFrame(texts + [(200, None), (201, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in quality_scores(docs, train_quality_model(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(80, 120))
    assert scores[200] == scores[201] and 0 <= scores[200] <= 1
    untrained = train_quality_model(docs, labels.limit(0))
    assert {r.quality_score for r in quality_scores(docs, untrained).collect()} == {0.5}


def test_passages_are_spread_over_whole_texts(spark):
    texts = ["", "ab", "abcdefghij", "".join(chr(0x4E00 + i) for i in range(1000))]
    found = [r[0] for r in _docs(spark, texts).orderBy("doc_id").select(spread_passages(F.col("text"), 3, 4)).collect()]
    assert found[:3] == [[], ["ab"], ["abcd", "efgh", "ij"]] and found[3] == [texts[3][:4], texts[3][498:502], texts[3][996:]]


def test_classifiers_learn_from_the_later_parts_of_long_texts(spark):
    rng = random.Random(6)
    same = "0 1 2 3 4 5 6 7 8 9 " * 1000  # made-up texts that differ only after 20,000 characters
    ends = [["people walked home", "the river ran past"], ["kaufen sofort gratis", "klick hier zum geld"]]
    rows = [(i, same + _prose(rng, ends[i % 2], 1000), "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_quality_model(docs, spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int"))
    held_out = docs.where("doc_id >= 40")
    assert all((r.quality_score >= 0.5) == (r.doc_id % 2 == 0) for r in quality_scores(held_out, model).collect())
    labelled = label_languages(held_out, train_language_model(docs.where("doc_id < 40")))
    assert all(r.lang_pred == "ab"[r.doc_id % 2] for r in labelled.collect())


def test_languages_of_switched_and_odd_texts(spark):
    rng = random.Random(4)
    words = {"aa": ["thing", "with", "hello", "there", "walking"], "bb": ["zúñi", "mañana", "ocho", "perro", "qué"]}
    rows = [(i, _prose(rng, words[lang], 40), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs)
    asked = [_prose(rng, words["aa"], 30) + " " + _prose(rng, words["bb"], 12), _prose(rng, words["bb"], 5).upper(), None, "", "12 !!", "… —"]
    found = label_languages(_docs(spark, asked), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "und", "und", "und", "und"]
    assert [(r.first_word, r.words, r.lang) for r in found[0].lang_runs] == [(0, 30, "aa"), (30, 12, "bb")]
    assert all(0 <= r.lang_score <= 1 for r in found) and np.isclose(found[0].lang_score, 30 / 42, atol=0.05)
    assert train_language_model(docs.limit(0)) is None


# -- what workers keep ----------------------------------------------------------------

def test_a_worker_keeps_a_cache_only_while_tasks_ask_for_it():
    from typewise.llm.text_columns import WorkerCache
    cache, made = WorkerCache(), []
    asks = lambda name: lambda: cache.get(name, lambda: made.append(name) or name)
    assert [cache.start(asks("a")), cache.start(asks("a"))] == ["a", "a"]
    assert made == ["a"]
    cache.start(lambda: None)
    assert cache.kept is None
    cache.start(asks("a"))
    assert made == ["a", "a"]
