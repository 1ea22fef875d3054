"""Corpus files and corpus validation."""

from __future__ import annotations

import os

import pytest

from typewise.sources import corpus as corpus_src
from typewise.sources import models as model_io


def _corpus(spark, rows):
    return spark.createDataFrame(rows, "source_file string, entry_key string, user_id string, mbti string")


def test_ingest_validates_ids_and_labels(spark):
    # Made-up corpus rows with the kinds of mistakes corpus files contain.
    rows = [("f", "0", " 12 ", "infp "), ("f", "1", "12", None), ("f", "2", "12.0", "INTJ"),
            ("f", "3", "n/a", "ENFP"), ("f", "4", "13", "INFJ-T"), ("f", "5", "14", "ENTP"),
            ("f", "6", "14", "ISTJ"), ("f", "7", "9223372036854775808", None), ("f", "8", None, "INTP"),
            ("g", "0", "12", None), ("f", "9", "15", "?"), ("f", "10", "15", "ESFP")]
    corpus = _corpus(spark, rows)
    got = sorted(corpus_src.ingest_corpus(corpus).collect())
    assert [tuple(r) for r in got] == [("f", 12, "INFP"), ("f", 15, "ESFP"), ("g", 12, None)]
    reasons = sorted((r.entry_key, r.reason) for r in corpus_src.corpus_quarantine(corpus).collect())
    assert reasons == [("2", "bad id"), ("3", "bad id"), ("4", "bad label"), ("5", "conflicting label"),
                       ("6", "conflicting label"), ("7", "bad id"), ("8", "bad id"), ("9", "bad label")]
    with pytest.raises(ValueError):
        corpus_src.requested_authors(corpus, "missing.json")


def test_keyed_json_corpus_file(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    path = os.path.join(scratch, "corpus.json")
    with open(path, "w") as fh:  # made-up ids, one quoted and one above the 32-bit range
        fh.write('{"7": {"mbti": "INTJ", "user_id": 1001}, "42": {"mbti": "ENFP", "user_id": "3000000001"},'
                 ' "9": {"user_id": 5}}')
    raw = corpus_src.read_keyed_json(spark, path)
    got = sorted(tuple(r) for r in corpus_src.ingest_corpus(raw).collect())
    assert got == [("corpus.json", 5, None), ("corpus.json", 1001, "INTJ"), ("corpus.json", 3000000001, "ENFP")]


def test_prediction_file_round_trip(spark, scratch):
    preds = spark.createDataFrame([(3000000001, "INFP", None, 1.234567891), (7, "ENTJ", None, 2.0)],
                                  "user_id long, prediction string, gold string, error double")
    model_io.write_predictions(preds, scratch, with_gold=False)
    back = model_io.read_predictions(spark, scratch)
    assert sorted(back.collect()) == sorted(preds.collect())


def test_keyed_json_round_trip(spark, scratch):
    authors = spark.createDataFrame([(3000000001 + i, "INFP" if i % 3 else None) for i in range(250)],
                                    "user_id long, mbti string")
    corpus_src.write_keyed_json(authors, scratch, entries_per_file=100)
    back = corpus_src.ingest_corpus(corpus_src.read_keyed_json(spark, scratch))
    assert sorted((r.user_id, r.mbti) for r in back.collect()) == sorted(tuple(r) for r in authors.collect())
    import glob
    assert len(glob.glob(os.path.join(scratch, "bucket=*", "*.txt"))) == 3


def test_json_status_archive_keeps_malformed_records(spark, scratch):
    from typewise.sources.statuses import post_table
    from typewise.sources.tables import read_archive
    os.makedirs(scratch, exist_ok=True)
    with open(os.path.join(scratch, "statuses.json"), "w") as fh:
        # Made-up status records: one complete, one with a broken entities field, one cut off.
        fh.write('{"id": 1, "user": {"id": 5}, "text": "Hallo", "favorite_count": 2, '
                 '"entities": {"hashtags": [{"text": "a"}], "urls": [], "media": []}, '
                 '"fetched_at": "2020-09-01T00:00:00Z"}\n')
        fh.write('{"id": 2, "user": {"id": 5}, "text": "x", "entities": "broken", '
                 '"fetched_at": "2020-09-01T00:00:00Z"}\n')
        fh.write('{"id": 3, "user": {"id": 5}, "text": \n')
    raw = read_archive(spark, scratch, "statuses", "json")
    rows = {r.post_id: r for r in post_table(raw).collect() if r.post_id is not None}
    assert rows[1].hashtags_count == 1 and rows[1].has_media and not rows[1].has_url and rows[1].fav_count == 2
    assert rows[2].hashtags_count == 0 and not rows[2].has_media


def test_command_line_train_and_predict(spark, sf001, scratch, capsys):
    import json
    from typewise.__main__ import main
    main(["train", sf001, "train_de.json", f"{scratch}/run", "--gold", "gold_de.json"])
    row = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert row["n_classes"] > 0 and row["n_scored"] > 0
    main(["predict", sf001, "batch_2020_09.json", f"{scratch}/run/model", f"{scratch}/preds"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["predictions"] > 0
