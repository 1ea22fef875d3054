"""Stages of the corpus pipeline on small invented rows."""

from __future__ import annotations

from corpus_pipeline import drop_benchmark_leaks, keep_one_of_each

RIVER = "the river ran past quiet houses and people walked home in the evening"
LETTER = "a letter came from the coast with news of ships that nobody had seen before"
GARDEN = "in the garden behind the old mill grew apples pears and a single fig tree"


def test_copies_are_told_apart_by_row(spark):
    docs = spark.createDataFrame([(2, RIVER), (1, RIVER), (2, LETTER), (None, GARDEN), (None, GARDEN), (3, ""), (3, ""), (4, "")], "doc_id long, text string")
    kept = keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(1, RIVER), (2, LETTER), (None, GARDEN), (3, ""), (4, "")]))


def test_short_benchmark_items_reject_no_document(spark, tmp_path):
    items = [(1, "Yes"), (2, " ".join(LETTER.split()[:8])), (3, RIVER), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes, " + GARDEN), (2, LETTER), (3, "They say " + RIVER), (4, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == [1, 4]
