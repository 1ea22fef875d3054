"""Withdrawn accounts leave every stored table; compaction keeps all others."""

from __future__ import annotations

import datetime as dt
from typewise.plans import incremental
from typewise.plans.withdrawal import withdrawn_accounts
from typewise.sources import keyed_table


def test_stored_features_are_compacted_without_withdrawn_accounts(spark, odd, scratch):
    table, out = f"{scratch}/features", f"{scratch}/cleaned"
    before = incremental.incremental_features(spark, odd, output=table)
    report = withdrawn_accounts(spark, odd, {"features": table}, out)
    left = before.join(report, "user_id", "left_anti")
    assert sorted(incremental.feature_table_rows(spark, f"{out}/features").collect()) == sorted(left.collect())
    assert len(keyed_table.merged_batches(spark, f"{out}/features")) == 1
    # The next refresh goes on from the recorded progress.
    assert sorted(incremental.incremental_features(spark, odd, output=f"{out}/features").collect()) == sorted(before.collect())


def test_compaction_keeps_rows_and_buckets(spark, scratch):
    rows = spark.createDataFrame([(i, i % 3, 1) for i in range(30)], "k long, bucket int, v int")
    keyed_table.merge_batch(rows, f"{scratch}/a", "1", ["bucket"])
    keyed_table.merge_batch(rows.where("k < 5").selectExpr("k", "bucket", "2 as v"), f"{scratch}/a", "2", ["bucket"])
    keyed_table.compact(spark, f"{scratch}/a", f"{scratch}/b", "k", "v", ["bucket"])
    old, new = (keyed_table.read_latest(spark, f"{scratch}/{t}", "k", "v") for t in "ab")
    assert sorted(old.select("k", "bucket", "v").collect()) == sorted(new.select("k", "bucket", "v").collect())
    assert keyed_table.merged_batches(spark, f"{scratch}/b") == ["2-compacted"]
    assert len(keyed_table.read_all(spark, f"{scratch}/b").inputFiles()) == 3
