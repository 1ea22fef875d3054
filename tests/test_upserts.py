"""Laws of the keyed upsert tables: order, repetition and stale batches change nothing."""

from __future__ import annotations

import datetime as dt

from tests import rows as R
from typewise.plans import incremental
from typewise.sources.profiles import current_profiles
from typewise.sources.statuses import post_table


def test_profile_upserts_commute_and_are_idempotent(spark, scratch):
    t1, t2 = R.T0, R.T0 + dt.timedelta(days=2)
    old = R.profiles(spark, [R.profile(1, description="a", fetched=t1), R.profile(2, fetched=t1)])
    new = R.profiles(spark, [R.profile(1, description="b", protected=None, fetched=t2)])
    incremental.upsert_profiles(spark, new, scratch + "/x", "b2")
    incremental.upsert_profiles(spark, old, scratch + "/x", "b1")
    x = incremental.upsert_profiles(spark, old, scratch + "/x", "b1")
    y = incremental.upsert_profiles(spark, old.unionByName(new), scratch + "/y", "all")
    expected = current_profiles(old.unionByName(new))
    assert sorted(x.collect()) == sorted(y.collect()) == sorted(expected.collect())
    assert {r.user_id: r.description for r in x.collect()} == {1: "b", 2: "d"}


def test_status_merge_by_day_resumes_and_matches_ingest(spark, scratch):
    day = dt.timedelta(days=1)
    raw_rows = [R.status(1, 5, fav=1, fetched=R.T0), R.status(1, 5, fav=9, fetched=R.T0 + 3 * day),
                R.status(2, 5, fetched=R.T0 + day), R.status(3, 6, text=None, fetched=R.T0 + 2 * day),
                R.status(3, 6, text=None, fetched=R.T0 + 2 * day)]
    raw = R.statuses(spark, raw_rows)
    # A run stopped after the first two fetch days, then restarted over everything.
    first = R.statuses(spark, [raw_rows[0], raw_rows[2]])
    incremental.merge_statuses(spark, first, scratch)
    merged = incremental.merge_statuses(spark, raw, scratch)
    again = incremental.merge_statuses(spark, raw, scratch)
    expected = post_table(raw, keep_fetched_at=True)
    assert sorted(merged.collect()) == sorted(again.collect()) == sorted(expected.collect())
    assert {r.post_id: r.fav_count for r in merged.collect()} == {1: 9, 2: 0, 3: 0}


def test_incremental_features_match_full_build(spark, sf001, scratch):
    from typewise.plans import profiling
    refreshed = incremental.incremental_features(spark, sf001, output=scratch)
    full = profiling.author_features(spark, sf001)
    assert sorted(refreshed.collect()) == sorted(full.collect())
    again = incremental.incremental_features(spark, sf001, output=scratch)
    assert sorted(again.collect()) == sorted(full.collect())


def test_status_merge_in_any_order(spark, scratch):
    day = dt.timedelta(days=1)
    late = R.statuses(spark, [R.status(1, 5, fav=9, fetched=R.T0 + 3 * day), R.status(2, 5, fetched=R.T0 + 2 * day)])
    early = R.statuses(spark, [R.status(1, 5, fav=1, fetched=R.T0), R.status(3, 6, fetched=R.T0 + day)])
    incremental.merge_statuses(spark, late, scratch)
    merged = incremental.merge_statuses(spark, early, scratch)
    expected = post_table(late.unionByName(early), keep_fetched_at=True)
    assert sorted(merged.collect()) == sorted(expected.collect())
    assert incremental.last_merged(spark, scratch) == str((R.T0 + 3 * day).date())


def test_features_from_a_written_post_table(spark, odd, scratch):
    from typewise.plans import profiling
    from typewise.plans.inputs import ProfilingData
    posts = profiling.status_ingest(spark, odd, output=scratch)
    d = ProfilingData(spark, odd)
    req = d.requested("train_de.json")
    reused = d.with_frames(posts=posts).features_of(req)
    assert sorted(reused.collect()) == sorted(d.features_of(req).collect())


def test_two_deliveries_of_one_day_are_both_kept(spark, scratch):
    first = R.statuses(spark, [R.status(1, 5, fetched=R.T0)])
    second = R.statuses(spark, [R.status(2, 5, fetched=R.T0 + dt.timedelta(hours=1))])
    incremental.merge_statuses(spark, first, scratch)
    merged = incremental.merge_statuses(spark, second, scratch)
    assert sorted(r.post_id for r in merged.collect()) == [1, 2]


def test_unnamed_profile_deliveries_do_not_replace_each_other(spark, scratch):
    incremental.upsert_profiles(spark, R.profiles(spark, [R.profile(1)]), scratch)
    merged = incremental.upsert_profiles(spark, R.profiles(spark, [R.profile(2)]), scratch)
    assert sorted(r.user_id for r in merged.collect()) == [1, 2]


def test_protected_accounts_leave_the_feature_table(spark, odd, scratch):
    from pyspark.sql import functions as F
    from typewise.plans.inputs import ProfilingData
    table = scratch + "/features"
    before = incremental.incremental_features(spark, odd, output=table)
    assert before.count() > 0
    d = ProfilingData(spark, odd)
    closed = d.with_frames(accounts=d.accounts.withColumn("protected", F.lit(True)))
    after = incremental.refresh_features(closed, d.requested("train_de.json"), table, 9)
    assert after.count() == 0
    reopened = incremental.refresh_features(d, d.requested("train_de.json"), table, 10)
    assert sorted(reopened.collect()) == sorted(d.features_of(d.requested("train_de.json")).collect())


def test_model_files_are_read_by_column_name(spark, tmp_path):
    from typewise.schema import FEATURES
    from typewise.sources.models import read_model
    columns = ["", *reversed(FEATURES)]  # labels in a first column without a name
    rows = [["INFP", *range(len(FEATURES))], ["ENTJ", *range(1, len(FEATURES) + 1)]]
    path = tmp_path / "model.tsv"
    path.write_text("\n".join("\t".join(map(str, r)) for r in [columns, *rows]) + "\n")
    model = read_model(spark, str(path)).collect()
    assert [(r.row_index, r.mbti, r[FEATURES[-1]]) for r in model] == [(0, "INFP", 0.0), (1, "ENTJ", 1.0)]


def test_a_delivery_stopped_halfway_is_merged_again(spark, scratch):
    from typewise.sources import keyed_table
    from typewise.sources.statuses import flatten_statuses
    raw = R.statuses(spark, [R.status(i, 5, fetched=R.T0 + dt.timedelta(days=i)) for i in range(4)])
    rows = flatten_statuses(raw, keep_fetched_at=True)
    # Only the first date was written before the stop.
    keyed_table.merge_batch(rows.where("post_id = 0"), scratch, f"{R.T0.date()}-{keyed_table.delivery_name(rows)}")
    merged = incremental.merge_statuses(spark, raw, scratch)
    assert sorted(r.post_id for r in merged.collect()) == [0, 1, 2, 3]


def _feature_archive(spark, folder, statuses, snapshots):
    from typewise.plans.inputs import ProfilingData
    corpus = spark.createDataFrame([("f", str(i), str(i), "INFP") for i in range(1, 5)],
                                   "source_file string, entry_key string, user_id string, mbti string")
    return ProfilingData(spark, folder).with_frames(corpus=corpus, statuses=R.statuses(spark, statuses), accounts=R.profiles(spark, snapshots))


def test_late_deliveries_reach_the_feature_table(spark, odd, scratch):
    """Whatever arrives is taken up, also statuses fetched before the newest profile or before the last refresh."""
    day = dt.timedelta(days=1)
    old = {"created": R.T0 - 3 * day}
    snapshots = [R.profile(i, fetched=R.T0 + 90 * day) for i in range(1, 5)]
    first = [R.status(1, 1, **old), R.status(2, 2, **old)]
    later = [R.status(3, 1, fetched=R.T0 + 60 * day, **old), R.status(4, 3, fetched=R.T0 - day, **old)]
    table = scratch + "/features"
    for statuses in (first, first + later[:1], first + later, first + later, later):
        d = _feature_archive(spark, odd, statuses, snapshots)
        refreshed = incremental.incremental_features(spark, d, "f", output=table)
        assert sorted(refreshed.collect()) == sorted(d.features_of(d.requested("f")).collect())


def test_an_interrupted_refresh_is_completed(spark, odd, scratch):
    from typewise.sources import keyed_table
    table = scratch + "/features"
    day = dt.timedelta(days=1)
    snapshots = [R.profile(i) for i in range(1, 5)]
    first = _feature_archive(spark, odd, [R.status(1, 1)], snapshots)
    incremental.incremental_features(spark, first, "f", output=table)
    d = _feature_archive(spark, odd, [R.status(1, 1), R.status(2, 1, fetched=R.T0 + day), R.status(3, 2)], snapshots)
    version = incremental._completed_version(spark, table) + 1
    whole = incremental.refresh_features(d, d.requested("f"), table + "-copy", version)
    # The next version lies there with one author only, and was never recorded as complete.
    half = spark.read.parquet(table + "-copy").where("user_id = 1").drop("batch")
    keyed_table.merge_batch(half, table, f"refresh-{version:09d}")
    assert sorted(incremental.incremental_features(spark, d, "f", output=table).collect()) == sorted(whole.collect())
