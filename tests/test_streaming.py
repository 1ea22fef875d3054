"""Streams fed file by file, stopped and restarted, end where the batch jobs do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import rows
from typewise.plans.incremental import post_table_rows
from typewise.schema import MAX_STATUS_ID
from typewise.sources.statuses import post_table
from typewise.sources.tables import read_table
from typewise.streaming import statuses as st


def _landing(spark, folder, scratch, parts=4):
    """Copy the archive into ``parts`` files in fetch order, as a fetcher would land them."""
    raw = read_table(spark, folder, "statuses")
    ordered = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("fetched_at", "id")))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{scratch}/landing/part{p}")
    return raw


def test_status_stream_restarts(spark, odd, scratch):
    raw = _landing(spark, odd, scratch)
    src = f"{scratch}/landing/*"
    q = st.ingest_statuses(st.status_stream(spark, src, 1), f"{scratch}/posts", f"{scratch}/ck", once=True)
    q.awaitTermination()
    q = st.ingest_statuses(st.status_stream(spark, src, 1), f"{scratch}/posts", f"{scratch}/ck", once=True)
    q.awaitTermination()
    got = post_table_rows(spark, f"{scratch}/posts")
    assert sorted(got.collect()) == sorted(post_table(raw, keep_fetched_at=True).collect())


def test_latest_posts_and_counts_stream(spark, odd, scratch):
    raw = _landing(spark, odd, scratch)
    src = f"{scratch}/landing/*"
    q = st.latest_posts_stream(st.status_stream(spark, src, 1), f"{scratch}/latest", f"{scratch}/ck1", n=5,
                               once=True)
    q.awaitTermination()
    got = sorted((r.user_id, r.post_id, r.rank) for r in st.latest_posts_table(spark, f"{scratch}/latest", 5).collect())
    posts = post_table(raw).where(F.col("post_id") <= MAX_STATUS_ID)
    w = Window.partitionBy("user_id").orderBy(F.col("post_id").desc())
    exp = sorted((r.user_id, r.post_id, r.rank) for r in
                 posts.withColumn("rank", F.row_number().over(w)).where("rank <= 5").collect())
    assert got == exp
    st.count_authors(st.status_stream(spark, src, 2), f"{scratch}/counts", f"{scratch}/ck2", once=True).awaitTermination()
    counts = {r.user_id: r for r in st.author_counts_table(spark, f"{scratch}/counts").collect()}
    flat = post_table(raw)
    for r in flat.groupBy("user_id").agg(F.count("*").alias("n"), F.count_if("is_repost").alias("rp")).collect():
        assert (counts[r.user_id].statuses, counts[r.user_id].reposts) == (r.n, r.rp)


def test_counts_follow_the_latest_version_and_a_second_stream_adds_to_the_table(spark, scratch):
    later = rows.T0 + dt.timedelta(days=1)
    rows.statuses(spark, [rows.status(1, 7), rows.status(2, 7)]).coalesce(1).write.parquet(f"{scratch}/first")
    rows.statuses(spark, [rows.status(1, 7, repost=True, fetched=later)]).coalesce(1).write.parquet(f"{scratch}/second")
    for part in ("first", "second"):
        stream = st.status_stream(spark, f"{scratch}/{part}")
        st.count_authors(stream, f"{scratch}/counts", f"{scratch}/ck-{part}", once=True).awaitTermination()
    (row,) = st.author_counts_table(spark, f"{scratch}/counts").collect()
    assert (row.user_id, row.statuses, row.reposts, row.before_cutoff, row.last_fetched) == (7, 2, 1, 2, later)


def test_feature_stream_over_many_batches(spark, odd, scratch):
    from typewise.plans import profiling
    _landing(spark, odd, scratch, parts=3)
    accounts = read_table(spark, odd, "accounts")
    for i, part in enumerate(accounts.randomSplit([0.5, 0.5], seed=3)):
        part.coalesce(1).write.parquet(f"{scratch}/accounts/p{i}")
    refresher = st.FeatureRefresher(spark, odd, "train_de.json", f"{scratch}/tables")
    queries = st.run_feature_streams(refresher, st.status_stream(spark, f"{scratch}/landing/*", 1),
                                     st.profile_stream(spark, f"{scratch}/accounts/*", 1), f"{scratch}/ck", once=True)
    for q in queries:
        q.awaitTermination()
    expected = profiling.author_features(spark, odd)
    assert sorted(refresher.features().collect()) == sorted(expected.collect())


def test_sessions_take_up_late_statuses(spark, scratch):
    """A status that arrives months later joins two sessions; copies and later versions count once."""
    minute, at = dt.timedelta(minutes=1), rows.T0
    first = [rows.status(1, 7, created=at), rows.status(2, 7, created=at + 50 * minute), rows.status(3, 7, created=at + 200 * minute)]
    late = [rows.status(4, 7, created=at + 25 * minute, fetched=at + dt.timedelta(days=90)), first[0],
            rows.status(2, 7, fav=5, created=at + 50 * minute, fetched=at + dt.timedelta(days=90))]
    for part, statuses in (("a", first), ("b", late)):
        rows.statuses(spark, statuses).coalesce(1).write.parquet(f"{scratch}/landing/{part}")
        stream = st.status_stream(spark, f"{scratch}/landing/*")
        st.sessions_stream(stream, f"{scratch}/posts", f"{scratch}/ck", once=True).awaitTermination()
        found = sorted((r.started_at, r.ended_at, r.posts) for r in st.sessions_table(spark, f"{scratch}/posts").collect())
        ends = [(at, at, 1), (at + 50 * minute, at + 50 * minute, 1)] if part == "a" else [(at, at + 50 * minute, 3)]
        assert found == [*ends, (at + 200 * minute, at + 200 * minute, 1)]
