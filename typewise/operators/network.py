"""Who reposts whom, and who replies to what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.session import cut_lineage
from typewise.sources.statuses import latest_versions

#: Rounds of a computation that are planned together; then their result is written.
ROUNDS_AT_ONCE = 8


def repost_links(raw: DataFrame) -> DataFrame:
    """(source, target, reposts): how often one author reposts another; reposts of one's own statuses don't count."""
    latest = latest_versions(raw.select("id", F.col("user.id").alias("source"), F.col("retweeted_status.user_id").alias("target"),
                                        "fetched_at"), "id")
    return latest.where("source <> target").groupBy("source", "target").agg(F.count("*").alias("reposts"))


def repost_influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """(user_id, reposts, reposters, influence) of every author in ``links``.

    An author passes ``damping`` of their influence on to those they repost, in
    proportion to the reposts; the rest, and that of authors who repost nobody, is
    shared by all.  Influences sum to 1.

    What is shared by all is the same for everyone, so it only sets the scale: each
    author starts with 1, and rounds add what reposters pass on.  Scores never
    fall, and rounds end when none has grown by more than ``tolerance`` of itself.
    A round joins links with the scores of their sources and adds up by target;
    sums are formed before the shuffle, so an author whom everyone reposts is
    no load, and one who reposts everyone can be split by adaptive execution.
    """
    given = cut_lineage(links, "links")
    total = given.groupBy("source").agg(F.sum("reposts").alias("total"))
    shares = cut_lineage(given.join(total, "source").select("source", "target", (damping * F.col("reposts") / F.col("total")).alias("share")),
                         "shares")
    scores = given.select(F.col("target").alias("source")).distinct().withColumn("score", F.lit(1.0))
    while True:
        before = scores
        for _ in range(ROUNDS_AT_ONCE):
            passed = F.col("share") * F.coalesce("score", F.lit(1.0))  # authors whom nobody reposts stay at 1
            scores = shares.join(scores, "source", "left").groupBy(F.col("target").alias("source")).agg((1 + F.sum(passed)).alias("score"))
        scores = cut_lineage(scores, "scores")
        grown = scores.join(before.withColumnRenamed("score", "old"), "source").agg(F.max((F.col("score") - F.col("old")) / F.col("score")))
        if (grown.first()[0] or 0.0) <= tolerance:
            break
    received = given.groupBy(F.col("target").alias("source")).agg(F.sum("reposts").alias("reposts"), F.count("*").alias("reposters"))
    authors = given.select("source").distinct().join(received.join(scores, "source"), "source", "full").na.fill({"reposts": 0, "reposters": 0, "score": 1.0})
    size = authors.agg(F.sum("score")).first()[0]
    return authors.select(F.col("source").alias("user_id"), "reposts", "reposters", (F.col("score") / F.lit(size)).alias("influence"))


def reply_threads(raw: DataFrame) -> DataFrame:
    """(post_id, user_id, root_id, depth, root_stored): the conversation of every reply.

    The way up from a reply ends at a stored status that is no reply, or at an id
    that isn't stored.  If it runs into a circle, the last three columns are null.

    Only ids that were replied to are followed, each once, by pointer doubling:
    every round doubles the steps that all of them have taken, and a chain of any
    length is done after as many rounds as its length has binary digits.
    """
    parent = F.when(F.col("in_reply_to_status_id") != 0, F.col("in_reply_to_status_id"))
    posts = cut_lineage(latest_versions(raw.select("id", F.col("user.id").alias("user_id"), parent.alias("parent"), "fetched_at"), "id"), "replies")
    replies = posts.where("parent is not null")
    nodes = replies.select(F.col("parent").alias("node")).distinct()
    found = nodes.join(posts.select(F.col("id").alias("node"), F.col("parent").alias("up"), F.lit(True).alias("stored")), "node", "left")
    # An id without a parent is its own root; of the others, ``up`` is as far as ``steps`` have led.
    paths = cut_lineage(found.select("node", F.coalesce("up", "node").alias("up"), F.isnotnull("up").cast("int").alias("steps"),
                                     F.isnull("up").alias("done"), F.coalesce("stored", F.lit(False)).alias("root_stored")), "paths")
    count, taken = paths.count(), 1
    while taken <= count and not paths.where("not done").isEmpty():
        ahead = paths.select(F.col("node").alias("up"), F.struct("up", "steps", "done", "root_stored").alias("next"))
        moved = (paths.where("not done").join(ahead, "up")
                 .select("node", "next.up", (F.col("steps") + F.col("next.steps")).alias("steps"), "next.done", "next.root_stored"))
        paths, taken = cut_lineage(paths.where("done").unionByName(moved), "paths"), taken * 2
    rooted = paths.where("done").select(F.col("node").alias("parent"), F.col("up").alias("root_id"), (F.col("steps") + 1).alias("depth"), "root_stored")
    return replies.join(rooted, "parent", "left").select(F.col("id").alias("post_id"), "user_id", "root_id", "depth", "root_stored")
