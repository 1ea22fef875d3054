"""Judge urls by allow and block rules for hosts and paths, as a sort-merge range join.

Reversing a host's labels (``com.example/en/``) makes a rule a prefix of every
url that it fits, and so an interval of the sorted urls; intervals of prefixes
nest or are disjoint.  Rules and urls are sorted together, and a sweep carries
the stack of nested rules that is open at each url.  The top rule that still
holds the url is its longest one.

A subdomain is fitted by the rules of its parent hosts too, so a url is sorted
once for each of its host's suffixes that has rules.  Each such host is a sweep of
its own; one with a large share of the urls is dealt over several sweeps, and
only these read the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typewise.session import cut_lineage


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _with_stack(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules that are open from its key on, outermost first."""
    inner = rules.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n")).withColumn(
        "outer", F.substring("key", F.lit(1), F.col("n")))
    outer = rules.select(F.col("key").alias("outer"), "rule", "verdict")
    entry = F.struct(F.length("outer").alias("size"), F.col("outer").alias("key"), "rule", "verdict")
    return inner.join(outer, "outer").groupBy("key").agg(F.array_sort(F.collect_set(entry)).alias("stack"))


def _sweeps(entries: DataFrame, sites: DataFrame) -> DataFrame:
    """(site, sweeps) for the sites with rules and urls: sweeps in proportion to a site's share of the urls, at least one."""
    most = 2 * int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = cut_lineage(entries.groupBy("site").count().join(sites, "site"), "sites")
    total = counted.agg(F.sum("count")).first()[0] or 1
    return counted.select("site", F.ceil(F.col("count") * most / total).alias("sweeps"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: its id, host, path, rule and verdict.

    ``rules`` holds host, path (starting with ``/``) and verdict.  A rule fits its
    host and all subdomains, if the url's path starts with the rule's; of several
    the longest wins, and of equally long ones that with the longer host.  Where
    two rules are equal but for the verdict, ``block`` wins.  ``rule`` is host and
    path as one string, or null where no rule fits; the verdict is then
    ``default``.  A null url or one without ``://`` has an empty host and path.
    Rules with a null host, path or verdict are ignored.  Rows with repeated or
    null ids are judged each on its own; other columns play no part.
    """
    known = (rules.select(F.lower("host").alias("host"), "path", "verdict").dropna()
             .groupBy("host", "path").agg(F.max_by("verdict", F.col("verdict") == "block").alias("verdict"))
             .select(F.concat("host", "path").alias("rule"), "verdict", F.split("host", r"\.").alias("labels"), "path")
             .select(F.array_join(F.reverse("labels"), ".").alias("site"), "labels", "path", "rule", "verdict")
             .withColumn("key", F.concat("site", "path")))
    most = known.agg(F.max(F.size("labels")).alias("labels"), F.max(F.length("path")).alias("path")).first()

    # Longer paths and hosts than any rule has cannot tell rules apart, so they are not sorted.
    labels = F.split("host", r"\.")
    suffixes = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most.labels or 1)))
    sites = F.transform(suffixes, lambda n: F.array_join(F.reverse(F.slice(labels, -n, n)), "."))
    sweeps = _sweeps(pages.select(url_host(F.col(url_col)).alias("host")).select(F.explode(sites).alias("site")),
                     known.select("site").distinct())

    # Besides its sites, each url has an entry without one, which carries it through where no rule is near.
    urls = (pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                         F.monotonically_increasing_id().alias("row"))
            .withColumn("site", F.explode(F.concat(F.array(F.lit(None).cast("string")), sites)))
            .join(sweeps, "site", "left").where("site is null or sweeps is not null")
            .select("site", F.pmod(F.xxhash64("row"), F.coalesce("sweeps", F.lit(1 << 20))).alias("sweep"),
                    F.concat("site", F.substring("path", 1, most.path or 1)).alias("key"), "row",
                    F.when(F.col("site").isNull(), F.struct("id", "host", "path")).alias("url"),
                    F.lit(None).cast("array<struct<size:int,key:string,rule:string,verdict:string>>").alias("stack")))
    opened = (_with_stack(known.select("key", "rule", "verdict")).join(known.select("key", "site"), "key").join(sweeps, "site")
              .select("site", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("sweeps") - 1)).alias("sweep"), "key",
                      F.lit(None).cast("bigint").alias("row"), F.lit(None).cast(urls.schema["url"].dataType).alias("url"), "stack"))
    sweep = Window.partitionBy("site", "sweep").orderBy("key", F.col("row").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    still_open = F.filter("open", lambda rule: F.startswith("key", rule["key"]))
    fitted = (urls.unionByName(opened).withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("row is not null")
              .withColumn("top", F.element_at(F.when(F.size(still_open) > 0, still_open), -1)))
    longest = F.max(F.when(F.col("top").isNotNull(), F.struct(
        F.length("top.rule").alias("size"), F.instr("top.rule", "/").alias("host_size"), "top.rule", "top.verdict")))
    return (fitted.groupBy("row").agg(longest.alias("won"), F.first("url", ignorenulls=True).alias("url"))
            .select(F.col("url.id").alias(id_col), "url.host", "url.path", F.col("won.rule").alias("rule"),
                    F.coalesce("won.verdict", F.lit(default)).alias("verdict")))
