"""What tells groups of authors apart: their features over time and over types, and their words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typewise.functions.numeric import SCALE, round5, safe_ratio, to_units
from typewise.operators.centroid import numeric_feature
from typewise.schema import FEATURES


def feature_drift(features: DataFrame, periods: DataFrame) -> DataFrame:
    """Per feature: authors and mean of both periods, and the greatest distance between their distributions.

    ``periods`` holds (user_id, after boolean).  The distance is that of
    Kolmogorov and Smirnov: the greatest difference between the shares of
    authors up to any value; null when a period is empty.  Values have five
    decimals, so those with one whole part are few, however many authors there
    are: sums run over whole parts first, then inside each.
    """
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), to_units(numeric_feature(f)).alias("units"))
                                 for f in FEATURES)))
    counts = (features.join(periods, "user_id").select("after", values.alias("v")).groupBy("v.feature", "v.units")
              .agg(F.count_if(~F.col("after")).alias("b"), F.count_if("after").alias("a"))
              .withColumn("whole", F.floor(F.col("units") / F.lit(SCALE))))
    total = Window.partitionBy("feature")
    earlier = total.orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    wholes = counts.groupBy("feature", "whole").agg(F.sum("b").alias("b"), F.sum("a").alias("a")).select(
        "feature", "whole", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_below") for c in "ba"),
        *(F.sum(c).over(total).alias(f"n_{c}") for c in "ba"))
    up_to = Window.partitionBy("feature", "whole").orderBy("units").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = {c: safe_ratio(F.col(f"{c}_below") + F.sum(c).over(up_to), F.col(f"n_{c}")) for c in "ba"}
    apart = counts.join(wholes, ["feature", "whole"]).withColumn("apart", F.abs(share["b"] - share["a"]))
    found = apart.groupBy("feature").agg(
        F.max("n_b").alias("n_before"), F.max("n_a").alias("n_after"),
        *((safe_ratio(F.sum(F.col("units") * F.col(c)), F.max(f"n_{c}")) / F.lit(SCALE)).alias(name)
          for c, name in (("b", "mean_before"), ("a", "mean_after"))),
        F.max("apart").alias("distance"))
    return (features.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string").join(found, "feature", "left")
            .na.fill(0, ["n_before", "n_after"]))


def type_keywords(authors: DataFrame, annotations: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` words that most set the authors of each label apart, by the log-likelihood ratio of their users.

    ``authors`` holds (user_id, mbti).  An author uses a word or doesn't, however often.
    """
    uses = (annotations.where(F.col("class") == "alpha").select("user_id", F.col("lemma").alias("word")).distinct()
            .join(authors.select("user_id", "mbti"), "user_id").groupBy("mbti", "word").agg(F.count("*").alias("authors")))
    sizes = authors.groupBy("mbti").agg(F.count("*").alias("size"))
    everyone = sizes.agg(F.sum("size").alias("everyone"))
    users = uses.groupBy("word").agg(F.sum("authors").alias("users"))
    table = uses.join(users, "word").join(sizes, "mbti").crossJoin(F.broadcast(everyone)).select(
        "mbti", "word", "authors", (F.col("users") - F.col("authors")).alias("others"), "users", "size", "everyone")
    mine, rest = F.col("size"), F.col("everyone") - F.col("size")

    def term(observed, row, column):
        return F.when(observed > 0, observed * F.ln(observed * F.col("everyone") / (row * column))).otherwise(F.lit(0.0))

    silent = F.col("everyone") - F.col("users")
    score = 2 * (term(F.col("authors"), mine, F.col("users")) + term(F.col("others"), rest, F.col("users"))
                 + term(mine - F.col("authors"), mine, silent) + term(rest - F.col("others"), rest, silent))
    best = Window.partitionBy("mbti").orderBy(F.col("score").desc(), F.col("word"))
    return (table.where((rest > 0) & (F.col("authors") * rest > F.col("others") * mine)).withColumn("score", round5(score))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.lit(k))
            .select("mbti", "word", "rank", "authors", "others", "score"))


def feature_ablation(features: DataFrame, gold: DataFrame, model: DataFrame) -> DataFrame:
    """Per feature: accuracy with all features and without this one, and its share of the error.

    Distances are sums of whole units of 1e-5, so leaving a feature out is an
    exact subtraction.  No scored author is an error.
    """
    classes = model.agg(F.collect_list(F.struct(
        F.col("row_index"), F.col("mbti"), F.array(*(to_units(F.col(f)) for f in FEATURES)).alias("centroid")))).scalar()
    rows = features.join(gold.select("user_id", F.col("mbti").alias("gold")), "user_id").select(
        "gold", F.array(*(to_units(numeric_feature(f)) for f in FEATURES)).alias("vector"), classes.alias("classes"))
    terms = F.transform("classes", lambda c: F.struct(
        c["row_index"].alias("row_index"), c["mbti"].alias("mbti"),
        F.zip_with("vector", c["centroid"], lambda x, m: F.coalesce(F.abs(x - m), F.lit(0))).alias("terms")))
    summed = F.transform("terms", lambda c: F.struct(
        F.aggregate(c["terms"], F.lit(0).cast("long"), lambda a, t: a + t).alias("distance"), c["row_index"], c["mbti"], c["terms"]))

    def nearest(left_out):
        return F.array_min(F.transform("ranked", lambda c: F.struct(
            (c["distance"] - left_out(c)).alias("distance"), c["row_index"], c["mbti"].alias("mbti"), c["terms"].alias("terms"))))

    scored = (rows.withColumn("terms", terms).withColumn("ranked", summed)
              .withColumn("best", nearest(lambda c: F.lit(0)))
              .select("gold", "ranked", "best", F.posexplode(F.array(*map(F.lit, FEATURES))).alias("at", "feature"))
              .withColumn("without", nearest(lambda c: F.get(c["terms"], F.col("at")))["mbti"]))
    sums = scored.groupBy("feature").agg(
        F.avg((F.col("best.mbti") == F.col("gold")).cast("int")).alias("accuracy"),
        F.avg((F.col("without") == F.col("gold")).cast("int")).alias("accuracy_without"),
        safe_ratio(F.sum(F.get("best.terms", F.col("at"))), F.sum("best.distance")).alias("error_share"))
    return sums
