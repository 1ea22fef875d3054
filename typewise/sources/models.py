"""Model and prediction files: tab-separated text with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typewise.schema import FEATURES

PREDICTION_FILE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("gold", T.StringType()),
    T.StructField("error", T.DoubleType()),
])

_TSV = {"sep": "\t", "header": "true", "nullValue": "", "emptyValue": ""}


def write_model(model: DataFrame, path: str) -> None:
    """Write a model as one TSV file: row numbers below an empty header cell, mbti, 22 features.

    A model has one row per label, so a single file is safe.
    """
    (model.select(F.col("row_index").cast("int"), "mbti", *FEATURES)
     .coalesce(1).sortWithinPartitions("row_index").withColumnRenamed("row_index", "")
     .write.mode("overwrite").options(**_TSV).csv(path))


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a model TSV; columns are matched by the header, in any order, values as doubles.

    A first column without a name holds the row numbers, or the labels if no other
    column does.  Files without row numbers count their rows in order.
    """
    raw = spark.read.options(**_TSV).csv(path)
    label = "mbti" if "mbti" in raw.columns else raw.columns[0]
    in_order = Window.orderBy(F.monotonically_increasing_id())  # a model has one row per label
    numbered = [c for c in ("row_index", "_c0") if c in raw.columns and c != label]
    index = F.col(numbered[0]) if numbered else F.row_number().over(in_order) - 1
    return raw.select(index.cast("int").alias("row_index"), F.col(label).alias("mbti"), *(F.col(f).cast("double") for f in FEATURES))


def write_predictions(predictions: DataFrame, path: str, with_gold: bool, by_file: bool = False) -> None:
    """Write ([source_file,] user_id, prediction, [gold,] error) as TSV parts with a header."""
    cols = ["source_file"] * by_file + ["user_id", "prediction"] + ["gold"] * with_gold + ["error"]
    predictions.select(*cols).write.mode("overwrite").options(**_TSV).csv(path)


def read_predictions(spark: SparkSession, path: str, has_gold: bool | None = None, by_file: bool = False) -> DataFrame:
    """Read prediction TSV parts back; gold is null when the file has no gold column.

    ``has_gold`` says whether the files carry gold; when unknown, the header
    of one file is read first.  ``by_file`` says that they name source files.
    """
    if has_gold is None:
        header = spark.read.options(sep="\t").csv(path).limit(1).collect()
        has_gold = bool(header) and "gold" in list(header[0])
    named = [T.StructField("source_file", T.StringType())] * by_file
    fields = named + [f for f in PREDICTION_FILE_SCHEMA.fields if has_gold or f.name != "gold"]
    df = spark.read.options(**_TSV).option("enforceSchema", "false").schema(T.StructType(fields)).csv(path)
    if not has_gold:
        df = df.withColumn("gold", F.lit(None).cast("string"))
    return df.select(*(f.name for f in named), "user_id", "prediction", "gold", "error")
