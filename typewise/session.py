"""Session-level helpers: shared work folder, lineage cuts, checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must be able to read what one task writes there, so the
    folder comes from the cluster's configuration and is never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by the cluster")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared work folder."""
    return f"{work_dir(spark)}/typewise/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and return it read back.

    Used where one result feeds several later jobs (the feature table of a
    multi-step evaluation).  The written table survives the loss of the
    executors that computed it, is computed exactly once (an unpersisted
    reliable checkpoint computes its input twice), and is read back
    columnar, with only the columns each later job needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Raise ``ValueError`` when ``df`` is empty; return it unchanged otherwise."""
    if df.isEmpty():
        raise ValueError(message)
    return df


def broadcast_if_within(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast-hint ``df`` only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Past the bound the frame is
    returned unhinted, so the join falls back to a shuffle join that adaptive
    execution can still switch to a broadcast from measured sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_row(df: DataFrame, message: str) -> DataFrame:
    """Compute a one-row result once and return it as a small local frame.

    Metric jobs end in a single row; computing it here (and failing with
    ``message`` when it is missing) keeps later actions from re-running the
    whole plan.
    """
    row = df.first()
    if row is None:
        raise ValueError(message)
    return df.sparkSession.createDataFrame([tuple(row)], df.schema)
