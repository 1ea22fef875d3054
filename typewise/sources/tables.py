"""Access to the tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typewise import schema as S

_SCHEMAS = {
    "statuses": S.RAW_STATUS_SCHEMA,
    "accounts": S.RAW_PROFILE_SCHEMA,
    "fetch_attempts": S.FETCH_ATTEMPT_SCHEMA,
    "lexicon": S.LEXICON_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; raw tables are read against their declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_archive(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read an archive table (statuses, accounts, fetch_attempts) stored as Parquet or JSON Lines.

    JSON is read against the declared schema in PERMISSIVE mode: a malformed
    record is kept with null fields, and every field then takes its own
    default downstream.
    """
    reader = spark.read.schema(_SCHEMAS[name])
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unknown format {fmt!r}")
