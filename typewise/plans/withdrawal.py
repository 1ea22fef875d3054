"""The job that takes withdrawn accounts out of everything stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typewise.operators import withdrawal
from typewise.plans.inputs import ProfilingData
from typewise.session import cut_lineage, scratch_path
from typewise.sources import keyed_table
from typewise.sources.tables import table_path


def withdrawn_accounts(spark: SparkSession, folder: str | ProfilingData, author_tables: dict[str, str] | None = None,
                       output: str | None = None) -> DataFrame:
    """Which accounts have been protected, suspended or deleted, and how much of theirs is stored?

    Cleaned copies of the profile and status tables are written below
    ``output``.  So are those of ``author_tables``: names and paths of keyed
    feature and prediction tables, which lose the accounts' rows of every batch.
    """
    d = ProfilingData.of(spark, folder)
    out = output or scratch_path(spark, "withdrawn_accounts")
    authors = cut_lineage(withdrawal.withdrawn(d.accounts, d.fetch_attempts), "withdrawn")
    statuses = cut_lineage(withdrawal.statuses_of(d.statuses, authors), "withdrawn_statuses")
    accounts = d.accounts.join(authors.select(F.col("user_id").alias("id")), "id", "left_anti").select(*d.accounts.columns)
    accounts.write.mode("overwrite").parquet(table_path(out, "accounts"))
    kept = d.statuses.join(statuses.select("id"), "id", "left_anti").select(*d.statuses.columns)
    kept.write.mode("overwrite").parquet(table_path(out, "statuses"))
    for name, path in (author_tables or {}).items():
        keyed_table.compact(spark, path, f"{out}/{name}", "user_id", "_version", without=authors)
    return withdrawal.removal_report(authors, d.accounts, statuses)
