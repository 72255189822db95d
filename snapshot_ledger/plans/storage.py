"""Named jobs that rewrite the snapshot log; each writes to a new folder and leaves the old log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_ledger.operators import log_layout
from snapshot_ledger.session import fresh_work_dir
from snapshot_ledger.sources.tables import read_table

MAX_ROWS = 1_000_000


def snapshot_log_layout_job(spark: SparkSession, tables_dir: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Rewrite the log so that one company's history lies in few files, and index its digests."""
    path = fresh_work_dir(spark, "ordered-log")
    files = log_layout.write_ordered_log(read_table(spark, tables_dir, "profile_snapshots"), path, max_rows)
    log_layout.build_digest_index(spark, path)
    return files


def snapshot_log_upgrade_job(spark: SparkSession, tables_dir: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Rewrite the log with true digests and no version stored twice, and publish the copy."""
    work = fresh_work_dir(spark, "upgraded-log")
    return log_layout.upgrade_log(spark, read_table(spark, tables_dir, "profile_snapshots"), f"{work}/log", max_rows, f"{work}/in-use")
