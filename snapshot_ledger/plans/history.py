"""Named plans over a folder of landed tables: reads of the snapshot log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.operators import history, ingest
from snapshot_ledger.operators.snapshots import stored_hash_audit
from snapshot_ledger.plans.loads import outcome_inputs
from snapshot_ledger.sources.tables import read_table

# Default parameters of the parameterised reads.
STATUS_AS_OF = "2026-01-01 00:00:00"
FRESHNESS_AS_OF = "2026-07-01 00:00:00"
FRESHNESS_MAX_AGE = "30 days"
VOLUME_LOW = 0.5
VOLUME_HIGH = 2.0


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_snapshots")


def day_range(rows: DataFrame, column: str = "fetched_at"):
    """Least and greatest UTC date of ``column`` (one small aggregate)."""
    first, last = rows.agg(F.min(F.to_date(column)), F.max(F.to_date(column))).first()
    return first, last


def snapshot_count_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versions per company."""
    return history.snapshot_count(snapshots(spark, tables_dir).select("company_number"))


def snapshot_history_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version ranked newest first."""
    return history.snapshot_history(snapshots(spark, tables_dir))


def latest_snapshot_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored row per company."""
    return history.latest_snapshot(snapshots(spark, tables_dir))


def status_changes_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes over stored history."""
    return history.status_changes(snapshots(spark, tables_dir))


def status_timeline_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each status."""
    return history.status_timeline(history.status_changes(snapshots(spark, tables_dir)))


def status_as_of_plan(spark: SparkSession, tables_dir: str, at: str = STATUS_AS_OF) -> DataFrame:
    """Statuses as known at ``at``."""
    return history.status_as_of(snapshots(spark, tables_dir), at)


def status_transition_counts_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-to-status transition counts."""
    return history.status_transition_counts(history.status_changes(snapshots(spark, tables_dir)))


def status_daily_counts_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies per status at every day's end."""
    rows = snapshots(spark, tables_dir)
    first, last = day_range(rows)
    return history.status_daily_counts(history.status_timeline(history.status_changes(rows)), first, last)


def snapshot_field_changes_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields changed between consecutive versions."""
    return history.snapshot_field_changes(snapshots(spark, tables_dir))


def payload_field_coverage_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly top-level field presence."""
    return history.payload_field_coverage(snapshots(spark, tables_dir))


def latest_sic_codes_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industry codes of each newest profile."""
    return history.latest_sic_codes(snapshots(spark, tables_dir))


def profile_staging_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging view of the newest profiles."""
    return history.profile_staging(snapshots(spark, tables_dir))


def stored_hash_audit_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored digests that no longer match their payload."""
    return stored_hash_audit(snapshots(spark, tables_dir))


def company_freshness_plan(
    spark: SparkSession, tables_dir: str, as_of: str = FRESHNESS_AS_OF, max_age: str = FRESHNESS_MAX_AGE
) -> DataFrame:
    """Last stored and last fetched time per company."""
    projected = ingest.snapshot_project(*outcome_inputs(spark, tables_dir))
    return history.company_freshness(snapshots(spark, tables_dir), projected, as_of, max_age)


def snapshot_volume_anomaly_plan(
    spark: SparkSession, tables_dir: str, low: float = VOLUME_LOW, high: float = VOLUME_HIGH
) -> DataFrame:
    """Days with unusual snapshot volume."""
    rows = snapshots(spark, tables_dir).select("fetched_at")
    first, last = day_range(rows)
    return history.snapshot_volume_anomaly(rows, first, last, low, high)


def load_status_changes_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes over history plus the load's accepted fetches."""
    projected = ingest.snapshot_project(*outcome_inputs(spark, tables_dir))
    return history.load_status_changes(snapshots(spark, tables_dir), projected)


# --- expected-result SQL (DuckDB dialect) over the landed tables, for tests ---------

SNAPSHOT_COUNT_SQL = """
SELECT company_number, count(*)::BIGINT AS versions FROM profile_snapshots GROUP BY company_number
"""

LATEST_SNAPSHOT_SQL = """
SELECT id, company_number, fetched_at, payload, payload_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY company_number ORDER BY fetched_at DESC, id DESC) AS rn
  FROM profile_snapshots) WHERE rn = 1
"""

SNAPSHOT_HISTORY_SQL = """
SELECT id, company_number, fetched_at, payload, payload_hash,
  row_number() OVER (PARTITION BY company_number ORDER BY fetched_at DESC, id DESC)::INTEGER AS version_rank
FROM profile_snapshots
"""


def approx_versions_per_company_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct content digests per company over stored and accepted payloads."""
    from snapshot_ledger.functions.json_text import inspect_json
    from snapshot_ledger.operators.sketches import approx_versions_per_company

    stored = snapshots(spark, tables_dir).select(
        "company_number", inspect_json(F.col("payload"))["digest"].alias("payload_hash")
    )
    projected = ingest.snapshot_project(*outcome_inputs(spark, tables_dir)).select("company_number", "payload_hash")
    return approx_versions_per_company(stored.unionByName(projected))
