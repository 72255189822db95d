"""The append-only snapshot log: content-addressed dedup, append, schema upkeep, hash audit.

The log is a Parquet table partitioned by ``load_id``: every append writes one new
partition folder through Spark's file commit protocol, so a failed job leaves nothing
behind, existing files are never rewritten, and the rows a load added can be read back by
their partition. Uniqueness of ``(company_number, payload_hash)`` is enforced by an
anti-join against the whole log before each write; like any file table this assumes one
writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_ledger.operators.documents import with_decoded
from snapshot_ledger.session import checkpoint_root

# Declared log schema: every column but the digest is required.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("company_number", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("payload", T.StringType(), False),
        T.StructField("payload_hash", T.StringType(), True),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
_READ_SCHEMA = T.StructType([T.StructField(f.name, f.dataType, True) for f in LOG_SCHEMA.fields])


def first_versions(candidates: DataFrame) -> DataFrame:
    """First candidate per ``(company_number, payload_hash)`` by ``(fetched_at, attempt_id)``."""
    row = F.struct(*[F.col(c) for c in candidates.columns])
    first = F.min_by(row, F.struct("fetched_at", "attempt_id"))
    return candidates.groupBy("company_number", "payload_hash").agg(first.alias("_r")).select("_r.*")


def snapshot_dedup(candidates: DataFrame, existing: DataFrame, scope: DataFrame | None = None) -> DataFrame:
    """New distinct versions: the first candidate per ``(company_number, payload_hash)`` by
    ``(fetched_at, attempt_id)``, minus pairs the log already holds with a non-null hash.

    The first-per-pair pick is an aggregation, so repeated identical fetches of a hot
    company collapse map-side before the shuffle. Only key and digest are read from the
    log. A NULL stored digest never matches (plain equality, not null-safe).
    ``scope``, when given, limits the stored side to those companies before the join.
    """
    first = first_versions(candidates)
    stored = existing.select("company_number", "payload_hash").filter(F.col("payload_hash").isNotNull())
    if scope is not None:
        # Only stored rows of companies in this load can match. ``scope`` (any superset of
        # the candidates' companies, such as the load's key lines) is semi-joined first and
        # broadcast by the planner when small, so the rest of the log is dropped before any
        # shuffle.
        stored = stored.join(scope.select("company_number").distinct(), "company_number", "left_semi")
    return first.join(stored, ["company_number", "payload_hash"], "left_anti").select(*candidates.columns)


def read_log(spark: SparkSession, *path: str) -> DataFrame:
    """All rows of the snapshot log, or of some of its files and folders, with the declared
    columns (older files lacking the digest read it as NULL), whether they lie in load
    folders or, as in older logs, plainly under ``path``."""
    return _log_files(spark).schema(_READ_SCHEMA).parquet(*path).select(*LOG_COLUMNS)


def _log_files(spark: SparkSession) -> DataFrameReader:
    # Partition discovery would skip plain files as soon as a load folder stands beside them.
    return spark.read.option("recursiveFileLookup", "true")


def _physical_schema(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        return _log_files(spark).option("mergeSchema", "true").parquet(path).schema
    except AnalysisException:
        return None


def _write_empty(spark: SparkSession, path: str, label: str) -> None:
    empty = spark.createDataFrame([], _READ_SCHEMA)
    empty.coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/load_id={label}")


def snapshot_schema_ensure(spark: SparkSession, path: str) -> DataFrame:
    """Create the log if absent and give an older log the digest column; repeatable.

    A missing log gets an empty partition carrying the full schema. A log whose files lack
    ``payload_hash`` gets an empty partition carrying it, so the merged schema has the
    column while old rows read NULL and are never backfilled. Returns the schema after the
    call: ``position, column_name, data_type, nullable``.
    """
    physical = _physical_schema(spark, path)
    if physical is None:
        _write_empty(spark, path, "schema")
    elif "payload_hash" not in physical.fieldNames():
        _write_empty(spark, path, f"schema-{uuid.uuid4().hex}")
    physical = _physical_schema(spark, path)
    types = {f.name: f.dataType.simpleString().upper() for f in physical.fields}
    rows = [
        (i + 1, f.name, types.get(f.name, f.dataType.simpleString().upper()), f.nullable)
        for i, f in enumerate(LOG_SCHEMA.fields)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def require_not_null(df: DataFrame) -> DataFrame:
    """The log's columns with their declared types; a NULL in a required one fails the job."""
    checked = []
    for field in LOG_SCHEMA.fields:
        col = F.col(field.name)
        if not field.nullable:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"snapshot log: NULL {field.name}"))).otherwise(col)
        checked.append(col.cast(field.dataType).alias(field.name))
    return df.select(*checked)


def snapshot_append(
    spark: SparkSession, rows: DataFrame, path: str, load_id: str | None = None, scope: DataFrame | None = None
) -> DataFrame:
    """Append new distinct snapshots to the log at ``path`` and return the appended rows.

    ``rows`` are projected candidates (``company_number, fetched_at, http_status, payload,
    payload_hash, attempt_id`` and any other columns to carry, such as ``batch_id``); they
    are deduplicated against the whole current log, so replaying the same input appends
    nothing. Ids start above the log's current maximum (one scalar read), unique per row;
    order and gaps are free. The new rows are checkpointed before the write, which fixes
    their ids and keeps the returned DataFrame correct after the log has grown (the
    anti-join would find nothing new once re-evaluated). Existing files are untouched.
    Returns the log columns plus the candidates' extra columns.
    """
    checkpoint_root(spark)
    snapshot_schema_ensure(spark, path)
    existing = read_log(spark, path)
    new = snapshot_dedup(rows, existing, scope)
    top = existing.agg(F.max("id")).first()[0]
    base = 0 if top is None else int(top)
    with_ids = new.withColumn("id", F.lit(base + 1) + F.monotonically_increasing_id())
    extras = [c for c in with_ids.columns if c not in LOG_COLUMNS]
    staged = with_ids.checkpoint(eager=True)
    load = load_id or uuid.uuid4().hex
    require_not_null(staged).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/load_id={load}")
    return staged.select(*LOG_COLUMNS, *extras)


def seed_log(spark: SparkSession, snapshots: DataFrame, path: str) -> None:
    """Start a log at ``path`` from existing snapshot rows (for example a log exported from
    another store), keeping their ids and digests as they are."""
    require_not_null(snapshots.select(*LOG_COLUMNS)).write.mode("errorifexists").parquet(
        f"{path.rstrip('/')}/load_id=seed"
    )


def stored_hash_audit(snapshots: DataFrame) -> DataFrame:
    """Stored rows whose written digest differs from the digest of their payload:
    ``id, company_number, stored_hash, computed_hash``."""
    hashed = with_decoded(snapshots.filter(F.col("payload_hash").isNotNull()), body="payload")
    return hashed.filter(~F.col("payload_hash").eqNullSafe(F.col("json.digest"))).select(
        "id",
        "company_number",
        F.col("payload_hash").alias("stored_hash"),
        F.col("json.digest").alias("computed_hash"),
    )
