"""Layout of the snapshot log: ordered files, a digest index and a switch to a rewritten log.

An ordered log holds each company's history in an unbroken stretch of files, newest first. Its
``_files`` table says which company each file starts and ends with, so reading one company
opens only the files that can hold it.

The digest index (``_digests``) holds the stored (company, digest) pairs, bucketed by both. An
append joins its candidates with the index bucket by bucket, so the history is neither read
nor shuffled. ``_loads`` names the loads that the index covers. It is written last: if an
append dies in between, the next one finds the load missing there and indexes it first. The
index is a set, so indexing a load twice does no harm.

Names that begin with an underscore are invisible to readers of the log itself.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_ledger.operators.documents import with_decoded
from snapshot_ledger.operators.snapshots import LOG_COLUMNS, first_versions, read_log, require_not_null
from snapshot_ledger.session import checkpoint_root, children, committed

ORDERED_LOAD = "ordered"
PAIR = ["company_number", "payload_hash"]
# Buckets of a new digest index; a log of billions of versions wants a thousand or more.
DIGEST_BUCKETS = 32
FILE_COLUMNS = ["file_no", "first_company", "first_id", "last_company", "last_id", "row_count"]


def _order() -> list:
    return [F.col("company_number"), F.desc("fetched_at"), F.desc("id")]


def write_ordered_log(snapshots: DataFrame, path: str, max_rows: int) -> DataFrame:
    """Write all rows to a new log at ``path``, ordered by company and then newest first.

    Every file holds an unbroken stretch of that order, of at most ``max_rows`` rows; a large
    history spans several files. Returns the ``_files`` table without its paths: file_no,
    first_company, first_id, last_company, last_id and row_count. An empty log has no rows
    there. :func:`~snapshot_ledger.operators.snapshots.snapshot_append` can extend the log.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    spark = snapshots.sparkSession
    ranges = max(1, -(-snapshots.count() // max_rows))
    ordered = require_not_null(snapshots.select(*LOG_COLUMNS)).repartitionByRange(ranges, *_order()).sortWithinPartitions(*_order())
    target = f"{path.rstrip('/')}/load_id={ORDERED_LOAD}"
    ordered.write.option("maxRecordsPerFile", max_rows).mode("errorifexists").parquet(target)

    written = spark.read.schema(snapshots.select(*LOG_COLUMNS).schema).parquet(target)
    # Newest first within a company: the order as numbers that grow.
    place = F.struct("company_number", (-F.unix_micros("fetched_at")).alias("age"), (-F.col("id")).alias("back"))
    files = (
        written.select(F.col("_metadata.file_path").alias("file"), place.alias("place"))
        .groupBy("file")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count(F.lit(1)).alias("row_count"))
    )
    numbered = files.select(
        F.row_number().over(Window.orderBy("first")).alias("file_no"),
        F.col("first.company_number").alias("first_company"),
        (-F.col("first.back")).alias("first_id"),
        F.col("last.company_number").alias("last_company"),
        (-F.col("last.back")).alias("last_id"),
        "row_count",
        "file",
    )
    numbered.write.parquet(f"{path.rstrip('/')}/_files")
    return spark.read.schema(numbered.schema).parquet(f"{path.rstrip('/')}/_files").select(*FILE_COLUMNS)


def company_files(spark: SparkSession, path: str, company: str) -> list[str]:
    """Files of the log that can hold the company: some of the ordered ones, and later loads."""
    root = path.rstrip("/")
    later = [f"{root}/{name}" for name in children(spark, root) if name.startswith("load_id=") and name != f"load_id={ORDERED_LOAD}"]
    if not committed(spark, f"{root}/_files"):
        return [root]
    files = spark.read.parquet(f"{root}/_files").filter((F.col("first_company") <= company) & (F.col("last_company") >= company))
    return [r.file for r in files.select("file").collect()] + later


def company_history(spark: SparkSession, path: str, company: str) -> DataFrame:
    """One company's rows of the log, read from the files that can hold them."""
    files = company_files(spark, path, company)
    return (read_log(spark, *files) if files else read_log(spark, path).limit(0)).filter(F.col("company_number") == company)


# --- digest index ----------------------------------------------------------------------


def _digests(spark: SparkSession, path: str, buckets: int) -> str:
    """Name of the table over the index files of this log, declared in this session."""
    name = f"ledger_digests_{hashlib.sha256(path.rstrip('/').encode()).hexdigest()[:16]}"
    folder = f"{path.rstrip('/')}/_digests".replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (company_number STRING, payload_hash STRING) USING parquet "
        f"CLUSTERED BY (company_number, payload_hash) INTO {buckets} BUCKETS LOCATION '{folder}'"
    )
    return name


def _index_loads(spark: SparkSession, path: str, names: list[str], buckets: int) -> None:
    """Add the pairs of these load folders to the index, then name the loads as covered."""
    root = path.rstrip("/")
    for name in names:
        rows = read_log(spark, f"{root}/{name}")
        pairs = rows.filter("payload_hash IS NOT NULL").select(*PAIR).distinct()
        pairs.repartition(buckets, *PAIR).write.insertInto(_digests(spark, path, buckets))
        top = rows.agg(F.lit(name).alias("load"), F.max("id").alias("top_id"), F.lit(buckets).alias("buckets"))
        top.coalesce(1).write.mode("append").parquet(f"{root}/_loads")


def build_digest_index(spark: SparkSession, path: str, buckets: int = DIGEST_BUCKETS) -> None:
    """Index all rows of the log, which must lie in load folders, for later appends."""
    _index_loads(spark, path, [n for n in children(spark, path) if n.startswith("load_id=")], buckets)


def append_indexed(spark: SparkSession, rows: DataFrame, path: str, load_id: str | None = None) -> DataFrame:
    """Append new distinct snapshots to an indexed log and return them.

    Does what ``snapshot_append`` does, but looks the candidates up in the digest index.
    Loads that other writers added to the log since are indexed first.
    """
    checkpoint_root(spark)
    root = path.rstrip("/")
    loads = spark.read.parquet(f"{root}/_loads").groupBy("load").agg(F.max("top_id").alias("top_id"), F.max("buckets").alias("buckets")).collect()
    buckets = loads[0].buckets
    missing = [n for n in children(spark, root) if n.startswith("load_id=") and n not in {r.load for r in loads}]
    if missing:
        _index_loads(spark, path, missing, buckets)
        return append_indexed(spark, rows, path, load_id)
    top = max((r.top_id for r in loads if r.top_id is not None), default=0)
    new = unseen_versions(spark, rows, path, buckets).withColumn("id", F.lit(top + 1) + F.monotonically_increasing_id()).checkpoint(eager=True)
    name = f"load_id={load_id or uuid.uuid4().hex}"
    require_not_null(new).write.mode("errorifexists").parquet(f"{root}/{name}")
    _index_loads(spark, path, [name], buckets)
    return new.select(*LOG_COLUMNS, *[c for c in new.columns if c not in LOG_COLUMNS])


def unseen_versions(spark: SparkSession, rows: DataFrame, path: str, buckets: int) -> DataFrame:
    """First candidate of each version that the index doesn't hold."""
    spark.catalog.refreshTable(_digests(spark, path, buckets))
    stored = spark.table(_digests(spark, path, buckets))
    return first_versions(rows).repartition(buckets, *PAIR).join(stored, PAIR, "left_anti").select(*rows.columns)


# --- upgrade ---------------------------------------------------------------------------


def clean_versions(snapshots: DataFrame) -> DataFrame:
    """The log with true digests and every version once.

    A version is a company's content, whatever hash its rows store; it is taken from its
    first row by fetch time, then id. Adds copies (rows of the version) and last_fetched_at.
    A payload that is no JSON object has no digest, and its row stays a version of its own.
    """
    digest = F.when(F.col("json.parsed") & (F.col("json.json_type") == "object"), F.col("json.digest"))
    hashed = with_decoded(snapshots.select(*LOG_COLUMNS), body="payload").withColumn("payload_hash", digest).drop("json")
    own = F.when(F.col("payload_hash").isNull(), F.col("id"))
    return (
        hashed.groupBy("company_number", "payload_hash", own.alias("own"))
        .agg(
            F.min_by(F.struct("id", "fetched_at", "http_status", "payload"), F.struct("fetched_at", "id")).alias("row"),
            F.count(F.lit(1)).alias("copies"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .select("row.id", "company_number", "row.fetched_at", "row.http_status", "row.payload", "payload_hash", "copies", "last_fetched_at")
    )


def publish_log(spark: SparkSession, pointer: str, path: str) -> None:
    """Make ``path`` the log in use. Readers see the old one until the new entry is committed."""
    versions = [int(n.removeprefix("version=")) for n in children(spark, pointer) if n.startswith("version=")]
    entry = spark.range(1).select(F.lit(path).alias("path"))
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{pointer.rstrip('/')}/version={max(versions, default=0) + 1}")


def log_in_use(spark: SparkSession, pointer: str) -> str | None:
    """The log published last, or None. Entries that were never committed don't count."""
    versions = sorted((int(n.removeprefix("version=")) for n in children(spark, pointer) if n.startswith("version=")), reverse=True)
    for version in versions:
        entry = f"{pointer.rstrip('/')}/version={version}"
        if committed(spark, entry):
            return spark.read.parquet(entry).first().path
    return None


def upgrade_log(spark: SparkSession, snapshots: DataFrame, path: str, max_rows: int, pointer: str | None = None) -> DataFrame:
    """Write a clean, ordered and indexed copy of a log to ``path`` and return its versions.

    The old log stays as it is. With ``pointer``, the copy is published there once complete.
    """
    checkpoint_root(spark)
    versions = clean_versions(snapshots).checkpoint(eager=True)
    write_ordered_log(versions, path, max_rows)
    build_digest_index(spark, path)
    if pointer:
        publish_log(spark, pointer, path)
    return versions
