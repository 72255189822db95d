"""The attempt log as a stream: an exactly-once clean table plus incremental changelogs.

``run_attempt_stream`` reads landed attempt-log files in arrival order, drops copies of
attempts already seen (checkpointed state, so a restart never re-admits one) and writes
each micro-batch's new attempts to ``<clean>/epoch=<id>``. A replayed micro-batch
rewrites the same folder with the same rows, so the table holds every attempt once.

Consumers register ``on_batch`` callbacks. Each receives the micro-batch's new attempts
and recomputes only the keys they touch (a loader run, a quota window, a request, a
company) from the clean table with the batch operators, writing the fresh rows for those
keys to ``<out>/epoch=<id>``. The current result is, per key, the rows of its newest
epoch (:func:`latest_per_key`), so a late or repeated line corrects earlier output
instead of adding to it, and work per micro-batch is proportional to what it touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.session import committed
from snapshot_ledger.sources.tables import FETCH_ATTEMPTS

BatchCallback = Callable[[SparkSession, DataFrame, int], None]

# Files that a micro-batch writes to each request day of the clean table, at most.
FILES_PER_DAY = 4

# Marker column of changelog rows that only retract a key's earlier rows.
TOMBSTONE = "_retracted"


def read_attempt_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of attempt-log rows from Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(FETCH_ATTEMPTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def read_clean(spark: SparkSession, clean_dir: str, days: DataFrame | None = None) -> DataFrame:
    """The clean attempt table: one row per attempt seen so far.

    The table is partitioned by the UTC day of ``requested_at``; with ``days`` (a small
    DataFrame of ``day`` values) only those partitions are read.
    """
    table = spark.read.parquet(clean_dir)
    if days is not None:
        wanted = [r[0] for r in days.select("day").distinct().collect()]
        table = table.filter(F.col("day").isin(wanted))
    return table.select(*FETCH_ATTEMPTS.fieldNames())


def write_epoch(df: DataFrame, out_dir: str, epoch: int, partition_by: Sequence[str] = ()) -> str:
    """Write one micro-batch's rows to ``<out_dir>/epoch=<id>`` exactly once.

    A micro-batch replayed after a restart carries the same rows; if its folder already
    committed it is kept as it is. A folder left by a killed write gets the rows that it
    lacks, so nothing is ever deleted and no row is written twice.
    """
    target = f"{out_dir.rstrip('/')}/epoch={epoch}"
    if not committed(df.sparkSession, target):
        try:
            df = df.exceptAll(df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        df.write.mode("append").partitionBy(*partition_by).parquet(target)
    return target


def run_attempt_stream(
    spark: SparkSession,
    source_dir: str,
    clean_dir: str,
    checkpoint_dir: str,
    callbacks: Sequence[BatchCallback] = (),
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the clean-table stream; with ``available_now`` it processes what has landed
    and stops (call again later to resume from the checkpoint)."""
    stream = read_attempt_stream(spark, source_dir, files_per_trigger).dropDuplicates(["attempt_id"])

    def handle(batch: DataFrame, epoch: int) -> None:
        # A few files per day, not one from each of the stream's tasks.
        by_day = batch.withColumn("day", F.to_date("requested_at")).repartition("day", F.pmod("attempt_id", F.lit(FILES_PER_DAY)))
        target = write_epoch(by_day, clean_dir, epoch, ["day"])
        new = spark.read.schema(FETCH_ATTEMPTS).parquet(target).select(*FETCH_ATTEMPTS.fieldNames())
        for callback in callbacks:
            callback(spark, new, epoch)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def write_changes(rows: DataFrame, touched: DataFrame, keys: Sequence[str], out_dir: str, epoch: int) -> None:
    """Write the fresh rows of the touched keys for one epoch; a touched key without rows
    gets a tombstone so that its earlier rows are retracted."""
    present = rows.select(*keys).distinct()
    empty = touched.select(*keys).distinct().join(present, list(keys), "left_anti")
    marked = rows.withColumn(TOMBSTONE, F.lit(False))
    tombstones = empty.withColumn(TOMBSTONE, F.lit(True))
    write_epoch(marked.unionByName(tombstones, allowMissingColumns=True), out_dir, epoch)


def latest_per_key(spark: SparkSession, out_dir: str, keys: Sequence[str], tombstones: bool = True) -> DataFrame:
    """Current rows of a changelog: for each key, the rows of its newest epoch (changelogs
    written by :func:`write_changes` also drop retracted keys)."""
    log = spark.read.parquet(out_dir)
    newest = log.groupBy(*keys).agg(F.max("epoch").alias("_newest"))
    current = log.join(newest, list(keys)).filter(F.col("epoch") == F.col("_newest")).drop("epoch", "_newest")
    if tombstones:
        current = current.filter(~F.col(TOMBSTONE)).drop(TOMBSTONE)
    return current


def attempt_log_dedup(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean attempt table with ``headers`` replaced by ``header_count``."""
    clean = read_clean(spark, clean_dir)
    return clean.select(
        "attempt_id",
        "batch_id",
        "company_number",
        "attempt_no",
        "api_key_id",
        "url",
        "requested_at",
        "responded_at",
        "landed_at",
        "http_status",
        F.when(F.col("headers").isNotNull(), F.size("headers")).alias("header_count"),
        "body",
    )
