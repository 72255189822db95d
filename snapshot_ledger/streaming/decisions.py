"""Per-request decisions from the attempt stream, as a streaming aggregation.

The retry rule picks, per request, the lowest ``(attempt_no, attempt_id)`` among
non-retriable attempts within the limit, else the highest ``attempt_no`` (smallest id).
Both are a minimum or maximum over a struct, so they are a plain streaming aggregation
whose state is two small structs per request: repeated or late log lines only ever
replace a candidate by a better one, and a line seen twice changes nothing. Bodies are
decoded in the stream (the same Arrow UDF as the batch queries) and only their verdict and
digest enter the state, never the body.

Each micro-batch emits the requests whose candidates changed (update mode); the
``foreachBatch`` sink turns them into decisions and writes them as a changelog
(``<out>/epoch=<id>``), newest epoch per request winning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.functions.columns import json_string
from snapshot_ledger.functions.json_text import inspect_json, variant_of
from snapshot_ledger.operators.documents import profile_violations
from snapshot_ledger.operators.ingest import _error, _outcome, fetched_at
from snapshot_ledger.operators.responses import DEFAULT_MAX_ATTEMPTS, REQUEST, status_class
from snapshot_ledger.streaming.attempts import latest_per_key, read_attempt_stream, write_epoch

DecisionCallback = Callable[[SparkSession, DataFrame, int], None]

CANDIDATE = [
    "attempt_no",
    "attempt_id",
    "status_class",
    "http_status",
    "url",
    "parsed",
    "valid",
    "payload_hash",
    "payload_status",
    "fetched_at",
    "requested_at",
    "landed_at",
]


def _candidates(stream: DataFrame, max_attempts: int) -> DataFrame:
    cls = status_class(F.col("http_status"))
    passed = cls == "pass"
    decoded = inspect_json(F.when(passed, F.col("body")))
    staged = stream.withColumn("status_class", cls).withColumn("_json", decoded)
    doc = variant_of(F.col("_json.doc"))
    staged = staged.withColumn("_doc", doc).select(
        *REQUEST,
        "attempt_no",
        "attempt_id",
        "status_class",
        "http_status",
        "url",
        F.coalesce(F.col("_json.parsed"), F.lit(False)).alias("parsed"),
        F.when(F.col("_json.parsed"), F.size(profile_violations(F.col("_doc"))) == 0).alias("valid"),
        F.col("_json.digest").alias("payload_hash"),
        json_string(F.col("_doc"), "$.company_status").alias("payload_status"),
        fetched_at().alias("fetched_at"),
        "requested_at",
        "landed_at",
    )
    return staged.filter(F.col("attempt_no") <= max_attempts).withColumn(
        "retriable", F.col("status_class").isin("transport", "retriable")
    )


def decision_aggregate(stream: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Streaming aggregate per request of its best non-retriable and last candidates."""
    cand = _candidates(stream, max_attempts)
    packed = F.struct(*[F.col(c) for c in CANDIDATE])
    last_key = F.struct(F.col("attempt_no").alias("k_no"), (-F.col("attempt_id")).alias("k_id"), packed.alias("c"))
    return cand.groupBy(*REQUEST).agg(
        F.min(F.when(~F.col("retriable"), packed)).alias("first_final"),
        F.max(last_key).alias("last_any"),
        # One bit per attempt number seen.
        F.expr("bit_or(shiftleft(1, attempt_no))").alias("seen"),
    )


def decisions(aggregated: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Decision rows from aggregated candidates: the deciding attempt, its outcome, and
    for ok requests the digest, status, fetch time and arrival of that attempt.

    A request is ``settled`` once a final attempt and all before it have landed: no later
    line can then change its decision.
    """
    pick = F.coalesce(F.col("first_final"), F.col("last_any.c"))
    before = F.expr("shiftleft(2, first_final.attempt_no) - 2")
    settled = F.coalesce(F.col("seen").bitwiseAND(before) == before, F.lit(False))
    rows = aggregated.select(*REQUEST, pick.alias("d"), settled.alias("settled")).select(*REQUEST, "d.*", "settled")
    retriable = F.col("status_class").isin("transport", "retriable")
    final = ~(retriable & (F.col("attempt_no") < max_attempts))
    outcome = _outcome(F.col("status_class"), final, F.col("parsed"), F.col("valid"))
    return rows.withColumn("outcome", outcome).select(
        *REQUEST,
        "attempt_id",
        "attempt_no",
        "outcome",
        (F.col("outcome") == "ok").alias("ok"),
        _error(F.col("outcome"), F.col("http_status"), F.col("url")).alias("error"),
        "payload_hash",
        "payload_status",
        "fetched_at",
        "requested_at",
        "landed_at",
        "settled",
    )


def run_decision_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    callbacks: Sequence[DecisionCallback] = (),
    files_per_trigger: int | None = None,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    available_now: bool = True,
):
    """Keep the per-request decision changelog at ``out_dir`` current; each callback
    receives the micro-batch's changed decisions."""
    aggregated = decision_aggregate(read_attempt_stream(spark, source_dir, files_per_trigger), max_attempts)

    def handle(batch: DataFrame, epoch: int) -> None:
        changed = decisions(batch, max_attempts)
        written = spark.read.schema(changed.schema).parquet(write_epoch(changed, out_dir, epoch))
        for callback in callbacks:
            callback(spark, written, epoch)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest decision of every request seen so far."""
    return latest_per_key(spark, out_dir, REQUEST, tombstones=False)
