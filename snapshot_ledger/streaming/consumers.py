"""Incremental consumers of the attempt stream.

Two streams feed them: the clean attempt table (copies removed, partitioned by request
day; :mod:`attempts`) and the per-request decision changelog (:mod:`decisions`). Each
consumer handles one micro-batch by recomputing only what it touched, so once every
line has arrived the streamed result equals the batch result, however late or repeated
the lines were, and no micro-batch rescans the whole log.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.operators import history
from snapshot_ledger.operators.responses import REQUEST
from snapshot_ledger.operators.snapshots import read_log, snapshot_append
from snapshot_ledger.session import children, committed
from snapshot_ledger.sources.key_files import key_list_scan
from snapshot_ledger.streaming.attempts import latest_per_key, read_clean, write_changes, write_epoch
from snapshot_ledger.streaming.decisions import current_decisions

QUOTA_LIMIT = 600
WINDOW = "300 seconds"

# What storing a version needs to know of an ok request's decision.
VERSION = [*REQUEST, "payload_hash", "attempt_id", "fetched_at", "requested_at", "landed_at", "settled"]


@dataclass
class QuotaMonitor:
    """Five-minute per-key counts of distinct attempts (tumbling, epoch-aligned); runs on
    the clean-table stream and re-reads only the request days a micro-batch touched."""

    clean_dir: str
    out_dir: str

    KEYS = ("api_key_id", "window_start")

    def __call__(self, spark: SparkSession, new: DataFrame, epoch: int) -> None:
        start = F.window("requested_at", WINDOW).start.alias("window_start")
        touched = new.select("api_key_id", start).distinct()
        days = new.select(F.to_date("requested_at").alias("day")).distinct()
        clean = read_clean(spark, self.clean_dir, days).select("attempt_id", "api_key_id", "requested_at", "http_status")
        rows = clean.select("*", start).join(touched, list(self.KEYS), "left_semi")
        status = F.col("http_status")
        counts = rows.groupBy(*self.KEYS).agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if(status >= 500).alias("server_errors"),
            F.count_if(status.isNull()).alias("transport"),
        ).withColumn("over_limit", F.col("attempts") > QUOTA_LIMIT)
        write_changes(counts, touched, self.KEYS, self.out_dir, epoch)

    def result(self, spark: SparkSession) -> DataFrame:
        return latest_per_key(spark, self.out_dir, self.KEYS).select(
            "api_key_id", "window_start", "attempts", "throttled", "server_errors", "transport", "over_limit"
        )


def _summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ok")).alias("succeeded"),
        F.count_if(~F.col("outcome").isin("incomplete", "not_fetched")).alias("decided"),
    ).select("batch_id", "total", "succeeded", (F.col("succeeded") == 0).alias("failed"), "decided")


def _line_outcomes(key_lines: DataFrame, decided: DataFrame) -> DataFrame:
    joined = key_list_scan(key_lines).join(decided.select(*REQUEST, "outcome"), REQUEST, "left")
    outcome = F.coalesce(F.col("outcome"), F.lit("not_fetched"))
    return joined.withColumn("outcome", outcome).withColumn("ok", outcome == "ok")


@dataclass
class BatchProgress:
    """Running per-run totals (key lines, successes, decided lines, verdict); runs on the
    decision stream and recomputes only the runs whose requests changed."""

    decisions_dir: str
    key_lines: DataFrame
    out_dir: str

    def __call__(self, spark: SparkSession, changed: DataFrame, epoch: int) -> None:
        touched = changed.select("batch_id").distinct()
        lines = self.key_lines.join(touched, "batch_id", "left_semi")
        decided = current_decisions(spark, self.decisions_dir).join(touched, "batch_id", "left_semi")
        write_changes(_summary(_line_outcomes(lines, decided)), touched, ["batch_id"], self.out_dir, epoch)

    def result(self, spark: SparkSession) -> DataFrame:
        streamed = latest_per_key(spark, self.out_dir, ["batch_id"])
        untouched = key_list_scan(self.key_lines).join(streamed.select("batch_id"), "batch_id", "left_anti")
        never_fetched = _summary(untouched.withColumn("outcome", F.lit("not_fetched")).withColumn("ok", F.lit(False)))
        return streamed.select(*never_fetched.columns).unionByName(never_fetched)


def _listed(key_lines: DataFrame) -> DataFrame:
    """The requests that the key lines ask for, stored so that micro-batches don't scan the lines again."""
    return history.decoded_once(key_list_scan(key_lines).select(*REQUEST).distinct())


@dataclass
class ProfileVersions:
    """New distinct company versions as requests are settled.

    Runs on the decision stream. A version belongs to the first ok request to arrive with
    it, by ``(landed_at, attempt_id)`` of its deciding attempt. It is appended to the
    snapshot log once that request is settled, with the body from the clean table's
    partition of its request day; a version whose body has not reached the clean table yet
    is appended by a later micro-batch. So late lines never leave a row in the log that the
    final decisions don't support. ``finish`` appends what is still waiting for lines that
    never came.

    The ok requests whose version is not stored yet are kept in ``waiting_dir``, one folder
    per micro-batch, so that the next one looks at those and at the changed decisions only.
    Without that folder, or after micro-batches that this consumer did not see, it looks at
    all decisions. Each snapshot log needs its own folder.
    """

    decisions_dir: str
    key_lines: DataFrame
    clean_dir: str | None = None
    log_path: str | None = None
    waiting_dir: str | None = None

    @cached_property
    def listed(self) -> DataFrame:
        return _listed(self.key_lines)

    def __call__(self, spark: SparkSession, changed: DataFrame, epoch: int) -> None:
        if not (self.log_path and self.clean_dir):
            return
        unchanged = self._waiting(spark, epoch - 1).join(changed, REQUEST, "left_anti")
        decided = unchanged.unionByName(changed.filter("ok").select(*VERSION))
        fresh = self._fresh(decided, read_log(spark, self.log_path)).checkpoint(eager=True)
        self._append(spark, self._first(fresh).filter("settled"))
        if self.waiting_dir:
            write_epoch(self._fresh(fresh, read_log(spark, self.log_path)), self.waiting_dir, epoch)

    def finish(self, spark: SparkSession) -> None:
        """Append the versions of unsettled requests too, once no further lines will come."""
        epochs = [int(name.removeprefix("epoch=")) for name in children(spark, self.decisions_dir) if name.startswith("epoch=")]
        waiting = self._waiting(spark, max(epochs, default=-1))
        self._append(spark, self._first(self._fresh(waiting, read_log(spark, self.log_path))))

    def _waiting(self, spark: SparkSession, epoch: int) -> DataFrame:
        """The ok requests whose version was not stored after a micro-batch; all ok requests
        if that is not known."""
        folder = f"{self.waiting_dir}/epoch={epoch}"
        if self.waiting_dir and committed(spark, folder):
            return spark.read.parquet(folder).select(*VERSION)
        return self._ok(spark)

    def _ok(self, spark: SparkSession) -> DataFrame:
        return current_decisions(spark, self.decisions_dir).filter("ok").select(*VERSION)

    def _append(self, spark: SparkSession, versions: DataFrame) -> None:
        owed = versions.checkpoint(eager=True)
        days = owed.select(F.to_date("requested_at").alias("day"))
        bodies = read_clean(spark, self.clean_dir, days).select("attempt_id", F.col("body").alias("payload"))
        projected = owed.join(bodies.hint("merge"), "attempt_id").select(
            *REQUEST, "attempt_id", "fetched_at", F.lit(200).alias("http_status"), "payload", "payload_hash"
        )
        snapshot_append(spark, projected, self.log_path)

    def _fresh(self, decided: DataFrame, stored: DataFrame) -> DataFrame:
        """The listed ones of some ok requests whose version is not in ``stored``."""
        known = stored.select("company_number", "payload_hash").filter(F.col("payload_hash").isNotNull())
        return decided.join(self.listed, REQUEST, "left_semi").join(known, ["company_number", "payload_hash"], "left_anti").select(*VERSION)

    def _first(self, fresh: DataFrame) -> DataFrame:
        """The request that each version belongs to, as decided so far."""
        row = F.struct("fetched_at", "attempt_id", "batch_id", "requested_at", "settled")
        first = fresh.groupBy("company_number", "payload_hash").agg(F.min_by(row, F.struct("landed_at", "attempt_id")).alias("_r"))
        return first.select("company_number", "payload_hash", "_r.*")

    def result(self, spark: SparkSession, stored: DataFrame) -> DataFrame:
        """One row per version that ``stored``, the log before the stream, doesn't hold."""
        return self._first(self._fresh(self._ok(spark), stored)).select("company_number", "payload_hash", "fetched_at", "attempt_id", "batch_id")


@dataclass
class StatusChanges:
    """Status changes of accepted fetches against the stored history, recomputed per
    company whenever one of its requests' decisions changes (late lines can reorder a
    company's observations; its rows are then replaced, or retracted)."""

    decisions_dir: str
    key_lines: DataFrame
    snapshots: DataFrame
    out_dir: str

    @cached_property
    def listed(self) -> DataFrame:
        return _listed(self.key_lines)

    def __call__(self, spark: SparkSession, changed: DataFrame, epoch: int) -> None:
        touched = changed.select("company_number").distinct()
        decided = current_decisions(spark, self.decisions_dir).join(touched, "company_number", "left_semi")
        accepted = decided.filter(F.col("ok")).join(self.listed, REQUEST, "left_semi").select(
            "company_number", "attempt_id", "fetched_at", F.col("payload_status").alias("status")
        )
        stored = history.with_status(self.snapshots.join(touched, "company_number", "left_semi")).select(
            "company_number", "id", "fetched_at", "status"
        )
        changes = history.status_changes_of(stored, accepted).filter(F.col("source") == "load")
        write_changes(changes, touched, ["company_number"], self.out_dir, epoch)

    def result(self, spark: SparkSession) -> DataFrame:
        return latest_per_key(spark, self.out_dir, ["company_number"]).select(
            "company_number", "row_id", "fetched_at", "previous_status", "status"
        )
