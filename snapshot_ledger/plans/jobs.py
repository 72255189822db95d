"""Jobs that write: the profile load into the snapshot log and the audit/report tables.

Every job takes the landed-table folder and explicit output locations; report folders
must not exist yet (nothing is overwritten or deleted). Writes go through Spark's file
commit protocol (a failed task is retried, a failed job leaves no partial output), and
the snapshot-log append is idempotent, so a job killed at any point can simply be run
again with fresh report folders.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.operators import history, ingest, quota, search
from snapshot_ledger.operators.responses import REQUEST
from snapshot_ledger.operators.snapshots import read_log, snapshot_append, snapshot_schema_ensure
from snapshot_ledger.plans.loads import outcome_inputs
from snapshot_ledger.session import checkpoint_root, committed
from snapshot_ledger.sources.tables import load_attempts, read_table

# Outcomes whose bodies are set aside with the reason they were refused.
QUARANTINED = ["malformed_json", "contract_violation"]


def _projection(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("ok")).select(
        *REQUEST,
        "attempt_id",
        ingest.fetched_at().alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("body").alias("payload"),
        "payload_hash",
    )


def append_load(
    spark: SparkSession, tables_dir: str, log_path: str, max_attempts: int = 5, attempts: DataFrame | None = None
) -> DataFrame:
    """Append the load's new distinct snapshots to the log; returns the appended rows with
    ``batch_id`` and ``attempt_id``. ``attempts`` narrows the attempts seen (for example
    to those landed by some time); by default the whole log is used."""
    keys, all_attempts = outcome_inputs(spark, tables_dir)
    seen = all_attempts if attempts is None else attempts
    projected = ingest.snapshot_project(keys, seen, max_attempts)
    return snapshot_append(spark, projected, log_path, scope=keys)


def profile_ingest_batch(
    spark: SparkSession, tables_dir: str, log_path: str, out_dir: str, max_attempts: int = 5
) -> DataFrame:
    """Run the whole profile load.

    Ensures the log, decides one outcome per key line, appends new distinct snapshots,
    writes per-batch totals to ``out_dir/batch_summary`` and refused bodies with their
    reason to ``out_dir/quarantine``. Returns ``batch_id, line_no, company_number,
    outcome, ok, appended`` per key line, ``appended`` true on the first listing of a
    request whose snapshot this run added.
    """
    checkpoint_root(spark)
    snapshot_schema_ensure(spark, log_path)
    keys, attempts = outcome_inputs(spark, tables_dir)
    decided = ingest.request_outcomes(keys, attempts, max_attempts, keep_body=True)
    decided = decided.withColumn("body", F.when(F.col("outcome").isin("ok", *QUARANTINED), F.col("body")))
    decided = decided.checkpoint(eager=True)
    appended = snapshot_append(spark, _projection(decided), log_path, scope=keys)
    lines = keys.join(decided.drop("body"), REQUEST, "left").withColumn(
        "outcome", F.coalesce("outcome", F.lit("not_fetched"))
    ).withColumn("ok", F.col("outcome") == "ok")
    ingest.batch_summary(lines).write.mode("errorifexists").parquet(f"{out_dir}/batch_summary")
    quarantine = decided.filter(F.col("outcome").isin(*QUARANTINED)).select(
        *REQUEST, "attempt_id", F.col("outcome").alias("reason"), "body"
    )
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    first_listing = lines.groupBy(*REQUEST).agg(F.min("line_no").alias("_first"))
    added = appended.select(*REQUEST, F.lit(True).alias("_added"))
    flagged = lines.join(first_listing, REQUEST).join(added, REQUEST, "left")
    return flagged.select(
        "batch_id",
        "line_no",
        "company_number",
        "outcome",
        "ok",
        (F.coalesce(F.col("_added"), F.lit(False)) & (F.col("line_no") == F.col("_first"))).alias("appended"),
    )


def resume_load(spark: SparkSession, tables_dir: str, log_path: str, max_attempts: int = 5) -> DataFrame:
    """Finish a stopped load: run the whole load against the log the stopped run left.

    The dedup against the whole log makes this exactly "append what is still owed": pairs
    the stopped run already appended are skipped and keep their earlier rows. Returns
    ``company_number, payload_hash, fetched_at, attempt_id`` of the appended rows.
    """
    appended = append_load(spark, tables_dir, log_path, max_attempts)
    return appended.select("company_number", "payload_hash", "fetched_at", "attempt_id")


def merge_current_profiles(spark: SparkSession, log_path: str, appended: DataFrame, current_path: str) -> DataFrame:
    """Upsert this load's appended snapshots into the current-state table.

    The table at ``current_path`` holds one row per company (its newest known profile,
    with the tie keys that ordered it) in versioned folders; readers take the newest
    version. The first merge starts from the newest row of every company in the log;
    later merges start from the table itself. A company changes only when the load has a
    newer row (ties go to the load, then to the greater id or attempt id). When nothing
    changes no new version is written, so re-merging the same load leaves the table as it
    was.
    """
    current = _read_current(spark, current_path)
    if current is None:
        base = history.current_rows(read_log(spark, log_path).withColumn("_src", F.lit(0)), "log", "id")
    else:
        base = current
    updates = history.current_rows(appended.withColumn("_src", F.lit(1)), "load", "attempt_id")
    merged = history.newest_current(base.unionByName(updates)).checkpoint(eager=True)
    if current is not None and merged.exceptAll(current).limit(1).count() == 0:
        return current.drop("_src", "_tie")
    version = f"{current_path.rstrip('/')}/version={_next_version(spark, current_path):012d}"
    merged.write.mode("append").parquet(version)
    return spark.read.parquet(version).drop("_src", "_tie")


def _read_current(spark: SparkSession, current_path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        table = spark.read.parquet(current_path)
    except AnalysisException:
        return None
    versions = sorted((int(r[0]) for r in table.select("version").distinct().collect()), reverse=True)
    for version in versions:
        # A version whose write was cut off is passed over.
        if committed(spark, f"{current_path.rstrip('/')}/version={version:012d}"):
            return table.filter(F.col("version") == version).drop("version")
    return None


def _next_version(spark: SparkSession, current_path: str) -> int:
    from pyspark.errors import AnalysisException

    try:
        newest = spark.read.parquet(current_path).agg(F.max("version")).first()[0]
    except AnalysisException:
        return 1
    return int(newest) + 1


def write_attempt_audit(spark: SparkSession, tables_dir: str, out_dir: str, max_attempts: int = 5) -> DataFrame:
    """Write the per-attempt audit table and a per-key, per-day report of over-quota and
    in-cooldown attempts; returns the audit rows as written."""
    attempts = load_attempts(spark, tables_dir, "api_key_id", "requested_at", "responded_at", "attempt_no", "http_status", "headers")
    audit = quota.attempt_audit(attempts, max_attempts)
    audit.write.mode("errorifexists").parquet(f"{out_dir}/attempt_audit")
    written = spark.read.parquet(f"{out_dir}/attempt_audit")
    report = written.groupBy("api_key_id", F.to_date("requested_at").alias("day")).agg(
        F.count_if("over_quota").alias("over_quota"), F.count_if("in_cooldown").alias("in_cooldown")
    )
    report.write.mode("errorifexists").parquet(f"{out_dir}/audit_daily")
    return written


def write_search_harvest(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the validated search items, the searches with a gap or no last page, and the
    invalid items with their violations; returns the item table as written."""
    pages = read_table(spark, tables_dir, "search_pages")
    kept = search.page_cutoff_pages(pages)
    items = search.search_harvest(kept)
    items.write.mode("errorifexists").parquet(f"{out_dir}/search_items")
    written = spark.read.parquet(f"{out_dir}/search_items")
    search.search_gaps(search.search_progress(pages, kept)).write.mode("errorifexists").parquet(f"{out_dir}/search_gaps")
    written.filter(~F.col("valid")).write.mode("errorifexists").parquet(f"{out_dir}/search_quarantine")
    return written


def write_refetch_key_list(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the next key list as text, one key per line, and return its rows."""
    keys = ingest.refetch_key_list(ingest.ingest_outcomes(*outcome_inputs(spark, tables_dir))).checkpoint(eager=True)
    keys.select("company_number").write.mode("errorifexists").text(out_path)
    return keys


def batch_load_report(spark: SparkSession, tables_dir: str, appended: DataFrame, max_attempts: int = 5) -> DataFrame:
    """Per loader run: key lines, requests, attempts, repeated log lines, ok keys, appended
    snapshots and the run's time span."""
    raw = read_table(spark, tables_dir, "fetch_attempts").select(
        "attempt_id", "batch_id", "company_number", "requested_at", "responded_at"
    )
    per_attempts = raw.groupBy("batch_id").agg(
        F.count_distinct("company_number").alias("requests"),
        F.count_distinct("attempt_id").alias("attempts"),
        (F.count(F.lit(1)) - F.count_distinct("attempt_id")).alias("repeated_lines"),
        F.min("requested_at").alias("started_at"),
        F.max(F.coalesce("responded_at", "requested_at")).alias("ended_at"),
    )
    keys, attempts = outcome_inputs(spark, tables_dir)
    outcomes = ingest.ingest_outcomes(keys, attempts, max_attempts)
    per_keys = outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("key_count"), F.count_if("ok").alias("ok_keys")
    )
    per_append = appended.groupBy("batch_id").agg(F.count(F.lit(1)).alias("appended"))
    runs = (
        read_table(spark, tables_dir, "key_lines").select("batch_id")
        .unionByName(raw.select("batch_id"))
        .distinct()
    )
    report = runs.join(per_keys, "batch_id", "left").join(per_attempts, "batch_id", "left").join(per_append, "batch_id", "left")
    counts = ["key_count", "requests", "attempts", "repeated_lines", "ok_keys", "appended"]
    return report.select(
        "batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts], "started_at", "ended_at"
    )


def attempt_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every attempt into a fresh folder under the shared work area."""
    from snapshot_ledger.session import fresh_work_dir

    return write_attempt_audit(spark, tables_dir, fresh_work_dir(spark, "attempt-audit"))


def search_harvest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest search items into a fresh folder under the shared work area."""
    from snapshot_ledger.session import fresh_work_dir

    written = write_search_harvest(spark, tables_dir, fresh_work_dir(spark, "search-harvest"))
    return written.select(
        "search_id", "query", "position", "company_number", "title", "company_status", "company_type", "valid", "violations"
    )


def refetch_key_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the next key list into a fresh folder under the shared work area."""
    from snapshot_ledger.session import fresh_work_dir

    return write_refetch_key_list(spark, tables_dir, fresh_work_dir(spark, "refetch-keys"))
