"""Batch ingest accounting: one outcome per key line, batch verdicts and stored-row projection.

Outcomes are decided per request (``batch_id, company_number``) and joined to key lines
afterwards, so a key listed twice shares one decode, and one bad body never hides the
result of another key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_ledger.operators.documents import with_decoded, with_profile_contract, with_value
from snapshot_ledger.sources.tables import distinct_attempts
from snapshot_ledger.operators.responses import (
    DEFAULT_MAX_ATTEMPTS,
    REQUEST,
    resolve_requests,
)

# When a snapshot was fetched: the response time, or the request time for the rare
# logged response without one (the snapshot log requires a fetch time).
def fetched_at() -> Column:
    return F.coalesce(F.col("responded_at"), F.col("requested_at"))

# Outcomes that settle a key for good; the rest are worth fetching again.
DEFINITE_OUTCOMES = ["ok", "not_found", "auth_error", "api_error", "malformed_json", "contract_violation"]


def _outcome(status_class: Column, final: Column, parsed: Column, valid: Column) -> Column:
    return (
        F.when(status_class.isin("not_found", "auth_error", "api_error"), status_class)
        .when(status_class.isin("retriable", "transport") & ~final, "incomplete")
        .when(status_class == "transport", "transport_error")
        .when(status_class == "retriable", "retries_exhausted")
        .when(~F.coalesce(parsed, F.lit(False)), "malformed_json")
        .when(~F.coalesce(valid, F.lit(False)), "contract_violation")
        .otherwise("ok")
    )


def _error(outcome: Column, status: Column, url: Column) -> Column:
    return (
        F.when(outcome == "ok", F.lit(None).cast("string"))
        .when(outcome == "auth_error", F.concat(F.lit("authentication failed: "), url))
        .when(outcome == "api_error", F.format_string("unexpected status %d for %s", status, url))
        .when(outcome == "retries_exhausted", F.format_string("retriable status %d for %s", status, url))
        .otherwise(outcome)
    )


def request_outcomes(
    keys: DataFrame,
    attempts: DataFrame,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    keep_body: bool = False,
) -> DataFrame:
    """Outcome of every request that some key line lists.

    ``attempts`` are attempt-log rows (repeated lines allowed) with the request columns, ``attempt_no``,
    ``http_status``, ``url``, ``requested_at``, ``responded_at`` and ``body``. The retry
    rule runs on narrow rows; bodies are joined back by ``attempt_id`` and only bodies of
    deciding attempts that passed the status checks are decoded. Columns: the request,
    ``attempt_id, attempt_no, http_status, url, requested_at, responded_at, status_class,
    final, outcome, ok, error, payload_company_number, payload_hash`` and, with
    ``keep_body``, ``body``.
    """
    narrow = distinct_attempts(
        attempts.select(*REQUEST, "attempt_id", "attempt_no", "http_status", "url", "requested_at", "responded_at")
    )
    decided = resolve_requests(narrow, max_attempts)
    listed = keys.select(*REQUEST).distinct()
    decided = decided.join(listed, REQUEST, "left_semi")
    decoded = decoded_bodies(attempts, keep_body)
    # Compressed bodies look small enough to broadcast, and are many times larger in memory.
    checked = decided.join(decoded.hint("merge"), "attempt_id", "left")
    outcome = _outcome(F.col("status_class"), F.col("final"), F.col("parsed"), F.col("valid"))
    result = checked.withColumn("outcome", outcome).select(
        *REQUEST,
        "attempt_id",
        "attempt_no",
        "http_status",
        "url",
        "requested_at",
        "responded_at",
        "status_class",
        "final",
        "outcome",
        (F.col("outcome") == "ok").alias("ok"),
        _error(F.col("outcome"), F.col("http_status"), F.col("url")).alias("error"),
        "payload_company_number",
        "payload_company_status",
        "payload_hash",
        *(["body"] if keep_body else []),
    )
    return result


def decoded_bodies(attempts: DataFrame, keep_body: bool = False) -> DataFrame:
    """Decode and contract-check the bodies of attempts that passed the status checks.

    ``attempts`` may still hold repeated log lines. Decoding runs in the scan's own tasks
    (copies decode alike), and copies are removed afterwards on the narrow result, so
    bodies cross the network only when ``keep_body`` asks for them. Columns:
    ``attempt_id, parsed, valid, payload_company_number, payload_company_status,
    payload_hash`` (and ``body``).
    """
    status = F.col("http_status")
    passed = attempts.select("attempt_id", "http_status", "body").filter(status.isNotNull() & (status < 400))
    checked = with_profile_contract(with_decoded(passed), prefix="payload_")
    return distinct_attempts(checked.select(
        "attempt_id",
        F.col("json.parsed").alias("parsed"),
        "valid",
        "payload_company_number",
        "payload_company_status",
        F.col("json.digest").alias("payload_hash"),
        *(["body"] if keep_body else []),
    ))


def ingest_outcomes_full(keys: DataFrame, attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Every key line with its request's outcome and deciding-attempt columns."""
    outcomes = request_outcomes(keys, attempts, max_attempts)
    joined = keys.join(outcomes, REQUEST, "left")
    outcome = F.coalesce(F.col("outcome"), F.lit("not_fetched"))
    return joined.withColumn("outcome", outcome).withColumn("ok", F.col("outcome") == "ok").withColumn(
        "error", F.when(F.col("outcome") == "not_fetched", F.lit("not_fetched")).otherwise(F.col("error"))
    )


def ingest_outcomes(keys: DataFrame, attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Exactly one outcome per key line: ``batch_id, line_no, company_number, outcome, ok,
    error, attempt_id``."""
    return ingest_outcomes_full(keys, attempts, max_attempts).select(
        "batch_id", "line_no", "company_number", "outcome", "ok", "error", "attempt_id"
    )


def batch_summary(outcomes: DataFrame) -> DataFrame:
    """Per batch: key lines, successes, and ``failed`` when it has keys and none succeeded."""
    return (
        outcomes.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("ok")).alias("succeeded"))
        .withColumn("failed", F.col("succeeded") == 0)
    )


def snapshot_project(keys: DataFrame, attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """The row to store for each request that ended ``ok``.

    The stored key is the requested number, never the payload's own; ``fetched_at`` is
    the response time (the request time when none was logged), so a replay of the same
    log projects the same rows. Columns:
    ``batch_id, company_number, attempt_id, fetched_at, http_status, payload, payload_hash``.
    """
    outcomes = request_outcomes(keys, attempts, max_attempts, keep_body=True)
    return outcomes.filter(F.col("ok")).select(
        *REQUEST,
        "attempt_id",
        fetched_at().alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("body").alias("payload"),
        "payload_hash",
    )


def payload_key_mismatch(keys: DataFrame, attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Accepted profiles whose own ``company_number`` differs (exact text) from the key."""
    outcomes = request_outcomes(keys, attempts, max_attempts)
    return outcomes.filter(
        F.col("ok") & ~F.col("payload_company_number").eqNullSafe(F.col("company_number"))
    ).select(*REQUEST, "payload_company_number", "attempt_id")


def refetch_key_list(outcomes: DataFrame) -> DataFrame:
    """Keys no run answered definitely: ``company_number, listings, batches``."""
    return (
        outcomes.groupBy("company_number")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_if(F.col("outcome").isin(*DEFINITE_OUTCOMES)).alias("_definite"),
        )
        .filter(F.col("_definite") == 0)
        .drop("_definite")
    )


def ingest_outcome_daily(outcomes_full: DataFrame) -> DataFrame:
    """Daily outcome mix by the deciding attempt's request date (unfetched keys left out)."""
    fetched = outcomes_full.filter(F.col("outcome") != "not_fetched").withColumn(
        "day", F.to_date("requested_at")
    )
    return fetched.groupBy("day", "outcome").agg(
        F.count(F.lit(1)).alias("key_lines"), F.count_distinct("company_number").alias("companies")
    )


def key_file_hygiene(key_lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per key file: blank, padded and repeated lines and keys never fetched."""
    from snapshot_ledger.functions.columns import strip_unicode

    lines = key_lines.withColumn("key", strip_unicode(F.col("line")))
    per_batch = lines.groupBy("batch_id").agg(
        F.min("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.length("key") == 0).alias("blank_lines"),
        F.count_if((F.length("key") > 0) & (F.col("key") != F.col("line"))).alias("padded_lines"),
        (F.count_if(F.length("key") > 0) - F.count_distinct(F.when(F.length("key") > 0, F.col("key")))).alias(
            "repeated_keys"
        ),
    )
    fetched = attempts.select("batch_id", F.col("company_number").alias("key")).distinct()
    keys = lines.filter(F.length("key") > 0).select("batch_id", "key").distinct()
    unfetched = (
        keys.join(fetched, ["batch_id", "key"], "left_anti").groupBy("batch_id").agg(F.count(F.lit(1)).alias("unfetched_keys"))
    )
    return per_batch.join(unfetched, "batch_id", "left").withColumn(
        "unfetched_keys", F.coalesce("unfetched_keys", F.lit(0).cast("bigint"))
    )


def contract_violation_report(attempts: DataFrame) -> DataFrame:
    """Monthly malformed and contract-breaking bodies among attempts that passed status checks.

    Log lines that landed twice count once.
    """
    from snapshot_ledger.operators.responses import with_status_class

    passed = with_status_class(attempts.select("attempt_id", "company_number", "requested_at", "http_status", "body"))
    passed = passed.filter(F.col("status_class") == "pass")
    checked = with_profile_contract(with_value(passed), prefix="payload_")
    kinds = F.when(~F.col("json.parsed"), F.array(F.lit("malformed_json"))).otherwise(F.col("violations"))
    broken = checked.select("attempt_id", "requested_at", "company_number", kinds.alias("kinds")).filter(F.size("kinds") > 0)
    exploded = broken.dropDuplicates(["attempt_id"]).select(
        F.trunc("requested_at", "month").alias("month"), "company_number", F.explode("kinds").alias("violation")
    )
    return exploded.groupBy("month", "violation").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("company_number").alias("companies")
    )


def top_fetched_companies(attempts: DataFrame, k: int) -> DataFrame:
    """The ``k`` companies with the most attempts (ties by company_number), with request
    and success counts. Aggregation is partial per task, so a hot company costs one row
    per task before the shuffle; the top-k keeps ``k`` rows per partition before merging."""

    per_company = attempts.groupBy("company_number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("batch_id").alias("requests"),
        F.count_if(F.col("http_status") == 200).alias("ok_attempts"),
    )
    return top_k(per_company, k, [F.desc("attempts"), F.asc("company_number")]).select(
        F.col("rank").cast("int"), "company_number", "attempts", "requests", "ok_attempts"
    )


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one task, so only
    ``k`` rows per partition ever meet; the rank is then numbered over those ``k`` rows.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def retry_amplification(attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Per run: requests, considered attempts, extra attempts, ignored attempts, amplification."""
    narrow = attempts.select(*REQUEST, "attempt_id", "attempt_no", "http_status")
    decided = resolve_requests(narrow, max_attempts)
    per_batch = decided.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("attempts").alias("considered")
    )
    totals = narrow.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_all"))
    joined = totals.join(per_batch, "batch_id", "left").fillna(0, ["requests", "considered"])
    return joined.select(
        "batch_id",
        F.col("requests").cast("bigint"),
        F.col("considered").cast("bigint"),
        (F.col("considered") - F.col("requests")).cast("bigint").alias("extra_attempts"),
        (F.col("_all") - F.col("considered")).cast("bigint").alias("ignored"),
        F.when(F.col("requests") > 0, F.col("considered") / F.col("requests")).alias("amplification"),
    )
