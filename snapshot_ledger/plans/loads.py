"""Named plans over a folder of landed tables: the profile-load queries.

Each function takes ``(spark, tables_dir)``, reads only the columns it needs and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_ledger.operators import documents, ingest, responses
from snapshot_ledger.sources.key_files import key_list_scan
from snapshot_ledger.sources.tables import load_attempts, read_table

OUTCOME_COLUMNS = ("batch_id", "company_number", "attempt_no", "http_status", "url", "requested_at", "responded_at", "body")


def keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_list_scan(read_table(spark, tables_dir, "key_lines"))


def key_list_scan_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped, non-blank key lines in file order."""
    return keys(spark, tables_dir)


def status_classify_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct attempt with its error class."""
    attempts = load_attempts(spark, tables_dir, "batch_id", "company_number", "attempt_no", "http_status")
    return responses.status_classify(attempts)


def retry_resolve_plan(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """Each request's deciding attempt under the retry rule."""
    attempts = load_attempts(spark, tables_dir, "batch_id", "company_number", "attempt_no", "http_status")
    return responses.retry_resolve(attempts, max_attempts)


def retry_delay_plan(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """Owed wait after every retriable attempt."""
    attempts = load_attempts(spark, tables_dir, "attempt_no", "http_status", "headers")
    return responses.retry_delay(attempts, max_attempts)


def payload_decode_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader-compatible JSON parse of every non-null body."""
    return documents.payload_decode(read_table(spark, tables_dir, "fetch_attempts"))


def profile_contract_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile contract of every parsed body."""
    return documents.profile_contract(read_table(spark, tables_dir, "fetch_attempts"))


def payload_hash_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical digest of every object body."""
    return documents.payload_hash(read_table(spark, tables_dir, "fetch_attempts"))


def profile_lookup_plan(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """Every key line with its request's deciding response."""
    attempts = load_attempts(spark, tables_dir, "batch_id", "company_number", "attempt_no", "http_status", "url", "body")
    looked_up = responses.profile_lookup(keys(spark, tables_dir), attempts, max_attempts)
    return looked_up.select("batch_id", "line_no", "company_number", "attempt_id", "http_status", "body")


def outcome_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Key lines and the attempt-log rows the outcome operators need; copies of repeated
    log lines are removed inside the operators, after the bodies are decoded."""
    raw = read_table(spark, tables_dir, "fetch_attempts").select("attempt_id", *OUTCOME_COLUMNS)
    return keys(spark, tables_dir), raw


def ingest_outcomes_plan(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """One outcome per key line."""
    return ingest.ingest_outcomes(*outcome_inputs(spark, tables_dir), max_attempts)


def batch_summary_plan(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """Per-batch totals and verdict."""
    return ingest.batch_summary(ingest.ingest_outcomes(*outcome_inputs(spark, tables_dir), max_attempts))


def snapshot_project_plan(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """Rows to store for the load's successful requests."""
    return ingest.snapshot_project(*outcome_inputs(spark, tables_dir), max_attempts)


def payload_key_mismatch_plan(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """Accepted profiles carrying another company's number."""
    return ingest.payload_key_mismatch(*outcome_inputs(spark, tables_dir), max_attempts)


def refetch_key_list_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that no run answered definitely."""
    return ingest.refetch_key_list(ingest.ingest_outcomes(*outcome_inputs(spark, tables_dir)))


def ingest_outcome_daily_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily outcome mix of the load."""
    return ingest.ingest_outcome_daily(ingest.ingest_outcomes_full(*outcome_inputs(spark, tables_dir)))


def key_file_hygiene_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dirtiness of each key file."""
    attempts = load_attempts(spark, tables_dir, "batch_id", "company_number")
    return ingest.key_file_hygiene(read_table(spark, tables_dir, "key_lines"), attempts)


def contract_violation_report_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts of malformed and contract-breaking bodies."""
    return ingest.contract_violation_report(read_table(spark, tables_dir, "fetch_attempts"))


def top_fetched_companies_plan(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The companies that cost the most attempts."""
    attempts = load_attempts(spark, tables_dir, "batch_id", "company_number", "http_status")
    return ingest.top_fetched_companies(attempts, k)


def retry_amplification_plan(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """Attempts each run spent beyond one per request."""
    attempts = load_attempts(spark, tables_dir, "batch_id", "company_number", "attempt_no", "http_status")
    return ingest.retry_amplification(attempts, max_attempts)


def snapshot_dedup_plan(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """New distinct versions of this load against the whole stored log."""
    from snapshot_ledger.operators.snapshots import snapshot_dedup

    keys, attempts = outcome_inputs(spark, tables_dir)
    projected = ingest.snapshot_project(keys, attempts, max_attempts)
    stored = read_table(spark, tables_dir, "profile_snapshots")
    return snapshot_dedup(projected, stored, scope=keys)


def load_version_counts_plan(spark: SparkSession, tables_dir: str, max_attempts: int = 5) -> DataFrame:
    """Distinct versions each company would hold after this load: its stored rows plus
    the load's new distinct versions (``company_number, stored, added, versions``)."""
    from pyspark.sql import functions as F

    added = snapshot_dedup_plan(spark, tables_dir, max_attempts).groupBy("company_number").agg(
        F.count(F.lit(1)).alias("added")
    )
    stored = read_table(spark, tables_dir, "profile_snapshots").groupBy("company_number").agg(
        F.count(F.lit(1)).alias("stored")
    )
    both = stored.join(added, "company_number", "full_outer").fillna(0, ["stored", "added"])
    return both.select("company_number", "stored", "added", (F.col("stored") + F.col("added")).alias("versions"))


# --- expected-result SQL (DuckDB dialect) over the landed tables, for tests ---------

# Unicode White_Space characters, as a regular-expression class.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

KEY_LIST_SCAN_SQL = f"""
SELECT batch_id, source_file, line_no, company_number FROM (
  SELECT batch_id, source_file, line_no,
         regexp_replace(line, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS company_number
  FROM key_lines)
WHERE length(company_number) > 0
"""

DISTINCT_ATTEMPTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY landed_at) AS rn FROM fetch_attempts)
WHERE rn = 1
"""

STATUS_CLASSIFY_SQL = f"""
WITH a AS ({DISTINCT_ATTEMPTS_SQL})
SELECT attempt_id, batch_id, company_number, attempt_no, http_status,
  CASE WHEN http_status IS NULL THEN 'transport' WHEN http_status = 404 THEN 'not_found'
       WHEN http_status = 401 THEN 'auth_error' WHEN http_status = 429 OR http_status >= 500 THEN 'retriable'
       WHEN http_status >= 400 THEN 'api_error' ELSE 'pass' END AS status_class,
  (http_status IS NULL OR http_status = 429 OR http_status >= 500) AS is_retriable
FROM a
"""

RETRY_RESOLVE_SQL = f"""
WITH c AS (SELECT * FROM ({STATUS_CLASSIFY_SQL}) WHERE attempt_no <= 5),
d AS (
  SELECT batch_id, company_number,
    coalesce(min(CASE WHEN NOT is_retriable THEN attempt_no END), max(attempt_no)) AS dno,
    bool_or(NOT is_retriable) AS has_final
  FROM c GROUP BY batch_id, company_number),
pick AS (
  SELECT c.*, d.dno, row_number() OVER (PARTITION BY c.batch_id, c.company_number ORDER BY c.attempt_id) AS rn
  FROM c JOIN d USING (batch_id, company_number)
  WHERE c.attempt_no = d.dno AND (NOT d.has_final OR NOT c.is_retriable)),
n AS (
  SELECT c.batch_id, c.company_number, count(*) AS attempts
  FROM c JOIN d USING (batch_id, company_number) WHERE c.attempt_no <= d.dno GROUP BY ALL)
SELECT p.batch_id, p.company_number, p.attempt_id, p.attempt_no, p.http_status, p.status_class,
  n.attempts::BIGINT AS attempts, NOT (p.is_retriable AND p.attempt_no < 5) AS final
FROM pick p JOIN n USING (batch_id, company_number) WHERE rn = 1
"""

RETRY_DELAY_SQL = f"""
WITH c AS (
  SELECT a.*, s.is_retriable FROM ({DISTINCT_ATTEMPTS_SQL}) a JOIN ({STATUS_CLASSIFY_SQL}) s USING (attempt_id)),
r AS (
  SELECT attempt_id, attempt_no, http_status,
    regexp_replace(list_filter(headers, lambda h: lower(h.name) = 'retry-after')[1].value,
                   '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS ra
  FROM c WHERE is_retriable AND attempt_no < 5),
v AS (
  SELECT *, CASE WHEN (http_status = 429 OR http_status >= 500)
                  AND regexp_full_match(ra, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(ra AS DOUBLE)) THEN TRY_CAST(ra AS DOUBLE) END AS retry_after
  FROM r)
SELECT attempt_id, attempt_no, http_status, retry_after,
  CASE WHEN retry_after IS NOT NULL THEN greatest(retry_after, 0.0) ELSE least(pow(2.0, attempt_no - 1), 30.0) END AS delay_low,
  CASE WHEN retry_after IS NOT NULL THEN greatest(retry_after, 0.0) ELSE least(pow(2.0, attempt_no - 1) + 1, 30.0) END AS delay_high
FROM v
"""

KEY_FILE_HYGIENE_SQL = f"""
WITH l AS (
  SELECT batch_id, source_file, line,
    regexp_replace(line, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS k FROM key_lines),
f AS (SELECT DISTINCT batch_id, company_number AS k FROM fetch_attempts),
u AS (
  SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT batch_id, k FROM l WHERE length(k) > 0) x
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.batch_id = x.batch_id AND f.k = x.k) GROUP BY batch_id)
SELECT l.batch_id, min(source_file) AS source_file, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE length(k) = 0)::BIGINT AS blank_lines,
  count(*) FILTER (WHERE length(k) > 0 AND k <> line)::BIGINT AS padded_lines,
  (count(*) FILTER (WHERE length(k) > 0) - count(DISTINCT k) FILTER (WHERE length(k) > 0))::BIGINT AS repeated_keys,
  coalesce(any_value(u.n), 0)::BIGINT AS unfetched_keys
FROM l LEFT JOIN u USING (batch_id) GROUP BY l.batch_id
"""

TOP_FETCHED_COMPANIES_SQL = f"""
WITH a AS ({DISTINCT_ATTEMPTS_SQL}),
c AS (SELECT company_number, count(*) AS attempts, count(DISTINCT batch_id) AS requests,
             count(*) FILTER (WHERE http_status = 200) AS ok_attempts FROM a GROUP BY company_number)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY attempts DESC, company_number ASC)::INTEGER AS rank,
         company_number, attempts::BIGINT AS attempts, requests::BIGINT AS requests, ok_attempts::BIGINT AS ok_attempts
  FROM c) WHERE rank <= 10
"""

RETRY_AMPLIFICATION_SQL = f"""
WITH r AS ({RETRY_RESOLVE_SQL}),
a AS (SELECT batch_id, count(*) AS total FROM ({DISTINCT_ATTEMPTS_SQL}) GROUP BY batch_id),
p AS (SELECT batch_id, count(*) AS requests, sum(attempts) AS considered FROM r GROUP BY batch_id)
SELECT a.batch_id, coalesce(requests, 0)::BIGINT AS requests, coalesce(considered, 0)::BIGINT AS considered,
  (coalesce(considered, 0) - coalesce(requests, 0))::BIGINT AS extra_attempts,
  (total - coalesce(considered, 0))::BIGINT AS ignored,
  CASE WHEN coalesce(requests, 0) > 0 THEN considered / requests END AS amplification
FROM a LEFT JOIN p USING (batch_id)
"""

PROFILE_LOOKUP_SQL = f"""
WITH k AS ({KEY_LIST_SCAN_SQL}), r AS ({RETRY_RESOLVE_SQL}), a AS ({DISTINCT_ATTEMPTS_SQL})
SELECT k.batch_id, k.line_no, k.company_number, r.attempt_id, r.http_status, a.body
FROM k LEFT JOIN r ON k.batch_id = r.batch_id AND k.company_number = r.company_number
LEFT JOIN a ON a.attempt_id = r.attempt_id
"""
