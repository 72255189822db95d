"""Named plans over a folder of landed tables: request-log audits and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_ledger.operators import quota, sketches
from snapshot_ledger.sources.tables import load_attempts, read_table

LATE_MAX_LAG = "1 hour"
QUOTA_COLUMNS = ("api_key_id", "requested_at")
COOLDOWN_COLUMNS = ("api_key_id", "requested_at", "responded_at", "headers")


def quota_window_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-window load of every attempt against the default quota."""
    return quota.quota_window(load_attempts(spark, tables_dir, *QUOTA_COLUMNS))


def quota_window_configured_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-window load against each key's configured quota."""
    attempts = load_attempts(spark, tables_dir, *QUOTA_COLUMNS)
    return quota.quota_window_configured(attempts, read_table(spark, tables_dir, "api_keys"))


def cooldown_audit_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts sent during a server cooldown."""
    return quota.cooldown_audit(load_attempts(spark, tables_dir, *COOLDOWN_COLUMNS))


def quota_violation_episodes_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of over-quota attempts per key."""
    return quota.quota_violation_episodes(quota_window_plan(spark, tables_dir))


def cooldown_episodes_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of attempts sent during a cooldown per key."""
    return quota.cooldown_episodes(cooldown_audit_plan(spark, tables_dir))


def api_key_daily_usage_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily use of each API key."""
    attempts = load_attempts(spark, tables_dir, "api_key_id", "requested_at", "batch_id", "company_number", "http_status")
    return quota.api_key_daily_usage(attempts, quota.quota_window(attempts))


def api_key_lifecycle_violations_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts with unknown, not-yet-valid or revoked keys."""
    attempts = load_attempts(spark, tables_dir, *QUOTA_COLUMNS)
    return quota.api_key_lifecycle_violations(attempts, read_table(spark, tables_dir, "api_keys"))


def request_wait_budget_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owed against actual wait per request."""
    attempts = load_attempts(spark, tables_dir, "batch_id", "company_number", "attempt_no", "http_status", "requested_at", "headers")
    return quota.request_wait_budget(attempts)


def attempt_audit_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per attempt."""
    attempts = load_attempts(spark, tables_dir, "api_key_id", "requested_at", "responded_at", "attempt_no", "http_status", "headers")
    return quota.attempt_audit(attempts)


def response_latency_daily_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily latency percentiles per key."""
    return quota.response_latency_daily(load_attempts(spark, tables_dir, "api_key_id", "requested_at", "responded_at"))


def late_landings_plan(spark: SparkSession, tables_dir: str, max_lag: str = LATE_MAX_LAG) -> DataFrame:
    """Attempts that landed long after their response."""
    attempts = load_attempts(spark, tables_dir, "batch_id", "company_number", "requested_at", "responded_at", "landed_at")
    return quota.late_landings(attempts, max_lag)


def duplicate_log_lines_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines that landed more than once."""
    return quota.duplicate_log_lines(read_table(spark, tables_dir, "fetch_attempts"))


def approx_distinct_companies_daily_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct companies per key and day."""
    raw = read_table(spark, tables_dir, "fetch_attempts").select("attempt_id", "api_key_id", "requested_at", "company_number")
    return sketches.approx_distinct_companies_daily(raw)


def approx_latency_quantiles_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily latency percentiles per key."""
    return sketches.approx_latency_quantiles(load_attempts(spark, tables_dir, "api_key_id", "requested_at", "responded_at"))


def approx_top_companies_plan(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    """Companies taking more than ``phi`` of all attempts."""
    return sketches.approx_top_companies(load_attempts(spark, tables_dir, "company_number"), phi)


# --- expected-result SQL (DuckDB dialect) over the landed tables, for tests ---------

_DISTINCT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY landed_at) AS rn FROM fetch_attempts)
WHERE rn = 1
"""

_US = "(epoch_us({col}))"


def _window_sql(limit_expr: str, window_expr: str, extra_cols: str, join: str) -> str:
    return f"""
WITH a AS (SELECT x.attempt_id, x.api_key_id, x.requested_at, epoch_us(x.requested_at) AS t{extra_cols}
           FROM ({_DISTINCT}) x {join}),
c AS (
  SELECT i.attempt_id, count(*) AS window_count
  FROM a i JOIN a j ON i.api_key_id = j.api_key_id
   AND (j.t < i.t OR (j.t = i.t AND j.attempt_id <= i.attempt_id))
   AND j.t > i.t - {window_expr}
  GROUP BY i.attempt_id)
SELECT a.attempt_id, a.api_key_id, a.requested_at{extra_cols.replace('x.', 'a.').replace(', a.', ', a.')},
       c.window_count::BIGINT AS window_count, c.window_count > {limit_expr} AS over_quota
FROM a JOIN c USING (attempt_id)
"""


QUOTA_WINDOW_SQL = _window_sql("600", "300000000", "", "")

QUOTA_WINDOW_CONFIGURED_SQL = _window_sql(
    "a.max_requests",
    "i.w_us",
    ", coalesce(k.max_requests, 600) AS max_requests, coalesce(k.window_seconds, 300.0) AS window_seconds,"
    " CAST(round(coalesce(k.window_seconds, 300.0) * 1000000) AS BIGINT) AS w_us",
    "LEFT JOIN api_keys k USING (api_key_id)",
).replace(
    "SELECT a.attempt_id, a.api_key_id, a.requested_at, coalesce(k.max_requests, 600) AS max_requests, "
    "coalesce(k.window_seconds, 300.0) AS window_seconds, CAST(round(coalesce(k.window_seconds, 300.0) * 1000000) AS BIGINT) AS w_us,",
    "SELECT a.attempt_id, a.api_key_id, a.requested_at, a.max_requests, a.window_seconds,",
)

# Whitespace class shared with the load queries' SQL.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _header(name: str) -> str:
    return (
        f"regexp_replace(list_filter(headers, lambda h: lower(h.name) = '{name}')[1].value, "
        f"'^{_WS}+|{_WS}+$', '', 'g')"
    )


COOLDOWN_AUDIT_SQL = f"""
WITH a AS (
  SELECT attempt_id, api_key_id, requested_at, responded_at,
    {_header('x-ratelimit-remain')} AS rm, {_header('x-ratelimit-reset')} AS rs
  FROM ({_DISTINCT})),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(rm, '[+-]?[0-9]+') THEN TRY_CAST(rm AS BIGINT) END AS remain,
    CASE WHEN regexp_full_match(rs, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(rs AS DOUBLE))
         THEN make_timestamptz(CAST(round(TRY_CAST(rs AS DOUBLE) * 1000000) AS BIGINT)) END AS reset_ts
  FROM a),
d AS (SELECT *, CASE WHEN remain <= 1 AND reset_ts > responded_at THEN reset_ts END AS deadline FROM p)
SELECT attempt_id, api_key_id, requested_at,
  max(deadline) OVER (PARTITION BY api_key_id ORDER BY requested_at, attempt_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cooldown_until,
  coalesce(requested_at < max(deadline) OVER (PARTITION BY api_key_id ORDER BY requested_at, attempt_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS in_cooldown
FROM d
"""


def _episodes_sql(source: str, flag: str, last_col: str) -> str:
    return f"""
WITH s AS ({source}),
g AS (
  SELECT *, row_number() OVER (PARTITION BY api_key_id ORDER BY requested_at, attempt_id)
          - row_number() OVER (PARTITION BY api_key_id, {flag} ORDER BY requested_at, attempt_id) AS grp
  FROM s)
SELECT api_key_id, arg_min(attempt_id, (requested_at, attempt_id)) AS first_attempt_id,
  min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*)::BIGINT AS attempts,
  {last_col}
FROM g WHERE {flag} GROUP BY api_key_id, grp
"""


QUOTA_VIOLATION_EPISODES_SQL = _episodes_sql(QUOTA_WINDOW_SQL, "over_quota", "max(window_count)::BIGINT AS peak_count")
COOLDOWN_EPISODES_SQL = _episodes_sql(COOLDOWN_AUDIT_SQL, "in_cooldown", "max(cooldown_until) AS cooldown_until")

API_KEY_DAILY_USAGE_SQL = f"""
WITH a AS ({_DISTINCT}), q AS ({QUOTA_WINDOW_SQL})
SELECT a.api_key_id, CAST(a.requested_at AS DATE) AS day, count(*)::BIGINT AS attempts,
  count(DISTINCT (a.batch_id, a.company_number))::BIGINT AS requests,
  count(*) FILTER (WHERE http_status = 429)::BIGINT AS throttled,
  count(*) FILTER (WHERE http_status >= 500)::BIGINT AS server_errors,
  count(*) FILTER (WHERE http_status IS NULL)::BIGINT AS transport,
  max(q.window_count)::BIGINT AS peak_window_count,
  count(*) FILTER (WHERE q.over_quota)::BIGINT AS over_quota
FROM a JOIN q USING (attempt_id) GROUP BY ALL
"""

API_KEY_LIFECYCLE_VIOLATIONS_SQL = f"""
SELECT a.attempt_id, a.api_key_id, a.requested_at,
  CASE WHEN k.api_key_id IS NULL THEN 'unknown_key' WHEN a.requested_at < k.created_at THEN 'before_created'
       ELSE 'after_revoked' END AS reason
FROM ({_DISTINCT}) a LEFT JOIN api_keys k USING (api_key_id)
WHERE k.api_key_id IS NULL OR a.requested_at < k.created_at
   OR (k.revoked_at IS NOT NULL AND a.requested_at >= k.revoked_at)
"""

DUPLICATE_LOG_LINES_SQL = """
SELECT attempt_id, count(*)::BIGINT AS copies, count(DISTINCT (batch_id, company_number, attempt_no, api_key_id, url,
  requested_at, responded_at, landed_at, http_status, headers, body, http_status IS NULL, responded_at IS NULL,
  headers IS NULL, body IS NULL)) = 1 AS identical
FROM fetch_attempts GROUP BY attempt_id HAVING count(*) > 1
"""

RESPONSE_LATENCY_DAILY_SQL = f"""
WITH a AS (
  SELECT api_key_id, CAST(requested_at AS DATE) AS day, epoch_us(responded_at) - epoch_us(requested_at) AS us,
         (epoch_us(responded_at) - epoch_us(requested_at)) / 1000.0 AS ms
  FROM ({_DISTINCT}) WHERE responded_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY api_key_id, day ORDER BY ms) AS rk,
             count(*) OVER (PARTITION BY api_key_id, day) AS n FROM a)
SELECT api_key_id, day, any_value(n)::BIGINT AS responses, sum(us) / count(*) / 1000.0 AS mean_ms,
  min(ms) FILTER (WHERE rk >= ceil(0.5 * n)) AS p50_ms,
  min(ms) FILTER (WHERE rk >= ceil(0.95 * n)) AS p95_ms,
  min(ms) FILTER (WHERE rk >= ceil(0.99 * n)) AS p99_ms,
  max(ms) AS max_ms
FROM r GROUP BY api_key_id, day
"""

LATE_LANDINGS_SQL = f"""
WITH a AS ({_DISTINCT}),
l AS (
  SELECT attempt_id, batch_id, company_number, requested_at, landed_at,
    (epoch_us(landed_at) - epoch_us(coalesce(responded_at, requested_at))) / 1000000.0 AS lag_seconds
  FROM a WHERE landed_at - coalesce(responded_at, requested_at) > INTERVAL 1 HOUR)
SELECT l.*, (SELECT count(*) FROM a WHERE a.requested_at > l.requested_at AND a.landed_at < l.landed_at)::BIGINT AS behind
FROM l
"""


def _attempt_audit_sql() -> str:
    from snapshot_ledger.plans.loads import RETRY_DELAY_SQL, STATUS_CLASSIFY_SQL

    return f"""
SELECT q.attempt_id, q.api_key_id, q.requested_at, s.status_class, q.window_count, q.over_quota,
  c.cooldown_until, c.in_cooldown, d.delay_low, d.delay_high
FROM ({QUOTA_WINDOW_SQL}) q
JOIN ({STATUS_CLASSIFY_SQL}) s USING (attempt_id)
JOIN ({COOLDOWN_AUDIT_SQL}) c USING (attempt_id)
LEFT JOIN ({RETRY_DELAY_SQL}) d USING (attempt_id)
"""


ATTEMPT_AUDIT_SQL = _attempt_audit_sql()
