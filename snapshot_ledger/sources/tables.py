"""Landed tables: declared schemas and readers.

Schemas are declared, never inferred, so a reader that meets an unexpected file fails
loudly instead of drifting. Each table lives at ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HEADER = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])

FETCH_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("company_number", T.StringType()),
        T.StructField("attempt_no", T.IntegerType()),
        T.StructField("api_key_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("responded_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("headers", T.ArrayType(HEADER)),
        T.StructField("body", T.StringType()),
    ]
)

KEY_LINES = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PROFILE_SNAPSHOTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("company_number", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("payload_hash", T.StringType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("start_index", T.LongType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PSC_RECORDS = T.StructType(
    [
        T.StructField("psc_id", T.LongType()),
        T.StructField("company_number", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("owner_company_number", T.StringType()),
        T.StructField("natures_of_control", T.ArrayType(T.StringType())),
        T.StructField("notified_on", T.DateType()),
        T.StructField("ceased_on", T.DateType()),
        T.StructField("verification_status", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

OFFICER_RECORDS = T.StructType(
    [
        T.StructField("appointment_id", T.LongType()),
        T.StructField("officer_id", T.LongType()),
        T.StructField("company_number", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("officer_role", T.StringType()),
        T.StructField("appointed_on", T.DateType()),
        T.StructField("resigned_on", T.DateType()),
        T.StructField("verification_status", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ENDPOINT_PAGES = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("company_number", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("start_index", T.LongType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

API_KEYS = T.StructType(
    [
        T.StructField("api_key_id", T.StringType()),
        T.StructField("owner_team", T.StringType()),
        T.StructField("max_requests", T.IntegerType()),
        T.StructField("window_seconds", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("revoked_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "fetch_attempts": FETCH_ATTEMPTS,
    "key_lines": KEY_LINES,
    "profile_snapshots": PROFILE_SNAPSHOTS,
    "search_pages": SEARCH_PAGES,
    "psc_records": PSC_RECORDS,
    "officer_records": OFFICER_RECORDS,
    "endpoint_pages": ENDPOINT_PAGES,
    "api_keys": API_KEYS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    All days and months in the reports are UTC days and months, so the session's time
    zone is pinned to UTC here, before any date is derived from a timestamp.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per ``attempt_id``: log lines that landed twice are copies of one attempt.

    Copies are identical, so any one may stand for the attempt. Callers should project the
    columns they need before calling, so the shuffle on ``attempt_id`` moves only those;
    map-side partial aggregation drops copies that share a partition before the shuffle.
    """
    return attempts.dropDuplicates(["attempt_id"])


def load_attempts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct attempts with only ``columns`` read (all columns when none are named)."""
    raw = read_table(spark, folder, "fetch_attempts")
    if columns:
        wanted = list(dict.fromkeys(["attempt_id", *columns]))
        raw = raw.select(*wanted)
    return distinct_attempts(raw)
