"""Named plans over officers, the landed company lists and the tests of all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_ledger.operators import data_tests, feeds, officers
from snapshot_ledger.sources.tables import read_table


def officer_filing_feeds_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the officer, PSC and filing-history lists, with everything that is wrong in them."""
    return feeds.company_list_items(read_table(spark, tables_dir, "endpoint_pages"))


def officer_current_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every officer appointment."""
    return officers.officer_current(read_table(spark, tables_dir, "officer_records"))


def director_unverified_direct_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current directors per company, and how many aren't identity-verified."""
    return officers.director_unverified_direct(officer_current_plan(spark, tables_dir))


def data_test_report_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result per test of the landed and stored tables."""
    names = ["profile_snapshots", "fetch_attempts", "key_lines", "api_keys", "psc_records", "officer_records"]
    return data_tests.data_test_report(*[read_table(spark, tables_dir, name) for name in names])


OFFICER_CURRENT_SQL = """
WITH cleaned AS (
  SELECT DISTINCT appointment_id, officer_id, company_number, name, officer_role,
         lower(regexp_replace(verification_status, '^\\s+|\\s+$', '', 'g')) AS verification,
         appointed_on, resigned_on, fetched_at
  FROM officer_records
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY appointment_id
    ORDER BY fetched_at DESC NULLS LAST, resigned_on DESC NULLS LAST, coalesce(verification = 'verified', false) DESC,
             officer_id DESC NULLS LAST, company_number DESC NULLS LAST, name DESC NULLS LAST,
             officer_role DESC NULLS LAST, appointed_on DESC NULLS LAST, verification DESC NULLS LAST) AS place
  FROM cleaned
)
SELECT appointment_id, officer_id, company_number, name, officer_role, verification,
       appointed_on, resigned_on, fetched_at, resigned_on IS NULL AS active
FROM ranked WHERE place = 1
"""

DIRECTOR_UNVERIFIED_DIRECT_SQL = f"""
SELECT company_number, count(*) AS active_directors,
       count(*) FILTER (WHERE verification IS DISTINCT FROM 'verified') AS unverified,
       count(*) FILTER (WHERE verification IS DISTINCT FROM 'verified') = 0 AS all_verified
FROM ({OFFICER_CURRENT_SQL}) WHERE active AND officer_role = 'director' GROUP BY company_number
"""
