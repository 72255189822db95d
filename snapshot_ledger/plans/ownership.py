"""Named plans over a folder of landed tables: PSC statements and the ownership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.operators import ownership
from snapshot_ledger.sources.tables import read_table


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "psc_records")


def _graph(spark: SparkSession, tables_dir: str):
    recs = records(spark, tables_dir)
    current = ownership.psc_current(recs).checkpoint(eager=True)
    return recs, current, ownership.ownership_edges(current, recs).checkpoint(eager=True)


def psc_current_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every PSC statement."""
    return ownership.psc_current(records(spark, tables_dir))


def psc_unverified_direct_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unverified active PSCs per company."""
    return ownership.psc_unverified_direct(ownership.psc_current(records(spark, tables_dir)))


def ownership_edges_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-to-owner edges of current corporate PSCs."""
    recs = records(spark, tables_dir)
    return ownership.ownership_edges(ownership.psc_current(recs), recs)


def ownership_chain_exposure_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unverified control propagated up ownership chains."""
    recs, current, edges = _graph(spark, tables_dir)
    return ownership.ownership_chain_exposure(recs, edges, ownership.psc_unverified_direct(current))


def ultimate_owners_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-of-chain owners of every owned company."""
    return ownership.ultimate_owners(_graph(spark, tables_dir)[2])


def ownership_cycles_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that own themselves through a loop."""
    return ownership.ownership_cycles(_graph(spark, tables_dir)[2])


def unverified_control_reach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many companies lie beneath each company with an unverified PSC."""
    _, current, edges = _graph(spark, tables_dir)
    return ownership.unverified_control_reach(edges, ownership.psc_unverified_direct(current))


def psc_verification_monthly_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end verification progress."""
    recs = records(spark, tables_dir)
    first, last = recs.agg(F.min(F.trunc("fetched_at", "month")), F.max(F.trunc("fetched_at", "month"))).first()
    return ownership.psc_verification_monthly(recs, first, last)


# --- expected-result SQL (DuckDB dialect) over the landed tables, for tests ---------

_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


PSC_CURRENT_SQL = f"""
SELECT psc_id, company_number, kind, name, owner_company_number,
  lower({_strip('verification_status')}) AS verification, notified_on, ceased_on, fetched_at, ceased_on IS NULL AS active
FROM (
  SELECT *, row_number() OVER (PARTITION BY psc_id ORDER BY fetched_at DESC, ceased_on IS NOT NULL DESC,
    ceased_on DESC NULLS LAST, coalesce(lower({_strip('verification_status')}) = 'verified', false) DESC) AS rn
  FROM psc_records) WHERE rn = 1
"""

PSC_UNVERIFIED_DIRECT_SQL = f"""
SELECT company_number, count(*)::BIGINT AS active_pscs,
  count(*) FILTER (WHERE NOT coalesce(verification = 'verified', false))::BIGINT AS unverified,
  count(*) FILTER (WHERE NOT coalesce(verification = 'verified', false)) = 0 AS all_verified
FROM ({PSC_CURRENT_SQL}) WHERE active GROUP BY company_number
"""

OWNERSHIP_EDGES_SQL = f"""
WITH e AS (
  SELECT company_number, upper({_strip('owner_company_number')}) AS owner_key
  FROM ({PSC_CURRENT_SQL})
  WHERE active AND kind = 'corporate-entity-person-with-significant-control' AND owner_company_number IS NOT NULL)
SELECT company_number, owner_key, count(*)::BIGINT AS psc_count,
  owner_key IN (SELECT company_number FROM psc_records) AS known_owner
FROM e GROUP BY company_number, owner_key
"""


def identity_compliance_mart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity-verification compliance per company of the register."""
    from snapshot_ledger.operators.history import profile_staging

    recs, current, edges = _graph(spark, tables_dir)
    direct = ownership.psc_unverified_direct(current)
    exposure = ownership.ownership_chain_exposure(recs, edges, direct)
    cycles = ownership.ownership_cycles(edges)
    owners = ownership.ultimate_owners(edges)
    profiles = profile_staging(read_table(spark, tables_dir, "profile_snapshots")).select(
        "company_number", "company_name", "company_status"
    )
    return ownership.identity_compliance_mart(profiles, current, direct, exposure, cycles, owners)
