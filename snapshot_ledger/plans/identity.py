"""Named plans that join the PSC and officer registers on the people in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_ledger.operators import identity
from snapshot_ledger.plans.ownership import PSC_CURRENT_SQL, psc_current_plan
from snapshot_ledger.plans.registers import OFFICER_CURRENT_SQL, officer_current_plan
from snapshot_ledger.sources.tables import read_table


def controller_identity_links_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who both control and run a company, and whether their records agree."""
    return identity.controller_identity_links(psc_current_plan(spark, tables_dir), officer_current_plan(spark, tables_dir))


def verification_priorities_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Officers with missing identity checks, and the companies that each holds back."""
    pscs, officers = psc_current_plan(spark, tables_dir), officer_current_plan(spark, tables_dir)
    return identity.verification_priorities(pscs, officers, identity.controller_identity_links(pscs, officers))


def identity_compliance_periods_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When all controllers and directors of each company were identity-verified."""
    return identity.identity_compliance_periods(read_table(spark, tables_dir, "psc_records"), read_table(spark, tables_dir, "officer_records"))


_WORDS = r"list_sort(list_distinct(list_filter(regexp_split_to_array(lower(nfc_normalize(name)), '\P{L}+'), lambda w: w <> '')))"

CONTROLLER_IDENTITY_LINKS_SQL = f"""
WITH people AS (
  SELECT *, {_WORDS} AS words FROM ({PSC_CURRENT_SQL}) WHERE active AND kind = 'individual-person-with-significant-control'
), serving AS (SELECT *, {_WORDS} AS words FROM ({OFFICER_CURRENT_SQL}) WHERE active)
SELECT p.psc_id, s.appointment_id, p.company_number, s.officer_id, p.verification AS psc_verification, s.verification AS officer_verification,
  coalesce(p.verification = 'verified', false) <> coalesce(s.verification = 'verified', false) AS conflict
FROM people p JOIN serving s ON p.company_number = s.company_number AND p.words = s.words AND len(p.words) > 0
"""

VERIFICATION_PRIORITIES_SQL = f"""
WITH officers AS ({OFFICER_CURRENT_SQL}), links AS ({CONTROLLER_IDENTITY_LINKS_SQL}), waiting AS (
  SELECT 'psc' AS register, psc_id AS record_id, company_number, NULL AS officer_id
  FROM ({PSC_CURRENT_SQL}) WHERE active AND verification IS DISTINCT FROM 'verified'
  UNION ALL
  SELECT 'officer', appointment_id, company_number, officer_id
  FROM officers WHERE active AND officer_role = 'director' AND verification IS DISTINCT FROM 'verified'
), owned AS (
  SELECT register, record_id, company_number, officer_id FROM waiting WHERE register = 'officer'
  UNION
  SELECT w.register, w.record_id, w.company_number, l.officer_id FROM waiting w JOIN links l ON w.register = 'psc' AND w.record_id = l.psc_id
), held AS (
  SELECT officer_id, company_number, count(*) AS own FROM owned GROUP BY ALL
)
SELECT officer_id, sum(own)::BIGINT AS open_records, count(*) AS companies,
  count(*) FILTER (WHERE own = (SELECT count(*) FROM waiting w WHERE w.company_number = held.company_number)) AS completed,
  officer_id IN (SELECT officer_id FROM officers WHERE verification = 'verified') AS verified_elsewhere
FROM held GROUP BY officer_id
"""
