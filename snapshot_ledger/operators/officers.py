"""Officer appointments: their current state and identity verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.functions.columns import strip_unicode

OFFICER_COLUMNS = ["appointment_id", "officer_id", "company_number", "name", "officer_role", "verification", "appointed_on", "resigned_on", "fetched_at"]
# Which of the records fetched last counts, should they differ: the greatest in these columns.
TIES = ["fetched_at", "resigned_on", "verified", "officer_id", "company_number", "name", "officer_role", "appointed_on", "verification"]


def officer_current(records: DataFrame, per_fetch: bool = False) -> DataFrame:
    """Newest record of every appointment, with its verification status normalised.

    Picking the record is an aggregation, so repeated fetches are dropped before the shuffle.
    With ``per_fetch``, the record that counted after each fetch of the appointment.
    """
    status = F.lower(strip_unicode(F.col("verification_status")))
    cleaned = records.withColumn("verification", status).withColumn("verified", F.coalesce(status == "verified", F.lit(False)))
    newest = cleaned.groupBy("appointment_id", *(["fetched_at"] if per_fetch else [])).agg(F.max_by(F.struct(*OFFICER_COLUMNS), F.struct(*TIES)).alias("newest"))
    return newest.select("newest.*").withColumn("active", F.col("resigned_on").isNull())


def director_unverified_direct(current: DataFrame) -> DataFrame:
    """Per company, current directors and those who aren't identity-verified."""
    unverified = ~F.coalesce(F.col("verification") == "verified", F.lit(False))
    directors = current.filter(F.col("active") & (F.col("officer_role") == "director")).groupBy("company_number")
    counted = directors.agg(F.count(F.lit(1)).alias("active_directors"), F.count_if(unverified).alias("unverified"))
    return counted.withColumn("all_verified", F.col("unverified") == 0)
