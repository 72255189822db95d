"""Approximate monitoring aggregates with stated error bounds.

All of these are aggregations with mergeable partial states (HyperLogLog sketches,
quantile summaries, counts), so they combine map-side and never gather a group's rows in
one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Binary logarithm of the distinct-count sketch's registers; 14 give a relative standard
# deviation below 1%, which keeps the estimate well inside a 5% relative error band.
DISTINCT_LOG_REGISTERS = 14
# Quantile summary accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def estimated_distinct(text: Column) -> Column:
    """Estimated number of distinct non-null texts of a group.

    The sketch grows with what it has seen, so many small groups take little memory, and
    small groups are counted almost exactly.
    """
    # The sketch ignores empty text.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("."), text), DISTINCT_LOG_REGISTERS)).cast("double")


def approx_distinct_companies_daily(raw_attempts: DataFrame) -> DataFrame:
    """Estimated distinct companies per key and day, with the exact distinct attempts.

    The two are aggregated apart: together, Spark would keep one sketch per attempt.
    """
    days = raw_attempts.withColumn("day", F.to_date("requested_at")).groupBy("api_key_id", "day")
    companies = days.agg(estimated_distinct(F.col("company_number")).alias("companies_estimate"))
    attempts = days.agg(F.count_distinct("attempt_id").alias("attempts"))
    both = companies.unionByName(attempts, allowMissingColumns=True)
    return both.groupBy("api_key_id", "day").agg(F.max("companies_estimate").alias("companies_estimate"), F.max("attempts").alias("attempts"))


def approx_latency_quantiles(attempts: DataFrame) -> DataFrame:
    """Approximate daily latency percentiles per key; each returned value is an observed
    latency whose rank is within 1/``QUANTILE_ACCURACY`` of the target."""
    lat = (F.unix_micros("responded_at") - F.unix_micros("requested_at")) / 1000.0
    rows = attempts.filter(F.col("responded_at").isNotNull()).select(
        "api_key_id", F.to_date("requested_at").alias("day"), lat.alias("ms")
    )
    q = F.percentile_approx("ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("api_key_id", "day").agg(F.count(F.lit(1)).alias("responses"), q.alias("_q")).select(
        "api_key_id",
        "day",
        "responses",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def approx_top_companies(attempts: DataFrame, phi: float = 0.01) -> DataFrame:
    """Companies with more than ``phi`` of all distinct attempts.

    Counts per company are exact partial aggregates (a hot company costs one row per task
    before the shuffle); the total is one scalar. Exact counts satisfy the estimate bound
    trivially, and every company above ``phi * N`` is reported, none at or below it.
    """
    total = attempts.count()
    per_company = attempts.groupBy("company_number").agg(F.count(F.lit(1)).alias("attempts_estimate"))
    return per_company.filter(F.col("attempts_estimate") > F.lit(phi * total))


def approx_versions_per_company(observations: DataFrame) -> DataFrame:
    """Estimated distinct content digests per company with the exact observation count.
    ``observations`` holds ``company_number, payload_hash`` rows."""
    return observations.groupBy("company_number").agg(
        estimated_distinct(F.col("payload_hash")).alias("versions_estimate"),
        F.count(F.lit(1)).alias("observations"),
    )
