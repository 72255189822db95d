"""Tests of the landed and stored tables, with one result row per test.

All tests of a table are counts in one aggregation over it, so each table is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_ledger.operators.documents import with_decoded, with_profile_contract
from snapshot_ledger.operators.responses import REQUEST
from snapshot_ledger.sources.key_files import key_list_scan


def results(counts: DataFrame, *tests: str) -> DataFrame:
    """One row per test from the columns ``<test>`` (checked) and ``<test>_bad`` of one row."""
    row = lambda t: F.struct(F.lit(t).alias("test"), F.coalesce(t, F.lit(0)).alias("checked"), F.coalesce(f"{t}_bad", F.lit(0)).alias("failures"))
    return counts.select(F.inline(F.array(*[row(t) for t in tests]))).withColumn("passed", F.col("failures") == 0)


def tested(name: str, checked: Column, bad: Column) -> list[Column]:
    return [checked.alias(name), bad.alias(f"{name}_bad")]


def snapshot_tests(snapshots: DataFrame) -> DataFrame:
    """Digests are unique per company and true, and payloads keep the profile contract."""
    read = with_profile_contract(with_decoded(snapshots.select("company_number", "payload", "payload_hash"), body="payload"), prefix="profile_")
    hashed = F.col("payload_hash").isNotNull()
    versions = read.groupBy("company_number", "payload_hash").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(hashed & ~F.col("payload_hash").eqNullSafe(F.col("json.digest"))).alias("untrue"),
        F.count_if(~F.coalesce("valid", F.lit(False))).alias("broken"),
    )
    rows = F.sum(F.when(hashed, F.col("n")))
    counts = versions.agg(
        *tested("snapshot_version_unique", rows, F.sum(F.when(hashed, F.col("n") - 1))),
        *tested("snapshot_digest", rows, F.sum("untrue")),
        *tested("snapshot_contract", F.sum("n"), F.sum("broken")),
    )
    return results(counts, "snapshot_version_unique", "snapshot_digest", "snapshot_contract")


def attempt_tests(attempts: DataFrame, key_lines: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Every request stands in its run's key file, and every attempt's API key is known."""
    known = api_keys.select("api_key_id").distinct().withColumn("known", F.lit(True))
    distinct = attempts.select("attempt_id", *REQUEST, "api_key_id").dropDuplicates(["attempt_id"])
    requests = distinct.join(known, "api_key_id", "left").groupBy(*REQUEST).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("known").isNull()).alias("unknown"))
    listed = key_list_scan(key_lines).select(*REQUEST).distinct().withColumn("listed", F.lit(True))
    counts = requests.join(listed, REQUEST, "left").agg(
        *tested("request_listed", F.count(F.lit(1)), F.count_if(F.col("listed").isNull())), *tested("attempt_api_key", F.sum("n"), F.sum("unknown"))
    )
    return results(counts, "request_listed", "attempt_api_key")


def date_test(records: DataFrame, name: str, start: str, end: str) -> DataFrame:
    """No record ends before it starts."""
    return results(records.agg(*tested(name, F.count(F.lit(1)), F.count_if(F.col(end) < F.col(start)))), name)


def data_test_report(snapshots: DataFrame, attempts: DataFrame, key_lines: DataFrame, api_keys: DataFrame, psc: DataFrame, officers: DataFrame) -> DataFrame:
    """All tests: ``test, checked, failures, passed``; an empty table passes its tests."""
    return (
        snapshot_tests(snapshots)
        .unionByName(attempt_tests(attempts, key_lines, api_keys))
        .unionByName(date_test(psc, "psc_dates", "notified_on", "ceased_on"))
        .unionByName(date_test(officers, "officer_dates", "appointed_on", "resigned_on"))
    )
