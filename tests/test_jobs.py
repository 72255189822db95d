"""The profile-load job end to end on a small hand-built table folder.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from snapshot_ledger.operators.snapshots import read_log, seed_log
from snapshot_ledger.plans import jobs
from snapshot_ledger.sources.tables import FETCH_ATTEMPTS, KEY_LINES, PROFILE_SNAPSHOTS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def profile(number, status):
    return json.dumps({"company_number": number, "company_name": f"CO {number}", "company_status": status})


def digest(text):
    return hashlib.sha256(json.dumps(json.loads(text), sort_keys=True).encode()).hexdigest()


def attempt(attempt_id, company, status, body, t, batch="run-1", no=1):
    return Row(
        attempt_id=attempt_id, batch_id=batch, company_number=company, attempt_no=no, api_key_id="k1",
        url=f"/company/{company}", requested_at=at(t), responded_at=at(t + 0.2), landed_at=at(t + 1),
        http_status=status, headers=[], body=body,
    )


def build_tables(spark, folder):
    stored = profile("00000001", "active")
    spark.createDataFrame(
        [Row(id=10, company_number="00000001", fetched_at=at(-100), http_status=200, payload=stored, payload_hash=digest(stored))],
        PROFILE_SNAPSHOTS,
    ).write.parquet(f"{folder}/profile_snapshots.parquet")
    spark.createDataFrame(
        [("run-1", "keys/run-1.txt", 1, "00000001"), ("run-1", "keys/run-1.txt", 2, " 00000002 "),
         ("run-1", "keys/run-1.txt", 3, "00000003"), ("run-1", "keys/run-1.txt", 4, "00000002"),
         ("run-1", "keys/run-1.txt", 5, "00000004")],
        KEY_LINES,
    ).write.parquet(f"{folder}/key_lines.parquet")
    rows = [
        # Same content as stored (keys reordered): ok, nothing new.
        attempt(1, "00000001", 200, '{"company_status": "active", "company_name": "CO 00000001", "company_number": "00000001"}', 0),
        attempt(2, "00000002", 200, profile("00000002", "dissolved"), 1),
        attempt(3, "00000003", 200, "{bad", 2),
        attempt(4, "00000004", 200, '{"company_name": "NO NUMBER"}', 3),
    ]
    spark.createDataFrame(rows + rows[1:2], FETCH_ATTEMPTS).write.parquet(f"{folder}/fetch_attempts.parquet")


def test_profile_ingest_batch(spark, workdir):
    tables = f"{workdir}/tables"
    build_tables(spark, tables)
    log = f"{workdir}/log"
    seed_log(spark, spark.read.parquet(f"{tables}/profile_snapshots.parquet"), log)
    rows = {r.line_no: (r.company_number, r.outcome, r.ok, r.appended) for r in
            jobs.profile_ingest_batch(spark, tables, log, f"{workdir}/reports").collect()}
    assert rows == {
        1: ("00000001", "ok", True, False),
        2: ("00000002", "ok", True, True),
        3: ("00000003", "malformed_json", False, False),
        4: ("00000002", "ok", True, False),
        5: ("00000004", "contract_violation", False, False),
    }
    stored = read_log(spark, log)
    assert stored.count() == 2 and stored.filter(F.col("id") == 10).count() == 1
    summary = spark.read.parquet(f"{workdir}/reports/batch_summary").first()
    assert (summary.total, summary.succeeded, summary.failed) == (5, 3, False)
    quarantine = {r.company_number: r.reason for r in spark.read.parquet(f"{workdir}/reports/quarantine").collect()}
    assert quarantine == {"00000003": "malformed_json", "00000004": "contract_violation"}
    again = jobs.profile_ingest_batch(spark, tables, log, f"{workdir}/reports2").collect()
    assert not any(r.appended for r in again) and read_log(spark, log).count() == 2


def test_current_profile_merge(spark, workdir):
    tables = f"{workdir}/tables"
    build_tables(spark, tables)
    log = f"{workdir}/log"
    seed_log(spark, spark.read.parquet(f"{tables}/profile_snapshots.parquet"), log)
    # The first merge starts from the log, before this load's rows are appended.
    target = f"{workdir}/current"
    empty = spark.createDataFrame([], "company_number string, fetched_at timestamp, payload string, payload_hash string, attempt_id long")
    jobs.merge_current_profiles(spark, log, empty, target)
    appended = jobs.append_load(spark, tables, log)
    current = {r.company_number: (r.company_status, r.source) for r in
               jobs.merge_current_profiles(spark, log, appended, target).collect()}
    assert current == {"00000001": ("active", "log"), "00000002": ("dissolved", "load")}
    versions = spark.read.parquet(target).select("version").distinct().count()
    again = jobs.merge_current_profiles(spark, log, appended, target)
    assert {r.company_number: (r.company_status, r.source) for r in again.collect()} == current
    assert spark.read.parquet(target).select("version").distinct().count() == versions
