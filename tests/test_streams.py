"""Streaming consumers on a tiny landed stream where a late line changes a decision.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from snapshot_ledger.operators.snapshots import read_log, seed_log
from snapshot_ledger.sources.tables import FETCH_ATTEMPTS, KEY_LINES, PROFILE_SNAPSHOTS, read_table
from snapshot_ledger.streaming.attempts import FILES_PER_DAY, attempt_log_dedup, run_attempt_stream
from snapshot_ledger.streaming.consumers import BatchProgress, ProfileVersions, StatusChanges
from snapshot_ledger.streaming.decisions import current_decisions, run_decision_stream
from table_folders import data_dir

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def attempt(attempt_id, company, no, status, body, t, landed):
    return Row(
        attempt_id=attempt_id, batch_id="run-1", company_number=company, attempt_no=no, api_key_id="k1",
        url=f"/company/{company}", requested_at=at(t), responded_at=at(t + 0.1), landed_at=at(landed),
        http_status=status, headers=[], body=body,
    )


def profile(company, status):
    return json.dumps({"company_number": company, "company_name": "CO", "company_status": status})


def test_late_line_corrects_decision_and_retracts_change(spark, workdir):
    landing = f"{workdir}/landing"
    keys = spark.createDataFrame([("run-1", "k.txt", 1, "00000001"), ("run-1", "k.txt", 2, "00000002")], KEY_LINES)
    stored = spark.createDataFrame(
        [Row(id=1, company_number="00000001", fetched_at=at(-50), http_status=200, payload=profile("00000001", "active"),
             payload_hash=None)],
        PROFILE_SNAPSHOTS,
    )
    # First file: attempt 2 of company 1 is an accepted fetch showing a new status; company
    # 2 is answered once, and that line lands twice.
    first = [
        attempt(11, "00000001", 2, 200, profile("00000001", "dissolved"), 10, 11),
        attempt(21, "00000002", 1, 200, profile("00000002", "active"), 12, 13),
        attempt(21, "00000002", 1, 200, profile("00000002", "active"), 12, 13),
    ]
    # Second file, landing late: attempt 1 of company 1 was a 404, which decides the request.
    late = [attempt(10, "00000001", 1, 404, None, 5, 100)]
    spark.createDataFrame(first, FETCH_ATTEMPTS).coalesce(1).write.mode("append").parquet(landing)
    decided, clean = f"{workdir}/decisions", f"{workdir}/clean"
    progress = BatchProgress(decided, keys, f"{workdir}/progress")
    changes = StatusChanges(decided, keys, stored, f"{workdir}/status")
    run_attempt_stream(spark, landing, clean, f"{workdir}/c1", files_per_trigger=1)
    run_decision_stream(spark, landing, decided, f"{workdir}/c2", [progress, changes], files_per_trigger=1)
    assert {r.company_number: r.status for r in changes.result(spark).collect()} == {"00000001": "dissolved", "00000002": "active"}
    assert [(r.total, r.succeeded) for r in progress.result(spark).collect()] == [(2, 2)]

    spark.createDataFrame(late, FETCH_ATTEMPTS).coalesce(1).write.mode("append").parquet(landing)
    run_attempt_stream(spark, landing, clean, f"{workdir}/c1", files_per_trigger=1)
    run_decision_stream(spark, landing, decided, f"{workdir}/c2", [progress, changes], files_per_trigger=1)
    now = {(r.company_number, r.attempt_id, r.outcome) for r in current_decisions(spark, decided).collect()}
    assert now == {("00000001", 10, "not_found"), ("00000002", 21, "ok")}
    assert {r.company_number: r.status for r in changes.result(spark).collect()} == {"00000002": "active"}
    assert [(r.total, r.succeeded, r.failed) for r in progress.result(spark).collect()] == [(2, 1, False)]
    assert attempt_log_dedup(spark, clean).count() == 3


def test_clean_table_has_few_files_a_day(spark, workdir):
    lines = [attempt(i, "00000001", 1, 200, None, i, i) for i in range(200)]
    spark.createDataFrame(lines, FETCH_ATTEMPTS).write.parquet(f"{workdir}/landing")
    run_attempt_stream(spark, f"{workdir}/landing", f"{workdir}/clean", f"{workdir}/c")
    clean = spark.read.parquet(f"{workdir}/clean")
    assert clean.count() == 200 and len(clean.inputFiles()) <= FILES_PER_DAY


def test_versions_are_stored_once_settled(spark, workdir):
    """A request that a late line overturns leaves no row; one that misses a line waits."""
    landing, decided, clean, log = (f"{workdir}/{x}" for x in ("landing", "decisions", "clean", "log"))
    companies = ["00000001", "00000002", "00000003"]
    keys = spark.createDataFrame([("run-1", "k.txt", i + 1, c) for i, c in enumerate(companies)], KEY_LINES)
    seed_log(spark, spark.createDataFrame([], PROFILE_SNAPSHOTS), log)
    versions = ProfileVersions(decided, keys, clean, log)
    files = [
        [attempt(11, companies[0], 2, 200, profile(companies[0], "active"), 10, 11), attempt(21, companies[1], 1, 200, profile(companies[1], "active"), 12, 13)],
        # The first attempt of company 1 was a 404. Company 3 never shows its first attempt.
        [attempt(10, companies[0], 1, 404, None, 5, 100), attempt(31, companies[2], 2, 200, profile(companies[2], "active"), 90, 101)],
    ]
    for lines in files:
        spark.createDataFrame(lines, FETCH_ATTEMPTS).coalesce(1).write.mode("append").parquet(landing)
        run_attempt_stream(spark, landing, clean, f"{workdir}/c1", files_per_trigger=1)
        run_decision_stream(spark, landing, decided, f"{workdir}/c2", [versions], files_per_trigger=1)
        assert [r.company_number for r in read_log(spark, log).collect()] == [companies[1]]
    versions.finish(spark)
    stored = {(r.company_number, r.payload_hash, r.fetched_at) for r in read_log(spark, log).collect()}
    returned = versions.result(spark, spark.createDataFrame([], PROFILE_SNAPSHOTS)).collect()
    assert stored == {(r.company_number, r.payload_hash, r.fetched_at) for r in returned} and len(returned) == 2


def test_waiting_version_passes_to_another_request(spark, workdir):
    """Two runs fetch the same content. The first is overturned by a late line, so the version
    belongs to the second, whose decision came in an earlier micro-batch."""
    landing, decided, clean, log, waiting = (f"{workdir}/{x}" for x in ("landing", "decisions", "clean", "log", "waiting"))
    company = "00000001"
    keys = spark.createDataFrame([("run-1", "k.txt", 1, company), ("run-2", "k.txt", 1, company)], KEY_LINES)
    seed_log(spark, spark.createDataFrame([], PROFILE_SNAPSHOTS), log)
    versions = ProfileVersions(decided, keys, clean, log, waiting)
    unsettled = attempt(11, company, 2, 200, profile(company, "active"), 10, 11)
    settled = Row(**attempt(21, company, 1, 200, profile(company, "active"), 12, 13).asDict() | {"batch_id": "run-2"})
    late = attempt(10, company, 1, 404, None, 5, 100)
    for epoch, (lines, left, stored) in enumerate([([unsettled, settled], {11, 21}, []), ([late], set(), [at(12.1)])]):
        spark.createDataFrame(lines, FETCH_ATTEMPTS).coalesce(1).write.mode("append").parquet(landing)
        run_attempt_stream(spark, landing, clean, f"{workdir}/c1", files_per_trigger=1)
        run_decision_stream(spark, landing, decided, f"{workdir}/c2", [versions], files_per_trigger=1)
        assert {r.attempt_id for r in spark.read.parquet(f"{waiting}/epoch={epoch}").collect()} == left
        times = [r[0] for r in read_log(spark, log).select(F.unix_micros("fetched_at")).collect()]
        assert times == [round(t.timestamp() * 1e6) for t in stored]


def test_log_holds_what_the_stream_returns(spark, workdir):
    """Over a whole landed table, read in several batches."""
    folder = data_dir("sf0.001")
    landing, decided, clean, log = (f"{workdir}/{x}" for x in ("landing", "decisions", "clean", "log"))
    before = read_table(spark, folder, "profile_snapshots")
    seed_log(spark, before, log)
    attempts = read_table(spark, folder, "fetch_attempts")
    days = [r[0] for r in attempts.select(F.to_date("landed_at")).distinct().sort("to_date(landed_at)").collect()]
    for first, after in ((0, 40), (40, 80), (80, len(days))):
        part = attempts.filter(F.to_date("landed_at").isin(days[first:after]))
        part.coalesce(1).write.mode("append").parquet(landing)
    versions = ProfileVersions(decided, read_table(spark, folder, "key_lines"), clean, log)
    run_attempt_stream(spark, landing, clean, f"{workdir}/c1", files_per_trigger=1)
    run_decision_stream(spark, landing, decided, f"{workdir}/c2", [versions], files_per_trigger=1)
    versions.finish(spark)
    new = read_log(spark, log).join(before.select("id"), "id", "left_anti").collect()
    returned = {(r.company_number, r.payload_hash, r.fetched_at) for r in versions.result(spark, before).collect()}
    assert {(r.company_number, r.payload_hash, r.fetched_at) for r in new} == returned and len(new) == len(returned) > 0
