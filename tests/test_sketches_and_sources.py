"""Error bounds of the approximate queries, and reading raw key files."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import plain_model as model
from snapshot_ledger.operators.sketches import approx_distinct_companies_daily
from snapshot_ledger.plans import audits, history
from snapshot_ledger.sources.key_files import key_list_scan, read_key_files
from table_folders import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_queries_meet_their_bounds(spark, scale):
    folder = data_dir(scale)
    raw = model.table(folder, "fetch_attempts")
    exact = defaultdict(set)
    ids = defaultdict(set)
    for r in raw:
        key = (r["api_key_id"], r["requested_at"].date())
        exact[key].add(r["company_number"])
        ids[key].add(r["attempt_id"])
    for r in audits.approx_distinct_companies_daily_plan(spark, folder).collect():
        truth = len(exact[(r.api_key_id, r.day)])
        assert abs(r.companies_estimate - truth) <= 0.05 * truth
        assert r.attempts == len(ids[(r.api_key_id, r.day)])

    attempts = model.distinct_attempts(folder)
    latencies = defaultdict(list)
    for a in attempts.values():
        if a["responded_at"] is not None:
            ms = (a["responded_at"] - a["requested_at"]).total_seconds() * 1000
            latencies[(a["api_key_id"], a["requested_at"].date())].append(ms)
    for r in audits.approx_latency_quantiles_plan(spark, folder).collect():
        values = latencies[(r.api_key_id, r.day)]
        n = len(values)
        assert r.responses == n
        for p, got in [(0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            at_most = sum(1 for v in values if v <= got + 1e-6)
            at_least = sum(1 for v in values if v >= got - 1e-6)
            assert at_most >= (p - 0.01) * n and at_least >= (1 - p - 0.01) * n

    counts = Counter(a["company_number"] for a in attempts.values())
    total = len(attempts)
    reported = {r.company_number: r.attempts_estimate for r in audits.approx_top_companies_plan(spark, folder).collect()}
    for company, n in counts.items():
        if n > 0.01 * total:
            assert company in reported and abs(reported[company] - n) <= 0.005 * total
        if n <= 0.005 * total:
            assert company not in reported

    digests = defaultdict(set)
    observed = Counter()
    for row in model.table(folder, "profile_snapshots"):
        ok, doc = model.loads(row["payload"])
        digests[row["company_number"]].add(model.digest(doc) if ok else None)
        observed[row["company_number"]] += 1
    for row in model.snapshot_project(folder):
        digests[row["company_number"]].add(row["payload_hash"])
        observed[row["company_number"]] += 1
    for r in history.approx_versions_per_company_plan(spark, folder).collect():
        truth = len(digests[r.company_number] - {None})
        assert r.observations == observed[r.company_number]
        assert abs(r.versions_estimate - truth) <= (1 if truth < 20 else 0.05 * truth)


def test_distinct_companies_keep_no_sketch_per_attempt(spark):
    """One busy day and one of two companies, one of them without a number."""
    rows = spark.range(100_000).selectExpr(
        "id div 2 attempt_id", "if(id < 4, null, 'k') api_key_id", "timestamp '2024-05-01 12:00:00' requested_at",
        "if(id < 4, if(id % 2 = 0, '', 'A'), string(id)) company_number",
    )
    found = approx_distinct_companies_daily(rows)
    counts = {r.api_key_id: (r.companies_estimate, r.attempts) for r in found.collect()}
    assert counts[None] == (2, 2) and counts["k"] == (pytest.approx(99_996, rel=0.05), 49_998)
    plan = found._jdf.queryExecution().executedPlan().toString()
    per_attempt = [line.split("functions=")[1] for line in plan.splitlines() if "attempt_id" in line.split("functions=")[0] and "functions=" in line]
    assert per_attempt and not any("hll" in x or "approx" in x for x in per_attempt)


def test_snapshot_history_for_given_keys(spark):
    folder = data_dir("sf0.01")
    snapshots = spark.read.parquet(f"{folder}/profile_snapshots.parquet")
    from snapshot_ledger.operators.history import snapshot_history

    some = [r.company_number for r in snapshots.select("company_number").distinct().limit(3).collect()]
    by_list = snapshot_history(snapshots, some)
    by_frame = snapshot_history(snapshots, spark.createDataFrame([(k,) for k in some], "company_number string"))
    assert sorted(map(tuple, by_list.collect())) == sorted(map(tuple, by_frame.collect()))
    ranks = defaultdict(list)
    for r in by_list.collect():
        ranks[r.company_number].append((r.fetched_at, r.id, r.version_rank))
    assert set(ranks) == set(some)
    for rows in ranks.values():
        rows.sort(reverse=True)
        assert [rank for _, _, rank in rows] == list(range(1, len(rows) + 1))


def test_read_key_files(spark, workdir):
    # Made-up key files for the test: padding, blank lines, a repeat and a CRLF line end.
    path = f"{workdir}/keys.txt"
    with open(path, "w", newline="") as f:
        f.write("00000001\n\t00000002  \r\n\n   \n00000001\ncompany_number\n")
    lines = read_key_files(spark, path, "run-1")
    keys = key_list_scan(lines).orderBy("line_no").collect()
    assert [(k.line_no, k.company_number) for k in keys] == [(1, "00000001"), (2, "00000002"), (5, "00000001"), (6, "company_number")]
