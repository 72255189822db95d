"""Physical-plan properties that matter at scale, checked on the real plans."""

from __future__ import annotations

import pytest

from snapshot_ledger.plans import audits, history, loads, ownership, search
from table_folders import data_dir

PLANS = [
    loads.ingest_outcomes_plan,
    loads.batch_summary_plan,
    loads.snapshot_project_plan,
    loads.snapshot_dedup_plan,
    loads.payload_hash_plan,
    audits.quota_window_plan,
    audits.quota_window_configured_plan,
    audits.cooldown_audit_plan,
    audits.response_latency_daily_plan,
    history.status_changes_plan,
    history.snapshot_history_plan,
    history.latest_snapshot_plan,
    search.page_cutoff_plan,
    ownership.psc_current_plan,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", PLANS, ids=[p.__name__ for p in PLANS])
def test_no_row_udfs_no_cartesian_and_one_decode(spark, plan):
    text = physical(plan(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert text.count("ArrowEvalPython") <= 1


def test_bodies_are_pruned_from_narrow_plans(spark):
    text = physical(audits.quota_window_plan(spark, data_dir("sf0.01")))
    assert "body" not in text and "headers" not in text


@pytest.mark.parametrize("plan", [loads.snapshot_project_plan, loads.profile_lookup_plan])
def test_bodies_are_not_broadcast(spark, plan):
    lines = physical(plan(spark, data_dir("sf0.01"))).splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            assert not any("body#" in x for x in lines[i:below])


def test_quota_windows_are_bucketed(spark):
    text = physical(audits.quota_window_plan(spark, data_dir("sf0.01")))
    assert "hashpartitioning(api_key_id#" in text and "_q" in text
