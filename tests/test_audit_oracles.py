"""Audit queries against expected-result SQL at two scales and on the deliberately dirty copy."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from snapshot_ledger.plans import audits
from table_folders import data_dir

CASES = [
    ("quota_window", audits.quota_window_plan, audits.QUOTA_WINDOW_SQL),
    ("quota_window_configured", audits.quota_window_configured_plan, audits.QUOTA_WINDOW_CONFIGURED_SQL),
    ("cooldown_audit", audits.cooldown_audit_plan, audits.COOLDOWN_AUDIT_SQL),
    ("quota_violation_episodes", audits.quota_violation_episodes_plan, audits.QUOTA_VIOLATION_EPISODES_SQL),
    ("cooldown_episodes", audits.cooldown_episodes_plan, audits.COOLDOWN_EPISODES_SQL),
    ("api_key_daily_usage", audits.api_key_daily_usage_plan, audits.API_KEY_DAILY_USAGE_SQL),
    ("api_key_lifecycle_violations", audits.api_key_lifecycle_violations_plan, audits.API_KEY_LIFECYCLE_VIOLATIONS_SQL),
    ("duplicate_log_lines", audits.duplicate_log_lines_plan, audits.DUPLICATE_LOG_LINES_SQL),
    ("response_latency_daily", audits.response_latency_daily_plan, audits.RESPONSE_LATENCY_DAILY_SQL),
    ("late_landings", audits.late_landings_plan, audits.LATE_LANDINGS_SQL),
    ("attempt_audit", audits.attempt_audit_plan, audits.ATTEMPT_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, plan, sql):
    folder = data_dir(scale)
    assert_same(plan(spark, folder), duck(folder), sql)
