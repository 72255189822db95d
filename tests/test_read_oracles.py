"""History, PSC and search reads against expected-result SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from snapshot_ledger.plans import history, ownership, search
from table_folders import data_dir

CASES = [
    ("snapshot_count", history.snapshot_count_plan, history.SNAPSHOT_COUNT_SQL),
    ("latest_snapshot", history.latest_snapshot_plan, history.LATEST_SNAPSHOT_SQL),
    ("snapshot_history", history.snapshot_history_plan, history.SNAPSHOT_HISTORY_SQL),
    ("psc_current", ownership.psc_current_plan, ownership.PSC_CURRENT_SQL),
    ("psc_unverified_direct", ownership.psc_unverified_direct_plan, ownership.PSC_UNVERIFIED_DIRECT_SQL),
    ("ownership_edges", ownership.ownership_edges_plan, ownership.OWNERSHIP_EDGES_SQL),
    ("search_relanded_pages", search.search_relanded_pages_plan, search.SEARCH_RELANDED_PAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, plan, sql):
    folder = data_dir(scale)
    assert_same(plan(spark, folder), duck(folder), sql)
