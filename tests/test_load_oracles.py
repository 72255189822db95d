"""Load queries against expected-result SQL at two scales and on the deliberately dirty copy."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from snapshot_ledger.plans import loads
from table_folders import data_dir

CASES = [
    ("key_list_scan", loads.key_list_scan_plan, loads.KEY_LIST_SCAN_SQL),
    ("status_classify", loads.status_classify_plan, loads.STATUS_CLASSIFY_SQL),
    ("retry_resolve", loads.retry_resolve_plan, loads.RETRY_RESOLVE_SQL),
    ("retry_delay", loads.retry_delay_plan, loads.RETRY_DELAY_SQL),
    ("key_file_hygiene", loads.key_file_hygiene_plan, loads.KEY_FILE_HYGIENE_SQL),
    ("top_fetched_companies", loads.top_fetched_companies_plan, loads.TOP_FETCHED_COMPANIES_SQL),
    ("retry_amplification", loads.retry_amplification_plan, loads.RETRY_AMPLIFICATION_SQL),
    ("profile_lookup", loads.profile_lookup_plan, loads.PROFILE_LOOKUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, scale, name, plan, sql):
    folder = data_dir(scale)
    assert_same(plan(spark, folder), duck(folder), sql)
