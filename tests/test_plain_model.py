"""Spark plans against the plain-Python model of the same rules (brute force)."""

from __future__ import annotations

from collections import Counter

import pytest

import plain_model as model
from snapshot_ledger.plans import history, loads, search
from table_folders import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_outcomes(spark, scale):
    folder = data_dir(scale)
    got = loads.ingest_outcomes_plan(spark, folder).select("batch_id", "line_no", "company_number", "outcome", "ok")
    assert Counter(map(tuple, got.collect())) == Counter(model.ingest_outcomes(folder))


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_project_digests(spark, scale):
    folder = data_dir(scale)
    got = loads.snapshot_project_plan(spark, folder).select("batch_id", "company_number", "attempt_id", "payload_hash")
    want = [(r["batch_id"], r["company_number"], r["attempt_id"], r["payload_hash"]) for r in model.snapshot_project(folder)]
    assert Counter(map(tuple, got.collect())) == Counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_dedup(spark, scale):
    folder = data_dir(scale)
    got = loads.snapshot_dedup_plan(spark, folder).select("company_number", "payload_hash", "attempt_id")
    assert sorted(map(tuple, got.collect())) == model.snapshot_dedup(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_status_changes(spark, scale):
    folder = data_dir(scale)
    got = history.status_changes_plan(spark, folder).select("company_number", "id", "previous_status", "status", "is_first")
    assert Counter(map(tuple, got.collect())) == Counter(model.status_changes(folder))


@pytest.mark.parametrize("scale", SCALES)
def test_page_cutoff(spark, scale):
    folder = data_dir(scale)
    got = search.page_cutoff_plan(spark, folder).select(
        "search_id", "start_index", "page_no", "item_count", "total_results", "is_last"
    )
    assert Counter(map(tuple, got.collect())) == Counter(model.page_cutoff(folder))


@pytest.mark.parametrize("scale", SCALES)
def test_ownership_graph(spark, scale):
    from snapshot_ledger.plans import ownership

    folder = data_dir(scale)
    got = set(map(tuple, ownership.ownership_chain_exposure_plan(spark, folder).collect()))
    assert got == model.exposure(folder)
    got = set(map(tuple, ownership.ultimate_owners_plan(spark, folder).collect()))
    assert got == model.ultimate_owners(folder)
    got = set(map(tuple, ownership.ownership_cycles_plan(spark, folder).collect()))
    assert got == model.cycles(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_contract(spark, scale):
    folder = data_dir(scale)
    assert set(map(tuple, loads.payload_decode_plan(spark, folder).collect())) == model.payload_decode(folder)
    got = {(r[0], r[1], tuple(r[2]), *r[3:]) for r in loads.profile_contract_plan(spark, folder).collect()}
    assert got == model.profile_contract(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_status_reads(spark, scale):
    folder = data_dir(scale)
    got = {(r[0], r[1], r[2].replace(tzinfo=None), r[3].replace(tzinfo=None) if r[3] else None, r[4])
           for r in history.status_timeline_plan(spark, folder).collect()}
    want = {(c, s, a.replace(tzinfo=None), b.replace(tzinfo=None) if b else None, i) for c, s, a, b, i in model.status_timeline(folder)}
    assert got == want
    assert set(map(tuple, history.status_daily_counts_plan(spark, folder).collect())) == model.status_daily_counts(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_field_reads(spark, scale):
    folder = data_dir(scale)
    got = {(r[0], r[1], r[2], r[3].replace(tzinfo=None), r[4], r[5]) for r in history.snapshot_field_changes_plan(spark, folder).collect()}
    want = {(c, i, p, t.replace(tzinfo=None), k, ch) for c, i, p, t, k, ch in model.snapshot_field_changes(folder)}
    assert got == want
    assert set(map(tuple, history.payload_field_coverage_plan(spark, folder).collect())) == model.payload_field_coverage(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_search_reports(spark, scale):
    folder = data_dir(scale)
    gaps, mismatches = model.search_reports(folder)
    assert set(map(tuple, search.search_gaps_plan(spark, folder).collect())) == gaps
    assert set(map(tuple, search.search_total_mismatch_plan(spark, folder).collect())) == mismatches


def _rounded(rows):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows}


@pytest.mark.parametrize("scale", SCALES)
def test_more_reads(spark, scale):
    from snapshot_ledger.plans import audits, ownership

    folder = data_dir(scale)
    assert set(map(tuple, ownership.psc_verification_monthly_plan(spark, folder).collect())) == model.psc_verification_monthly(folder)
    assert _rounded(audits.request_wait_budget_plan(spark, folder).collect()) == model.request_wait_budget(folder)
    assert set(map(tuple, loads.contract_violation_report_plan(spark, folder).collect())) == model.contract_violation_report(folder)
    got = _rounded(history.snapshot_volume_anomaly_plan(spark, folder).collect())
    assert got == model.snapshot_volume_anomaly(folder, history.VOLUME_LOW, history.VOLUME_HIGH)
    got = {(*r[:8], tuple(r[8])) for r in search.search_harvest_plan(spark, folder).collect()}
    assert got == model.search_items(folder)
    assert set(map(tuple, loads.ingest_outcome_daily_plan(spark, folder).collect())) == model.ingest_outcome_daily(folder)
    assert set(map(tuple, loads.payload_key_mismatch_plan(spark, folder).collect())) == model.payload_key_mismatch(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_remaining_reads(spark, scale):
    import datetime as dt

    folder = data_dir(scale)
    at = dt.datetime.fromisoformat(history.STATUS_AS_OF).replace(tzinfo=dt.timezone.utc)
    got = {(r[0], r[1], r[2].replace(tzinfo=None), r[3]) for r in history.status_as_of_plan(spark, folder).collect()}
    assert got == {(c, i, t.replace(tzinfo=None), s) for c, i, t, s in model.status_as_of(folder, at)}
    assert set(map(tuple, history.status_transition_counts_plan(spark, folder).collect())) == model.status_transition_counts(folder)
    assert set(map(tuple, history.latest_sic_codes_plan(spark, folder).collect())) == model.latest_sic_codes(folder)
    assert set(map(tuple, history.stored_hash_audit_plan(spark, folder).collect())) == model.stored_hash_audit(folder)
    assert set(map(tuple, loads.refetch_key_list_plan(spark, folder).collect())) == model.refetch_key_list(folder)
    top, summary = model.search_summaries(folder, search.TOP_K)
    assert set(map(tuple, search.top_searched_companies_plan(spark, folder).collect())) == top
    assert set(map(tuple, search.search_query_summary_plan(spark, folder).collect())) == summary


@pytest.mark.parametrize("scale", SCALES)
def test_profile_staging(spark, scale):
    folder = data_dir(scale)
    got = {tuple(r[i] for i in (0, 1, 3, 4, 5, 6, 7, 8, 9, 10, 11)) for r in history.profile_staging_plan(spark, folder).collect()}
    assert got == model.profile_staging(folder)


@pytest.mark.parametrize("scale", SCALES)
def test_freshness_and_unfetched(spark, scale):
    import datetime as dt

    folder = data_dir(scale)
    as_of = dt.datetime.fromisoformat(history.FRESHNESS_AS_OF).replace(tzinfo=dt.timezone.utc)
    want = model.company_freshness(folder, as_of, dt.timedelta(days=30))

    def naive(t):
        return t.replace(tzinfo=None) if t is not None else None

    got = {(r[0], naive(r[1]), naive(r[2]), naive(r[3]), r[4]) for r in history.company_freshness_plan(spark, folder).collect()}
    assert got == {(c, naive(a), naive(b), naive(s), st) for c, a, b, s, st in want}
    got = {(r[0], r[1], naive(r[2])) for r in search.search_unfetched_companies_plan(spark, folder).collect()}
    assert got == {(c, n, naive(t)) for c, n, t in model.search_unfetched(folder)}
