"""Officers, company lists and control reach, against SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import defaultdict

import pytest

import plain_model as model
from compare import assert_same, duck
from snapshot_ledger.operators.data_tests import data_test_report
from snapshot_ledger.operators.feeds import company_list_items
from snapshot_ledger.operators.ownership import unverified_control_reach
from snapshot_ledger.plans import ownership, registers
from snapshot_ledger.sources.tables import read_table
from table_folders import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_officers(spark, scale):
    folder = data_dir(scale)
    assert_same(registers.officer_current_plan(spark, folder), duck(folder), registers.OFFICER_CURRENT_SQL)
    assert_same(registers.director_unverified_direct_plan(spark, folder), duck(folder), registers.DIRECTOR_UNVERIFIED_DIRECT_SQL)


# --- company lists ---------------------------------------------------------------------

FIELDS = {
    "officers": ("total_results", "name", "officer_role", "appointed_on", "resigned_on", ["name", "officer_role"], []),
    "persons-with-significant-control": ("total_results", "name", "kind", "notified_on", "ceased_on", ["name", "kind"], ["natures_of_control"]),
    "filing-history": ("total_count", "transaction_id", "type", "date", None, ["transaction_id", "type", "date"], []),
}


def text(value):
    return value if isinstance(value, str) else None


def day(value):
    try:
        return dt.date.fromisoformat(value) if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value) else None
    except ValueError:
        return None


def broken_fields(item, endpoint) -> tuple:
    _, _, _, start, end, required, lists = FIELDS[endpoint]
    if not isinstance(item, dict):
        return ("not_object",)
    wrong = [f for f in required if not isinstance(item.get(f), str)]
    wrong += [f for f in (start, end) if f and item.get(f) is not None and day(item[f]) is None]
    wrong += [f for f in lists if item.get(f) is not None and not isinstance(item[f], list)]
    return tuple(dict.fromkeys(wrong))


def expected_lists(rows) -> set[tuple]:
    """(reading, start_index, position, label, started_on, violations) of every result row."""
    readings, found = defaultdict(dict), set()
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.body)):
        readings[(r.endpoint, r.company_number, r.list_id)].setdefault(r.start_index, r)
    for key, pages in readings.items():
        total_name, label, _, start, *_ = FIELDS[key[0]]
        read = {}
        for at, page in pages.items():
            parsed, doc = model.loads(page.body)
            problem = "malformed_json" if not parsed else "not_object" if not isinstance(doc, dict) else None
            items = doc.get("items", []) if not problem else []
            if not isinstance(items, list):
                problem, items = "items_not_array", []
            total = doc.get(total_name) if not problem or problem == "items_not_array" else None
            total = total if type(total) is int else None
            last = len(items) < page.page_size or not items or (total is not None and at + len(items) >= total)
            read[at] = (problem, items, last)
            if problem:
                found.add((*key, at, None, None, None, (problem,)))
        at, kept = 0, set()
        while at in read:
            kept.add(at)
            if read[at][2]:
                break
            at += len(read[at][1])
        else:
            found.add((*key, at, None, None, None, ("missing_page",)))
        for at, (problem, items, _) in read.items():
            if at not in kept and items:
                found.add((*key, at, None, None, None, ("unreachable",)))
            for i, item in enumerate(items if at in kept else []):
                fields = item if isinstance(item, dict) else {}
                found.add((*key, at, at + i, text(fields.get(label)), day(fields.get(start)), broken_fields(item, key[0])))
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_every_page_gives_items_or_violations(spark, scale):
    pages = read_table(spark, data_dir(scale), "endpoint_pages").collect()
    rows = registers.officer_filing_feeds_plan(spark, data_dir(scale)).collect()
    found = [(r.endpoint, r.company_number, r.list_id, r.start_index, r.position, r.label, r.started_on, tuple(r.violations)) for r in rows]
    assert set(found) == expected_lists(pages) and len(found) == len(set(found))


def test_new_versions(spark):
    """Made-up lists: the same content again, in any key order, is no new version."""
    def page(list_id, day, *items, endpoint="officers"):
        return (list_id, "1", endpoint, 0, 10, dt.datetime(2026, 1, day), json.dumps({"items": list(items)}))

    one = {"name": "A", "officer_role": "director", "links": {"self": "/a"}}
    turned = dict(reversed(one.items()))
    rows = [page(1, 1, one), page(2, 2, turned, {**one, "name": "B"}), page(3, 3, one), page(4, 4, endpoint="charges")]
    pages = spark.createDataFrame(rows, "list_id long, company_number string, endpoint string, start_index long, page_size int, fetched_at timestamp, body string")
    found = company_list_items(pages).collect()
    assert sorted((r.list_id, r.label, r.new_version) for r in found if r.label) == [(1, "A", True), (2, "A", False), (2, "B", True), (3, "A", False)]
    assert [r.violations for r in found if r.list_id == 4] == [["unknown_endpoint"]]
    assert company_list_items(pages.limit(0)).collect() == []


# --- control reach ---------------------------------------------------------------------


def reach(edges: set[tuple], unverified: dict[str, int]) -> set[tuple]:
    owned = defaultdict(set)
    for company, owner in edges:
        owned[owner].add(company)
    rows = set()
    for source, n in unverified.items():
        seen, frontier, depth = {source}, {source}, 0
        while frontier := {c for o in frontier for c in owned[o]} - seen:
            seen |= frontier
            depth += 1
        rows.add((source, n, len(seen) - 1, depth))
    return rows


@pytest.mark.parametrize("nodes,links", [(30, 45), (80, 70)])
def test_reach_on_random_graphs_with_loops(spark, nodes, links):
    pick = random.Random(nodes)
    edges = {(f"c{pick.randrange(nodes)}", f"c{pick.randrange(nodes)}") for _ in range(links)} | {("x", "x")}
    unverified = {f"c{i}": pick.randrange(3) for i in range(0, nodes, 2)} | {"x": 1, "alone": 2}
    direct = spark.createDataFrame(list(unverified.items()), "company_number string, unverified long")
    found = unverified_control_reach(spark.createDataFrame(list(edges), "company_number string, owner_key string"), direct)
    assert {tuple(r) for r in found.collect()} == reach(edges, {c: n for c, n in unverified.items() if n})


@pytest.mark.parametrize("scale", SCALES)
def test_reach_of_the_register(spark, scale):
    folder = data_dir(scale)
    edges, unverified, _ = model.psc_graph(folder)
    rows = {tuple(r) for r in ownership.unverified_control_reach_plan(spark, folder).collect()}
    pairs = {(company, owner) for company, owners in edges.items() for owner in owners}
    assert {(r[0], *r[2:]) for r in rows} == {(r[0], *r[2:]) for r in reach(pairs, dict.fromkeys(unverified, 1))}


# --- data tests ------------------------------------------------------------------------


def test_data_tests_agree_with_the_audits(spark):
    for scale in SCALES:
        folder = data_dir(scale)
        found = {r.test: (r.checked, r.failures) for r in registers.data_test_report_plan(spark, folder).collect()}
        snapshots = model.table(folder, "profile_snapshots")
        hashed = [(r["company_number"], r["payload_hash"], model.loads(r["payload"])) for r in snapshots if r["payload_hash"] is not None]
        docs = [model.loads(r["payload"]) for r in snapshots]
        attempts = {r["attempt_id"]: r for r in model.table(folder, "fetch_attempts")}.values()
        requests = {(r["batch_id"], r["company_number"]) for r in attempts}
        listed = {(r["batch_id"], r["company_number"]) for r in model.key_lines(folder)}
        keys = {r["api_key_id"] for r in model.table(folder, "api_keys")}
        late = lambda rows, start, end: (len(rows), sum(r[start] is not None and r[end] is not None and r[end] < r[start] for r in rows))
        assert found == {
            "snapshot_version_unique": (len(hashed), len(hashed) - len({h[:2] for h in hashed})),
            "snapshot_digest": (len(hashed), sum(not (parsed and isinstance(doc, dict)) or model.digest(doc) != digest for _, digest, (parsed, doc) in hashed)),
            "snapshot_contract": (len(docs), sum(not parsed or bool(model.violations(doc)) for parsed, doc in docs)),
            "request_listed": (len(requests), len(requests - listed)),
            "attempt_api_key": (len(attempts), sum(r["api_key_id"] not in keys for r in attempts)),
            "psc_dates": late(model.table(folder, "psc_records"), "notified_on", "ceased_on"),
            "officer_dates": late(model.table(folder, "officer_records"), "appointed_on", "resigned_on"),
        }


def test_empty_tables_pass(spark):
    folder = data_dir("sf0.001")
    names = ["profile_snapshots", "fetch_attempts", "key_lines", "api_keys", "psc_records", "officer_records"]
    rows = data_test_report(*[read_table(spark, folder, name).limit(0) for name in names]).collect()
    assert len(rows) == 7 and all((r.checked, r.failures, r.passed) == (0, 0, True) for r in rows)
