"""People in both registers: links by name, priorities and compliance over time."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same, duck
from snapshot_ledger.operators import identity
from snapshot_ledger.plans import identity as plans
from snapshot_ledger.plans import ownership, registers
from snapshot_ledger.sources.tables import OFFICER_RECORDS, PSC_RECORDS, read_table
from table_folders import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_links_and_priorities_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(plans.controller_identity_links_plan(spark, folder), duck(folder), plans.CONTROLLER_IDENTITY_LINKS_SQL)
    assert_same(plans.verification_priorities_plan(spark, folder), duck(folder), plans.VERIFICATION_PRIORITIES_SQL)


def test_name_words(spark):
    # Made-up names.
    names = ["O'NEIL, Zoë Ann", "zoë ann o neil", "Zoe Ann O'Neil", "Zoë O'Neil", "İlker ΣΑΣ", " 12 - ", "", None]
    frame = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    found = [r.words for r in frame.select("id", identity.name_words(frame.name).alias("words")).orderBy("id").collect()]
    assert found[0] == found[1] == ["ann", "neil", "o", "zoë"]
    assert found[2] == ["ann", "neil", "o", "zoe"] and found[3] == ["neil", "o", "zoë"]
    assert found[4] == ["i", "lker", "σας"]
    assert found[5:] == [[], [], None]


def plain_periods(pscs, officers) -> set[tuple]:
    """Compliance periods by replaying every fetch in turn."""
    low = dt.date.min
    versions = {}
    for register, rows in (("psc", pscs), ("officer", officers)):
        for r in rows:
            status = r.verification_status.strip().lower() if r.verification_status is not None else None
            ended = r.ceased_on if register == "psc" else r.resigned_on
            rank = [ended is not None, ended or low, status == "verified"]
            if register == "officer":
                rank += [(v is not None, v or type(v)()) for v in (r.officer_id, r.company_number, r.name, r.officer_role)]
            counts = ended is None and (register == "psc" or r.officer_role == "director")
            key = r.fetched_at, register, r[0]
            versions[key] = max(versions.get(key, ([], "")), (rank, (r.company_number, counts, status == "verified")), key=lambda v: v[0])
    standing, named, periods = {}, set(), {}
    moments = sorted({at for at, *_ in versions})
    by_time = {at: [] for at in moments}
    for (at, *record), (_, version) in versions.items():
        by_time[at].append((tuple(record), version))
    members = {}
    for at in moments:
        touched = set()
        for record, version in by_time[at]:
            if record in standing:
                members[standing[record][0]].discard(record)
                touched.add(standing[record][0])
            standing[record] = version
            members.setdefault(version[0], set()).add(record)
            touched.add(version[0])
        for company in touched:
            counted = [standing[r][2] for r in members[company] if standing[r][1]]
            state = "none" if not counted else "verified" if all(counted) else "open"
            history = periods.setdefault(company, [])
            if not history or history[-1][1] != state:
                history.append((at, state, len(counted), counted.count(False)))
    return {
        (company, start, after[0] if after else None, *rest)
        for company, history in periods.items()
        for (start, *rest), after in zip(history, [*history[1:], None])
    }


@pytest.mark.parametrize("scale", SCALES)
def test_compliance_periods(spark, scale):
    folder = data_dir(scale)
    found = plans.identity_compliance_periods_plan(spark, folder).collect()
    pscs, officers = (read_table(spark, folder, name) for name in ("psc_records", "officer_records"))
    assert len(found) == len({(r.company_number, r.valid_from) for r in found})
    assert {tuple(r) for r in found} == plain_periods(pscs.collect(), officers.collect())
    waiting = {
        r.company_number
        for direct in (ownership.psc_unverified_direct_plan(spark, folder), registers.director_unverified_direct_plan(spark, folder))
        for r in direct.filter("unverified > 0").collect()
    }
    assert {r.company_number for r in found if r.valid_to is None and r.state == "open"} == waiting


def test_a_record_that_changes_company(spark):
    # Made-up records: one statement moves from company A to B, then ends.
    at = [dt.datetime(2025, m, 1) for m in (1, 2, 6)]
    base = {"psc_id": 1, "kind": identity.INDIVIDUAL, "name": "X", "notified_on": dt.date(2020, 1, 1), "verification_status": " Verified"}
    rows = [base | {"company_number": "A", "fetched_at": at[0]}, base | {"company_number": "B", "fetched_at": at[1]}]
    rows += [base | {"company_number": "B", "fetched_at": at[2], "ceased_on": dt.date(2025, 5, 1)}] * 2
    pscs = spark.createDataFrame([tuple(r.get(f) for f in PSC_RECORDS.names) for r in rows], PSC_RECORDS)
    none = spark.createDataFrame([], OFFICER_RECORDS)
    found = {tuple(r) for r in identity.identity_compliance_periods(pscs, none).collect()}
    assert found == {
        ("A", at[0], at[1], "verified", 1, 0),
        ("A", at[1], None, "none", 0, 0),
        ("B", at[1], at[2], "verified", 1, 0),
        ("B", at[2], None, "none", 0, 0),
    }
    assert identity.identity_compliance_periods(pscs.limit(0), none).collect() == []
