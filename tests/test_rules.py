"""Hand-built rows for the rules the landed tables rarely or never exercise.

Every row here is made up for the tests, including the deliberately broken JSON bodies
and headers.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from snapshot_ledger.functions.json_text import inspect_text
from snapshot_ledger.operators import documents, history, ingest, quota, responses, search
from snapshot_ledger.operators.snapshots import (
    read_log,
    seed_log,
    snapshot_append,
    snapshot_dedup,
    snapshot_schema_ensure,
)
from snapshot_ledger.sources.key_files import key_list_scan
from snapshot_ledger.sources.tables import FETCH_ATTEMPTS, KEY_LINES, PROFILE_SNAPSHOTS, SEARCH_PAGES

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def attempt(attempt_id, company="00000001", no=1, status=200, body=None, t=0.0, key="k1", batch="b1", headers=None):
    return Row(
        attempt_id=attempt_id,
        batch_id=batch,
        company_number=company,
        attempt_no=no,
        api_key_id=key,
        url=f"/company/{company}",
        requested_at=at(t),
        responded_at=None if status is None else at(t + 0.1),
        landed_at=at(t + 1),
        http_status=status,
        headers=headers if headers is not None else ([] if status is not None else None),
        body=body,
    )


def attempts_df(spark, rows):
    return spark.createDataFrame(rows, FETCH_ATTEMPTS)


# --- JSON reading and digest ----------------------------------------------------------


def test_digest_ignores_key_order_and_white_space():
    a = inspect_text('{"b": [1, 2], "a": {"y": 1, "x": "caf\\u00e9"}}')
    b = inspect_text('{"a":{"x":"café","y":1},\n "b":[1,2]}')
    assert a[3] == b[3]
    canonical = '{"a": {"x": "caf\\u00e9", "y": 1}, "b": [1, 2]}'
    assert a[3] == hashlib.sha256(canonical.encode()).hexdigest()


def test_digest_keeps_array_order_null_and_number_spelling():
    def digest(text):
        return inspect_text(text)[3]

    assert digest('{"a": [1, 2]}') != digest('{"a": [2, 1]}')
    assert digest('{"a": null}') != digest("{}")
    assert digest('{"a": 1}') != digest('{"a": 1.0}')


def test_loader_json_rules():
    assert inspect_text('{"a": NaN, "b": Infinity}')[0]
    assert inspect_text('{"a": 1, "a": 2}')[2] == 1
    assert json.loads(inspect_text('{"a": 1, "a": 2}')[4]) == {"a": 2}
    for text in ['{"a": 1} trailing', "", "{bad", "<html></html>", None]:
        assert not inspect_text(text)[0]
    assert inspect_text('  [1, 2]  ')[1] == "array"


# --- contracts ------------------------------------------------------------------------


@pytest.mark.parametrize(
    "body,violations",
    [
        ('{"company_number": "01", "company_name": ""}', []),
        ('{"company_number": 1, "company_name": "A"}', ["company_number"]),
        ('{"company_name": "A"}', ["company_number"]),
        ('{"company_number": "01", "company_name": null}', ["company_name"]),
        ('{"company_number": "01", "company_name": "A", "company_status": 5, "type": null}', ["company_status"]),
        ('{"company_number": "01", "company_name": "A", "date_of_creation": "2023-02-30"}', ["date_of_creation"]),
        ('{"company_number": "01", "company_name": "A", "date_of_creation": "1985"}', ["date_of_creation"]),
        ('{"company_number": "01", "company_name": "A", "date_of_creation": "1985-06-17", "x": [1]}', []),
        ("[1, 2]", ["not_object"]),
        ('"text"', ["not_object"]),
    ],
)
def test_profile_contract(spark, body, violations):
    df = attempts_df(spark, [attempt(1, body=body)])
    row = documents.profile_contract(df).first()
    assert row.violations == violations
    assert row.valid == (not violations)


def test_search_item_contract(spark):
    items = [
        {"company_number": "01", "title": "A"},
        {"company_number": 1, "title": "A", "company_type": 3},
        "not an object",
    ]
    body = json.dumps({"items": items, "total_results": 3})
    pages = spark.createDataFrame([(1, "q", 0, 10, at(0), body)], SEARCH_PAGES)
    got = search.search_contract(search.page_cutoff_pages(pages)).orderBy("position").collect()
    assert [r.violations for r in got] == [[], ["company_number", "company_type"], ["not_object"]]


# --- retries and outcomes --------------------------------------------------------------


def test_retry_rule_and_outcomes(spark):
    profile = '{"company_number": "00000001", "company_name": "A"}'
    rows = [
        # 429 then 200: the 200 decides.
        attempt(1, "00000001", 1, 429, t=0),
        attempt(2, "00000001", 2, 200, profile, t=5),
        attempt(3, "00000001", 3, 500, t=9),
        # always 500 up to the limit of 3: retries exhausted.
        attempt(4, "00000002", 1, 500, t=0),
        attempt(5, "00000002", 2, 500, t=1),
        attempt(6, "00000002", 3, 500, t=2),
        # a stopped run: last attempt retriable below the limit.
        attempt(7, "00000003", 1, None, t=0),
        # a redirect with an empty body is malformed.
        attempt(8, "00000004", 1, 301, "", t=0),
        attempt(9, "00000005", 1, 404, t=0),
        attempt(10, "00000006", 1, 401, t=0),
        attempt(11, "00000007", 1, 422, t=0),
    ]
    keys = spark.createDataFrame(
        [("b1", "keys.txt", i + 1, line) for i, line in enumerate(
            ["00000001", " 00000002\t", "00000003", "00000004", "00000005", "00000006", "00000007", "", "00000008", "00000001"]
        )],
        KEY_LINES,
    )
    out = ingest.ingest_outcomes(key_list_scan(keys), attempts_df(spark, rows), max_attempts=3)
    got = {r.line_no: (r.outcome, r.error) for r in out.collect()}
    assert got == {
        1: ("ok", None),
        2: ("retries_exhausted", "retriable status 500 for /company/00000002"),
        3: ("incomplete", "incomplete"),
        4: ("malformed_json", "malformed_json"),
        5: ("not_found", "not_found"),
        6: ("auth_error", "authentication failed: /company/00000006"),
        7: ("api_error", "unexpected status 422 for /company/00000007"),
        9: ("not_fetched", "not_fetched"),
        10: ("ok", None),
    }
    summary = ingest.batch_summary(out).first()
    assert (summary.total, summary.succeeded, summary.failed) == (9, 2, False)


def test_all_failed_batch_fails_and_blank_batch_has_no_row(spark):
    keys = spark.createDataFrame(
        [("b1", "k", 1, "00000009"), ("b1", "k", 2, "00000010"), ("b2", "k", 1, "  "), ("b2", "k", 2, " ")], KEY_LINES
    )
    rows = [attempt(1, "00000009", 1, 404), attempt(2, "00000010", 1, 404)]
    summary = ingest.batch_summary(ingest.ingest_outcomes(key_list_scan(keys), attempts_df(spark, rows))).collect()
    assert [(r.batch_id, r.total, r.succeeded, r.failed) for r in summary] == [("b1", 2, 0, True)]


def test_retry_delay(spark):
    rows = [
        attempt(1, no=1, status=429, headers=[Row(name="Retry-After", value=" 5 ")]),
        attempt(2, no=2, status=503, headers=[Row(name="retry-after", value="Wed, 21 Oct 2026 07:28:00 GMT")]),
        attempt(3, no=3, status=429, headers=[Row(name="RETRY-AFTER", value="-3")]),
        attempt(4, no=4, status=429, headers=[Row(name="Retry-After", value="nan")]),
        attempt(5, no=1, status=None),
        attempt(6, no=5, status=500),
    ]
    got = {r.attempt_id: (r.retry_after, r.delay_low, r.delay_high) for r in responses.retry_delay(attempts_df(spark, rows)).collect()}
    assert got == {1: (5.0, 5.0, 5.0), 2: (None, 2.0, 3.0), 3: (-3.0, 0.0, 0.0), 4: (None, 8.0, 9.0), 5: (None, 1.0, 2.0)}


# --- quota and cooldown ----------------------------------------------------------------


def test_quota_window_law(spark):
    rows = [attempt(1, t=0), attempt(2, t=0), attempt(3, t=10), attempt(4, t=11), attempt(5, t=11)]
    got = {r.attempt_id: (r.window_count, r.over_quota) for r in quota.quota_window(attempts_df(spark, rows), 2, 10).collect()}
    assert got == {1: (1, False), 2: (2, False), 3: (1, False), 4: (2, False), 5: (3, True)}


def test_cooldown_is_carried_and_never_shortened(spark):
    def h(remain, reset):
        return [Row(name="X-Ratelimit-Remain", value=remain), Row(name="x-ratelimit-reset", value=reset)]

    epoch = T0.timestamp()
    rows = [
        attempt(1, t=40, headers=h("0", str(epoch + 100))),
        attempt(2, t=41, headers=h("0", str(epoch + 50))),
        attempt(3, t=60, headers=h("500", str(epoch + 1000))),
        attempt(4, t=120),
    ]
    got = {r.attempt_id: (r.cooldown_until, r.in_cooldown) for r in quota.cooldown_audit(attempts_df(spark, rows)).collect()}
    until = at(100).replace(tzinfo=None)
    assert got[1] == (None, False)
    assert got[2] == (until, True)
    assert got[3] == (until, True)
    assert got[4] == (until, False)


# --- snapshot log -----------------------------------------------------------------------


def snap(ident, company, t, payload, digest="auto"):
    value = hashlib.sha256(json.dumps(json.loads(payload), sort_keys=True).encode()).hexdigest()
    return Row(id=ident, company_number=company, fetched_at=at(t), http_status=200, payload=payload,
               payload_hash=value if digest == "auto" else digest)


def test_dedup_a_b_a_and_null_hash(spark):
    a, b = '{"company_status": "active"}', '{"company_status": "dissolved"}'
    stored = spark.createDataFrame([snap(1, "C1", 0, a, digest=None)], PROFILE_SNAPSHOTS)
    def digest(p):
        return hashlib.sha256(json.dumps(json.loads(p), sort_keys=True).encode()).hexdigest()

    candidates = spark.createDataFrame(
        [("b1", "C1", 10, at(10), 200, a, digest(a)), ("b1", "C1", 11, at(11), 200, b, digest(b)),
         ("b2", "C1", 12, at(12), 200, a, digest(a)), ("b2", "c1", 13, at(13), 200, a, digest(a))],
        "batch_id string, company_number string, attempt_id long, fetched_at timestamp, http_status int, payload string, payload_hash string",
    )
    kept = {(r.company_number, r.attempt_id) for r in snapshot_dedup(candidates, stored).collect()}
    assert kept == {("C1", 10), ("C1", 11), ("c1", 13)}


def test_append_is_idempotent_and_ids_grow(spark, workdir):
    log = f"{workdir}/log"
    seed_log(spark, spark.createDataFrame([snap(7, "C1", 0, '{"a": 1}')], PROFILE_SNAPSHOTS), log)
    digest = hashlib.sha256(b'{"a": 2}').hexdigest()
    rows = spark.createDataFrame(
        [("b1", "C1", 1, at(5), 200, '{"a":2}', digest)],
        "batch_id string, company_number string, attempt_id long, fetched_at timestamp, http_status int, payload string, payload_hash string",
    )
    first = snapshot_append(spark, rows, log).collect()
    assert len(first) == 1 and first[0].id > 7
    assert snapshot_append(spark, rows, log).count() == 0
    assert read_log(spark, log).count() == 2


def test_schema_ensure_creates_and_upgrades(spark, workdir):
    fresh = snapshot_schema_ensure(spark, f"{workdir}/new").collect()
    assert [(r.column_name, r.data_type, r.nullable) for r in fresh][-1] == ("payload_hash", "STRING", True)
    old = f"{workdir}/old/load_id=legacy"
    spark.createDataFrame([snap(1, "C1", 0, '{"a": 1}')], PROFILE_SNAPSHOTS).drop("payload_hash").write.parquet(old)
    upgraded = snapshot_schema_ensure(spark, f"{workdir}/old").collect()
    assert [r.column_name for r in upgraded] == ["id", "company_number", "fetched_at", "http_status", "payload", "payload_hash"]
    assert snapshot_schema_ensure(spark, f"{workdir}/old").count() == 6
    assert read_log(spark, f"{workdir}/old").filter(F.col("payload_hash").isNull()).count() == 1


def test_status_changes_ties_and_nulls(spark):
    rows = [
        snap(1, "C1", 0, '{"company_status": "active"}'),
        snap(2, "C1", 10, '{"company_status": "active"}'),
        snap(3, "C1", 10, '{"company_status": null}'),
        snap(4, "C1", 20, '{"other": 1}'),
        snap(5, "C1", 30, '{"company_status": "Active"}'),
    ]
    changes = history.status_changes(spark.createDataFrame(rows, PROFILE_SNAPSHOTS)).orderBy("id").collect()
    assert [(r.id, r.previous_status, r.status, r.is_first) for r in changes] == [
        (1, None, "active", True),
        (3, "active", None, False),
        (5, None, "Active", False),
    ]


# --- search paging -----------------------------------------------------------------------


def page(search_id, start, size, items, total=None, t=0.0, extra=None):
    body = {"items": [{"company_number": f"{start + i:08d}", "title": "T"} for i in range(items)]}
    if total is not None:
        body["total_results"] = total
    body.update(extra or {})
    return (search_id, "q", start, size, at(t), json.dumps(body))


def test_page_cutoff_rules(spark):
    pages = spark.createDataFrame(
        [
            page(1, 0, 2, 2, 5), page(1, 2, 2, 2, 5), page(1, 4, 2, 1, 5), page(1, 6, 2, 0),  # short page stops
            page(2, 0, 2, 2), page(2, 4, 2, 2),  # gap at 2: only the first page
            page(3, 0, 2, 2, 2), page(3, 2, 2, 2),  # total reached on page one
            page(4, 0, 2, 2), page(4, 1, 2, 2), page(4, 2, 2, 0),  # stray page at 1 is skipped
            page(5, 0, 2, 2, t=5), page(5, 0, 2, 1, t=1),  # re-landed: earliest copy counts (short, last)
        ],
        SEARCH_PAGES,
    )
    got = sorted((r.search_id, r.start_index, r.page_no, r.is_last) for r in search.page_cutoff(pages).collect())
    assert got == [
        (1, 0, 1, False), (1, 2, 2, False), (1, 4, 3, True),
        (2, 0, 1, False),
        (3, 0, 1, True),
        (4, 0, 1, False), (4, 2, 2, True),
        (5, 0, 1, True),
    ]


def test_native_digest_is_key_order_free(spark):
    rows = [attempt(1, body='{"b": 1, "a": [1, 2]}'), attempt(2, body='{"a":[1,2],"b":1}'), attempt(3, body="[1]")]
    got = {r.attempt_id: r.payload_hash for r in documents.payload_hash(attempts_df(spark, rows), mode="native").collect()}
    assert set(got) == {1, 2} and got[1] == got[2]


def test_whole_float_total_is_not_an_integer(spark):
    # Made-up pages: a total written as 5.0 is not a JSON integer, so it cannot stop paging.
    pages = spark.createDataFrame(
        [(9, "q", 0, 2, at(0), json.dumps({"items": [{"company_number": "1", "title": "T"}] * 2}).replace("]}", '], "total_results": 2.0}')),
         (9, "q", 2, 2, at(1), json.dumps({"items": []}))],
        SEARCH_PAGES,
    )
    got = sorted((r.start_index, r.total_results, r.is_last) for r in search.page_cutoff(pages).collect())
    assert got == [(0, None, False), (2, None, True)]
