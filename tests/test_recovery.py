"""Old log layouts, writes that were cut off, and odd values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from snapshot_ledger.operators.documents import profile_contract
from snapshot_ledger.operators.history import snapshot_field_changes
from snapshot_ledger.operators.ordered import next_row, time_bucket
from snapshot_ledger.operators.quota import cooldown_audit, duplicate_log_lines
from snapshot_ledger.operators.snapshots import LOG_COLUMNS, read_log, snapshot_append, snapshot_schema_ensure
from snapshot_ledger.streaming.attempts import write_epoch

NOON = datetime(2024, 1, 1, 12)
LOG = "id long, company_number string, fetched_at timestamp, http_status int, payload string, payload_hash string"


def test_plain_log_keeps_its_rows(spark, workdir):
    for columns in (LOG_COLUMNS, LOG_COLUMNS[:-1]):
        path = f"{workdir}/{len(columns)}"
        old = spark.createDataFrame([(1, "A", NOON, 200, "{}", "h1")], LOG).select(*columns)
        old.write.parquet(path)
        snapshot_schema_ensure(spark, path)
        assert read_log(spark, path).count() == 1
        new = spark.createDataFrame([(5, "B", NOON, 200, "{}", "h2", 7)], LOG + ", attempt_id long").drop("id")
        assert [snapshot_append(spark, new, path).count() for _ in range(2)] == [1, 0]
        assert sorted((r.id, r.company_number) for r in read_log(spark, path).collect()) == [(1, "A"), (2, "B")]


def test_cut_off_epoch_is_completed(spark, workdir):
    rows = spark.range(10).withColumn("tags", F.array("id"))
    # What a killed write can leave: some of the rows, but no marker of success.
    rows.filter("id < 4").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{workdir}/epoch=3")
    for _ in range(2):
        write_epoch(rows, workdir, 3)
        assert sorted(r.id for r in spark.read.parquet(workdir).collect()) == list(range(10))


def test_reset_header_beyond_time(spark):
    headers = [("x-ratelimit-remain", "0"), ("X-Ratelimit-Reset", "99999999999999999999")]
    kind = "attempt_id long, api_key_id string, requested_at timestamp, responded_at timestamp, headers array<struct<name:string,value:string>>"
    rows = spark.createDataFrame([(1, "k", NOON, NOON, headers), (2, "k", datetime(2024, 1, 3), None, None)], kind)
    found = {r.attempt_id: (r.until, r.in_cooldown) for r in cooldown_audit(rows).withColumn("until", F.year("cooldown_until")).drop("cooldown_until").collect()}
    assert found == {1: (None, False), 2: (9999, True)}


def test_next_row_across_buckets(spark):
    times = [datetime(2024, 1, d, h) for d in (1, 2, 5) for h in (3, 9, 9 + d)]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "at timestamp, n int").withColumn("key", F.lit("a"))
    found = next_row(rows, ["key"], ["at"], ["n"], time_bucket(F.col("at"))).orderBy("at").collect()
    assert [r.next_n for r in found] == [*range(1, 9), None]


def test_profile_with_odd_extra_fields_is_valid(spark):
    profile = '{"company_number": "1", "company_name": "A", "extra": %s}'
    extras = ["9" * 1500, "[" * 1500 + "]" * 1500, "NaN"]
    bodies = spark.createDataFrame([(i, profile % x) for i, x in enumerate(extras)], "attempt_id long, body string")
    assert [r.valid for r in profile_contract(bodies).collect()] == [True] * 3


def test_field_changes_compare_numbers_by_value(spark):
    big = 10**44
    payloads = ['{"a": 1e16, "b": %d, "c": "1.0"}' % big, '{"a": 10000000000000000, "b": %d, "c": "1"}' % (big + 1), '{"a": 1.0e16, "b": null}']
    rows = [(i, "A", NOON.replace(minute=i), 200, p, None) for i, p in enumerate(payloads)]
    found = snapshot_field_changes(spark.createDataFrame(rows, LOG)).collect()
    assert sorted((r.id, r.field, r.change) for r in found) == [(1, "b", "changed"), (1, "c", "changed"), (2, "b", "changed"), (2, "c", "removed")]


def test_copies_differing_by_a_null_header(spark):
    header = ("x", None)
    rows = [(1, []), (1, [None]), (2, [header]), (2, [header]), (3, None), (3, []), (4, [])]
    lines = spark.createDataFrame(rows, "attempt_id long, headers array<struct<name:string,value:string>>")
    assert {r.attempt_id: r.identical for r in duplicate_log_lines(lines).collect()} == {1: False, 2: True, 3: False}
