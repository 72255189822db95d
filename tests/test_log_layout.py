"""The ordered log, its digest index and the switch to an upgraded log."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import plain_model as model
from snapshot_ledger.operators import log_layout as layout
from snapshot_ledger.operators.snapshots import LOG_COLUMNS, read_log, snapshot_append
from snapshot_ledger.plans import loads, storage
from snapshot_ledger.sources.tables import read_table
from table_folders import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale,max_rows", [("sf0.01", 60), ("sf0.01", 7), ("odd", 25)])
def test_files_hold_unbroken_stretches(spark, workdir, scale, max_rows):
    snapshots = read_table(spark, data_dir(scale), "profile_snapshots")
    files = sorted(map(tuple, layout.write_ordered_log(snapshots, workdir + "/log", max_rows).collect()))
    order = sorted(snapshots.select("company_number", "fetched_at", "id").collect(), key=lambda r: (r[0], -r[1].timestamp(), -r[2]))
    at = 0
    for number, (file_no, first_company, first_id, last_company, last_id, n) in enumerate(files, 1):
        assert file_no == number and 1 <= n <= max_rows
        assert (order[at][0], order[at][2]) == (first_company, first_id) and (order[at + n - 1][0], order[at + n - 1][2]) == (last_company, last_id)
        at += n
    assert at == len(order) and len(files) <= 2 * -(-len(order) // max_rows)
    assert Counter(map(tuple, read_log(spark, workdir + "/log").collect())) == Counter(map(tuple, snapshots.select(*LOG_COLUMNS).collect()))


def test_one_company_reads_few_files(spark, workdir):
    snapshots = read_table(spark, data_dir("sf0.01"), "profile_snapshots")
    files = layout.write_ordered_log(snapshots, workdir + "/log", 20).count()
    company = snapshots.groupBy("company_number").count().orderBy("count", "company_number").first().company_number
    assert files > 20 and len(layout.company_files(spark, workdir + "/log", company)) <= 2
    found = layout.company_history(spark, workdir + "/log", company)
    assert {r.id for r in found.collect()} == {r.id for r in snapshots.filter(F.col("company_number") == company).collect()}
    assert layout.company_history(spark, workdir + "/log", "").collect() == []


def test_empty_log(spark, workdir):
    empty = read_table(spark, data_dir("sf0.01"), "profile_snapshots").limit(0)
    assert layout.write_ordered_log(empty, workdir + "/log", 5).collect() == []
    assert layout.company_history(spark, workdir + "/log", "00000042").collect() == []


def test_indexed_append(spark, workdir):
    """Appends what an append without index would; a replay adds nothing; later loads count."""
    folder, path = data_dir("sf0.01"), workdir + "/log"
    snapshots, rows = read_table(spark, folder, "profile_snapshots"), loads.snapshot_project_plan(spark, folder)
    layout.write_ordered_log(snapshots, path, 100)
    layout.build_digest_index(spark, path, 8)
    half = rows.filter("attempt_id % 2 = 0")
    snapshot_append(spark, half, path)
    appended = layout.append_indexed(spark, rows, path)
    assert layout.append_indexed(spark, rows, path).isEmpty()
    expected = {(r.company_number, r.payload_hash) for r in loads.snapshot_dedup_plan(spark, folder).collect()}
    old = {r.id for r in snapshots.select("id").collect()}
    new = [r for r in read_log(spark, path).collect() if r.id not in old]
    assert len(new) == len(expected) and {(r.company_number, r.payload_hash) for r in new} == expected
    assert 0 < appended.count() < len(new) and len({r.id for r in new}) == len(new)


def test_append_does_not_shuffle_the_history(spark, workdir):
    folder, path = data_dir("sf0.01"), workdir + "/log"
    layout.write_ordered_log(read_table(spark, folder, "profile_snapshots"), path, 1000)
    layout.build_digest_index(spark, path, 8)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        candidates = spark.createDataFrame([("x", "y", 1, 1)], "company_number string, payload_hash string, fetched_at int, attempt_id int")
        text = plan_text(layout.unseen_versions(spark, candidates, path, 8))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    lines = text.splitlines()
    at = next(i for i, line in enumerate(lines) if "_digests" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above = []
    for line in reversed(lines[:at]):
        if depth(line) < depth(lines[at]) and (not above or depth(line) < depth(above[-1])):
            above.append(line)
    join = next(i for i, line in enumerate(above) if "SortMergeJoin" in line)
    assert not [line for line in above[:join] if "Exchange" in line]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upgrade_keeps_every_version_once(spark, workdir, scale):
    snapshots = read_table(spark, data_dir(scale), "profile_snapshots")
    groups = defaultdict(list)
    for r in snapshots.collect():
        _, doc = model.loads(r.payload)
        digest = model.digest(doc) if isinstance(doc, dict) else None
        groups[(r.company_number, digest, None if digest else r.id)].append(r)
    expected = set()
    for (company, digest, _), rows in groups.items():
        first = min(rows, key=lambda r: (r.fetched_at, r.id))
        expected.add((first.id, company, first.fetched_at, first.http_status, first.payload, digest, len(rows), max(r.fetched_at for r in rows)))
    found = layout.upgrade_log(spark, snapshots, workdir + "/log", 100, workdir + "/in-use")
    assert {tuple(r) for r in found.collect()} == expected
    again = layout.clean_versions(read_log(spark, workdir + "/log"))
    assert {tuple(r)[:6] for r in again.collect()} == {r[:6] for r in expected}
    assert layout.log_in_use(spark, workdir + "/in-use") == workdir + "/log"


def test_unfinished_publication_leaves_the_old_log(spark, workdir):
    pointer = workdir + "/in-use"
    assert layout.log_in_use(spark, pointer) is None
    layout.publish_log(spark, pointer, "old")
    # What a job leaves that was killed before its commit.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{pointer}/version=2")
    assert layout.log_in_use(spark, pointer) == "old"
    layout.publish_log(spark, pointer, "new")
    assert layout.log_in_use(spark, pointer) == "new"


def test_jobs(spark):
    folder = data_dir("sf0.001")
    n = read_table(spark, folder, "profile_snapshots").count()
    assert sum(r.row_count for r in storage.snapshot_log_layout_job(spark, folder, 50).collect()) == n
    assert sum(r.copies for r in storage.snapshot_log_upgrade_job(spark, folder).collect()) == n
