"""Latest-version upserts into a bucketed, partitioned table.

The rows are made up for the tests.
"""

from __future__ import annotations

import os
import uuid

from allelescope.plans import sinks
from allelescope.session import run_folder
from allelescope.streaming import upsert

SCHEMA = "job STRING, k BIGINT, v DOUBLE, t BIGINT"


def _files(root: str) -> dict[str, set[str]]:
    """Data files per leaf folder."""
    out = {}
    for d, _, names in os.walk(root):
        parquet = {n for n in names if n.endswith(".parquet")}
        if parquet and os.path.basename(d) != sinks.COMMITS:
            out[os.path.relpath(d, root)] = parquet
    return out


def test_latest_version_wins_replays_change_nothing_and_nothing_is_rewritten(spark):
    table = os.path.join(run_folder(spark, "upsert_test"), uuid.uuid4().hex)
    first = [("007", k, float(k), 1) for k in range(40)] + [("j2", k, -float(k), 1) for k in range(10)]
    upsert.upsert_latest(spark.createDataFrame(first, SCHEMA), table, ["job", "k"], "t", ["job"], buckets=4)
    before = _files(table)
    assert {p.split(os.sep)[1] for p in before} == {"job=007", "job=j2"}
    assert all(p.split(os.sep)[2].startswith(upsert.BUCKET_COL + "=") for p in before)

    # One newer version of key 3 and one older (stale) version of key 5, plus a repeat.
    second = [("007", 3, 30.0, 2), ("007", 5, 50.0, 0), ("007", 3, 30.0, 2)]
    for _ in range(2):  # the second application is a replay
        upsert.upsert_latest(spark.createDataFrame(second, SCHEMA), table, ["job", "k"], "t", ["job"], buckets=4)

    got = sorted(tuple(r) for r in upsert.read_table(spark, table, SCHEMA, ["job"]).collect())
    want = {(j, k): (j, k, v, t) for j, k, v, t in first}
    want[("007", 3)] = ("007", 3, 30.0, 2)
    assert got == sorted(want.values())
    # Partition values keep their declared string type ("007" is not read as 7).
    assert {r.job for r in upsert.read_table(spark, table, SCHEMA, ["job"]).select("job").distinct().collect()} == {"007", "j2"}

    after = _files(table)
    # Nothing is deleted or rewritten: every earlier file is still there.
    assert all(before[p] <= after.get(p, set()) for p in before)
    # Each later batch wrote a new version holding only the buckets it touched.
    new = {p for p in after if p not in before}
    versions = {p.split(os.sep)[0] for p in new}
    assert len(versions) == 2
    for v in versions:
        leaves = {p for p in new if p.startswith(v + os.sep)}
        assert 1 <= len(leaves) <= 2 and all(os.sep + "job=007" + os.sep in p for p in leaves)


def test_one_task_writes_a_partition_unless_it_is_large(spark, monkeypatch):
    monkeypatch.setattr(upsert, "ROWS_PER_FILE", 100)
    table = os.path.join(run_folder(spark, "upsert_test"), uuid.uuid4().hex)
    rows = [(f"j{j}", k, 0.0, 1) for j in range(12) for k in range(500 if j == 0 else 50)]
    for _ in range(2):
        upsert.upsert_latest(spark.createDataFrame(rows, SCHEMA).repartition(8), table, ["job", "k"], "t", ["job"])
    files = {path: len(names) for path, names in _files(table).items()}
    assert len(files) == 24
    assert all((1 < n <= 5) if "job=j0" in path.split(os.sep) else n == 1 for path, n in files.items())
    assert sorted(tuple(r) for r in upsert.read_table(spark, table, SCHEMA, ["job"]).collect()) == sorted(rows)
