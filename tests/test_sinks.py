"""Versioned tables: later writes replace only their partitions, nothing is deleted.

The rows are made up for the tests.
"""

from __future__ import annotations

import os
import uuid

from allelescope.plans import sinks
from allelescope.session import run_folder

SCHEMA = "k BIGINT, v STRING, part STRING"


def _files(root: str) -> set[str]:
    return {os.path.join(d, n) for d, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


def test_partition_rewrites_replace_only_their_partitions_null_included(spark):
    path = os.path.join(run_folder(spark, "sinks_test"), uuid.uuid4().hex)
    first = [(1, "a1", "a"), (2, "a2", "a"), (3, "b1", "b"), (4, "n1", None), (5, "007", "007")]
    back = sinks.write_partitioned(spark.createDataFrame(first, SCHEMA), path, ["part"], spark)
    assert sorted(tuple(r) for r in back.collect()) == sorted(first)
    files = _files(path)

    # Rewrite partition "a" (now one row) and the null partition; "b" and "007" stay.
    second = [(9, "a9", "a"), (8, "n8", None)]
    back = sinks.write_partitioned(spark.createDataFrame(second, SCHEMA), path, ["part"], spark)
    want = [(3, "b1", "b"), (5, "007", "007"), *second]
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted(want, key=str)
    # Partition values keep their declared type: "007" is not read as 7.
    assert {r.part for r in back.collect()} == {"a", "b", None, "007"}
    assert files <= _files(path)


def test_whole_table_writes_replace_the_table(spark):
    path = os.path.join(run_folder(spark, "sinks_test"), uuid.uuid4().hex)
    sinks.write_table(spark.createDataFrame([(1, "x", "p"), (2, "y", "q")], SCHEMA), path, spark)
    back = sinks.write_table(spark.createDataFrame([(3, "z", "p")], SCHEMA), path, spark)
    assert [tuple(r) for r in back.collect()] == [(3, "z", "p")]
    empty = sinks.write_table(spark.createDataFrame([], SCHEMA), path, spark)
    assert empty.count() == 0
