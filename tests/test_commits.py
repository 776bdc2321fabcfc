"""Tables stay whole through failed, half-finished and empty writes; result files are read strictly.

The rows and file contents are made up for the tests, broken ones included.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from allelescope.operators import results as RR
from allelescope.plans import sinks
from allelescope.session import run_folder
from allelescope.streaming import upsert

SCHEMA = "job STRING, k BIGINT, v DOUBLE, t BIGINT"


def _path(spark) -> str:
    return os.path.join(run_folder(spark, "commit_test"), uuid.uuid4().hex)


def test_failed_write_leaves_the_old_rows(spark):
    path, rows = _path(spark), spark.createDataFrame([("a", k, 1.0, 1) for k in range(5)], SCHEMA)
    sinks.write_table(rows, path, spark)
    broken = rows.withColumn("v", F.when(F.col("k") >= 0, F.raise_error(F.lit("made-up failure"))).cast("double"))
    with pytest.raises(Exception, match="made-up failure"):
        sinks.write_table(broken, path, spark)
    assert sinks.read_current(spark, path, rows.schema, []).count() == 5


def test_replay_after_a_half_finished_batch_gives_the_full_table(spark):
    path, rows = _path(spark), [("a", k, 1.0, 1) for k in range(40)]
    upsert.upsert_latest(spark.createDataFrame(rows, SCHEMA), path, ["job", "k"], "t", ["job"])
    # A version folder with some of a batch's rows, whose commit was never written.
    half = spark.createDataFrame([("a", 3, 2.0, 2)], SCHEMA).withColumn(upsert.BUCKET_COL, F.lit(0))
    half.write.partitionBy("job", upsert.BUCKET_COL).parquet(f"{path}/{sinks.VERSION_COL}={sinks.new_version()}")
    assert upsert.read_table(spark, path, SCHEMA, ["job"]).count() == 40
    upsert.upsert_latest(spark.createDataFrame([("a", 3, 2.0, 2), ("a", 4, 2.0, 2)], SCHEMA), path, ["job", "k"], "t", ["job"])
    got = upsert.read_table(spark, path, SCHEMA, ["job"])
    assert (got.count(), got.where("v = 2").count()) == (40, 2)


def test_rerun_without_rows_empties_only_its_own_partition(spark):
    path = _path(spark)
    rows = spark.createDataFrame([("a", 1, 1.0, 1), ("b", 1, 1.0, 1)], SCHEMA)
    sinks.write_partitioned(rows, path, ["job"], spark)
    back = sinks.write_partitioned(rows.where("false"), path, ["job"], spark, replaces=rows.where("job = 'a'"))
    assert [r.job for r in back.collect()] == ["b"]


def test_only_one_complete_object_is_readable(spark):
    contents = ['{"status":"success"}', ' {"status":"success"} \n', '{"status":"success"} xyz', '{"a":1}{"a":2}', '{"a":1', "", None]
    rows = spark.createDataFrame([(c,) for c in contents], "content string")
    assert [r[0] for r in rows.select(RR.parsed_content(F.col("content")).isNotNull()).collect()] == [True, True] + [False] * 5


def test_any_extra_key_gets_a_column(spark):
    extra = ",".join(f'"x{i}":{i}' for i in range(1001))
    content = '{"status":"success","Status":"other","run_id":"inner","loss":NaN,' + extra + "}"
    row = RR.parse_result_records(spark.createDataFrame([("r", "f", content)], "run_id string, file_name string, content string")).first()
    assert (row["run_id"], row["status"], row["extra_Status"], row["extra_run_id"], row["loss"], row["x1000"]) == ("r", "success", "other", "inner", "NaN", "1000")
