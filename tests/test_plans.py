"""Plan shape: filters reach the scan, scans read only needed columns, and the
metric path stays in the JVM (no Python evaluation)."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from allelescope import queries
from allelescope.operators.metrics import correlation_metrics


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_dataset_filter_and_column_pruning_reach_the_variant_scan(spark, sf001):
    plan = _plan(queries.variant_set_unfiltered(spark, sf001))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [In(dataset" in scan or "PushedFilters: [IsNotNull(dataset), In(dataset" in scan
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "annotation" not in read_schema and "var_rsid" not in read_schema


def test_metrics_plan_has_no_python_evaluation(spark, sf001):
    plan = _plan(queries.job_metrics(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan


def test_job_key_strings_stay_out_of_the_ranking_shuffles(spark, sf001):
    plan = _plan(queries.job_metrics(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert exchanges
    assert not any("accession" in line for line in exchanges if "job_pos" in line)


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from allelescope.functions.bounded import MAX_BROADCAST_BYTES, broadcast_if_small

    df = spark.range(10)
    assert broadcast_if_small(df) is not df
    assert broadcast_if_small(df, max_rows=9) is df
    # Ten rows that are each a tenth of the byte bound plus one byte are too wide.
    assert broadcast_if_small(df, row_bytes=MAX_BROADCAST_BYTES // 10 + 1) is df
    assert broadcast_if_small(df, row_bytes=MAX_BROADCAST_BYTES // 10) is not df


def test_no_task_holds_two_metrics_rankings_at_once(spark):
    """Each ranking pass is finished and saved, however many metrics a caller joins."""
    rows = spark.createDataFrame([(1, float(i), float(i % 3)) for i in range(9)], "g int, x double, y double")
    values, swapped = (correlation_metrics(df, ["g"], x="x", y="y") for df in (rows, rows.withColumn("x", -rows["x"])))
    assert "Window" not in _plan(values.join(swapped, "g"))
