"""Result-record collection, pending jobs and reports on small hand-built records."""

from __future__ import annotations

import datetime as dt
import math

from allelescope.operators import jobs as J
from allelescope.operators import reports as R
from allelescope.operators import results as RR

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _record(stem, status="success", ps=0.5, extra="", drop=None, nan=False):
    metric = "NaN" if nan else str(ps)
    fields = {
        "dataset": '"d"', "model": '"' + stem.split("__")[1] + '"', "accession": '"ACC1"', "assay": '"ATAC"',
        "n_variants_scored": "10", "spearman_signed": metric, "spearman_unsigned": metric,
        "pearson_signed": metric if status == "success" else "null", "pearson_unsigned": metric,
        "wall_time_seconds": "1.5", "status": f'"{status}"',
        "error_message": '"ValueError: broken"' if status == "error" else "null",
        "started_utc": '"2026-03-02T12:00:00+00:00"',
    }
    if drop:
        fields.pop(drop)
    body = ",\n".join(f'  "{k}": {v}' for k, v in fields.items())
    return "{\n" + body + extra + "\n}"


# Made-up result files for the test: good, NaN metrics, an extra and a missing key,
# an error record, a cut-off file and an empty file; the seventh job has no file.
STEMS = [f"d__m{i}__ACC1__ATAC" for i in range(7)]
CONTENTS = [
    _record(STEMS[0], ps=0.7),
    _record(STEMS[1], nan=True),
    _record(STEMS[2], ps=0.2, extra=',\n  "peak_mem_gb": 3.5', drop="wall_time_seconds"),
    _record(STEMS[3], status="error"),
    _record(STEMS[4])[:40],
    "   \n",
]


def _records(spark):
    rows = [(i, "r1", STEMS[i] + ".result.json", T0 + dt.timedelta(minutes=i), c) for i, c in enumerate(CONTENTS)]
    # an older version of the first file, replaced by the row above
    rows.append((99, "r1", STEMS[0] + ".result.json", T0 - dt.timedelta(days=1), "{}"))
    return spark.createDataFrame(rows, "record_id long, run_id string, file_name string, modified_at timestamp, content string")


def _manifest(spark):
    rows = [("r1", i, f"job_{i}", "d", f"m{i}", "ACC1", "ATAC", s) for i, s in enumerate(STEMS)]
    return spark.createDataFrame(
        rows, "run_id string, manifest_pos int, job_id string, dataset string, model string, accession string, assay string, stem string"
    )


def test_collection_counts_pending_and_errors(spark):
    current = RR.current_result_records(_records(spark))
    results = RR.parse_result_records(current)
    assert results.count() == 4
    assert results.columns[-1] == "peak_mem_gb"
    rows = {r.file_name: r for r in results.collect()}
    assert math.isnan(rows[STEMS[1] + ".result.json"].pearson_signed)
    assert rows[STEMS[0] + ".result.json"].pearson_signed == 0.7
    bad = {r.file_name: r.reason for r in RR.unreadable_records(current).collect()}
    assert bad == {STEMS[4] + ".result.json": "malformed", STEMS[5] + ".result.json": "empty"}
    counts = RR.status_counts(results).collect()[0]
    assert (counts.n_total, counts.n_success, counts.n_error) == (4, 3, 1)
    pending = RR.pending_jobs(_manifest(spark), results)
    assert sorted(r.manifest_pos for r in pending.collect()) == [4, 5, 6]
    preview = RR.pending_preview(pending).collect()[0]
    assert preview.n_pending == 3 and preview.first_stems == STEMS[4:7]
    errors = RR.errored_jobs(results).collect()
    assert [(e.stem, e.error_message) for e in errors] == [(STEMS[3], "ValueError: broken")]
    report = {r.model: r for r in RR.metrics_report(results).collect()}
    assert report["m0"].pearson_signed == "0.700" and report["m1"].pearson_signed == "NaN"


def test_leaderboard_drops_undefined_and_failed_rows(spark):
    results = RR.parse_result_records(RR.current_result_records(_records(spark)))
    subsets = spark.createDataFrame(
        [("all", "All", ["d"], ["ACC1"], None)], "subset string, title string, datasets array<string>, accessions array<string>, models array<string>"
    )
    conv = spark.createDataFrame(
        [("m0", 0, "many_tracks", "Model Zero", "#000000", 1, "w", 100, None)],
        "model string, model_pos int, kind string, display_name string, color string, batch_cap int, weights_dir string, window_length int, bin_size int",
    )
    members = R.subset_members(subsets, results)
    assert members.count() == 4
    board = R.leaderboard(members, conv).orderBy("rank").collect()
    assert [(b.rank, b.model, b.label) for b in board] == [(1, "m0", "Model Zero ACC1 (ATAC)"), (2, "m2", "m2 ACC1 (ATAC)")]


def test_job_matrix_keeps_first_entry_and_joins_assays(spark):
    plan = spark.createDataFrame(
        [(1, "d", 0, "m", "a", None, None, None), (2, "d", 1, "m", "a", "", "k", 3), (3, "d", 2, "m", "b", "ATAC", None, None)],
        "entry_id int, dataset string, plan_pos int, model string, accession string, assay string, kind string, batch_size int",
    )
    jobs = J.job_matrix(plan).orderBy("job_pos").collect()
    assert [(j.job_pos, j.stem) for j in jobs] == [(0, "d__m__a__NA"), (1, "d__m__b__ATAC")]
