"""Bootstrap intervals against a brute-force bootstrap over the same weights.

The rows are made up for the tests. The weights are read back from Spark, every
replicate sample is rebuilt in Python by copying each line ``w`` times, and its
correlations come from ``statistics.correlation``; the intervals are NumPy's linear
percentiles over the replicates where a correlation is defined.
"""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pyarrow as pa

from allelescope.operators import bootstrap as B

NAN = float("nan")


def _corr(xs, ys, method):
    if len(xs) < 3 or len(set(xs)) < 2 or len(set(ys)) < 2:
        return NAN
    return statistics.correlation(xs, ys, method=method)


def test_intervals_equal_brute_force_bootstrap(spark):
    rng = random.Random(7)
    rows = []
    for job in range(3):
        for row_id in range(12 + 4 * job):
            x = round(rng.gauss(0, 1), 1)  # rounded, so ties occur
            y = round(0.6 * x + rng.gauss(0, 1), 1)
            rows.append((job, row_id, x, y))
    rows += [(0, 100, None, 1.0), (1, 101, NAN, 0.5), (2, 102, 0.3, None)]
    # A job with two lines: its correlations are never defined.
    rows += [(3, 0, 0.1, 0.2), (3, 1, 0.4, 0.3)]
    scores = spark.createDataFrame(rows, "job_pos int, row_id long, logfc double, effect_size double")
    jobs = spark.createDataFrame(
        [(j, "d", f"m{j}", "a", "NA") for j in range(4)], "job_pos int, dataset string, model string, accession string, assay string"
    )
    n_rep, level, seed = 15, 0.8, 3
    got = {r.model: r for r in B.correlation_intervals(scores, jobs, n_rep, level, seed).collect()}

    weights = {
        (r.row_id, r.b): r.w
        for r in B.bootstrap_weights(scores.select("row_id").distinct(), n_rep, seed).collect()
    }
    for job in range(4):
        lines = [(rid, x, y) for j, rid, x, y in rows if j == job]
        spear, pear, present = [], [], 0
        for b in range(n_rep):
            sample = [(x, y) for rid, x, y in lines for _ in range(weights[(rid, b)])]
            present += bool(sample)
            valid = [(x, y) for x, y in sample if x is not None and y is not None and not math.isnan(x) and not math.isnan(y)]
            xs, ys = [x for x, _ in valid], [y for _, y in valid]
            spear.append(_corr(xs, ys, "ranked"))
            pear.append(_corr(xs, ys, "linear"))
        r = got[f"m{job}"]
        assert r.n_replicates == present
        for name, vals in (("spearman_signed", spear), ("pearson_signed", pear)):
            defined = [v for v in vals if not math.isnan(v)]
            assert getattr(r, f"n_{name.split('_')[0]}_defined") == len(defined)
            if defined:
                lo, hi = np.percentile(defined, [100 * (1 - level) / 2, 100 * (1 + level) / 2])
                assert abs(getattr(r, f"{name}_low") - lo) <= 1e-9
                assert abs(getattr(r, f"{name}_high") - hi) <= 1e-9
            else:
                assert getattr(r, f"{name}_low") is None and getattr(r, f"{name}_high") is None


def test_weights_follow_poisson_one(spark):
    n_lines, n_rep = 4000, 25
    w = B.bootstrap_weights(spark.range(n_lines).withColumnRenamed("id", "row_id"), n_rep, seed=11)
    counts = {r.w: r["count"] for r in w.groupBy("w").count().collect()}
    total = n_lines * n_rep
    for k in range(4):
        expected = math.exp(-1) / math.factorial(k)
        assert abs(counts.get(k, 0) / total - expected) < 0.01, k
    mean = sum(k * c for k, c in counts.items()) / total
    assert abs(mean - 1.0) < 0.02
    # The same seed draws the same weights; another seed draws others.
    again = B.bootstrap_weights(spark.range(50).withColumnRenamed("id", "row_id"), 3, seed=11)
    other = B.bootstrap_weights(spark.range(50).withColumnRenamed("id", "row_id"), 3, seed=12)
    first = sorted(tuple(r) for r in w.where("row_id < 50 AND b < 3").collect())
    assert first == sorted(tuple(r) for r in again.collect())
    assert first != sorted(tuple(r) for r in other.collect())


def test_drawn_weights_are_those_of_the_copied_rows(spark):
    keys = [0, 1, -5, 2**40, None]
    rows = spark.createDataFrame([(k,) for k in keys], "row_id long")
    want = {(r.row_id, r.b): r.w for r in B.bootstrap_weights(rows, 40, seed=3).collect()}
    column = pa.chunked_array([pa.array(keys, pa.int64())])
    assert {(k, b): w for b in range(40) for k, w in zip(keys, B.drawn_weights(column, b, 3))} == want


def test_jobs_of_any_size_get_the_same_replicates(spark):
    """Weighted pairs of one task, and copied rows that many tasks rank."""
    rng = random.Random(5)
    rows = [(job, i, float(rng.randint(-4, 4)), rng.gauss(0, 1)) for job, n in ((0, 30), (1, 8), (2, 2)) for i in range(n)]
    rows += [(0, 40, math.inf, 1.0), (0, None, 2.0, 0.5), (1, 41, None, 1.0), (1, 42, NAN, 1.0)]
    scores = spark.createDataFrame(rows, "job_pos int, row_id long, logfc double, effect_size double")
    small, large, mixed = (
        {(r.job_pos, r.b): r[2:] for r in B.replicate_metrics(scores, 12, 3, rows_per_job=most).collect()} for most in (100, 0, 10)
    )
    assert small.keys() == large.keys() == mixed.keys()
    for key, values in small.items():
        np.testing.assert_allclose(values, large[key], atol=1e-9)
        np.testing.assert_allclose(values, mixed[key], atol=1e-9)
