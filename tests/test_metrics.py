"""Correlation metrics and mean ranks on small hand-built cases.

Expected values come from Python's ``statistics.correlation`` (with
``method="ranked"`` for Spearman), an implementation independent of Spark.
"""

from __future__ import annotations

import math
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from allelescope.operators import metrics as M

NAN = float("nan")

CASES = {
    "plain": ([0.5, -1.2, 0.3, 2, -0.7], [0.4, -0.9, -0.1, 1.1, 0.2], (0.9, 0.9, 0.882328, 0.929984)),
    "swapped": ([-0.5, 1.2, -0.3, -2, 0.7], [0.4, -0.9, -0.1, 1.1, 0.2], (-0.9, 0.9, -0.882328, 0.929984)),
    "ties": ([1, 1, 1, 2, -2, 3], [1, 2, 2, 3, -1, -3], (0.030802, 0.516398, 0.0, 0.547723)),
    "masked": ([1, 2, NAN, 4, 3], [2, 1, 7, 5, None], (0.5, 0.5, 0.838628, 0.838628)),
    "flat magnitude": ([1, -1, 1, -1], [2, -1, 3, -4], (0.894427, NAN, 0.912871, NAN)),
    "constant": ([1, 1, 1], [2, 3, 4], (NAN, NAN, NAN, NAN)),
    "too few": ([1, 2, NAN], [2, 3, 4], (NAN, NAN, NAN, NAN)),
}


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, row_id long, logfc double, effect_size double")


def _rows(name, xs, ys, start=0):
    return [(name, start + i, None if x is None else float(x), None if y is None else float(y)) for i, (x, y) in enumerate(zip(xs, ys))]


def _close(a, b, tol=1e-6):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol


@pytest.mark.parametrize("rows_per_bucket", [M.ROWS_PER_BUCKET, 2])
def test_metric_goldens(spark, rows_per_bucket):
    rows = []
    for name, (xs, ys, _) in CASES.items():
        rows += _rows(name, xs, ys, start=len(rows))
    got = {r.g: r for r in M.correlation_metrics(_frame(spark, rows), ["g"], rows_per_bucket=rows_per_bucket).collect()}
    for name, (xs, _, want) in CASES.items():
        r = got[name]
        assert r.n_variants_scored == len(xs)
        for metric, w in zip(M.METRIC_COLUMNS, want):
            assert _close(getattr(r, metric), w), (name, metric, getattr(r, metric), w)


def test_pearson_and_spearman_parts_agree_with_full_metrics(spark):
    rows = []
    for name, (xs, ys, _) in CASES.items():
        rows += _rows(name, xs, ys, start=len(rows))
    df = _frame(spark, rows)
    full = {r.g: r for r in M.correlation_metrics(df, ["g"]).collect()}
    p = {r.g: r for r in M.pearson_metrics(df, ["g"]).collect()}
    s = {r.g: r for r in M.spearman_metrics(df, ["g"]).collect()}
    su = {r.g: r for r in M.spearman_metrics(df, ["g"], unsigned=True).collect()}
    for g, r in full.items():
        assert p[g].n_valid == r.n_valid == s[g].n_valid
        assert _close(p[g].pearson_signed, r.pearson_signed)
        assert _close(p[g].pearson_unsigned, r.pearson_unsigned)
        assert _close(s[g].spearman_signed, r.spearman_signed)
        assert _close(su[g].spearman_unsigned, r.spearman_unsigned)


def _mean_ranks(values):
    order = sorted(values)
    out = []
    for v in values:
        lo = order.index(v)
        hi = len(order) - order[::-1].index(v)
        out.append((lo + 1 + hi) / 2)
    return out


def test_average_rank_ties_and_infinities(spark):
    # made-up values with ties, infinities and invalid rows
    xs = [3.0, 1.0, 1.0, float("inf"), float("-inf"), NAN, 2.0, None]
    ys = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, None, 6.0]
    df = _frame(spark, _rows("a", xs, ys))
    got = {r.row_id: (r.rank_logfc, r.rank_effect) for r in M.average_ranks(df, ["g"], ["row_id"]).collect()}
    valid = [i for i, (x, y) in enumerate(zip(xs, ys)) if x is not None and y is not None and not math.isnan(x) and not math.isnan(y)]
    rx = _mean_ranks([xs[i] for i in valid])
    ry = _mean_ranks([ys[i] for i in valid])
    for k, i in enumerate(valid):
        assert got[i] == (rx[k], ry[k])
    for i in set(range(len(xs))) - set(valid):
        assert got[i] == (None, None)


values = st.lists(
    st.tuples(st.integers(-5, 5), st.integers(-5, 5)), min_size=0, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(values)
def test_bucketed_ranks_equal_window_ranks(spark, pairs):
    rows = [("g", i, float(x) / 2, float(y)) for i, (x, y) in enumerate(pairs)]
    df = _frame(spark, rows)
    a = sorted(M.average_ranks(df, ["g"], ["row_id"]).collect())
    b = sorted(M.average_ranks(df, ["g"], ["row_id"], rows_per_bucket=3).collect())
    assert a == b


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(-3, 3, allow_nan=False), st.floats(-3, 3, allow_nan=False)), min_size=3, max_size=30))
def test_metrics_match_statistics_module(spark, pairs):
    xs = [x for x, _ in pairs]
    ys = [y for _, y in pairs]
    r = M.correlation_metrics(_frame(spark, _rows("g", xs, ys)), ["g"]).collect()[0]
    if len(set(xs)) > 1 and len(set(ys)) > 1:
        assert _close(r.pearson_signed, statistics.correlation(xs, ys), 1e-6)
        assert _close(r.spearman_signed, statistics.correlation(xs, ys, method="ranked"), 1e-6)
    else:
        assert math.isnan(r.pearson_signed) and math.isnan(r.spearman_signed)


def test_metrics_invariant_to_row_order_and_partitions(spark):
    rng = random.Random(3)
    rows = [("g" + str(i % 3), i, float(rng.randint(-9, 9)), rng.gauss(0, 1)) for i in range(300)]
    a = sorted(M.correlation_metrics(_frame(spark, rows), ["g"]).collect())
    rng.shuffle(rows)
    b = sorted(M.correlation_metrics(_frame(spark, rows).repartition(7), ["g"]).collect())
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert x == y or _close(x, y, 1e-9)


def test_negated_logfc_negates_signed_metrics(spark):
    rng = random.Random(5)
    rows = [("g", i, rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(200)]
    df = _frame(spark, rows)
    m = M.correlation_metrics(df, ["g"]).collect()[0]
    s = M.correlation_metrics(df.withColumn("logfc", -df.logfc), ["g"]).collect()[0]
    assert _close(s.spearman_signed, -m.spearman_signed, 1e-9)
    assert _close(s.pearson_signed, -m.pearson_signed, 1e-9)
    assert _close(s.spearman_unsigned, m.spearman_unsigned, 1e-9)
    assert _close(s.pearson_unsigned, m.pearson_unsigned, 1e-9)


def test_approx_spearman_close_to_exact(spark):
    rng = random.Random(11)
    rows = []
    for g, n in (("big", 3000), ("small", 40), ("tiny", 2)):
        for i in range(n):
            x = rng.gauss(0, 1)
            rows.append((g, len(rows), round(x, 2), round(x + rng.gauss(0, 1), 1)))
    df = _frame(spark, rows)
    exact = {r.g: r for r in M.correlation_metrics(df, ["g"]).collect()}
    approx = {r.g: r for r in M.approx_spearman(df, ["g"]).collect()}
    for g, r in exact.items():
        assert approx[g].n_valid == r.n_valid
        for m in ("spearman_signed", "spearman_unsigned"):
            a, e = getattr(approx[g], m), getattr(r, m)
            assert (math.isnan(a) and math.isnan(e)) or abs(a - e) <= 0.01, (g, m, a, e)
