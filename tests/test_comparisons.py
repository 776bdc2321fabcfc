"""Per-chromosome metrics, model agreement and variant disagreement against brute
force on small rows.

The rows are made up for the tests. Expected values come from Python's
``statistics.correlation`` over the rows each group should hold.
"""

from __future__ import annotations

import math
import statistics

from allelescope.operators import comparisons as C
from allelescope.operators.metrics import METRIC_COLUMNS

NAN = float("nan")

JOBS = [
    # job_pos, dataset, model, accession, assay
    (0, "d1", "m_a", "acc1", "ATAC"),
    (1, "d1", "m_b", "acc1", "ATAC"),
    (2, "d1", "m_c", "acc1", "ATAC"),
    (3, "d1", "m_a", "acc2", "NA"),
    (4, "d1", "m_b", "acc2", "NA"),
    (5, "d2", "m_a", "acc1", "ATAC"),
]

# job_pos -> {row_id: logfc}; None and NaN are unusable, row 7 is scored by one model only.
LOGFC = {
    0: {1: 0.5, 2: -1.0, 3: 0.2, 4: 0.2, 5: None, 6: 1.5, 7: 0.9, 8: -0.3},
    1: {1: 0.4, 2: -0.8, 3: 0.1, 4: 0.3, 5: 2.0, 6: NAN, 8: -0.3},
    2: {1: 1.0, 2: 1.0, 4: 2.0},
    3: {1: 0.1, 2: 0.2, 3: 0.3, 4: 0.4},
    4: {1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0},
    5: {1: 0.7, 2: 0.1, 3: -0.2},
}

CHROMS = {1: "chr1", 2: "chr1", 3: "chr1", 4: "chr2", 5: "chr2", 6: None, 7: None, 8: ""}


def _jobs(spark):
    return spark.createDataFrame(JOBS, "job_pos int, dataset string, model string, accession string, assay string")


def _scores(spark, effects):
    rows = []
    for job, lines in LOGFC.items():
        for row_id, lf in lines.items():
            rows.append((job, row_id, CHROMS[row_id], 10 * row_id, effects.get(row_id), lf))
    # A repeated variant line: the same job and line twice, with the same values.
    rows.append((0, 1, "chr1", 10, effects.get(1), 0.5))
    schema = "job_pos int, row_id long, chrom string, start long, effect_size double, logfc double"
    return spark.createDataFrame(rows, schema)


def _usable(v):
    return v is not None and not math.isnan(v)


def _metrics(xs, ys):
    """(spearman signed, spearman unsigned, pearson signed, pearson unsigned) or NaN."""

    def corr(a, b, method):
        if len(a) < 3 or len(set(a)) < 2 or len(set(b)) < 2:
            return NAN
        return statistics.correlation(a, b, method=method)

    ax, ay = [abs(v) for v in xs], [abs(v) for v in ys]
    return (corr(xs, ys, "ranked"), corr(ax, ay, "ranked"), corr(xs, ys, "linear"), corr(ax, ay, "linear"))


def _close(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= 1e-9


def test_model_agreement_matches_brute_force(spark):
    out = C.model_agreement(_scores(spark, {}), _jobs(spark)).collect()
    got = {(r.dataset, r.accession, r.assay, r.model): r for r in out}
    sites = {}
    for job, dataset, model, accession, assay in JOBS:
        sites.setdefault((dataset, accession, assay), []).append((model, job))
    want = {}
    for site, members in sites.items():
        for model, job in members:
            xs, ys = [], []
            for row_id, own in LOGFC[job].items():
                others = [LOGFC[j][row_id] for m, j in members if m != model and _usable(LOGFC[j].get(row_id))]
                if _usable(own) and others:
                    xs.append(own)
                    ys.append(statistics.fmean(others))
            if xs:
                want[(*site, model)] = (len(xs), _metrics(xs, ys))
    assert len(out) == len(got) and set(got) == set(want)
    for key, (n, metrics) in want.items():
        assert got[key].n_shared == n, key
        for name, value in zip(METRIC_COLUMNS, metrics):
            assert _close(getattr(got[key], name), value), (key, name)


def test_chromosome_metrics_keep_null_and_empty_chromosomes_apart(spark):
    effects = {1: 0.3, 2: -0.5, 3: 0.1, 4: 0.2, 5: 0.9, 6: -0.2, 7: 0.4, 8: 0.0}
    out = C.chromosome_metrics(_scores(spark, effects), _jobs(spark)).collect()
    got = {(r.dataset, r.model, r.accession, r.assay, r.chrom): r for r in out}
    for job, dataset, model, accession, assay in JOBS:
        lines = [(r, v) for r, v in LOGFC[job].items()] + ([(1, 0.5)] if job == 0 else [])
        for chrom in {CHROMS[r] for r, _ in lines}:
            rows = [(r, v) for r, v in lines if CHROMS[r] == chrom]
            valid = [(v, effects[r]) for r, v in rows if _usable(v)]
            r = got[(dataset, model, accession, assay, chrom)]
            assert r.n_variants_scored == len(rows)
            assert r.n_valid == len(valid)
            want = _metrics([v for v, _ in valid], [e for _, e in valid])
            for name, value in zip(METRIC_COLUMNS, want):
                assert _close(getattr(r, name), value), (job, chrom, name)
    assert len(got) == len(out) == sum(len({CHROMS[r] for r in LOGFC[j]}) for j in LOGFC)


def test_variant_disagreement_matches_brute_force(spark):
    got = {
        (r.dataset, r.accession, r.assay, r.row_id): r
        for r in C.variant_disagreement(_scores(spark, {}), _jobs(spark)).collect()
    }
    values = {}
    for job, dataset, model, accession, assay in JOBS:
        for row_id, lf in LOGFC[job].items():
            if _usable(lf):
                values.setdefault((dataset, accession, assay, row_id), []).append(lf)
    assert set(got) == set(values)
    for key, vs in values.items():
        r = got[key]
        assert r.n_models == len(vs) and r.chrom == CHROMS[key[3]] and r.start == 10 * key[3]
        assert _close(r.mean_logfc, statistics.fmean(vs))
        assert _close(r.sd_logfc, statistics.pstdev(vs))
        assert (r.min_logfc, r.max_logfc) == (min(vs), max(vs))


def test_large_group_ranking_gives_the_same_metrics(spark):
    """With tiny buckets every group takes the range-partitioned ranking used for
    very large groups; the results must equal the in-place ranking's."""
    effects = {1: 0.3, 2: -0.5, 3: 0.1, 4: 0.2, 5: 0.9, 6: -0.2, 7: 0.4, 8: 0.0}
    scores, jobs = _scores(spark, effects), _jobs(spark)
    for build in (C.chromosome_metrics, C.model_agreement):
        def key(row):
            return [str(v) for v in row if not isinstance(v, float)]

        small = sorted((tuple(r) for r in build(scores, jobs).collect()), key=key)
        large = sorted((tuple(r) for r in build(scores, jobs, rows_per_bucket=2).collect()), key=key)
        assert len(small) == len(large)
        for a, b in zip(small, large):
            for u, v in zip(a, b):
                assert _close(u, v) if isinstance(u, float) else u == v



def test_model_agreement_ranks_rows_without_names(spark, monkeypatch):
    """Names of sites and models would multiply the memory of a ranking."""
    seen, metrics = [], C.correlation_metrics

    def recorded(rows, *args, **kw):
        seen.extend(kind for _, kind in rows.dtypes)
        return metrics(rows, *args, **kw)

    monkeypatch.setattr(C, "correlation_metrics", recorded)
    assert C.model_agreement(_scores(spark, {}), _jobs(spark)).count()
    assert seen and "string" not in seen
