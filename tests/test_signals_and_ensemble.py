"""Independent signals and combined models against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from allelescope.operators import ensemble, signals


def _greedy(rows, distance):
    kept = []
    for ds, chrom, start, row_id, effect in sorted(
        (r for r in rows if r[2] is not None and r[4] is not None and r[4] == r[4]), key=lambda r: (-abs(r[4]), r[3])
    ):
        if all((d, c) != (ds, chrom) or abs(start - s) >= distance for d, c, s, _ in kept):
            kept.append((ds, chrom, start, row_id))
    return sorted(kept, key=str)


@pytest.mark.parametrize("rising", [False, True])
def test_independent_signals_match_brute_force(spark, monkeypatch, rising):
    """Blocks of two distances make chains of variants cross many borders."""
    monkeypatch.setattr(signals, "BLOCK_DISTANCES", 2)
    rng = random.Random(7)
    rows = [
        (rng.choice("ab"), rng.choice(["1", "2", None]), start, i, start / 100 if rising else rng.choice([-2.0, 1.0, rng.random()]))
        for i, start in enumerate(rng.randrange(300) for _ in range(200))
    ]
    rows += [("a", "1", None, 900, 9.0), ("a", "1", 5, 901, None), ("a", "1", 5, 902, float("nan"))]
    df = spark.createDataFrame(rows, "dataset string, chrom string, start long, row_id long, effect_size double")
    got = sorted((tuple(r) for r in signals.independent_signals(df, 10).collect()), key=str)
    assert got == _greedy(rows, 10)


def test_distance_must_be_positive(spark):
    with pytest.raises(ValueError):
        signals.independent_signals(spark.range(1), 0)


def test_combined_model_matches_direct_fit(spark):
    rng = np.random.default_rng(3)
    x, chrom = rng.normal(size=(40, 2)), rng.integers(0, 3, 40)
    y = 0.3 + x @ [0.5, -1.0] + rng.normal(size=40) / 5
    jobs = spark.createDataFrame([(0, "d", "s0"), (1, "d", "s1")], "job_pos int, dataset string, stem string")
    rows = [(j, f"c{chrom[i]}", i, float(y[i]), float(x[i, j])) for i in range(40) for j in (0, 1)]
    rows += [(0, "c1", 50, 1.0, 2.0), (1, "c1", 50, 1.0, float("inf")), (0, "c1", 51, None, 1.0), (1, "c1", 51, None, 1.0)]
    scores = spark.createDataFrame(rows, "job_pos int, chrom string, row_id long, effect_size double, logfc double")
    complete, studies = ensemble.complete_rows(scores, jobs)
    got = ensemble.combined_model(complete, studies, ensemble.held_out_weights(complete), jobs).collect()

    predicted = np.empty(40)
    for c in range(3):
        # The penalty as two more rows whose effect is 0; the intercept column is 0 there.
        train = np.column_stack([np.ones(40), x])[chrom != c]
        design = np.vstack([train, [[0, 1, 0], [0, 0, 1]]])
        fit = np.linalg.lstsq(design, np.append(y[chrom != c], [0, 0]), rcond=None)[0]
        predicted[chrom == c] = np.column_stack([np.ones(40), x])[chrom == c] @ fit
    singles = [np.corrcoef(x[:, j], y)[0, 1] for j in (0, 1)]
    best = int(np.argmax(singles))
    assert len(got) == 1 and tuple(got[0])[:3] == ("d", 2, 40)
    assert got[0]["pearson_combined"] == pytest.approx(np.corrcoef(predicted, y)[0, 1])
    assert (got[0]["best_stem"], got[0]["pearson_best"]) == (f"s{best}", pytest.approx(singles[best]))
