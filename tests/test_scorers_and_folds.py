"""Scorer resolution, log fold changes and their parts on hand-computed rows, and FASTA ingest."""

from __future__ import annotations

import math

import pytest

from allelescope.operators import jobs as J
from allelescope.operators import predictions as P
from allelescope.sources.genome import ingest_fasta

KINDS = "model string, kind string, weights_dir string, batch_cap int, bin_size int"


@pytest.fixture(scope="module")
def conventions(spark):
    rows = [
        ("folds", "folded", "/w/folds", None, None),
        ("tracks", "many_tracks", "/w/tracks", 16, None),
        ("binned", "many_tracks", "/w/binned", 8, 128),
    ]
    return spark.createDataFrame(rows, KINDS)


def test_resolve_scorers(spark, conventions):
    jobs = spark.createDataFrame(
        [
            (0, "d", "folds", "A1", "NA", None, None, 64),
            (1, "d", "folds", "A2", "NA", None, None, 64),
            (2, "d", "tracks", "A1", "DNASE", "DNASE", None, 64),
            (3, "d", "binned", "A1", "NA", None, None, 4),
            (4, "d", "binned", "A1", "atac", "atac", None, 64),
            (5, "d", "binned", "A1", "DNASE", "DNASE", None, 64),
            (6, "d", "unknown", "A1", "NA", None, None, 64),
        ],
        "job_pos long, dataset string, model string, accession string, assay string, raw_assay string, entry_kind string, entry_batch_size int",
    )
    dirs = spark.createDataFrame([("A2", "liver")], "accession string, cell_type_dir string")
    got = J.resolve_scorers(jobs, conventions, dirs).orderBy("job_pos")
    assert [tuple(r) for r in got.select("kind", "weights_path", "batch_size", "head").collect()] == [
        ("folded", "/w/folds/A1", 64, None),
        ("folded", "/w/folds/liver", 64, None),
        ("many_tracks", "/w/tracks", 16, None),
        ("many_tracks", "/w/binned", 4, "atac"),
        ("many_tracks", "/w/binned", 8, "atac"),
        ("many_tracks", "/w/binned", 8, "dnase"),
        (None, None, 64, None),
    ]


def predictions(spark, model, rows):
    rows = [("d", model, "A1", "NA", i, a, b) for i, (a, b) in enumerate(rows)]
    return spark.createDataFrame(
        rows, "dataset string, model string, accession string, assay string, row_id long, pred_allele1 array<float>, pred_allele2 array<float>"
    )


def test_score_folded(spark, conventions):
    rows = predictions(spark, "folds", [([1.0, 2.0], [4.0, 2.0]), ([1.0, 0.0], [2.0, 2.0]), ([1.0], [2.0, 2.0]), (None, [1.0])])
    got = P.score_folded(rows, conventions).orderBy("row_id").select("fold_logfc", "logfc").collect()
    # Two folds of ratio 4 and 1; a fold without a logarithm; unequal numbers of folds; no prediction.
    assert [tuple(r) for r in got] == [([2.0, 0.0], 1.0), ([1.0, None], None), ([1.0, None], None), (None, None)]
    assert P.score_tracks(rows, conventions).count() == 0


def test_score_tracks(spark, conventions):
    rows = predictions(spark, "tracks", [([1.0, 3.0], [6.0, 10.0]), ([-1.0, 1.0], [2.0, 2.0]), ([math.nan, 1.0], [2.0, 2.0]), ([], [])])
    got = P.score_tracks(rows, conventions).orderBy("row_id").select("n_tracks", "mean1", "mean2", "logfc").collect()
    # The ratio of means, not the mean of ratios; means that are zero or unknown have no logarithm.
    assert [tuple(r) for r in got] == [(2, 2.0, 8.0, 2.0), (2, 0.0, 2.0, None), (2, None, 2.0, None), (0, None, None, None)]
    assert P.score_folded(rows, conventions).count() == 0


def test_fasta_files_of_one_build(spark, tmp_path):
    """A build may lie in several files, one of them with a space in its name."""
    chromosomes = {"chr1": "ACGTACGTAC", "chr2": "TTGCA"}
    paths = []
    for chrom, seq in chromosomes.items():
        path = tmp_path / f"my {chrom}.fa"
        head = f">{chrom}\n"
        path.write_text(head + "".join(seq[i : i + 4] + "\n" for i in range(0, len(seq), 4)))
        (tmp_path / f"my {chrom}.fa.fai").write_text(f"{chrom}\t{len(seq)}\t{len(head)}\t4\t5\n")
        paths.append(str(path))
    tiles = ingest_fasta(spark, {"one": paths, "two": paths[0]}, tile_width=6).orderBy("genome_build", "chrom", "tile").collect()
    assert [tuple(r) for r in tiles] == [
        ("one", "chr1", 0, "ACGTAC"), ("one", "chr1", 1, "GTAC"), ("one", "chr2", 0, "TTGCA"),
        ("two", "chr1", 0, "ACGTAC"), ("two", "chr1", 1, "GTAC"),
    ]
