"""Variant filters, allele windows and genome lookups on small hand-built rows."""

from __future__ import annotations
from allelescope.operators import variants as V

SPEC_CUTOFF = V.DatasetSpec("d_cut", "hg38", "d_cut.tsv", "chr", "pos", "a1", "a2", "eff", "p", 6.0, None, "used")
SPEC_LABEL = V.DatasetSpec("d_lab", "hg38", "d_lab.tsv", "chr", "pos", "a1", "a2", "eff", None, None, "label", "used")
SPEC_NONE = V.DatasetSpec("d_none", "hg38", "d_none.tsv", "chr", "pos", "a1", "a2", "eff", "p", None, None, "used")

# id, allele1, allele2, p-value, used flag as spelled, label
FILTER_ROWS = [
    (1, "A", "G", 1e-7, "True", 1),
    (2, "A", "G", 1e-6, "1", 1),
    (3, "C", "T", 0.0, " yes", -1),
    (4, "C", "T", None, "TRUE", 1),
    (5, "A", "AT", 1e-9, "t", 1),
    (6, "G", "C", 1e-9, "False", 1),
    (7, "G", "C", 1e-9, None, 1),
    (8, "g", "t", 1e-9, "true", None),
    (9, "A", "-", 1e-9, "y", 1),
    (10, "T", "A", float("nan"), "Y", -1),
    (11, "T", "A", -2.5, "1", -1),
]


def _raw(spark, dataset, offset=0):
    rows = [
        (offset + i, dataset, "chr1", 100 + i, a1, a2, 0.1 * i, p, used, label)
        for i, a1, a2, p, used, label in FILTER_ROWS
    ]
    return spark.createDataFrame(
        rows, "row_id long, dataset string, chr string, pos long, a1 string, a2 string, eff double, p double, used string, label int"
    )


def _ids(df, offset=0):
    return sorted(r.row_id - offset for r in df.collect())


def test_filter_rules_follow_each_spec(spark):
    raw = _raw(spark, "d_cut").unionByName(_raw(spark, "d_lab", 100)).unionByName(_raw(spark, "d_none", 200))
    specs = [SPEC_CUTOFF, SPEC_LABEL, SPEC_NONE]
    norm = V.normalize_variants(raw, specs)
    vs = V.variant_set(norm, specs)
    assert _ids(vs.where("dataset = 'd_cut'")) == [1, 3, 8]
    assert _ids(vs.where("dataset = 'd_lab'"), 100) == [1, 2, 4]
    assert _ids(vs.where("dataset = 'd_none'"), 200) == [1, 2, 3, 4, 8, 10, 11]
    unfiltered = V.variant_set(norm, specs, significant_only=False)
    assert _ids(unfiltered.where("dataset = 'd_cut'")) == [1, 2, 3, 4, 8, 10, 11]
    upper = {r.row_id: (r.allele1, r.allele2) for r in vs.collect()}
    assert upper[8] == ("G", "T")


def test_normalize_keeps_every_line_and_reads_flags(spark):
    norm = V.normalize_variants(_raw(spark, "d_cut"), [SPEC_CUTOFF])
    rows = {r.row_id: r for r in norm.collect()}
    assert len(rows) == len(FILTER_ROWS)
    assert rows[1].start == 100 and rows[1].genome_build == "hg38"
    assert [rows[i].isused for i in (1, 2, 3, 4, 6, 7)] == [True, True, True, True, False, None]
    assert rows[5].allele2 == "AT"


def test_lines_of_unknown_studies_are_dropped(spark):
    raw = _raw(spark, "d_cut").unionByName(_raw(spark, "other", 500))
    assert V.normalize_variants(raw, [SPEC_CUTOFF]).count() == len(FILTER_ROWS)


def test_provenance_lists_rules_in_order(spark):
    specs = [SPEC_CUTOFF, SPEC_LABEL]
    raw = _raw(spark, "d_cut").unionByName(_raw(spark, "d_lab", 100))
    vs = V.variant_set(V.normalize_variants(raw, specs), specs)
    prov = {r.dataset: r for r in V.variant_provenance(raw, vs, specs, spark).collect()}
    assert prov["d_cut"].filters_applied == ["snvs_only", "-log10(p)>6.0", "isused(used)"]
    assert prov["d_lab"].filters_applied == ["snvs_only", "label==1", "isused(used)"]
    assert (prov["d_cut"].n_total, prov["d_cut"].n_kept) == (11, 3)


CHROM = "ACGTACGTGGCCAATTACGT"


def _genome(spark, width):
    tiles = [("hg38", "chr1", t, CHROM[t * width:(t + 1) * width]) for t in range(-(-len(CHROM) // width))]
    return spark.createDataFrame(tiles, "genome_build string, chrom string, tile long, seq string")
