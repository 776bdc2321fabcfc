"""Variant tables: map each study's columns to one schema and select the scored set.

A study's spec names the columns of its variant file that hold the chromosome,
1-based position, both alleles, the effect size, and optionally a p-value, a
label and a used flag. Specs are configuration (a handful of rows), so they are
read once on the driver and turned into one ``CASE WHEN dataset = ...`` projection:
every study is normalised in a single pass over the raw lines, the scan reads only
the columns some spec names, and the ``dataset IN (...)`` filter reaches Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bounded import collect_small
from ..functions.columns import is_single_base, parse_flag, passes_pvalue

# Specs are configuration; more than this many means the table is not a spec table.
MAX_SPECS = 10_000

VARIANT_COLUMNS = (
    "row_id",
    "dataset",
    "genome_build",
    "chrom",
    "start",
    "allele1",
    "allele2",
    "effect_size",
    "pvalue",
    "label",
    "isused",
)

SPEC_FIELDS = (
    "dataset",
    "genome_build",
    "source_file",
    "chrom_col",
    "pos_col",
    "allele1_col",
    "allele2_col",
    "effect_col",
    "pvalue_col",
    "cutoff_neglog10p",
    "label_col",
    "isused_col",
)


@dataclass(frozen=True)
class DatasetSpec:
    """How to read one study's variant lines."""

    dataset: str
    genome_build: str
    source_file: str | None
    chrom_col: str
    pos_col: str
    allele1_col: str
    allele2_col: str
    effect_col: str
    pvalue_col: str | None = None
    cutoff_neglog10p: float | None = None
    label_col: str | None = None
    isused_col: str | None = None

    @property
    def cutoff(self) -> float | None:
        c = self.cutoff_neglog10p
        if c is None or c != c:  # a NaN cutoff in a table means "none"
            return None
        return float(c)

    def filters_applied(self) -> list[str]:
        """Names of the rules that select this study's scored set, in order."""
        out = ["snvs_only"]
        if self.cutoff is not None:
            out.append(f"-log10({self.pvalue_col})>{self.cutoff!r}")
        if self.label_col:
            out.append(f"{self.label_col}==1")
        if self.isused_col:
            out.append(f"isused({self.isused_col})")
        return out


def load_specs(specs: DataFrame, max_specs: int = MAX_SPECS) -> list[DatasetSpec]:
    """Read the spec table into spec objects; an error if it has more than ``max_specs`` rows."""
    rows = collect_small(specs.select(*SPEC_FIELDS), max_specs, "dataset_specs")
    out = []
    for r in rows:
        d = r.asDict()
        if d["cutoff_neglog10p"] is not None and d["pvalue_col"] is None:
            raise ValueError(f"spec {d['dataset']!r} has a cutoff but no p-value column")
        out.append(DatasetSpec(**d))
    return out


def _to_long(c: Column) -> Column:
    return F.coalesce(c.try_cast("bigint"), c.try_cast("double").try_cast("bigint"))


def _to_int(c: Column) -> Column:
    return F.coalesce(c.try_cast("int"), c.try_cast("double").try_cast("int"))


def _per_dataset(specs: list[DatasetSpec], columns: set[str], field: str, cast, dtype: str) -> Column:
    """``CASE WHEN dataset = d THEN cast(<d's column>) ...`` for one spec field."""
    expr = None
    for s in specs:
        name = getattr(s, field)
        if name and name in columns:
            val = cast(F.col(f"`{name}`"))
        else:
            val = F.lit(None).cast(dtype)
        cond = F.col("dataset") == F.lit(s.dataset)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr if expr is not None else F.lit(None).cast(dtype)


def normalize_variants(raw: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """Map each line to the common variant schema by its study's spec.

    Lines of studies without a spec are dropped. ``start`` is the 1-based position
    minus one. Alleles are kept as written: a spec that swaps its allele columns
    orients them here. Values that cannot be read as their type become null; no
    line is dropped for dirt, and repeated lines stay separate rows.
    """
    cols = set(raw.columns)
    build = None
    for s in specs:
        cond = F.col("dataset") == F.lit(s.dataset)
        build = F.when(cond, F.lit(s.genome_build)) if build is None else build.when(cond, F.lit(s.genome_build))
    known = [s.dataset for s in specs]
    pos = _per_dataset(specs, cols, "pos_col", _to_long, "bigint")
    return raw.where(F.col("dataset").isin(known)).select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("dataset"),
        (build if build is not None else F.lit(None).cast("string")).alias("genome_build"),
        _per_dataset(specs, cols, "chrom_col", lambda c: c.cast("string"), "string").alias("chrom"),
        (pos - 1).alias("start"),
        _per_dataset(specs, cols, "allele1_col", lambda c: c.cast("string"), "string").alias("allele1"),
        _per_dataset(specs, cols, "allele2_col", lambda c: c.cast("string"), "string").alias("allele2"),
        _per_dataset(specs, cols, "effect_col", lambda c: c.try_cast("double"), "double").alias("effect_size"),
        _per_dataset(specs, cols, "pvalue_col", lambda c: c.try_cast("double"), "double").alias("pvalue"),
        _per_dataset(specs, cols, "label_col", _to_int, "int").alias("label"),
        _per_dataset(specs, cols, "isused_col", parse_flag, "boolean").alias("isused"),
    )


def snv_rule() -> Column:
    """Both alleles are one DNA base, in any case."""
    return is_single_base("allele1") & is_single_base("allele2")


def used_rule() -> Column:
    """The study flags the line as used; null counts as unused."""
    return F.coalesce(F.col("isused"), F.lit(False))


def pvalue_rule(specs: list[DatasetSpec], cutoff: float | Column | None = None) -> Column:
    """Each study's p-value rule; studies without a cutoff pass every row.

    ``cutoff`` replaces every spec's own cutoff (studies without one still pass).
    """
    cond = None
    for s in specs:
        if s.cutoff is None:
            ok = F.lit(True)
        else:
            ok = passes_pvalue("pvalue", s.cutoff if cutoff is None else cutoff)
        part = (F.col("dataset") == F.lit(s.dataset)) & ok
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def label_rule(specs: list[DatasetSpec]) -> Column:
    """Label 1 in studies with a label column; other studies pass every row."""
    labelled = [s.dataset for s in specs if s.label_col]
    if not labelled:
        return F.lit(True)
    return ~F.col("dataset").isin(labelled) | F.coalesce(F.col("label") == 1, F.lit(False))


def filter_snv(variants: DataFrame) -> DataFrame:
    """Keep single-base variants (alleles unchanged)."""
    return variants.where(snv_rule())


def filter_used(variants: DataFrame) -> DataFrame:
    """Keep lines flagged as used."""
    return variants.where(used_rule())


def filter_pvalue(variants: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """Keep lines passing their study's strict ``-log10(p) > cutoff`` rule."""
    return variants.where(pvalue_rule(specs))


def filter_label(variants: DataFrame, specs: list[DatasetSpec]) -> DataFrame:
    """Keep label-1 lines of labelled studies, every line of the others."""
    return variants.where(label_rule(specs))


def _upper_alleles(df: DataFrame) -> DataFrame:
    return df.withColumn("allele1", F.upper("allele1")).withColumn("allele2", F.upper("allele2"))


def variant_set(variants: DataFrame, specs: list[DatasetSpec], significant_only: bool = True) -> DataFrame:
    """The scored set: used single-base variants (all, in studies without a used flag), and with ``significant_only``
    also passing the p-value and label rules. Alleles are upper-cased."""
    flagged = [s.dataset for s in specs if s.isused_col]
    cond = snv_rule() & (~F.col("dataset").isin(flagged) | used_rule())
    if significant_only:
        cond = cond & pvalue_rule(specs) & label_rule(specs)
    return _upper_alleles(variants.where(cond))


def orient_alleles(specs: DataFrame) -> DataFrame:
    """Which raw columns serve as allele 1 and 2, and whether that swaps the file's order."""
    a1 = F.col("allele1_col")
    a2 = F.col("allele2_col")
    swapped = F.lower(a1).endswith("allele2") & F.lower(a2).endswith("allele1")
    return specs.select("dataset", a1, a2, F.coalesce(swapped, F.lit(False)).alias("swapped"))


def variant_provenance(raw: DataFrame, kept: DataFrame, specs: list[DatasetSpec], spark) -> DataFrame:
    """Per study: source file, all lines, kept lines and the rules applied, in order."""
    spec_df = spark.createDataFrame(
        [(s.dataset, s.source_file, s.filters_applied()) for s in specs],
        "dataset string, source_path string, filters_applied array<string>",
    )
    total = raw.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_total"))
    n_kept = kept.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_kept"))
    return (
        spec_df.join(total, "dataset", "left")
        .join(n_kept, "dataset", "left")
        .select(
            "dataset",
            "source_path",
            F.coalesce("n_total", F.lit(0)).cast("bigint").alias("n_total"),
            F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("n_kept"),
            "filters_applied",
        )
    )
