"""Column builders shared by the operators.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's
own functions, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that stands for "no assay" in job keys and file stems.
NO_ASSAY = "NA"

# Separator between the four parts of a job stem.
STEM_SEPARATOR = "__"

# Suffix of a result file name after the job stem.
RESULT_SUFFIX = ".result.json"

# Spellings of the "used" flag, compared after trimming and lower-casing.
TRUE_SPELLINGS = ("1", "t", "true", "y", "yes")
FALSE_SPELLINGS = ("0", "f", "false", "n", "no")

# The four DNA bases a single-nucleotide variant may carry.
DNA_BASES = ("A", "C", "G", "T")

JOB_KEY = ("dataset", "model", "accession", "assay")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def assay_key(assay: str | Column = "assay") -> Column:
    """The assay as used in job keys: null or empty text becomes ``NA``."""
    return F.coalesce(F.nullif(_col(assay), F.lit("")), F.lit(NO_ASSAY))


def raw_assay(assay: str | Column = "assay") -> Column:
    """The assay with empty text turned into null (the form scorers see)."""
    return F.nullif(_col(assay), F.lit(""))


def job_stem(
    dataset: str | Column = "dataset",
    model: str | Column = "model",
    accession: str | Column = "accession",
    assay: str | Column = "assay",
) -> Column:
    """``dataset__model__accession__assay`` with a missing assay written ``NA``."""
    return F.concat_ws(
        STEM_SEPARATOR, _col(dataset), _col(model), _col(accession), assay_key(assay)
    )


def stem_of_file(file_name: str | Column = "file_name") -> Column:
    """The job stem of a result file name (the name without its suffix)."""
    return F.regexp_replace(_col(file_name), r"\.result\.json$", "")


def parse_flag(text: str | Column) -> Column:
    """Read a used flag spelled as text: true, false, or null when unreadable."""
    t = F.lower(F.trim(_col(text).cast("string")))
    return (
        F.when(t.isin(*TRUE_SPELLINGS), F.lit(True))
        .when(t.isin(*FALSE_SPELLINGS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def is_single_base(allele: str | Column) -> Column:
    """True when the allele, upper-cased, is exactly one of A, C, G, T."""
    return F.coalesce(F.upper(_col(allele)).isin(*DNA_BASES), F.lit(False))


def passes_pvalue(pvalue: str | Column, cutoff: str | Column) -> Column:
    """Strict ``-log10(p) > cutoff``; p = 0 passes, null, NaN, negative and p > 1 fail.

    ``log10(0)`` is null in Spark, so zero is tested on its own.
    """
    p = _col(pvalue)
    c = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    ok = (
        p.isNotNull()
        & ~F.isnan(p)
        & (p >= 0)
        & (p <= 1)
        & ((p == 0) | (-F.log10(p) > c))
    )
    return F.coalesce(ok, F.lit(False))


def display_accession(accession: str | Column) -> Column:
    """An accession as shown in labels: kept when all upper-case letters and
    digits, otherwise first letter upper-cased and the rest lower-cased."""
    a = _col(accession)
    return F.when(a.rlike("^[A-Z0-9]+$"), a).otherwise(
        F.concat(F.upper(F.left(a, F.lit(1))), F.lower(F.substr(a, F.lit(2), F.length(a))))
    )


def display_label(display_name: str | Column, accession: str | Column, assay: str | Column) -> Column:
    """``Name Accession (Assay)``; the assay part is left out when it is ``NA``."""
    name = _col(display_name)
    key = assay_key(assay)
    base = F.concat(name, F.lit(" "), display_accession(accession))
    return F.when(key == F.lit(NO_ASSAY), base).otherwise(
        F.concat(base, F.lit(" ("), key, F.lit(")"))
    )


def three_places(x: str | Column) -> Column:
    """A double shown with exactly three decimals; NaN as ``NaN``, null stays null."""
    v = _col(x)
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        F.isnan(v), F.lit("NaN")
    ).otherwise(F.format_string("%.3f", v))
