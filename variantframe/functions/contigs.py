"""Contig-name rules: standard chromosomes, join keys and canonical names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contig names accepted as standard chromosomes when annotating: 1-22, X, Y
# with or without the "chr" prefix, and the mitochondrion as MT, M or chrM
# ("chrMT" is deliberately not accepted).
STANDARD_CONTIGS = (
    [str(i) for i in range(1, 23)]
    + [f"chr{i}" for i in range(1, 23)]
    + ["X", "Y", "chrX", "chrY", "MT", "M", "chrM"]
)

AUTOSOMES = [str(i) for i in range(1, 23)] + [f"chr{i}" for i in range(1, 23)]


def is_standard(c: Column) -> Column:
    return c.isin(STANDARD_CONTIGS)


def strip_chr(c: Column) -> Column:
    """Lookup key of a contig: if it starts with ``chr``, drop every ``chr``.

    ``chrM`` becomes ``M`` (not ``MT``); this is the key the classifier
    output uses, and is only meant for joins.
    """
    return F.when(c.startswith("chr"), F.replace(c, F.lit("chr"), F.lit(""))).otherwise(c)


def canonical_contig(c: Column) -> Column:
    """One name per chromosome so that tables with and without ``chr`` join.

    One leading ``chr`` is removed case-insensitively; ``M``/``m`` become
    ``MT`` and ``x``/``y`` are upper-cased.  Other names keep the stripped
    text as written.
    """
    # Not by a regular expression: every row of every joined table has its name taken apart here.
    s = F.when(F.lower(F.substring(c, 1, 3)) == "chr", F.substring(c, 4, 1 << 30)).otherwise(c)
    return (F.when(s.isin("M", "m"), F.lit("MT"))
            .when(s.isin("x", "y"), F.upper(s))
            .otherwise(s))
