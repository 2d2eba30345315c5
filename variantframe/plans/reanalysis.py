"""Reanalysis of annotated variants against a newer ClinVar release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.functions.text import blank_to_null, strip_ws
from variantframe.operators.enrich import join_clinvar
from variantframe.plans.annotate import picked_entries


def significance_terms(text: Column) -> Column:
    """The terms of a significance text as a sorted set, in lower case."""
    terms = F.transform(F.split(F.lower(text), "[&|,]"), strip_ws)
    return F.array_sort(F.array_distinct(F.filter(terms, lambda t: t != "")))


def clinvar_changes(vcf_lines: DataFrame, gene_ids: DataFrame, clinvar: DataFrame) -> DataFrame:
    """Picked variants whose significance in ``clinvar`` differs from the annotated one.

    ``change`` is ``new`` (only the release has a significance), ``withdrawn``
    (only the annotation has) or ``changed`` (both have, with different terms;
    order, case and separators do not matter).  Repeated lines give repeated
    rows.
    """
    old, new = F.col("old_significance"), F.col("new_significance")
    # Stored, since the join reads the calls twice: once to cut the release to their alleles.
    calls = materialize(picked_entries(vcf_lines, gene_ids, [("CLINVAR_CLNSIG", "old_significance")])
                        .select("file_name", "line_no", "chrom", "pos", "ref", "alt", "gene", "old_significance"))
    change = (F.when(old.isNull() & new.isNotNull(), "new")
              .when(old.isNotNull() & new.isNull(), "withdrawn")
              .when(significance_terms(old) != significance_terms(new), "changed"))
    return (join_clinvar(calls, clinvar).withColumn("new_significance", blank_to_null(F.col("clinvar_clnsig")))
            .select(*calls.columns, "new_significance", change.alias("change")).where("change IS NOT NULL"))
