"""Variants that several callers agree on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.functions.text import file_stem
from variantframe.operators.concordance import VARIANT, is_called, unphased_genotype


def consensus_calls(aligned: DataFrame, min_callers: int = 2) -> DataFrame:
    """One row per sample and allele that at least ``min_callers`` callers report, whatever their genotypes.

    ``aligned`` holds normalized calls of files ``<sample>.<caller>.vcf``:
    file_name, chrom, pos, ref, alt and gt.  ``genotype`` is the one that most
    callers report, null on a tie; a caller counts once for each genotype it
    gives.  Missing and reference genotypes are ignored, repeats count once.
    """
    calls = aligned.where(is_called(F.col("gt")) & ~F.col("alt").isin(".", "*")).select(
        file_stem(F.col("file_name")).alias("sample_id"), *VARIANT,
        F.regexp_extract("file_name", r"^[^.]*\.(.*)\.vcf$", 1).alias("caller"), unphased_genotype(F.col("gt")).alias("gt"))
    # Callers per genotype first: what is left per allele is a handful of genotypes.
    genotypes = calls.groupBy("sample_id", *VARIANT, "gt").agg(F.collect_set("caller").alias("by"))
    found = genotypes.groupBy("sample_id", *VARIANT).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("by")))).alias("callers"),
        F.sort_array(F.collect_list(F.struct(F.size("by").alias("n"), "gt")), False).alias("votes"))
    first, second = F.get("votes", 0), F.get("votes", 1)
    genotype = F.when(second.isNull() | (first["n"] > second["n"]), first["gt"])
    return found.where(F.size("callers") >= min_callers).select("sample_id", *VARIANT, "callers", genotype.alias("genotype"))
