"""Stable row identifiers built from alleles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_id(chrom: Column, pos: Column, ref: Column, alt: Column) -> Column:
    """Hex MD5 of ``chrom_pos_ref_alt`` with the contig name as written."""
    return F.md5(F.concat_ws("_", chrom, pos.cast("string"), ref, alt))


def pair_id(chrom: Column, pos: Column, ref: Column, alt: Column, gene: Column) -> Column:
    """Hex MD5 of ``chrom_pos_ref_alt_gene``; null when the gene is null.

    ``concat`` (not ``concat_ws``) is used so that a null gene gives a null id
    instead of silently equalling the variant id.
    """
    return F.md5(F.concat(chrom, F.lit("_"), pos.cast("string"), F.lit("_"), ref,
                          F.lit("_"), alt, F.lit("_"), gene))
