"""Raw calls to a normalized, enriched variant table, plus its on-target subset.

For every VCF file of the call table at once:

1. parse, split multi-allelic records (genotype and depths re-indexed);
2. check REF against the genome and left-align and trim each allele;
3. classify each allele (SNV, insertion, deletion, substitution, indel;
   SNP or INDEL);
4. add missense scores (ensemble score, pathogenicity score and class) and,
   when supplied, CADD, ClinVar, known-variant ids and frequencies, the
   preferred overlapping transcript and the splice scores for its gene --
   every lookup matched on canonical contig names so tables with and without
   ``chr`` prefixes join;
5. recompute the highest sub-population frequency and its populations.

Tables that are not supplied give typed null columns, so the output schema
never depends on the inputs.  The on-target subset keeps the variants whose
position lies in a target interval (each once).  What steps 4 and 5 add
depends on the allele alone, so they run on the distinct alleles of the call
set, which many samples and callers share; one join brings the result to the
calls.  Every lookup is cut to these alleles and reduced to one row per key
before a left join, so no step multiplies rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.functions.contigs import canonical_contig
from variantframe.operators import enrich as X
from variantframe.operators import transcripts as T
from variantframe.operators.intervals import points_in
from variantframe.operators.normalize import allele_class, left_align, snp_or_indel, split_multiallelic
from variantframe.sources.allele_tables import FREQUENCY_FIELDS
from variantframe.sources.genome import genome_tiles
from variantframe.sources.vcf import vcf_records

KEY = ["file_name", "line_no", "allele"]
ALLELE = ["pos", "ref", "alt"]
CARRIED = ["id", "qual", "gt", "ad"]
SUBPOPULATIONS = [out for key, out in FREQUENCY_FIELDS if key not in ("AF", "gnomADe_AF", "gnomADg_AF")]
TRANSCRIPT_FIELDS = [("transcript_id", "string"), ("symbol", "string"), ("gene_id", "string"),
                     ("biotype", "string"), ("strand", "string"), ("canonical", "boolean"),
                     ("mane_select", "boolean"), ("exon", "string"), ("intron", "string")]


# A lookup table, or a function that reads one for the alleles it is given.
Table = DataFrame | Callable[[DataFrame], DataFrame]


class NormalizedCalls(NamedTuple):
    variants: DataFrame
    on_target: DataFrame


def _for_alleles(table: Table, wanted: DataFrame) -> DataFrame:
    return table(wanted) if callable(table) else table


def _null(name: str, kind: str = "string"):
    return F.lit(None).cast(kind).alias(name)


def _with_transcript(alleles: DataFrame, transcripts: DataFrame | None) -> DataFrame:
    if transcripts is None:
        return alleles.select("*", *[_null(n, k) for n, k in TRANSCRIPT_FIELDS])
    ov = T.overlap_transcripts(alleles.select(*ALLELE, F.col("_ck").alias("chrom")),
                               transcripts.withColumn("chrom", canonical_contig(F.col("chrom"))))
    order = F.struct(
        F.when(F.col("mane_select"), 0).otherwise(1), F.when(F.col("canonical"), 0).otherwise(1),
        F.coalesce(T.appris_rank(F.col("appris")), F.lit(1 << 20)),
        F.coalesce(F.col("tsl").try_cast("int"), F.lit(1 << 20)),
        F.when(F.col("biotype") == "protein_coding", 0).otherwise(1),
        F.when(F.col("ccds_id").isNotNull(), 0).otherwise(1), F.col("transcript_id"))
    best = ov.groupBy(F.col("chrom").alias("_ck"), *ALLELE).agg(
        F.min_by(F.struct(*[n for n, _ in TRANSCRIPT_FIELDS]), order).alias("_tx"))
    return (alleles.join(best, ["_ck", *ALLELE], "left")
            .select(*alleles.columns, *[F.col(f"_tx.{n}").alias(n) for n, _ in TRANSCRIPT_FIELDS]))


def normalize_and_enrich(call_lines: DataFrame, genome_lines: DataFrame, revel: DataFrame,
                         missense: DataFrame, targets: DataFrame | None = None,
                         clinvar: Table | None = None, cadd: Table | None = None,
                         known: Table | None = None, transcripts: DataFrame | None = None,
                         spliceai: Table | None = None) -> NormalizedCalls:
    """Normalized, enriched calls and their on-target subset.

    ``revel``/``missense`` come from ``sources.scores``; ``clinvar``,
    ``cadd``, ``known`` and ``spliceai`` from ``sources.allele_tables``; ``transcripts``
    from ``sources.gtf``; ``targets`` from ``sources.bed``.  ``clinvar``,
    ``cadd``, ``known`` and ``spliceai`` may also be functions that take the call set's
    alleles (``enrich.distinct_alleles``) and read the table for these alone.
    """
    tiles = materialize(genome_tiles(genome_lines))
    split = split_multiallelic(vcf_records(call_lines)).withColumn(
        "filter", F.array_join("filters", ";"))
    aligned = left_align(split.select(*KEY, "chrom", "pos", "ref", "alt", *CARRIED, "filter"),
                         tiles, carry=(*CARRIED, "filter"))
    cls = allele_class(F.col("ref"), F.col("alt"))
    v = materialize(aligned.select(*KEY, "chrom", "pos", "ref", "alt", *CARRIED, "filter", "ref_mismatch",
                                   cls.alias("variant_class"),
                                   snp_or_indel(cls, F.col("ref"), F.col("alt")).alias("variant_type")))

    wanted = materialize(X.distinct_alleles(v))
    # The splice scores come first, while rows are short: only they are matched by gene as well.
    a = _with_transcript(wanted, transcripts)
    splice_cols = [*X.SPLICEAI_COLUMNS, "spliceai_pred_symbol"]
    if spliceai is not None:
        a = X.join_spliceai(a, _for_alleles(spliceai, wanted), wanted=wanted)
    else:
        a = a.select("*", *[_null(c, "double" if "_ds_" in c else "int") for c in X.SPLICEAI_COLUMNS],
                     _null("spliceai_pred_symbol"))
    a = X.join_revel(a, revel, wanted)
    a = X.join_alphamissense(a, missense, wanted)
    if cadd is not None:
        a = X.join_cadd(a, _for_alleles(cadd, wanted), wanted=wanted)
    else:
        a = a.select("*", _null("cadd_raw", "double"), _null("cadd_phred", "double"))
    clinvar_cols = ["clinvar_clnsig", "clinvar_clnsigconf", "clinvar_id", "clinvar_clnrevstat", "clinvar_geneinfo"]
    if clinvar is not None:
        a = X.join_clinvar(a, _for_alleles(clinvar, wanted), wanted)
    else:
        a = a.select("*", *[_null(c) for c in clinvar_cols])
    freq_cols = [out for _, out in FREQUENCY_FIELDS]
    if known is not None:
        known = _for_alleles(known, wanted).select("chrom", "pos", "ref", "alt", "ids", *freq_cols)
        a = X.join_known_variants(a, known, wanted)
    else:
        a = a.select("*", _null("known_ids"), *[_null(c, "double") for c in freq_cols])
    pops = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("v")) for c in SUBPOPULATIONS])
    top = F.array_max(F.transform(pops, lambda x: x["v"]))
    a = (a.withColumn("max_af", top)
         .withColumn("max_af_pops", F.when(top.isNotNull(), F.array_join(
             F.transform(F.filter(pops, lambda x: x["v"] == top), lambda x: x["name"]), "&"))))
    last = [*[n for n, _ in TRANSCRIPT_FIELDS], *splice_cols]
    a = a.select(*[c for c in a.columns if c not in last], *last)

    on_target = v.limit(0)
    if targets is not None:
        iv = targets.select(canonical_contig(F.col("chrom")).alias("chrom"), "start", "end")
        on_target = points_in(v.withColumn("_ck", canonical_contig(F.col("chrom"))), "_ck",
                              F.col("pos") - 1, iv).drop("_ck")
    return NormalizedCalls(X.add_by_allele(v, a), X.add_by_allele(on_target, a))
