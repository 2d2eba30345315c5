"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(one ``<name>.parquet`` per table: ``vcf_lines``, ``acmg_lines``,
``gene_ids``, ``gene_modes``, ``omim_rows``, ``revel_rows``,
``missense_rows``, ``region_lines``, ``genome_lines``, ``call_lines``,
``read_lines``, ``sheet_lines``) and returns a lazy DataFrame with default
parameters.  They are thin: all logic lives in the ``sources``,
``operators`` and ``plans`` modules, which take DataFrames and parameters.

Jobs with a parameter ``out`` also write files below that new folder: the
result itself as Parquet by contig, or what belongs to it, as each says.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize, output_folder
from variantframe.functions.acmg import class_from_evidence
from variantframe.functions.contigs import canonical_contig
from variantframe.functions.hashing import variant_id
from variantframe.operators import cohort as H
from variantframe.operators import concordance as K
from variantframe.operators import consensus
from variantframe.operators import copy_number as V
from variantframe.operators import enrich as X
from variantframe.operators import export as W
from variantframe.operators import filters as Q
from variantframe.operators import normalize as N
from variantframe.operators import recalibration as RQ
from variantframe.operators import regions as G
from variantframe.operators import score_store
from variantframe.operators.haplotypes import haplotype_metrics
from variantframe.plans import annotate as A
from variantframe.plans import benchmark as B
from variantframe.plans.normalize_enrich import normalize_and_enrich as _normalize
from variantframe.plans.prepare_reads import prepare_reads as _prepare
from variantframe.plans.reanalysis import clinvar_changes
from variantframe.sources import (allele_tables, bed, genome, intervar, lookups, scores,
                                  vcf)
from variantframe.sources.lines import read_table
from variantframe.sources.parquet import parquet_scan_dir, write_annotated


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _stored(table: DataFrame, out: str | None, looked_up: tuple[str, ...] = ()) -> DataFrame:
    """``table``, read back from ZSTD Parquet by contig and position if ``out`` names a folder."""
    if out is None:
        return table
    write_annotated(table, out, looked_up=looked_up)
    return parquet_scan_dir(table.sparkSession, out, table.schema).select(*table.columns)


def _annotation_inputs(spark, folder):
    return (_t(spark, folder, "vcf_lines"), _t(spark, folder, "gene_ids"),
            _t(spark, folder, "gene_modes"), _t(spark, folder, "omim_rows"),
            _t(spark, folder, "acmg_lines"))


def picked(spark: SparkSession, folder: str) -> DataFrame:
    """The picked annotated table (75 columns)."""
    return A.annotate_picked(*_annotation_inputs(spark, folder))


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The variant-gene pairs table."""
    return A.annotate_pairs(*_annotation_inputs(spark, folder))


def all_genes(spark: SparkSession, folder: str) -> DataFrame:
    """The all-genes annotated table."""
    return A.annotate_all_genes(*_annotation_inputs(spark, folder))


# -- sources ---------------------------------------------------------------

def vcf_records(spark, folder, out=None):
    """Typed records; ``out`` gets the lines that are too short to be records."""
    lines = _t(spark, folder, "vcf_lines")
    if out is not None:
        vcf.vcf_bad_lines(lines).write.parquet(out)
    return vcf.vcf_records(lines)


def vcf_catalog(spark, folder):
    return vcf.vcf_catalog(_t(spark, folder, "vcf_lines"))


def genotype_fields(spark, folder):
    return vcf.genotype_fields(vcf.vcf_records(_t(spark, folder, "vcf_lines")))


def acmg_table(spark, folder):
    return intervar.acmg_table(_t(spark, folder, "acmg_lines"))


def acmg_from_evidence(spark, folder):
    """The classifier's rows with the class that their evidence codes give, and whether it agrees."""
    derived = class_from_evidence(F.col("acmg_evidences"))
    return acmg_table(spark, folder).withColumn("derived_class", derived).withColumn(
        "agrees", F.col("derived_class") == F.col("acmg_classification"))


def inheritance_lookup(spark, folder):
    return lookups.inheritance_lookup(_t(spark, folder, "gene_modes"))


def phenotypes_per_gene(spark, folder):
    return lookups.phenotypes_per_gene(_t(spark, folder, "omim_rows"))


# -- annotation-derived tables ---------------------------------------------


def clinvar_label(spark, folder):
    return A.picked_with_source(*_annotation_inputs(spark, folder)).select(
        "file_name", "line_no", "clinvar_clinsig_final")


# -- queries over the picked table -----------------------------------------

def standard_projection(spark, folder):
    return Q.standard_projection(picked(spark, folder))


def variants_by_chromosome(spark, folder, chrom="chr1", min_pos=None, max_pos=None, limit=100):
    return Q.variants_by_chromosome(picked(spark, folder), chrom, min_pos, max_pos, limit)


def variants_by_region(spark, folder, chrom="chr1", start=1, end=10_000_000, limit=100):
    return Q.variants_by_region(picked(spark, folder), chrom, start, end, limit)


def variants_by_gene(spark, folder, gene="MXRN1", limit=100):
    return Q.variants_by_gene(picked(spark, folder), gene, limit)


def variants_by_gene_membership(spark, folder, gene="MXRN1"):
    return Q.variants_by_gene_membership(all_genes(spark, folder), gene).select(
        "chrom", "pos", "ref", "alt", "genes", "ACMG_classification")


def high_impact_variants(spark, folder, chrom=None, limit=100, ignore_case=False):
    return Q.high_impact_variants(picked(spark, folder), chrom, limit, ignore_case)


def alphamissense_annotated(spark, folder, limit=30):
    return Q.alphamissense_annotated(picked(spark, folder), limit)


def acmg_classified(spark, folder, limit=30):
    return Q.acmg_classified(picked(spark, folder), limit)


def acmg_pathogenic(spark, folder):
    return Q.acmg_pathogenic(picked(spark, folder))


def impact_or_cadd(spark, folder):
    return Q.impact_or_cadd(picked(spark, folder))


def damaging_predictions(spark, folder):
    return Q.damaging_predictions(picked(spark, folder))


def prioritized_variants(spark, folder, max_af=0.01):
    return Q.prioritized_variants(picked(spark, folder), max_af)


def rare_pathogenic(spark, folder, max_af=0.01):
    return Q.rare_pathogenic(picked(spark, folder), max_af)


def store_picked(spark, folder, out):
    """Store the picked table with its source files in ``out``, for searches by gene or variant id."""
    return _stored(A.picked_with_source(*_annotation_inputs(spark, folder)), out, looked_up=("variant_id", "gene"))


def variants_by_id(spark, folder, ids=None, out=None):
    """Every sample's stored record of the given variants, by default of those that ``rare_pathogenic`` finds.

    The picked table is stored in ``out``; for repeated searches store it once with ``store_picked`` and use
    ``operators.filters.variants_by_id``.
    """
    stored = store_picked(spark, folder, out or output_folder(spark, "picked"))
    if ids is None:
        ids = Q.rare_pathogenic(stored).select(variant_id(*map(F.col, ("chrom", "pos", "ref", "alt"))).alias("variant_id"))
    return Q.variants_by_id(stored, ids)


# -- queries over the pairs table ------------------------------------------

def rare_variants(spark, folder, max_af=0.01, chrom=None, limit=100):
    return Q.rare_variants(pairs(spark, folder), max_af, chrom, limit)


def pathogenic_variants(spark, folder, chrom=None, limit=100, ignore_case=False):
    return Q.pathogenic_variants(pairs(spark, folder), chrom, limit, ignore_case)


def search_variants(spark, folder, chrom="", gene="", consequence="", max_af=None,
                    pathogenic=False, limit=100):
    return Q.search_variants(pairs(spark, folder), chrom, gene, consequence, max_af,
                             pathogenic, limit)


def annotate_pairs(spark, folder, out=None):
    """The variant-gene pairs table, stored in ``out``."""
    return _stored(pairs(spark, folder), out)


def annotate_all_genes(spark, folder, out=None):
    """The all-genes annotated table, stored in ``out``."""
    return _stored(all_genes(spark, folder), out)


# -- other sources ---------------------------------------------------------



def bed_intervals(spark, folder):
    return bed.bed_intervals(_t(spark, folder, "region_lines"))


def genome_contigs(spark, folder):
    return genome.genome_contigs(_t(spark, folder, "genome_lines"))


def genome_tiles(spark, folder, width=genome.DEFAULT_TILE):
    return genome.genome_tiles(_t(spark, folder, "genome_lines"), width)


def revel_scores(spark, folder, out=None):
    """Highest ensemble score per allele, stored in ``out``."""
    return _stored(scores.revel_scores(_t(spark, folder, "revel_rows")), out)


def missense_scores(spark, folder, out=None):
    """Highest missense pathogenicity per allele, stored in ``out``."""
    return _stored(scores.missense_scores(_t(spark, folder, "missense_rows")), out)


# -- regions and normalisation ---------------------------------------------

def _bed_file(spark, folder, name):
    b = bed.bed_intervals(_t(spark, folder, "region_lines"))
    return b.where(b.file_name == name)


def combine_regions(spark, folder, a="kit_a_targets.bed", b="truth_confident.bed"):
    """Union, intersection and differences of two region files."""
    return G.combine_regions(_bed_file(spark, folder, a), _bed_file(spark, folder, b))


def filter_status(spark, folder, allowed=("PASS", "LowQual")):
    return N.filter_status(vcf.vcf_records(_t(spark, folder, "call_lines")), allowed)


def variant_class(spark, folder):
    return N.variant_class(vcf.vcf_records(_t(spark, folder, "vcf_lines")))


def split_multiallelic(spark, folder):
    return N.split_multiallelic(vcf.vcf_records(_t(spark, folder, "vcf_lines"))).select(
        "file_name", "line_no", "allele", "chrom", "pos", "ref", "alt", "gt", "ad")


def _tiles(spark, folder):
    return materialize(genome.genome_tiles(_t(spark, folder, "genome_lines")))


def check_ref(spark, folder):
    tiles = _tiles(spark, folder)
    return N.check_ref(vcf.vcf_records(_t(spark, folder, "vcf_lines")), tiles)


def left_align(spark, folder):
    tiles = _tiles(spark, folder)
    split = N.split_multiallelic(vcf.vcf_records(_t(spark, folder, "vcf_lines")))
    return N.left_align(split, tiles)


# -- benchmarking ----------------------------------------------------------



def _bench_inputs(spark, folder):
    return (_t(spark, folder, "sheet_lines"), _t(spark, folder, "call_lines"),
            _t(spark, folder, "region_lines"), _t(spark, folder, "genome_lines"))


def concordance(spark, folder):
    return B.concordance_labels(*_bench_inputs(spark, folder))


def accuracy_metrics(spark, folder):
    return K.accuracy_metrics(concordance(spark, folder))


def accuracy_report(spark, folder):
    return B.benchmark_callsets(*_bench_inputs(spark, folder))[1]


def benchmark_callsets(spark, folder, out=None):
    """Recall, precision and F1 of each caller; ``out`` gets the wide report."""
    metrics, report = B.benchmark_callsets(*_bench_inputs(spark, folder))
    if out is not None:
        report.write.parquet(out)
    return metrics


def accuracy_by_quality(spark, folder):
    """Recall and precision of each caller at every quality cut-off."""
    return B.accuracy_by_quality(*_bench_inputs(spark, folder))


def consensus_calls(spark, folder, min_callers=2):
    """Variants that at least ``min_callers`` callers report for a sample."""
    calls = vcf.vcf_records(_t(spark, folder, "call_lines")).where(
        F.array_contains("filters", "PASS") & ~F.col("file_name").endswith(".truth.vcf"))
    return consensus.consensus_calls(N.left_align(N.split_multiallelic(calls), _tiles(spark, folder), carry=("gt",)),
                                     min_callers)


def benchmark_haplotypes(spark, folder, out=None):
    """Accuracy of each caller by the sequences that its calls give; ``out`` gets the label of every variant."""
    labels = B.haplotype_labels(*_bench_inputs(spark, folder))
    if out is not None:
        labels.write.parquet(out)
        labels = spark.read.parquet(out)
    return haplotype_metrics(labels)


# -- enrichment ------------------------------------------------------------



def contig_name_keys(spark, folder):
    recs = vcf.vcf_records(_t(spark, folder, "vcf_lines")).select(vcf_col("chrom"))
    beds = bed.bed_intervals(_t(spark, folder, "region_lines")).select(vcf_col("chrom"))
    rv = _t(spark, folder, "revel_rows").select(vcf_col("chr"))
    ms = _t(spark, folder, "missense_rows").select(vcf_col("chrom"))
    return X.contig_name_keys(recs, beds, rv, ms)


def vcf_col(name):
    return F.col(name).alias("name")


def _picked_alleles(spark, folder):
    """Allele and gene of every picked row, stored because score joins read them twice."""
    return materialize(picked(spark, folder).select("chrom", "pos", "ref", "alt", "gene"))


def join_revel(spark, folder):
    rv = scores.revel_scores(_t(spark, folder, "revel_rows"))
    return X.join_revel(_picked_alleles(spark, folder), rv).select(
        "chrom", "pos", "ref", "alt", "gene", "revel_score")


def join_alphamissense(spark, folder):
    ms = scores.missense_scores(_t(spark, folder, "missense_rows"))
    return X.join_alphamissense(_picked_alleles(spark, folder), ms).select(
        "chrom", "pos", "ref", "alt", "gene", "am_score", "am_label")


def numeric_scores(spark, folder):
    return X.numeric_scores(picked(spark, folder))


def max_population_frequency(spark, folder):
    return X.max_population_frequency(picked(spark, folder)).select(
        "variant_id", "max_af_calc", "max_af_pops_calc")


# -- reads -----------------------------------------------------------------


# -- exports ---------------------------------------------------------------



def export_tsv(spark, folder, columns=None):
    table = picked(spark, folder)
    return W.export_tsv(table, output_folder(spark, "export-tsv"), None, columns)


def _selected_variants(spark, folder):
    lines = _t(spark, folder, "vcf_lines")
    f = F.split("line", "\t", -1)
    recs = (lines.where(~F.col("line").startswith("#")).select(f.alias("f")).where(F.size("f") >= 8))
    alt = F.get(F.split(F.get("f", 4), ","), 0)
    return recs.select(F.get("f", 0).alias("chrom"), F.get("f", 1).try_cast("bigint").alias("pos"),
                       F.get("f", 3).alias("ref"), F.when(alt != ".", alt).alias("alt"),
                       F.when(F.get("f", 5) != ".", F.get("f", 5)).alias("qual"),
                       F.when(F.get("f", 6) != ".", F.get("f", 6)).alias("filter"))


def export_vcf(spark, folder):
    lines = W.vcf_lines_out(_selected_variants(spark, folder),
                            genome.genome_contigs(_t(spark, folder, "genome_lines")))
    lines = materialize(lines)
    W.write_vcf(lines, output_folder(spark, "export-vcf"))
    return lines


# -- transcripts -----------------------------------------------------------


# -- base-quality recalibration --------------------------------------------


def _tiles_without_known_sites(spark, folder):
    sites = vcf.vcf_records(_t(spark, folder, "known_sites")).select("chrom", "pos", "ref")
    return materialize(RQ.mask_known_sites(_tiles(spark, folder), sites))


def prepare_reads(spark, folder, out=None):
    """Duplicate-marked, known-contig reads ranked by coordinate; ``out`` gets the base-quality recalibration table."""
    prepared = _prepare(_t(spark, folder, "read_lines"), _t(spark, folder, "genome_lines"),
                        vcf.vcf_records(_t(spark, folder, "known_sites")).select("chrom", "pos", "ref"),
                        with_table=out is not None)
    if out is not None:
        prepared.recalibration.write.parquet(out)
    return prepared.reads.select("file_name", "line_no", "rank", "qname", "flag", "rname", "pos", "mapq",
                                 "cigar", "is_duplicate")


# -- normalization and enrichment ------------------------------------------


def _database(spark, folder, *names):
    return _t(spark, folder, "database_lines").where(F.col("file_name").isin(*names))


def _split_calls(spark, folder):
    return N.split_multiallelic(vcf.vcf_records(_t(spark, folder, "vcf_lines"))).select(
        "file_name", "line_no", "allele", "chrom", "pos", "ref", "alt")


def join_clinvar(spark, folder):
    """ClinVar assertions for every call, by exact allele."""
    return X.join_clinvar(_split_calls(spark, folder),
                          allele_tables.clinvar_table(_database(spark, folder, "clinvar.vcf")))


def join_cadd(spark, folder):
    """Deleteriousness scores for every call, SNVs and indels."""
    return X.join_cadd(_split_calls(spark, folder), allele_tables.cadd_table(_t(spark, folder, "cadd_lines")))


def join_known_variants(spark, folder):
    """Known-variant ids and population frequencies for every call."""
    return X.join_known_variants(_split_calls(spark, folder), allele_tables.known_variants_table(
        _database(spark, folder, "known_variants.vcf")))


def allele_scores(spark, folder, name=None):
    """All score files as one table by allele, stored under ``name`` for later lookups."""
    table = score_store.allele_scores(
        scores.revel_scores(_t(spark, folder, "revel_rows")), scores.missense_scores(_t(spark, folder, "missense_rows")),
        allele_tables.cadd_table(_t(spark, folder, "cadd_lines")),
        vcf.vcf_records(_database(spark, folder, "spliceai_snv.vcf", "spliceai_indel.vcf")))
    return score_store.store_by_allele(table, name or f"allele_scores_{uuid.uuid4().hex}")


# -- across samples ----------------------------------------------------------


def sample_quality(spark, folder):
    """Quality summary of every sample file."""
    return H.sample_quality(vcf.vcf_records(_t(spark, folder, "vcf_lines")))


def cohort_carriers(spark, folder):
    """How many samples carry each normalized variant."""
    records = vcf.vcf_records(_t(spark, folder, "vcf_lines"))
    aligned = N.left_align(N.split_multiallelic(records), _tiles(spark, folder), carry=("gt",))
    return H.cohort_carriers(aligned, records.select("file_name").distinct().count())


def inheritance_candidates(spark, folder, max_af=0.01):
    """Genes whose rare protein-altering variants fit the gene's inheritance mode, per sample."""
    return H.inheritance_candidates(A.annotate_pairs(*_annotation_inputs(spark, folder), keep_source=True), max_af)


def clinvar_reanalysis(spark, folder):
    """Variants whose ClinVar significance differs between their annotation and the given release."""
    return clinvar_changes(_t(spark, folder, "vcf_lines"), _t(spark, folder, "gene_ids"),
                           allele_tables.clinvar_table(_database(spark, folder, "clinvar.vcf")))


#: CSQ fields and their columns, as an example of a caller's own choice.
CUSTOM_FIELDS = [("Consequence", "variant_consequence"), ("HGVSc", "hgvs_coding"), ("SIFT", "SIFT"), ("BIOTYPE", "biotype")]


def annotate_custom_fields(spark, folder, mapping=tuple(CUSTOM_FIELDS)):
    """The picked table with the caller's own CSQ fields under the caller's names."""
    return A.annotate_picked(*_annotation_inputs(spark, folder), mapping=list(mapping))


# -- JSON responses --------------------------------------------------------


def search_variants_json(spark, folder, limit=100, **filters):
    """The combined search as one JSON response with counts and variant records."""
    hits = Q.search_matches(pairs(spark, folder), **filters)
    return W.result_json(hits, Q.locus_order(), limit, count_all=True)
