"""Score call sets against truth sets, for every sample of the sample sheets.

Samples, truth files and region files come from the sheets; each other file
``<sample>.<caller>.vcf`` of the call table is one call set.  Calls and
truth go through the same steps -- PASS only, split per ALT, left-aligned,
inside the sample's confident regions and, when it has one, its target
file -- and are then labelled and counted.  Samples and callers are columns,
so every sample and caller is scored in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.functions.text import file_stem
from variantframe.operators import concordance as K
from variantframe.operators import haplotypes
from variantframe.operators.intervals import points_in
from variantframe.operators.joins import broadcast_if_small
from variantframe.operators.normalize import left_align, split_multiallelic
from variantframe.sources.bed import bed_intervals
from variantframe.sources.genome import genome_tiles
from variantframe.sources.manifest import sample_manifest
from variantframe.sources.vcf import vcf_records


def call_files(call_lines: DataFrame, sheet: DataFrame) -> DataFrame:
    """The sheet's rows for each VCF file: a sample's truth file by its name, other files by their sample.

    ``caller`` is null for truth files.
    """
    names = call_lines.select("file_name").distinct()
    sheet = sheet.select("sample_id", "benchmark_vcf", "benchmark_bed", "target_bed").distinct()
    truth = names.join(sheet, F.col("file_name") == F.col("benchmark_vcf")).withColumn("caller", F.lit(None).cast("string"))
    calls = (names.join(sheet.select("benchmark_vcf"), F.col("file_name") == F.col("benchmark_vcf"), "left_anti")
             .withColumn("sample_id", file_stem(F.col("file_name"))).join(sheet, "sample_id")
             .withColumn("caller", F.regexp_extract("file_name", r"^[^.]*\.(.*)\.vcf$", 1)))
    return truth.unionByName(calls)


def _prepared_calls(call_lines, files, tiles, regions):
    recs = vcf_records(call_lines)
    recs = recs.where(F.array_contains("filters", "PASS"))
    split = split_multiallelic(recs)
    aligned = left_align(split, tiles, carry=("gt", "qual"))
    a = aligned.join(broadcast_if_small(files), "file_name")
    a = points_in(a, "chrom", F.col("pos") - 1, regions, by=("benchmark_bed", "file_name_bed"))
    with_t = points_in(a.where(F.col("target_bed").isNotNull()), "chrom", F.col("pos") - 1, regions,
                       by=("target_bed", "file_name_bed"))
    return materialize(with_t.unionByName(a.where(F.col("target_bed").isNull())))


def _compared(sheet_lines, call_lines, region_lines, genome_lines):
    """Arguments for scoring: calls, truth and the callers of each sample; and the genome's tiles."""
    sheet = sample_manifest(sheet_lines)
    tiles = materialize(genome_tiles(genome_lines))
    regions = bed_intervals(region_lines).withColumnRenamed("file_name", "file_name_bed")
    files = materialize(call_files(call_lines, sheet))
    a = _prepared_calls(call_lines, files, tiles, regions)
    cols = ["sample_id", "chrom", "pos", "ref", "alt", "gt"]
    return (a.where("caller IS NOT NULL").select(*cols, "caller", "qual"), a.where("caller IS NULL").select(*cols),
            files.where("caller IS NOT NULL")), tiles


def concordance_labels(sheet_lines, call_lines, region_lines, genome_lines) -> DataFrame:
    """TP/FP/FN per sample, caller and normalized variant."""
    return K.concordance(*_compared(sheet_lines, call_lines, region_lines, genome_lines)[0])


def accuracy_by_quality(sheet_lines, call_lines, region_lines, genome_lines) -> DataFrame:
    """Metrics of every caller at each quality cut-off."""
    scored, _ = _compared(sheet_lines, call_lines, region_lines, genome_lines)
    return K.accuracy_by_quality(materialize(K.labels_with_quality(*scored)))


def haplotype_labels(sheet_lines, call_lines, region_lines, genome_lines) -> DataFrame:
    """The variants that concordance labels, accepted if both sides give the same sequences with them."""
    scored, tiles = _compared(sheet_lines, call_lines, region_lines, genome_lines)
    return haplotypes.haplotype_labels(*K.compared(*scored), tiles)


def benchmark_callsets(sheet_lines, call_lines, region_lines, genome_lines
                       ) -> tuple[DataFrame, DataFrame]:
    """(metrics, report): per sample/caller/type metrics and the wide report."""
    labels = concordance_labels(sheet_lines, call_lines, region_lines, genome_lines)
    metrics = K.accuracy_metrics(labels)
    datasets = sample_manifest(sheet_lines).select("sample_id", F.col("sheet").alias("dataset"))
    return metrics, K.accuracy_report(metrics, datasets)
