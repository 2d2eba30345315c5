"""Cohort questions, call-file roles and incremental arrival on small hand-made rows."""

from pyspark.sql import functions as F

from variantframe.operators.cohort import cohort_carriers, inheritance_candidates, sample_quality
from variantframe.plans.benchmark import call_files
from variantframe.sources.vcf import vcf_catalog, vcf_records


def _lines(spark, rows):
    return spark.createDataFrame([(f, i, line) for i, (f, line) in enumerate(rows, 1)],
                                 "file_name string, line_no bigint, line string")


def test_sample_quality(spark):
    vcf = lambda ref, alt, status, gt: "\t".join(["1", "5", ".", ref, alt, "9", status, ".", "GT:DP", gt])
    lines = _lines(spark, [("a", vcf("A", "G", "PASS", "0/1:10")), ("a", vcf("a", "C,AT", "LowQual", "1/1:20")),
                           ("a", vcf("C", ".", "PASS", "./.:.")), ("b", vcf("C", "T", "PASS", "0/0:4"))])
    got = {r.file_name: r for r in sample_quality(vcf_records(lines)).collect()}
    a, b = got["a"], got["b"]
    assert (a.records, a.passed, a.snvs, a.indels, a.transitions, a.transversions) == (3, 2, 2, 1, 1, 1)
    assert (a.ti_tv, a.het, a.hom_alt, a.missing, a.het_hom, a.mean_depth) == (1.0, 1, 1, 1, 1.0, 15.0)
    assert (b.ti_tv, b.het_hom, b.mean_depth) == (None, None, 4.0)


def test_carriers_count_each_sample_once(spark):
    rows = [("a", "A", "G", "0/1"), ("a", "A", "G", "1|1"), ("b", "A", "G", "1"), ("c", "A", "G", "0/0"),
            ("c", "A", "*", "0/1"), ("c", "A", "T", "./1"), ("d", "A", "G", None)]
    alleles = spark.createDataFrame([(f, "1", 5, r, a, g) for f, r, a, g in rows],
                                    "file_name string, chrom string, pos bigint, ref string, alt string, gt string")
    got = {r.alt: (r.carriers, r.homozygotes, r.samples, r.carrier_share) for r in cohort_carriers(alleles, 4).collect()}
    assert got == {"G": (2, 2, 4, 0.5), "T": (1, 0, 4, 0.25)}


def test_inheritance_patterns(spark):
    rows = [("a", "G1", "v1", 1, "AD", None), ("a", "G2", "v1", 1, "AR", "0.001"), ("a", "G2", "v2", 1, "AR", None),
            ("a", "G3", "v1", 1, "AR", None), ("a", "G4", "v1", 3, "AD,AR", None), ("a", "G5", "v1", 3, "XLAD", None),
            ("a", "G6", "v1", 3, "AD", "0.5"), ("a", "G7", "v1", 3, None, None), ("a", "G1", "v1", 1, "AD", None)]
    pairs = spark.createDataFrame([(*r, "missense_variant&splice_region_variant") for r in rows],
                                  "file_name string, gene string, variant_id string, gt int, omim_inheritance string, "
                                  "gnomadg_af string, consequence string")
    got = {(r.gene, r.pattern): (r.het_variants, r.hom_variants) for r in inheritance_candidates(pairs).collect()}
    assert got == {("G1", "dominant"): (1, 0), ("G2", "recessive"): (2, 0), ("G4", "dominant"): (0, 1),
                   ("G4", "recessive"): (0, 1)}


def test_truth_files_are_those_of_the_sheet(spark):
    lines = _lines(spark, [("S1.caller_a.vcf", "x"), ("S1.caller_b.vcf", "#"), ("HG_truth.vcf", "x"), ("S2.caller_a.vcf", "x")])
    sheet = spark.createDataFrame([("S1", "HG_truth.vcf", "c.bed", None)],
                                  "sample_id string, benchmark_vcf string, benchmark_bed string, target_bed string")
    got = {(r.file_name, r.sample_id, r.caller) for r in call_files(lines, sheet).collect()}
    assert got == {("HG_truth.vcf", "S1", None), ("S1.caller_a.vcf", "S1", "caller_a"), ("S1.caller_b.vcf", "S1", "caller_b")}


def test_catalogue_lists_files_without_header(spark):
    lines = _lines(spark, [("a", "1\t5\t.\tA\tG\t.\t.\t."), ("b", "##contig=<ID=chr1,length=9>")])
    got = {r.file_name: (r.contigs, r.annotatable) for r in vcf_catalog(lines).collect()}
    assert got == {"a": ([], False), "b": (["chr1"], False)}


def test_incremental_takes_any_cut_of_the_lines(spark, data_root, tmp_path):
    from variantframe.plans.annotate import picked_with_source
    from variantframe.sources.lines import read_table
    from variantframe.streaming.incremental import read_incremental_table, start_incremental_annotation

    lines, *lookups = (read_table(spark, f"{data_root}/sf0.001", n) for n in
                       ("vcf_lines", "gene_ids", "gene_modes", "omim_rows", "acmg_lines"))
    one = lines.where(F.col("file_name") == lines.agg(F.min("file_name")).first()[0])
    inbox, table, seen, place = (str(tmp_path / n) for n in ("inbox", "table", "lines", "place"))
    header = F.col("line").startswith("#")
    # Records first, then the header, then everything again.
    for n, part in enumerate((one.where(~header), one.where(header).unionByName(one.where(header)), one)):
        part.coalesce(1).write.parquet(f"{inbox}/{n}")
        start_incremental_annotation(spark, f"{inbox}/*", table, seen, place, *lookups).awaitTermination()
    keys = ["line_no", "chrom", "pos", "alt", "gene"]
    got = sorted(map(str, read_incremental_table(spark, table).select(*keys).collect()))
    assert got == sorted(map(str, picked_with_source(one, *lookups).select(*keys).collect())) and got
