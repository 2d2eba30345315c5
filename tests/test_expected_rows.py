"""Filters, score columns and gene names on a few variants made up for the test, with the rows that must come out."""

import pytest

from variantframe.operators import enrich, filters
from variantframe.plans.annotate import annotate_picked

ACMG = "acmg_classification"
FIELDS = [*filters.STANDARD_PROJECTION[:11], "am_pathogenicity", ACMG, "acmg_evidences"]


@pytest.fixture(scope="module")
def picked(spark):
    def row(chrom, pos, gene, consequence=None, am_class=None, acmg=None):
        return chrom, pos, "A", "G", 30.0, gene, consequence, "c.1A>G", None, None, am_class, "0.5", acmg, None

    types = ", ".join(f"{c} {'long' if c == 'pos' else 'double' if c == 'qual' else 'string'}" for c in FIELDS)
    return spark.createDataFrame([
        row("chr2", 9, "B", "stop_gained&splice_region_variant", "benign"), row("chr1", 30, None, "frameshift_variant"),
        row("chr1", 20, "A", "missense_variant", "likely_pathogenic", "Benign"), row("chr1", 20, "A", None, None, ""),
        row("chr1", 10, "C", "Stop_gained"), row("chr10", 1, "C", "stop_gained", acmg="Pathogenic"),
        row("chr2", 9, "B", "stop_gained&splice_region_variant", "benign")], types).selectExpr("1 AS other", "*")


def places(table):
    return [(r.chrom, r.pos) for r in table.collect()]


def test_standard_view_keeps_repeated_rows(picked):
    found = filters.standard_projection(picked)
    assert found.columns == FIELDS
    assert sorted(map(str, found.collect())) == sorted(map(str, picked.drop("other").collect()))


def test_one_contig_by_position(picked):
    assert places(filters.variants_by_chromosome(picked, "chr1")) == [("chr1", p) for p in (10, 20, 20, 30)]
    assert places(filters.variants_by_chromosome(picked, "chr1", 20, 30, limit=2)) == [("chr1", 20)] * 2
    assert places(filters.variants_by_chromosome(picked, "1")) == []


def test_high_impact_is_a_stop_gain_or_frameshift(picked):
    assert places(filters.high_impact_variants(picked)) == [("chr1", 30), ("chr10", 1), ("chr2", 9), ("chr2", 9)]
    assert places(filters.high_impact_variants(picked, "chr1", ignore_case=True)) == [("chr1", 10), ("chr1", 30)]


def test_rows_with_a_class(picked):
    assert places(filters.alphamissense_annotated(picked)) == [("chr1", 20), ("chr2", 9), ("chr2", 9)]
    assert places(filters.alphamissense_annotated(picked, limit=1)) == [("chr1", 20)]
    assert [r[ACMG] for r in filters.acmg_classified(picked).collect()][-1] == "Pathogenic"
    assert places(filters.acmg_classified(picked)) == [("chr1", 20), ("chr1", 20), ("chr10", 1)]


def test_gene_membership_is_exact(spark):
    table = spark.createDataFrame([(1, ["A", "B"]), (2, ["AB"]), (3, []), (4, None), (5, ["B", None])], "id int, genes array<string>")
    assert sorted(r.id for r in filters.variants_by_gene_membership(table, "B").collect()) == [1, 5]


def test_missense_score_and_class_come_from_one_row(spark):
    allele = "chrom string, pos long, ref string, alt string"
    calls = spark.createDataFrame([("chr1", 5, "A", "G"), ("chr1", 5, "A", "G"), ("chrM", 7, "A", "G"), ("chr1", 5, "A", "T")], allele)
    scores = spark.createDataFrame([("1", 5, "A", "G", 0.2, "z"), ("1", 5, "A", "G", 0.9, "b"), ("1", 5, "A", "G", None, "a"),
                                    ("MT", 7, "A", "G", 0.1, None)], allele + ", am_pathogenicity double, am_class string")
    found = sorted((r.pos, r.alt, r.am_score, r.am_label) for r in enrich.join_alphamissense(calls, scores).collect()
                   if r.am_score is not None)
    assert found == [(5, "G", 0.9, "b"), (5, "G", 0.9, "b"), (7, "G", 0.1, None)]
    assert enrich.join_alphamissense(calls, scores).count() == 4


def test_numbers_and_highest_frequency(spark):
    table = spark.createDataFrame([("0.5", "1e-2", "0.01", "0.9"), (" 2 ", "0.1&0.2", ".", None), ("", None, "x", "1")],
                                  "revel string, afr_af string, eas_af string, max_af string")
    found = enrich.numeric_scores(table).collect()
    assert [(r.revel_num, r.afr_af_num, r.eas_af_num, r.max_af_num) for r in found] == [
        (0.5, 0.01, 0.01, 0.9), (2.0, None, None, None), (None, None, None, 1.0)]
    highest = enrich.max_population_frequency(table, ["afr_af", "eas_af"]).collect()
    assert [(r.max_af_calc, r.max_af_pops_calc) for r in highest] == [(0.01, "afr_af&eas_af"), (None, None), (None, None)]


@pytest.fixture(scope="module")
def inputs(spark):
    csq = 'Format: Allele|Consequence|SYMBOL|HGNC_ID|PICK|BIOTYPE'
    lines = ["##contig=<ID=chr1,length=99>", f'##INFO=<ID=CSQ,Number=.,Type=String,Description="Effects. {csq}">',
             "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1",
             "chr1\t5\t.\tA\tG\t9\tPASS\tCSQ=G|x| OWN |HGNC:1||coding,G|y|OWN|HGNC:9|1|,G|z|OWN|2|1| \tGT\t0/1",
             "chr1\t6\t.\tA\tG\t9\tPASS\tCSQ=G|x|  ||1|a b \tGT\t0/1"]
    vcf = spark.createDataFrame([(n, "S1.vcf", n, line) for n, line in enumerate(lines)],
                                "line_id long, file_name string, line_no long, line string")
    ids = spark.createDataFrame([(1, "HGNC:1", "OLD"), (2, " 1 ", "NEW"), (3, "HGNC:2", None)],
                                "line_id long, hgnc_id string, hgnc_symbol string")
    return vcf, ids


def test_own_fields_change_neither_rows_nor_genes(spark, data_root, inputs):
    lookups = [spark.read.parquet(f"{data_root}/sf0.001/{n}.parquet") for n in ("gene_modes", "omim_rows", "acmg_lines")]
    mapping = [("Consequence", "effect"), ("BIOTYPE", "BIOTYPE"), ("Unknown", "nothing")]
    own, usual = (annotate_picked(*inputs, *lookups, **extra) for extra in ({"mapping": mapping}, {}))
    assert "consequence" not in own.columns
    assert sorted((r.pos, r.gene, r.effect, r.BIOTYPE, r.nothing) for r in own.collect()) == [
        (5, "OWN", "y", None, None), (6, None, "x", "a b ", None)]
    assert sorted((r.pos, r.gene) for r in usual.collect()) == [(5, "OWN"), (6, None)]
