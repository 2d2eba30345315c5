"""Allele-keyed annotation files and their joins to calls."""

from variantframe.operators import enrich as X
from variantframe.sources import allele_tables as AT

VCF_HEAD = ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"]


def _lines(spark, name, text):
    # Made-up annotation file for the test.
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(text)],
                                 "file_name string, line_no long, line string")


def _calls(spark, rows):
    return spark.createDataFrame(rows, "id long, chrom string, pos long, ref string, alt string")


CALLS = [(1, "chr1", 100, "A", "G"), (2, "chr1", 100, "A", "T"), (3, "chrX", 5, "CT", "C"),
         (4, "chr1", 100, "A", "G"), (5, "chr2", 7, "G", "A")]


def test_clinvar_exact_allele_and_bare_contigs(spark):
    clin = _lines(spark, "clinvar.vcf", VCF_HEAD + [
        "1\t100\t111\tA\tG\t.\t.\tCLNSIG=Pathogenic;CLNREVSTAT=criteria_provided;GENEINFO=G1:1",
        "1\t100\t112\tA\tG\t.\t.\tCLNSIG=Likely_pathogenic",
        "X\t5\t113\tCT\tC\t.\t.\tCLNSIG=Benign;CLNSIGCONF=Benign(1)",
        "2\t7\t114\tG\tC,A\t.\t.\tCLNSIG=Uncertain_significance"])
    out = X.join_clinvar(_calls(spark, CALLS), AT.clinvar_table(clin))
    got = {r.id: (r.clinvar_clnsig, r.clinvar_id, r.clinvar_clnsigconf, r.clinvar_geneinfo) for r in out.collect()}
    assert out.count() == len(CALLS)
    assert got[1] == ("Likely_pathogenic&Pathogenic", "111&112", None, "G1:1")
    assert got[4] == got[1]
    assert got[2] == (None, None, None, None)
    assert got[3] == ("Benign", "113", "Benign(1)", None)
    assert got[5] == ("Uncertain_significance", "114", None, None)


def test_cadd_union_and_highest_phred(spark):
    head = ["## made-up CADD", "#Chrom\tPos\tRef\tAlt\tRawScore\tPHRED"]
    snv = _lines(spark, "snv.tsv", head + ["1\t100\tA\tG\t1.5\t20.1", "1\t100\tA\tG\t2.5\t25.0",
                                           "1\t100\tA\tC\t0.1\t1.0"])
    indel = _lines(spark, "indel.tsv", head + ["X\t5\tCT\tC\t3.0\t30.0"])
    out = X.join_cadd(_calls(spark, CALLS), AT.cadd_table(snv), AT.cadd_table(indel))
    got = {r.id: (r.cadd_raw, r.cadd_phred) for r in out.collect()}
    assert out.count() == len(CALLS)
    assert got[1] == (2.5, 25.0) and got[4] == (2.5, 25.0)
    assert got[3] == (3.0, 30.0)
    assert got[2] == (None, None) and got[5] == (None, None)


def test_spliceai_by_allele_and_gene(spark):
    lines = _lines(spark, "spliceai.vcf", VCF_HEAD + [
        "chr1\t100\t.\tA\tG,T\t.\t.\tSpliceAI=G|G1|0.10|0.00|0.50|0.00|-3|4|10|2,G|G2|0.01|0.02|0.03|0.04|1|2|3|4,"
        "T|G1|0.9|0.0|0.0|0.0|5|5|5|5",
        "chr1\t100\t.\tA\tG\t.\t.\tSpliceAI=G|G1|0.20|0.00|0.00|0.00|1|1|1|1"])
    entries = spark.createDataFrame([(1, "chr1", 100, "A", "G", "G1"), (2, "chr1", 100, "A", "G", "G2"),
                                     (3, "chr1", 100, "A", "T", "G2"), (4, "chr1", 100, "A", "T", "G1")],
                                    "id long, chrom string, pos long, ref string, alt string, symbol string")
    out = X.join_spliceai(entries, AT.spliceai_table(lines))
    got = {r.id: (r.spliceai_pred_ds_ag, r.spliceai_pred_ds_dg, r.spliceai_pred_dp_ag, r.spliceai_pred_symbol)
           for r in out.collect()}
    assert out.count() == 4
    # Two predictions for (G, G1): the one with the larger delta (0.50) wins.
    assert got[1] == (0.10, 0.50, -3, "G1")
    assert got[2] == (0.01, 0.03, 1, "G2")
    assert got[3] == (None, None, None, None)
    assert got[4] == (0.9, 0.0, 5, "G1")


def test_known_variants_ids_and_per_allele_frequencies(spark):
    lines = _lines(spark, "known.vcf", VCF_HEAD + [
        "chr1\t100\trs1;rs9\tA\tG,T\t.\t.\tAF=0.1,0.2;gnomADg_AF=0.3,0.4;AFR_AF=0.5,0.6",
        "chr1\t100\trs2\tA\tG\t.\t.\tAF=0.05",
        "chr2\t7\t.\tG\tA\t.\t.\tAF=7.5e-05"])
    out = X.join_known_variants(_calls(spark, CALLS), AT.known_variants_table(lines))
    got = {r.id: (r.known_ids, r.af, r.gnomadg_af, r.afr_af) for r in out.collect()}
    assert out.count() == len(CALLS)
    assert got[1] == ("rs1&rs2&rs9", 0.1, 0.3, 0.5)
    assert got[2] == ("rs1&rs9", 0.2, 0.4, 0.6)
    assert got[5] == (None, 7.5e-05, None, None)
    assert got[3] == (None, None, None, None)


def test_score_table_is_cut_to_call_alleles_first(spark):
    clin = _lines(spark, "clinvar.vcf", VCF_HEAD + ["1\t100\t111\tA\tG\t.\t.\tCLNSIG=Pathogenic"])
    plan = X.join_clinvar(_calls(spark, CALLS), AT.clinvar_table(clin))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "LeftSemi" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
