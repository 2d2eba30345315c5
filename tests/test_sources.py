"""Parsers of line tables, on lines made up for the test."""

from pyspark.sql import functions as F

from variantframe.sources.bed import bed_intervals
from variantframe.sources.intervar import acmg_table
from variantframe.sources.vcf import genotype_fields, vcf_bad_lines, vcf_catalog, vcf_records


def lines_df(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, ln) for i, ln in enumerate(lines)],
                                 "file_name string, line_no long, line string")


VCF = [
    "##fileformat=VCFv4.2",
    "##contig=<ID=chr1,length=100>",
    "##contig=<ID=chrUn_x,length=10>",
    "##contig=<ID=chrMT,length=10>",
    '##INFO=<ID=CSQ,Number=.,Type=String,Description="Effects. Format: Allele|Consequence| PICK ">',
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1",
    "chr1\t10\trs1\tA\tC,G\t.\tLowQual;LowGQ\tDP=5;DB;DP=7;CSQ=C|x|1\tGT:DP:GQ:AD\t1/2:.:.:2,5,7",
    "chr1\t11\t.\tA\t.\t12.5\t.\t.\tGT:AD\t./.:.",
    "chr1\tx\t.\tA\tC\tabc\tPASS\tDP=1",
    "chr1\t12\t.\tA",
    "chr1\t13\t.\tA\tT\t1\tPASS\tDP=1\tGT:AD\t1|1:3",
    "chr1\t14\t.\tA\tT\t1\tPASS\tDP=1\tGT\t1",
]


def test_vcf_records_and_bad_lines(spark):
    lines = lines_df(spark, "S1.vep.vcf", VCF)
    recs = {r.line_no: r for r in vcf_records(lines).collect()}
    assert sorted(recs) == [7, 8, 9, 11, 12]
    r = recs[7]
    assert (r.chrom, r.pos, r.id, r.alts, r.qual, r.filters) == ("chr1", 10, "rs1", ["C", "G"], None,
                                                                 ["LowQual", "LowGQ"])
    assert r.info == {"DP": "5", "DB": "", "CSQ": "C|x|1"}
    assert r.fmt == {"GT": "1/2", "DP": ".", "GQ": ".", "AD": "2,5,7"}
    assert recs[8].alts == [] and recs[8].filters == [] and recs[8].info == {} and recs[8].qual == 12.5
    assert recs[9].pos is None and recs[9].fmt is None
    assert [b.line_no for b in vcf_bad_lines(lines).collect()] == [10]


def test_genotypes(spark):
    g = {r.line_no: r for r in genotype_fields(vcf_records(lines_df(spark, "S1.vep.vcf", VCF))).collect()}
    assert (g[7].gt, g[7].dp, g[7].gq, g[7].ad, g[7].alt_depth) == (1, 14, None, "2:5", 5)
    assert (g[8].gt, g[8].dp, g[8].ad) == (2, None, None)
    assert g[9].gt is None
    assert (g[11].gt, g[11].dp, g[11].ad) == (3, 3, None)
    assert g[12].gt == 3


def test_catalog(spark):
    c = vcf_catalog(lines_df(spark, "S1.vep.vcf", VCF)).first()
    assert c.sample == "S1"
    assert c.contigs == ["chr1", "chrUn_x", "chrMT"]
    assert c.csq_fields == ["Allele", "Consequence", "PICK"]
    assert c.standard_contigs == ["chr1"] and c.annotatable


def test_bed(spark):
    lines = lines_df(spark, "t.bed", ["track name=x", "browser position chr1", "# c", "", "chr1\t5\t9",
                                      "chr1\t9\t5", "chr1\ta\t9", "1\t0\t3\tname", "chr1\t5\t9"])
    got = [(r.chrom, r.start, r.end, r.name) for r in bed_intervals(lines).orderBy("line_no").collect()]
    assert got == [("chr1", 5, 9, None), ("1", 0, 3, "name"), ("chr1", 5, 9, None)]


def test_acmg_table_rules(spark):
    head = "\t".join(["#Chr", "Start", "End", "Ref", "Alt", "Ref.Gene"] + [f"c{i}" for i in range(7, 14)]
                     + ["InterVar: InterVar and Evidence"])

    def row(chrom, start, gene, text, fields=14):
        vals = [chrom, start, start, "A", "G", gene] + ["."] * 7 + [text]
        return "\t".join(vals[:fields])

    lines = lines_df(spark, "S9.hg38_multianno.txt.intervar", [
        head,
        row("1", "100", "G1", "InterVar: Benign BA1=1"),
        row("1", "100", "G1", "InterVar: Pathogenic PVS1=1"),
        row("1", "101", "NONE", "InterVar: Benign BA1=1"),
        row("1", "102", ".", "InterVar: Benign BA1=1"),
        row("1", "103", "G2", "InterVar: Benign BA1=1", fields=13),
        row("1", "104", "G3", "InterVar: Benign"),
        row("1", "105", "", "InterVar: Benign BA1=1"),
    ])
    got = [tuple(r) for r in acmg_table(lines).collect()]
    assert got == [("S9", "1", 100, "A", "G", "G1", "Pathogenic", "PVS1")]


def test_small_inputs_parse_after_spreading(spark, tmp_path):
    from pyspark.sql import functions as F

    from variantframe.sources.lines import read_table
    path = tmp_path / "few_lines.parquet"
    spark.createDataFrame([("f.vcf", i, f"chr1\t{i}\t.\tA\tG") for i in range(50)],
                          "file_name string, line_no long, line string").coalesce(1).write.parquet(str(path))
    lines = read_table(spark, str(tmp_path), "few_lines")
    parsed = lines.where(F.size(F.split("line", "\t")) >= 5)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    # The parsing filter must stay above the exchange that spreads the rows.
    assert plan.index("Filter") < plan.index("Repartition")
    assert parsed.count() == 50


def test_classifier_lines_are_not_shuffled_by_file(spark, data_root):
    from variantframe.sources.intervar import acmg_table
    from variantframe.sources.lines import read_table
    t = acmg_table(read_table(spark, f"{data_root}/sf0.001", "acmg_lines"))
    plan = t._jdf.queryExecution().executedPlan().toString()
    # Per-file header layouts are broadcast; lines are never joined by file through a shuffle.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert t.count() > 0


def test_info_and_format_are_parsed_once(spark):
    def line(info, *sample):
        return "\t".join(["1", "5", ".", "A", "C", ".", ".", info, *sample])

    texts = [line("A=1;B;A=2;C=x=y;;", "GT:DP:GT", "0/1:7:1/1:9"), line(".", "GT:DP", "0/1"), line("A=1")]
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(texts)], "file_name string, line_no long, line string")
    records = vcf_records(lines)
    assert [(r["info"], r.fmt) for r in records.orderBy("line_no").collect()] == [
        ({"A": "1", "B": "", "C": "x=y"}, {"GT": "0/1", "DP": "7"}), ({}, {"GT": "0/1", "DP": None}), ({"A": "1"}, None)]
    plan = records.select("info")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(", ;, -1)") == 1
