"""Exports: exact round trips through the written files."""

import csv
import glob
import gzip

from pyspark.sql import functions as F

from variantframe.operators.export import export_tsv, vcf_lines_out, write_vcf


def test_tsv_round_trip(spark, tmp_path):
    # Made-up values with padding, tabs, quotes and newlines.
    df = spark.createDataFrame([
        ("chr1", 5, " padded ", ["a", None], None),
        ("chr2", 6, 'with\ttab and "quote"', [], "x\ny"),
    ], "chrom string, pos long, note string, arr array<string>, other string")
    path = str(tmp_path / "out")
    rows = export_tsv(df, path, row_filter=lambda d: d.where(F.col("pos") > 0), single_file=True)
    assert [r.arr for r in rows.collect()] == ['["a",null]', "[]"]
    files = glob.glob(f"{path}/part-*")
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        data = list(csv.reader(fh, delimiter="\t", quotechar='"'))
    assert data[0] == ["chrom", "pos", "note", "arr", "other"]
    assert data[1] == ["chr1", "5", " padded ", '["a",null]', ""]
    assert data[2] == ["chr2", "6", 'with\ttab and "quote"', "[]", "x\ny"]


def test_tsv_parts_in_order_are_one_table(spark, tmp_path):
    df = spark.createDataFrame([(f"chr{i % 3}", i) for i in range(40)], "chrom string, pos long").repartition(4)
    path = str(tmp_path / "parts")
    export_tsv(df, path)
    files = sorted(glob.glob(f"{path}/part-*"))
    assert len(files) > 1
    data = []
    for f in files:
        with open(f, newline="") as fh:
            data += csv.reader(fh, delimiter="\t")
    assert data[0] == ["chrom", "pos"]
    assert sorted(data[1:]) == sorted([f"chr{i % 3}", str(i)] for i in range(40))


def test_vcf_lines_and_file(spark, tmp_path):
    variants = spark.createDataFrame([("c2", 5, "A", "G", None, "PASS"), ("c1", 9, "C", "T", "3.5", None),
                                      ("c1", 2, "G", "A", "1", "LowQual"), ("c1", 2, "G", "A", "1", "LowQual"),
                                      ("c1", None, "G", "A", "1", "PASS")],
                                     "chrom string, pos long, ref string, alt string, qual string, filter string")
    contigs = spark.createDataFrame([("c1", 10, 0), ("c2", 20, 1)], "contig string, length long, ordinal int")
    lines = vcf_lines_out(variants, contigs)
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == ["##fileformat=VCFv4.2", "##contig=<ID=c1,length=10>", "##contig=<ID=c2,length=20>",
                   "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO",
                   "c1\t2\t.\tG\tA\t1\tLowQual\t.", "c1\t2\t.\tG\tA\t1\tLowQual\t.",
                   "c1\t9\t.\tC\tT\t3.5\t.\t.", "c2\t5\t.\tA\tG\t.\tPASS\t."]
    path = str(tmp_path / "vcf")
    write_vcf(lines, path)
    text = []
    for f in sorted(glob.glob(f"{path}/part-*")):
        with gzip.open(f, "rt") as fh:
            text += fh.read().splitlines()
    assert text == got


def test_result_json_orders_limits_and_counts(spark):
    import json

    from pyspark.sql import functions as F

    from variantframe.operators.export import result_json
    df = spark.createDataFrame([("chr2", 5, None), ("chr10", 9, "G1"), ("chr1", 7, "G2"), ("chr1", 3, None)],
                               "chrom string, pos long, gene string")
    order = [F.col("chrom"), F.col("pos")]
    doc = json.loads(result_json(df, order, limit=3).first().json)
    assert doc["returned_count"] == doc["total_count"] == 3
    assert [(v["chrom"], v["pos"]) for v in doc["variants"]] == [("chr1", 3), ("chr1", 7), ("chr10", 9)]
    assert doc["variants"][0]["gene"] is None and "gene" in doc["variants"][0]
    doc = json.loads(result_json(df, order, limit=2, count_all=True).first().json)
    assert (doc["total_count"], doc["returned_count"]) == (4, 2)


def test_columns_json(spark):
    import json

    from pyspark.sql import functions as F

    from variantframe.operators.export import columns_json
    df = spark.createDataFrame([("chr2", 5), ("chr1", 7), ("chrX", None)], "chrom string, n long")
    doc = json.loads(columns_json(df, [F.col("chrom")]).first().json)
    assert doc == {"stats": {"chrom": ["chr1", "chr2", "chrX"], "n": [7, 5, None]}}
