"""ClinVar reanalysis and copy-number calls, on lines and counts made up for the tests."""

from variantframe.operators.copy_number import copy_number_calls
from variantframe.plans.reanalysis import clinvar_changes

HEADER = ['##contig=<ID=chr1,length=1000>',
          '##INFO=<ID=CSQ,Number=.,Type=String,Description="x. Format: Consequence|SYMBOL|HGNC_ID|PICK|CLINVAR_CLNSIG">',
          "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"]


def test_significance_changes(spark):
    old = {10: "Benign&Affects", 20: "", 30: "Pathogenic", 40: "Benign", 50: "", 60: "Likely_benign"}
    new = {10: "affects|benign", 20: "Pathogenic", 30: "Benign", 60: "Likely_benign"}
    data = [f"chr1\t{pos}\t.\tA\tG\t9\tPASS\tCSQ=missense_variant|GENE1||1|{text}\tGT\t0/1" for pos, text in old.items()]
    lines = spark.createDataFrame([("s1.vcf", i, line) for i, line in enumerate(HEADER + data + data[1:2])],
                                  "file_name string, line_no bigint, line string")
    ids = spark.createDataFrame([], spark.read.parquet(_table("gene_ids")).schema)
    fields = ["clinvar_clnsig", "clinvar_clnsigconf", "clinvar_id", "clinvar_clnrevstat", "clinvar_geneinfo"]
    release = spark.createDataFrame([("1", pos, "A", "G", text, None, None, None, None) for pos, text in new.items()],
                                    "chrom string, pos bigint, ref string, alt string, " + ", ".join(f"{f} string" for f in fields))
    got = sorted((r.pos, r.gene, r.old_significance, r.new_significance, r.change)
                 for r in clinvar_changes(lines, ids, release).collect() if r.change != "withdrawn")
    assert got == [(20, "GENE1", None, "Pathogenic", "new")] * 2 + [(30, "GENE1", "Pathogenic", "Benign", "changed")]
    gone = clinvar_changes(lines, ids, release).where("change = 'withdrawn'").collect()
    assert [(r.pos, r.old_significance, r.new_significance) for r in gone] == [(40, "Benign", None)]


def _table(name):
    import os
    return f"{os.environ['TEST_DATA_DIR']}/odd/{name}.parquet"


def test_copy_number(spark):
    def reads(sample, target):
        if sample == "s1" and target in (10, 11, 12):
            return 50
        if sample == "s2" and target == 20:
            return 160
        return 0 if target == 39 else 100 + (7 * target + len(sample)) % 5

    rows = [(s, "chr1", 1000 * t, 1000 * t + 100, reads(s, t)) for s in ("s1", "s2", "s3", "s4") for t in range(40)]
    counts = spark.createDataFrame(rows + rows[:5] + [("empty", "chr1", 0, 100, 0)],
                                   "sample string, chrom string, start bigint, end bigint, read_count bigint")
    got = sorted((r["sample"], r["start"], r["end"], r["kind"], r["targets"], r["reads"])
                 for r in copy_number_calls(counts).collect())
    assert got == [("s1", 10_000, 12_100, "deletion", 3, 150), ("s2", 20_000, 20_100, "duplication", 1, 160)]
    assert copy_number_calls(counts.where("sample = 's1'")).isEmpty()
    assert copy_number_calls(counts.limit(0)).isEmpty()
