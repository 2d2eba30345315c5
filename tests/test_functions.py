"""Column expressions on small hand-built rows, including odd ones."""

from pyspark.sql import functions as F

from variantframe.functions.acmg import with_acmg_call
from variantframe.functions.clinvar import CLINVAR_ABBREVIATIONS, clinvar_label
from variantframe.functions.contigs import canonical_contig, strip_chr
from variantframe.functions.hashing import pair_id, variant_id
from variantframe.functions.text import to_double


def test_clinvar_label_cases(spark):
    df = spark.createDataFrame([
        ("Pathogenic/Likely_pathogenic", None),
        ("Conflicting_classifications_of_pathogenicity", "Pathogenic(1)&Uncertain_significance(2)"),
        ("Benign&association_not_found", None),
        (None, None),
        (None, "Pathogenic(1)"),
        ("confers_sensitivity", "x"),
    ], "s string, c string")
    got = [r[0] for r in df.select(clinvar_label(F.col("s"), F.col("c"))).collect()]
    assert got == ["PAT/LP", "CONF; PAT(1); VUS(2)", "BEN&NOASSO", None, None, "CONFER; x"]


def test_acmg_evidence_cases(spark):
    texts = [
        "InterVar: Pathogenic PVS1=1 PS=[0, 1] PM=[0,0,3] BP=[0]",
        " InterVar: Uncertain significance PVS1=0 PS=[0, 0, 0, 0, 0] PM=[0, 1, 0, 0, 0, 0, 0]",
        "InterVar: Likely benign PVS1=0 BS=[1, 0, 0, 0, 0]",
        "InterVar: Benign",
        "InterVar: Likely_pathogenic PVS1=1",
        "no classifier text",
        "InterVar: Pathogenic PVS1=0",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.acmg_classification, r.acmg_evidences) for r in with_acmg_call(df, "t").collect()]
    assert got == [("Pathogenic", "PVS1, PS2, PM3"), ("Uncertain significance", "PM2"), ("Likely benign", "BS1"),
                   (None, None), (None, None), (None, None), ("Pathogenic", None), (None, None)]


def test_hashes(spark):
    df = spark.createDataFrame([("chr1", 10492, "C", "T", "DDX11L1"), ("chr1", 10492, "C", "T", None)],
                               "chrom string, pos long, ref string, alt string, gene string")
    rows = df.select(variant_id(*[F.col(c) for c in ("chrom", "pos", "ref", "alt")]).alias("v"),
                     pair_id(*[F.col(c) for c in ("chrom", "pos", "ref", "alt", "gene")]).alias("p")).collect()
    assert rows[0].v == "f4cd8f2809b7c69e0f1a2217b28bb85e"
    assert rows[0].p == "77a44f4a9d056a3b000dd2da80e47ed4"
    assert rows[1].p is None


def test_contig_names(spark):
    names = ["chr1", "1", "chrM", "M", "chrMT", "chrx", "CHRY", "chrUn_x", "MT", "m"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [tuple(r) for r in df.select(strip_chr(F.col("n")), canonical_contig(F.col("n"))).collect()]
    assert got == [("1", "1"), ("1", "1"), ("M", "MT"), ("M", "MT"), ("MT", "MT"), ("x", "X"),
                   ("CHRY", "Y"), ("Un_x", "Un_x"), ("MT", "MT"), ("m", "MT")]


def test_numbers(spark):
    vals = [" 0.5 ", "7.5e-05", "0.1&0.2", "", None, "NaN", "1e3", ".5", "-2", "abc"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(to_double(F.col("v"))).collect()]
    assert got == [0.5, 7.5e-05, None, None, None, None, 1000.0, 0.5, -2.0, None]


def test_clinvar_terms_are_replaced_once(spark):
    table = spark.createDataFrame([("Benign", None)], "s string, c string")
    plan = table.select(clinvar_label(F.col("s"), F.col("c")).alias("label"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 2 * len(CLINVAR_ABBREVIATIONS)
