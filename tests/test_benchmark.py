"""Concordance labels and accuracy metrics."""

import pytest

from variantframe.operators.concordance import accuracy_metrics, accuracy_report, concordance


def test_labels(spark):
    calls = spark.createDataFrame([
        ("s", "a", "1", 10, "A", "C", "0|1"),   # TP (phase ignored)
        ("s", "a", "1", 20, "A", "G", "1/1"),   # genotype differs: FP and FN
        ("s", "a", "1", 30, "A", "T", "0/1"),   # FP
        ("s", "a", "1", 30, "A", "T", "0/1"),   # repeated record counts once
        ("s", "a", "1", 50, "A", "T", "0/0"),   # ignored
        ("s", "a", "1", 60, "A", "T", "./."),   # ignored
    ], "sample_id string, caller string, chrom string, pos long, ref string, alt string, gt string")
    truth = spark.createDataFrame([
        ("s", "1", 10, "A", "C", "1/0"), ("s", "1", 20, "A", "G", "0/1"), ("s", "1", 40, "A", "AT", "0/1"),
    ], "sample_id string, chrom string, pos long, ref string, alt string, gt string")
    got = sorted((r.pos, r.label, r.type) for r in concordance(calls, truth).collect())
    assert got == [(10, "TP", "SNP"), (20, "FN", "SNP"), (20, "FP", "SNP"), (30, "FP", "SNP"),
                   (40, "FN", "INDEL")]


def test_metrics_example_and_report(spark):
    labels = spark.createDataFrame(
        [("s", "a", "SNP", "TP")] * 8 + [("s", "a", "SNP", "FP")] * 2 + [("s", "a", "SNP", "FN")] * 8
        + [("s", "b", "SNP", "TP")] * 8 + [("s", "b", "SNP", "FN")] * 8 + [("s", "b", "INDEL", "FN")],
        "sample_id string, caller string, type string, label string")
    m = {(r.caller, r.type): r for r in accuracy_metrics(labels).collect()}
    a = m[("a", "SNP")]
    assert (a.tp, a.fp, a.fn) == (8, 2, 8)
    assert a.recall == pytest.approx(0.5) and a.precision == pytest.approx(0.8)
    assert a.f1 == pytest.approx(0.615385, abs=1e-6)
    b = m[("b", "INDEL")]
    assert b.recall == 0.0 and b.precision is None and b.f1 is None
    ds = spark.createDataFrame([("s", "sheet.tsv")], "sample_id string, dataset string")
    rep = {r.caller: r for r in accuracy_report(accuracy_metrics(labels), ds).collect()}
    assert rep["b"].best_snp is True and rep["a"].best_snp is False
    assert rep["a"].indel_f1 is None and rep["a"].best_indel is None
    assert rep["b"].dataset == "sheet.tsv"
