"""Consensus of callers, accuracy by quality, and classes from evidence codes."""

import pytest
from pyspark.sql import functions as F

from variantframe import queries as q
from variantframe.functions.acmg import COMBINING_RULES, class_from_evidence
from variantframe.operators.consensus import consensus_calls


def test_consensus_of_callers(spark):
    rows = [("s.a.vcf", 5, "0/1"), ("s.b.vcf", 5, "1|0"), ("s.c.vcf", 5, "1/1"), ("s.c.vcf", 5, "1/1"),
            ("s.a.vcf", 7, "0/1"), ("s.b.vcf", 7, "1/1"), ("s.a.vcf", 8, "0/1"), ("s.a.vcf", 8, "1/1"),
            ("s.a.vcf", 9, "0/1"), ("s.b.vcf", 9, "0/0"), ("s.c.vcf", 9, "./1"), ("t.b.x.vcf", 5, "0/1")]
    aligned = spark.createDataFrame([(f, "c", p, "A", "G", g) for f, p, g in rows],
                                    "file_name string, chrom string, pos long, ref string, alt string, gt string")
    found = {(r.sample_id, r.pos): (r.callers, r.genotype) for r in consensus_calls(aligned).collect()}
    assert found == {("s", 5): (["a", "b", "c"], "0/1"), ("s", 7): (["a", "b"], None)}
    assert {(r.sample_id, r.pos) for r in consensus_calls(aligned, 1).collect()} == {("s", p) for p in (5, 7, 8, 9)} | {("t", 5)}


def test_accuracy_at_each_cut_off(spark, data_root):
    folder = f"{data_root}/sf0.001"
    key = ("sample_id", "caller", "type")
    overall = {tuple(r[k] for k in key): r for r in q.accuracy_metrics(spark, folder).collect()}
    steps = {}
    for r in q.accuracy_by_quality(spark, folder).collect():
        steps.setdefault(tuple(r[k] for k in key), []).append(r)
    assert steps
    for k, rows in steps.items():
        rows.sort(key=lambda r: r.min_quality)
        names = ("tp", "fp", "fn", "recall", "precision", "f1")
        assert [rows[0][n] for n in names] == [overall[k][n] for n in names]
        for low, high in zip(rows, rows[1:]):
            assert (high.tp, high.fp) < (low.tp, low.fp) and high.tp <= low.tp and high.fp <= low.fp
            assert high.tp + high.fn == low.tp + low.fn


def evidence(rule):
    return [f"{name}{i + 1}" if name not in ("PVS", "BA") else f"{name}1" for name, n in rule.items() for i in range(n)]


CASES = [(codes, name) for name, rules in COMBINING_RULES.items() for codes in map(evidence, rules)]
CASES += [([], "Uncertain significance"), (None, "Uncertain significance"), (["PM1", "PM2"], "Uncertain significance"),
          (["PVS1", "PS1", "BA1"], "Uncertain significance"), (["PS3", "PM7", "BP1"], "Likely pathogenic"),
          (["BS1"], "Uncertain significance"), (["PVS1", "PM2", "PP3"], "Pathogenic")]


@pytest.fixture(scope="module")
def classes(spark):
    rows = spark.createDataFrame([(i, codes if codes is None else ", ".join(codes)) for i, (codes, _) in enumerate(CASES)],
                                 "i int, codes string")
    return {r.i: r.c for r in rows.select("i", class_from_evidence(F.col("codes")).alias("c")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_every_combining_rule(classes, i):
    assert classes[i] == CASES[i][1]
