"""Queries over the annotated tables against plain-Python filtering of the same rows."""

import re

import pytest

from variantframe.operators import filters as Q
from variantframe.plans import annotate as A
from variantframe.sources.lines import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/odd"
    t = [read_table(spark, folder, n) for n in ("vcf_lines", "gene_ids", "gene_modes", "omim_rows", "acmg_lines")]
    picked = A.annotate_picked(*t).cache()
    pairs = A.annotate_pairs(*t).cache()
    return picked, pairs, picked.collect(), pairs.collect()


def num(v):
    if v is None or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v):
        return None
    return float(v)


def rare(v, x):
    return v is None or (num(v) is not None and num(v) < x)


def key(r):
    return (r["chrom"], r["pos"], r["ref"], r["alt"], (r["gene"] is None, r["gene"] or ""))


def test_rare_pathogenic(tables):
    picked, _, rows, _ = tables
    got = [tuple(r) for r in Q.rare_pathogenic(picked).collect()]
    want = sorted([r for r in rows if rare(r.gnomadg_af, 0.01) and r.clinsig and "pathogenic" in r.clinsig],
                  key=key)
    assert len(got) == len(want)
    assert [g[:4] for g in got] == [(w.chrom, w.pos, w.ref, w.alt) for w in want]


def test_rare_rule_example(spark):
    df = spark.createDataFrame([(None,), ("0.009",), ("0.01",), ("0.1&0.2",)], "gnomadg_af string")
    from pyspark.sql import functions as F
    assert [r[0] for r in df.where(Q.is_rare(F.col("gnomadg_af"), 0.01)).collect()] == [None, "0.009"]


def test_pathogenic_and_rare_on_pairs(tables):
    _, pairs, _, prow = tables
    got = Q.pathogenic_variants(pairs, limit=10000).collect()
    want = sorted([r for r in prow if r.clinsig and "pathogenic" in r.clinsig], key=key)
    assert [(g.chrom, g.pos, g.gene) for g in got] == [(w.chrom, w.pos, w.gene) for w in want][:10000]
    got = Q.rare_variants(pairs, 0.05, limit=50).collect()
    want = sorted([r for r in prow if rare(r.gnomadg_af, 0.05)], key=key)[:50]
    assert [(g.chrom, g.pos, g.ref, g.alt, g.gene) for g in got] == [(w.chrom, w.pos, w.ref, w.alt, w.gene)
                                                                      for w in want]


def test_search_combines_filters(tables):
    _, pairs, _, prow = tables
    got = Q.search_variants(pairs, consequence="missense|stop", max_af=0.0, pathogenic=True, limit=10000).collect()
    want = [r for r in prow if r.consequence and re.search("missense|stop", r.consequence)
            and rare(r.gnomadg_af, 0.0) and r.clinsig and "pathogenic" in r.clinsig]
    assert len(got) == len(want)
    with pytest.raises(ValueError):
        Q.search_variants(pairs, limit=0)
    with pytest.raises(ValueError):
        Q.search_variants(pairs, max_af=1.5)


def test_region_validation(tables):
    picked = tables[0]
    for s, e in [(-1, 5), (10, 10), (10, 5)]:
        with pytest.raises(ValueError):
            Q.variants_by_region(picked, "chr1", s, e)
    got = Q.variants_by_region(picked, "chr1", 1000, 5000, limit=10000).collect()
    want = [r for r in tables[2] if r.chrom == "chr1" and 1000 <= r.pos <= 5000]
    assert len(got) == len(want)


def test_acmg_pathogenic_sql_equals_dataframe(tables):
    picked = tables[0]
    a = sorted(map(tuple, Q.acmg_pathogenic(picked).collect()), key=str)
    b = sorted(map(tuple, Q.acmg_pathogenic_sql(picked).collect()), key=str)
    assert a == b
    assert len(a) == sum(1 for r in tables[2] if r.acmg_classification in ("Pathogenic", "Likely pathogenic"))


def test_impact_prioritized_damaging(tables):
    picked, _, rows, _ = tables
    hi = [r for r in rows if r.consequence and ("stop_gained" in r.consequence or "frameshift" in r.consequence)]
    assert Q.impact_or_cadd(picked).count() == sum(
        1 for r in rows if r in hi or (num(r.cadd_phred) is not None and num(r.cadd_phred) > 20))
    terms = set(Q.PROTEIN_ALTERING)
    assert Q.prioritized_variants(picked).count() == sum(
        1 for r in rows if rare(r.gnomadg_af, 0.01) and r.clinsig and "pathogenic" in r.clinsig
        and r.consequence and terms & set(r.consequence.split("&")))
    assert Q.damaging_predictions(picked).count() == sum(
        1 for r in rows if (r.sift or "").startswith("deleterious") or "damaging" in (r.polyPhen or ""))


def test_plans_stay_in_the_jvm_and_use_top_k(tables):
    picked = tables[0]
    plan = Q.variants_by_gene(picked, "X")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for df in (Q.rare_pathogenic(picked), Q.search_variants(tables[1], consequence="x")):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text


def test_filters_reach_the_parquet_scan(spark, tmp_path, tables):
    path = str(tmp_path / "picked")
    from variantframe.sources.parquet import write_annotated
    write_annotated(tables[0], path)
    df = spark.read.parquet(path)
    plan = Q.variants_by_region(df, "chr1", 100, 5000)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(chrom" in plan and "PushedFilters" in plan
    assert "GreaterThanOrEqual(pos,100)" in plan
