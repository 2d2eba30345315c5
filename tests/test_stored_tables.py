"""Tables that are stored once and looked up many times."""

import uuid

from pyspark.sql import functions as F

from variantframe import queries as q
from variantframe.checkpoints import output_folder
from variantframe.operators import filters, score_store
from variantframe.operators.enrich import join_cadd, join_revel
from variantframe.sources import allele_tables, scores
from variantframe.sources.lines import read_table


def test_scores_by_allele(spark):
    allele = "chrom string, pos long, ref string, alt string"
    revel = spark.createDataFrame([("1", 5, "A", "G", 0.5), ("chr1", 5, "A", "G", 0.7), ("M", 9, "C", "T", None)],
                                  allele + ", score double")
    missense = spark.createDataFrame([("1", 5, "A", "G", 0.2, "ambiguous"), ("X", 1, "A", "C", None, None)],
                                     allele + ", am_pathogenicity double, am_class string")
    cadd = spark.createDataFrame([("1", 5, "A", "G", 1.5, 9.0), ("1", 5, "A", "G", 0.5, 12.0)],
                                 allele + ", cadd_raw double, cadd_phred double")
    splice = spark.createDataFrame(
        [("1", 5, "A", ["G", "T"], {"SpliceAI": "G|X|0.1|0.3|.|0.0|1|2|3|4,G|Y|0.2|.|.|0.9|1|2|3|4,C|Y|1.0|1|1|1|1|1|1|1"})],
        "chrom string, pos long, ref string, alts array<string>, info map<string, string>")
    found = score_store.allele_scores(revel, missense, cadd, splice).orderBy("chrom", "pos", "alt").collect()
    assert [tuple(r) for r in found] == [
        ("1", 5, "A", "G", 0.7, 0.2, "ambiguous", 0.5, 12.0, 0.9), ("1", 5, "A", "T", *[None] * 6),
        ("MT", 9, "C", "T", *[None] * 6), ("X", 1, "A", "C", *[None] * 6)]


def test_lookups_do_not_shuffle_the_scores(spark, data_root):
    folder, name = f"{data_root}/sf0.001", f"scores_{uuid.uuid4().hex}"
    q.allele_scores(spark, folder, name)
    calls = q._split_calls(spark, folder).withColumn("id", F.monotonically_increasing_id()).limit(500).cache()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = score_store.add_scores(spark, calls, name)
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
        found = {r.id: (r.revel, r.cadd_raw, r.cadd_phred) for r in scored.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.sql(f"DROP TABLE {name}")
    today = join_cadd(join_revel(calls, scores.revel_scores(read_table(spark, folder, "revel_rows"))),
                      allele_tables.cadd_table(read_table(spark, folder, "cadd_lines")))
    assert found == {r.id: (r.revel_score, r.cadd_raw, r.cadd_phred) for r in today.collect()}


def test_records_by_id(spark, data_root):
    stored = q.store_picked(spark, f"{data_root}/sf0.001", output_folder(spark, "picked")).cache()
    rows = stored.collect()
    wanted = [rows[0].variant_id, rows[0].variant_id, rows[-1].variant_id, "unknown"]
    expected = sorted((r.file_name, r.pos, r.alt) for r in rows if r.variant_id in wanted)
    ids = spark.createDataFrame([(i,) for i in wanted], "variant_id string")
    for given in (wanted, ids):
        assert sorted((r.file_name, r.pos, r.alt) for r in filters.variants_by_id(stored, given).collect()) == expected
    assert filters.variants_by_id(stored, []).count() == 0


def test_search_by_id_reaches_the_stored_filters(spark, data_root):
    stored = q.store_picked(spark, f"{data_root}/sf0.001", output_folder(spark, "picked"))
    plan = filters.variants_by_id(stored, ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(variant_id, [a,b])]" in plan
