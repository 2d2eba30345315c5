"""One score table for all score files, stored by allele.

Genome-wide score tables dwarf the calls that look them up.  They are merged
once into one row per allele and kept as a bucketed table: a join by allele
then shuffles the calls alone, in every later run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantframe.functions.contigs import canonical_contig
from variantframe.functions.text import to_double

ALLELE = ["chrom", "pos", "ref", "alt"]
SCORES = ["revel", "am_pathogenicity", "am_class", "cadd_raw", "cadd_phred", "spliceai_max"]


def highest_delta(records: DataFrame) -> DataFrame:
    """Allele and ``splice``: the highest of the four delta scores over all genes, null without a number.

    ``records`` are those of SpliceAI files; every ALT has a row.
    """
    alleles = records.select("chrom", "pos", "ref", F.explode("alts").alias("alt"), F.col("info")["SpliceAI"].alias("said"))
    entries = F.filter(F.transform(F.split("said", ",", -1), lambda e: F.split(e, r"\|", -1)),
                       lambda e: F.get(e, 0) == F.col("alt"))
    deltas = F.flatten(F.transform(entries, lambda e: F.transform(F.slice(e, 3, 4), to_double)))
    return alleles.select(*ALLELE, F.array_max(deltas).alias("splice"))


def allele_scores(revel: DataFrame, missense: DataFrame, cadd: DataFrame, spliceai: DataFrame) -> DataFrame:
    """One row per allele of any source, contigs in canonical form.

    ``revel`` and ``missense`` come from ``sources.scores``, ``cadd`` from
    ``sources.allele_tables`` and ``spliceai`` are VCF records.  Of several
    scores the highest counts; the missense class and the raw CADD score come
    from the same row as their score.  Where a source has no number for an
    allele, its columns are null.
    """
    sources = [revel.withColumn("revel", F.col("score")),
               missense.withColumn("missense", F.expr(
                   "if(am_pathogenicity is null, null, struct(-am_pathogenicity as low, am_class as class))")),
               cadd.withColumn("cadd", F.expr("if(cadd_phred is null, null, struct(cadd_phred as phred, cadd_raw as raw))")),
               highest_delta(spliceai)]
    keys = [canonical_contig(F.col("chrom")).alias("chrom"), *ALLELE[1:]]
    parts = [s.select(*keys, c) for s, c in zip(sources, ["revel", "missense", "cadd", "splice"])]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("pos IS NOT NULL")
    best = both.groupBy(*ALLELE).agg(F.max("revel").alias("revel"), F.min("missense").alias("m"), F.max("cadd").alias("c"),
                                     F.max("splice").alias("spliceai_max"))
    return best.select(*ALLELE, "revel", (-F.col("m.low")).alias("am_pathogenicity"), F.col("m.class").alias("am_class"),
                       F.col("c.raw").alias("cadd_raw"), F.col("c.phred").alias("cadd_phred"), "spliceai_max")


def store_by_allele(scores: DataFrame, name: str, buckets: int = 64) -> DataFrame:
    """Save ``scores`` as the table ``name``, bucketed and sorted by allele, and return that table.

    Choose ``buckets`` so that one of them fits in a task: a genome-wide table needs some thousands.
    """
    (scores.repartition(buckets, *ALLELE).write.bucketBy(buckets, *ALLELE).sortBy(*ALLELE)
     .option("compression", "zstd").saveAsTable(name))
    return scores.sparkSession.table(name)


def add_scores(spark: SparkSession, calls: DataFrame, name: str) -> DataFrame:
    """``calls`` (chrom, pos, ref, alt) with the scores of their alleles from the table ``name``."""
    scores = spark.table(name).withColumnRenamed("chrom", "_contig")
    keyed = calls.withColumn("_contig", canonical_contig(F.col("chrom")))
    return keyed.join(scores, ["_contig", *ALLELE[1:]], "left").select(*calls.columns, *SCORES)
