"""Genome-wide score files to allele-keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.functions.text import to_double, to_long

ALLELE = ["chrom", "pos", "ref", "alt"]


def revel_scores(rows: DataFrame) -> DataFrame:
    """Missense ensemble scores on the newer assembly, one row per allele.

    Rows without an integer GRCh38 position are dropped.  ``score`` is the
    highest parseable score of the allele; ``transcripts`` the sorted
    distinct transcript ids over all its rows.
    """
    pos = to_long(F.col("grch38_pos"))
    tx = F.filter(F.split(F.col("ensembl_transcriptid"), ";", -1), lambda x: x != "")
    return (rows.select(F.col("chr").alias("chrom"), pos.alias("pos"), "ref", "alt",
                        to_double(F.col("revel")).alias("score"), tx.alias("tx"))
            .where(F.col("pos").isNotNull())
            .groupBy(*ALLELE)
            .agg(F.max("score").alias("score"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set(
                     F.coalesce("tx", F.array().cast("array<string>")))))).alias("transcripts")))


def missense_scores(rows: DataFrame) -> DataFrame:
    """Missense pathogenicity per allele: highest score and that row's class.

    A leading ``chr`` is removed from the contig.  On equal scores the class
    first in code-point order wins; rows whose score does not parse count
    only when none does, giving null score and class.
    """
    score = to_double(F.col("am_pathogenicity"))
    best = F.min(F.when(score.isNotNull(), F.struct((-score).alias("neg"), F.col("am_class").alias("cls"))))
    return (rows.select(F.regexp_replace("chrom", "^chr", "").alias("chrom"),
                        to_long(F.col("pos")).alias("pos"), "ref", "alt", "am_pathogenicity", "am_class")
            .where(F.col("pos").isNotNull())
            .groupBy(*ALLELE)
            .agg(best.alias("b"))
            .select(*ALLELE, (-F.col("b.neg")).alias("am_pathogenicity"), F.col("b.cls").alias("am_class")))


def write_by_chrom(table: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a position-keyed table as ZSTD Parquet partitioned by contig, sorted by pos.

    Range partitioning on (chrom, pos) gives each task a contiguous stretch,
    so row-group statistics on ``pos`` make range lookups skip data, and a
    crowded contig is spread over several tasks.
    """
    (table.repartitionByRange("chrom", "pos").sortWithinPartitions("chrom", "pos")
     .write.mode(mode).option("compression", "zstd").partitionBy("chrom").parquet(path))


# The two score tables in SQL (DuckDB dialect).
MISSENSE_SCORES_SQL = r"""
WITH r AS (
  SELECT regexp_replace(chrom, '^chr', '') AS chrom,
         CASE WHEN regexp_matches(pos, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(pos) AS BIGINT) END AS pos,
         ref, alt,
         CASE WHEN regexp_matches(am_pathogenicity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN TRY_CAST(trim(am_pathogenicity) AS DOUBLE) END AS s,
         am_class
  FROM missense_rows)
SELECT chrom, pos, ref, alt, s AS am_pathogenicity, CASE WHEN s IS NOT NULL THEN am_class END AS am_class
FROM (SELECT *, row_number() OVER (PARTITION BY chrom, pos, ref, alt
                                   ORDER BY s DESC NULLS LAST, am_class ASC NULLS LAST) AS rn
      FROM r WHERE pos IS NOT NULL)
WHERE rn = 1
"""

REVEL_SCORES_SQL = r"""
WITH r AS (
  SELECT chr AS chrom,
         CASE WHEN regexp_matches(grch38_pos, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(grch38_pos) AS BIGINT) END AS pos,
         ref, alt,
         CASE WHEN regexp_matches(revel, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN TRY_CAST(trim(revel) AS DOUBLE) END AS score,
         ensembl_transcriptid AS tx
  FROM revel_rows)
SELECT r.chrom, r.pos, r.ref, r.alt, max(r.score) AS score,
       coalesce(list_sort(list_distinct(list(t.t) FILTER (WHERE t.t IS NOT NULL AND t.t <> ''))),
                CAST([] AS VARCHAR[])) AS transcripts
FROM r LEFT JOIN LATERAL (SELECT unnest(string_split(r.tx, ';')) AS t) t ON true
WHERE r.pos IS NOT NULL
GROUP BY r.chrom, r.pos, r.ref, r.alt
"""
