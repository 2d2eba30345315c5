"""Gene-level lookup tables: HGNC ids, inheritance modes and OMIM phenotypes.

Every lookup resolves repeated keys by file order: the row with the largest
``line_id`` (the later line of the file) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.functions.text import strip_ws


def hgnc_key(c):
    """Lookup key of an HGNC id: white space trimmed and ``HGNC:`` removed."""
    return F.regexp_replace(strip_ws(c), "HGNC:", "")


def gene_id_lookup(gene_ids: DataFrame) -> DataFrame:
    """``hgnc_key -> symbol``; the later line wins; an empty symbol is null."""
    key = F.regexp_replace(strip_ws(F.col("hgnc_id")), "^HGNC:", "")
    return (gene_ids.select(key.alias("hgnc_key"),
                            F.when(F.col("hgnc_symbol") != "", F.col("hgnc_symbol")).alias("symbol"),
                            "line_id")
            .where(F.col("hgnc_key") != "")
            .groupBy("hgnc_key")
            .agg(F.max_by("symbol", "line_id").alias("symbol")))


def inheritance_lookup(gene_modes: DataFrame) -> DataFrame:
    """``gene -> inheritance`` with the value of the gene's last line, as written."""
    return (gene_modes.where(F.col("gene").isNotNull())
            .groupBy("gene")
            .agg(F.max_by("inheritance", "line_id").alias("inheritance")))


def phenotypes_per_gene(omim_rows: DataFrame) -> DataFrame:
    """``gene -> phenotypes``: distinct non-empty phenotype texts in code-point
    order joined by `` | ``.  Column 1 is the gene and column 4 the phenotype.
    """
    return (omim_rows.select(F.col("f01").alias("gene"), F.col("f04").alias("p"))
            .where(F.col("gene").isNotNull() & F.col("p").isNotNull() & (F.col("p") != ""))
            .groupBy("gene")
            .agg(F.array_join(F.array_sort(F.collect_set("p")), " | ").alias("phenotypes")))


# The lookups in SQL over the raw tables (DuckDB dialect).
INHERITANCE_LOOKUP_SQL = """
SELECT gene, inheritance FROM (
  SELECT gene, inheritance,
         row_number() OVER (PARTITION BY gene ORDER BY line_id DESC) AS rn
  FROM gene_modes WHERE gene IS NOT NULL)
WHERE rn = 1
"""

PHENOTYPES_PER_GENE_SQL = """
SELECT gene, string_agg(p, ' | ' ORDER BY p) AS phenotypes
FROM (SELECT DISTINCT f01 AS gene, f04 AS p FROM omim_rows
      WHERE f01 IS NOT NULL AND f04 IS NOT NULL AND f04 <> '')
GROUP BY gene
"""
