"""Gene resolution of CSQ entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.sources.lookups import gene_id_lookup


def resolve_gene(df: DataFrame, key: Column, symbol: Column, gene_ids: DataFrame) -> DataFrame:
    """Add ``gene`` and ``hgnc_hit`` to rows carrying an HGNC key and a symbol.

    A key found in the HGNC lookup gives its symbol -- null stays null, with
    no fallback.  Otherwise the entry's own trimmed SYMBOL is used.  This is a
    left join to the gene dimension; the planner broadcasts it when its
    statistics show it small (a gene table is bounded by the genome's gene
    count), so ``df`` is not shuffled, and falls back to a shuffle join
    otherwise.
    """
    lookup = gene_id_lookup(gene_ids).select(
        F.col("hgnc_key").alias("_gk"), F.col("symbol").alias("_gs"), F.lit(True).alias("_gh"))
    out = (df.withColumn("_key", key).withColumn("_sym", symbol)
           .join(lookup, F.col("_key") == F.col("_gk"), "left"))
    return (out.withColumn("gene", F.when(F.col("_gh"), F.col("_gs")).otherwise(F.col("_sym")))
            .withColumn("hgnc_hit", F.coalesce(F.col("_gh"), F.lit(False)))
            .drop("_key", "_sym", "_gk", "_gs", "_gh"))
