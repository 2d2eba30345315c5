"""Statistics of the variant-gene pairs that are kept up to date as VCF files arrive.

Distinct variants and genes can't be added up over files, but their sketches
can be merged.  Each batch stores one small row per new file and contig: its
number of pairs, and a sketch of its variants and of its genes.  The current
statistics are a merge of those rows; no earlier file is read again.

A file arrives whole, in one batch.  Names that an earlier batch has counted
are skipped, and a batch that is replayed after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.plans.annotate import pair_rows
from variantframe.streaming.incremental import LINE_SCHEMA, earlier_batches, replace_batch

#: Binary logarithm of a sketch's registers: the standard error is 0.8 %.
REGISTERS = 14
STORED = "chrom string, total_pairs bigint, variants binary, genes binary, batch_id bigint"


def count_batch(batch: DataFrame, batch_id: int, path: str, gene_ids: DataFrame) -> None:
    """Store the statistics of a batch's new files below ``path``, under the batch's id."""
    spark = batch.sparkSession
    known = earlier_batches(spark, f"{path}/files", "file_name string, batch_id bigint", batch_id)
    new = materialize(batch.join(known, "file_name", "left_anti"))
    number = F.lit(batch_id).cast("long").alias("batch_id")
    counted = pair_rows(new, gene_ids).groupBy("file_name", "chrom").agg(
        F.count("*").alias("total_pairs"), F.hll_sketch_agg("variant_id", REGISTERS).alias("variants"),
        F.hll_sketch_agg("gene", REGISTERS).alias("genes"))
    replace_batch(counted.select("*", number), f"{path}/counts", "batch_id")
    replace_batch(new.select("file_name", number).distinct(), f"{path}/files", "batch_id")


def start_running_statistics(spark: SparkSession, input_path: str, path: str, checkpoint_location: str,
                             gene_ids: DataFrame):
    """Count the files that have arrived in ``input_path`` since the last run; returns the ``StreamingQuery``."""
    gene_ids = materialize(gene_ids)
    return (spark.readStream.schema(LINE_SCHEMA).parquet(input_path).writeStream
            .foreachBatch(lambda batch, number: count_batch(batch, number, path, gene_ids))
            .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start())


def running_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Distinct variants, pairs and distinct genes per contig over all files so far; pairs are exact."""
    stored = spark.read.schema(STORED).parquet(f"{path}/counts")

    def distinct(sketch: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return stored.groupBy("chrom").agg(distinct("variants").alias("unique_variants"),
                                       F.sum("total_pairs").alias("total_pairs"), distinct("genes").alias("unique_genes"))
