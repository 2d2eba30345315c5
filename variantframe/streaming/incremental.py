"""Incremental annotation of VCF files that arrive over time.

Line-table files land in an input folder, in any cut: a VCF file may be
spread over many of them and over many batches, its header after its records,
and it may be delivered again.  A line is known by its file name and number,
and three tables hold what has happened:

* ``lines/part=<p>/batch_id=<n>``: the lines that batch n brought and no earlier one;
* ``written/part=<p>/batch_id=<n>``: those of them that are in the annotated table since batch n;
* the annotated table, ``chrom=<c>/batch_id=<n>``: the records that became complete with batch n.

``part`` follows from the file name, so a batch reads the parts of its own
files only, however much has arrived before.  Of these files it takes the
header lines so far and the records that are not in the annotated table yet.
A record that cannot be annotated before its header arrives is thus taken up
when it does.  All writes replace the partitions of their own batch, and all
reads look at earlier batches only, so a batch that is replayed after a stop
writes exactly what the interrupted attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.functions.text import file_stem
from variantframe.plans.annotate import picked_with_source

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
LINE = ["file_name", "line_no"]
#: Parts that stored lines are dealt to by file name.
FILE_PARTS = 256


def earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What earlier batches wrote; the folder is made if it is not there yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)


def replace_batch(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write ``rows``, replacing only the partitions they belong to."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*partitions).parquet(path))


def file_part() -> Column:
    """The part that a line's file belongs to."""
    return F.pmod(F.xxhash64("file_name"), F.lit(FILE_PARTS)).cast("int")


def earlier_lines(spark: SparkSession, path: str, schema: str, batch_id: int, parts: list[int]) -> DataFrame:
    """The rows of earlier batches in the given parts; the scan skips all other parts."""
    stored = earlier_batches(spark, path, f"{schema}, part int, batch_id bigint", batch_id)
    return stored.where(F.col("part").isin(parts)).drop("part", "batch_id")


def store_lines(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store lines under their part and batch; the lines of a large file spread over several tasks."""
    rows = rows.withColumns({"part": file_part(), "batch_id": F.lit(batch_id).cast("long")})
    replace_batch(rows.repartitionByRange("part", *LINE), path, "part", "batch_id")


def annotate_batch(batch: DataFrame, batch_id: int, table_path: str, lines_path: str,
                   gene_ids: DataFrame, gene_modes: DataFrame, omim_rows: DataFrame,
                   acmg_lines: DataFrame | None) -> None:
    """Annotate what one batch of lines completes, and record it under the batch's id."""
    spark = batch.sparkSession
    parts = [r.part for r in batch.select(file_part().alias("part")).distinct().collect()]
    known = earlier_lines(spark, f"{lines_path}/lines", LINE_SCHEMA, batch_id, parts)
    new = materialize(batch.select("line_id", *LINE, "line").join(known, LINE, "left_anti").dropDuplicates(LINE))
    store_lines(new, f"{lines_path}/lines", batch_id)

    touched = materialize(new.select("file_name").distinct())
    lines = known.join(touched, "file_name", "left_semi").unionByName(new)
    if acmg_lines is not None:
        # Only the classifier files of these samples: parsing all of them again would take longer with every batch.
        samples = touched.select(file_stem(F.col("file_name")).alias("_sample")).distinct()
        acmg_lines = acmg_lines.join(samples, file_stem(acmg_lines.file_name) == F.col("_sample"), "left_semi")
    written = earlier_lines(spark, f"{lines_path}/written", "file_name string, line_no bigint", batch_id, parts)
    # Header lines are never in the table, so they stay.
    open_lines = materialize(lines.join(written, LINE, "left_anti"))
    picked = picked_with_source(open_lines, gene_ids, gene_modes, omim_rows, acmg_lines)
    # Range partitioning on (chrom, pos) keeps each task's rows within few
    # chromosome folders while splitting a chromosome that holds most rows.
    replace_batch(picked.withColumnRenamed("file_name", "source_file").withColumn("batch_id", F.lit(batch_id).cast("long"))
                  .repartitionByRange("chrom", "pos").sortWithinPartitions("chrom", "pos"), table_path, "chrom", "batch_id")
    added = earlier_batches(spark, table_path, "source_file string, line_no bigint, batch_id bigint", batch_id + 1)
    store_lines(added.where(F.col("batch_id") == batch_id).select(F.col("source_file").alias("file_name"), "line_no"),
                f"{lines_path}/written", batch_id)


def start_incremental_annotation(spark: SparkSession, input_path: str, table_path: str,
                                 lines_path: str, checkpoint_location: str,
                                 gene_ids: DataFrame, gene_modes: DataFrame, omim_rows: DataFrame,
                                 acmg_lines: DataFrame | None = None, files_per_batch: int | None = None,
                                 available_now: bool = True, batch_bytes: int = 1 << 30):
    """Start the streaming annotation; returns the ``StreamingQuery``.

    Lookups are materialised now, so the whole run uses the versions
    current at its start.  A batch takes the files that have arrived, up to
    ``batch_bytes`` of them: every batch has a fixed cost, which many small
    files should share.  ``files_per_batch`` limits their number instead.
    """
    lookups = [materialize(gene_ids), materialize(gene_modes), materialize(omim_rows),
               materialize(acmg_lines) if acmg_lines is not None else None]
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": batch_bytes}
    stream = spark.readStream.schema(LINE_SCHEMA).options(**limit).parquet(input_path)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: annotate_batch(df, bid, table_path, lines_path, *lookups))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_incremental_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The accumulated picked table with its ``source_file`` and ``line_no`` columns."""
    return spark.read.parquet(table_path)
