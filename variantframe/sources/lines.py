"""Line tables: text files kept one row per line.

A line table has ``file_name`` (the file a line came from), ``line_no`` (its
order inside that file; gaps allowed) and ``line`` (the raw text without the
newline).  Every parser in this package reads line tables, so the same code
serves text that was landed as Parquet and text read straight from files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open ``<folder>/<name>.parquet``.

    Parsing text is CPU-bound, so a table whose scan yields fewer
    partitions than the session's parallelism (one small file has a single
    row group) is spread round-robin over all cores.  Large inputs already
    scan as many splits and are left alone -- no extra shuffle.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only when it has fewer partitions than available cores.

    The optimizer would push filters on parsed fields (a CSQ split, an INFO
    map) below the round-robin exchange, back onto the one or two scan
    tasks; :func:`computed_once` keeps them above it, so parsing runs on every
    core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return computed_once(df.repartition(cores))
    return df


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with an ``observe`` node (counting its rows) on top, which filters are not pushed through.

    A filter on a parsed column would otherwise move below the parsing and
    parse the text again for each time it names the column.  Unused columns
    are still left out.
    """
    return df.observe(f"rows_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files (plain or gzip) into a line table.

    ``file_name`` is the base name of each file.  ``line_no`` orders lines
    within a file: Spark reads one split in order, and a gzip file is a single
    split, so the scan's row id increases with the line position.  For
    uncompressed files larger than one split, set
    ``spark.sql.files.maxPartitionBytes`` above the file size or land the
    text as a line table first.
    """
    df = spark.read.text(path)
    return df.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def header_lines(lines: DataFrame, prefix: str = "#") -> DataFrame:
    return lines.where(F.col("line").startswith(prefix))


def data_lines(lines: DataFrame, prefix: str = "#") -> DataFrame:
    return lines.where(~F.col("line").startswith(prefix))
