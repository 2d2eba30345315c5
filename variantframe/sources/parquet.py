"""Annotated Parquet tables: open, write by contig, and compact shards."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Files whose footers are looked at together.
FOOTERS_AT_ONCE = 16


def parquet_scan_dir(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Open a directory of shards as one table; an empty or missing path is an error."""
    if not path:
        raise ValueError("empty input path")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_annotated(table: DataFrame, path: str, mode: str = "errorifexists", looked_up: tuple[str, ...] = ()) -> None:
    """Write an annotated table as ZSTD Parquet partitioned by contig, sorted by position.

    Only the caller's path is written; an existing path fails unless ``mode``
    says otherwise.  The columns ``looked_up`` get bloom filters, so that a
    search for one of their values skips most row groups.
    """
    filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in looked_up}
    (table.repartitionByRange("chrom", "pos").sortWithinPartitions("chrom", "pos")
     .write.mode(mode).options(compression="zstd", **filters).partitionBy("chrom").parquet(path))


def shard_paths(spark: SparkSession, path: str) -> list[str]:
    """Parquet files below ``path`` (file listing only; contents are not read)."""
    if not path:
        raise ValueError("empty input path")
    try:
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                   .option("recursiveFileLookup", "true").load(path).select("path"))
        paths = sorted(r.path for r in listing.collect())
    except Exception as exc:
        raise ValueError(f"cannot read shards at {path!r}: {exc}") from exc
    if not paths:
        raise ValueError(f"no Parquet shards at {path!r}")
    return paths


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.col(f"`{f.name}`").cast("string").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def shards_by_schema(spark: SparkSession, path: str) -> list[tuple[StructType, list[str]]]:
    """The Parquet files below ``path``, grouped by the columns and types they were written with.

    Only footers are read, several at a time.  Columns that folder names such
    as ``chrom=chr1`` stand for are among the columns.
    """
    def schema_of(file: str) -> StructType:
        return spark.read.option("basePath", path).parquet(file).schema

    files = shard_paths(spark, path)
    groups: dict[str, tuple[StructType, list[str]]] = {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for file, schema in zip(files, pool.map(schema_of, files)):
            groups.setdefault(schema.simpleString(), (schema, []))[1].append(file)
    return list(groups.values())


def compact_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Union of all shards below ``path`` in ``schema``'s column order and types.

    Shards written by different tools may type an all-null column
    differently, which breaks ``mergeSchema`` and explicit-schema reads;
    shards of equal types are therefore read together, with their own types,
    and cast (a value that does not cast becomes null).  The plan has one
    branch for each set of types, however many files there are.  Rows are
    neither dropped nor repeated.
    """
    parts = [_conform(spark.read.option("basePath", path).schema(own).parquet(*files), schema)
             for own, files in shards_by_schema(spark, path)]
    return reduce(DataFrame.unionByName, parts)


def write_compacted(table: DataFrame, path: str, single_file: bool = False,
                    mode: str = "errorifexists") -> None:
    """Write ZSTD Parquet range-partitioned by (chrom, pos); one file only on request."""
    t = table.repartition(1) if single_file else table.repartitionByRange("chrom", "pos")
    (t.sortWithinPartitions("chrom", "pos").write.mode(mode)
     .option("compression", "zstd").parquet(path))
