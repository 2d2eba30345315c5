"""Shards whose columns were typed differently, merged into one table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from variantframe.sources.parquet import compact_shards, shards_by_schema


def test_shards_of_all_types_are_merged(spark, tmp_path):
    path = str(tmp_path / "shards")
    rows = [("chr1", 5, "x", None), ("chr1", 5, "x", None), ("chr2", 7, None, "0.5"), ("chr3", 9, "007", None)]
    table = spark.createDataFrame(rows, "chrom string, pos long, note string, score string")
    table.where("chrom = 'chr1'").withColumn("score", F.col("score").cast("int")).repartition(2).write.parquet(f"{path}/one")
    table.where("chrom = 'chr2'").drop("note").write.parquet(f"{path}/two")
    # One more shard has a column that is not wanted, and its contig in the folder's name only.
    table.where("chrom = 'chr3'").withColumn("extra", F.lit(1)).write.partitionBy("chrom").parquet(f"{path}/three")

    merged = compact_shards(spark, path, table.schema)
    assert merged.dtypes == table.dtypes
    assert Counter(map(tuple, merged.collect())) == Counter(rows)


def test_files_of_equal_types_are_read_together(spark, tmp_path):
    path = str(tmp_path / "shards")
    for n in range(6):
        spark.range(10).withColumn("v", F.lit(n).cast("string" if n % 2 else "int")).coalesce(1).write.parquet(f"{path}/{n}")
    groups = shards_by_schema(spark, path)
    assert sorted(len(files) for _, files in groups) == [3, 3]
    merged = compact_shards(spark, path, spark.createDataFrame([], "id long, v string").schema)
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
    assert Counter(r.v for r in merged.collect()) == {str(n): 10 for n in range(6)}


def test_missing_shards_are_an_error(spark, tmp_path):
    for path in ("", str(tmp_path / "nothing")):
        with pytest.raises(ValueError):
            compact_shards(spark, path, spark.range(1).schema)
