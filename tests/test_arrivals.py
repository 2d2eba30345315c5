"""Files that arrive over time are read again only as far as a batch touches them."""

from pyspark.sql import functions as F

from variantframe.streaming import incremental
from variantframe.streaming.incremental import LINE_SCHEMA, earlier_lines, file_part, store_lines


def test_a_batch_reads_only_the_parts_of_its_files(spark, tmp_path):
    path = str(tmp_path / "lines")
    rows = [(n, f"f{n % 20}.vcf", n, f"line {n}") for n in range(200)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    assert earlier_lines(spark, path, LINE_SCHEMA, 0, [1]).count() == 0
    store_lines(lines.where("line_no < 100"), path, 0)
    store_lines(lines.where("line_no >= 100"), path, 1)
    store_lines(lines.where("line_no >= 100"), path, 1)  # a batch that is replayed

    [part] = {r[0] for r in lines.where("file_name = 'f3.vcf'").select(file_part()).collect()}
    expected = {tuple(r) for r in lines.where(file_part() == part).collect()}
    found = earlier_lines(spark, path, LINE_SCHEMA, 2, [part])
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert {r.line_no for r in earlier_lines(spark, path, LINE_SCHEMA, 1, [part]).collect()} == {
        r[2] for r in expected if r[2] < 100}
    read = {r[0] for r in found.select(F.col("_metadata.file_path")).distinct().collect()}
    assert read and all(f"part={part}/" in name for name in read)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "(part#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_small_files_share_a_batch(spark, tmp_path, monkeypatch):
    inbox = str(tmp_path / "inbox")
    spark.createDataFrame([(n, f"f{n}.vcf", 1, "line") for n in range(6)], LINE_SCHEMA).repartition(6).write.parquet(inbox)
    files = len(spark.read.parquet(inbox).inputFiles())
    lookup = spark.range(1)
    for limit, expected in ((None, 1), (1, files)):
        batches = []
        monkeypatch.setattr(incremental, "annotate_batch", lambda lines, number, *_: batches.append(lines.count()))
        incremental.start_incremental_annotation(spark, inbox, "", "", str(tmp_path / f"progress{limit}"), lookup, lookup,
                                                 lookup, files_per_batch=limit).awaitTermination()
        assert len(batches) == expected and sum(batches) == 6
