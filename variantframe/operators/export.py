"""Exports of annotated tables: TSV with a header, VCF text and JSON responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from variantframe.operators.joins import broadcast_if_small
from variantframe.operators.reads import rank_within


def nested_to_json(table: DataFrame) -> DataFrame:
    """Replace every array, map or struct column by its JSON text (nulls kept)."""
    cols = []
    for f in table.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (ArrayType, StructType, MapType)):
            c = F.to_json(c, {"ignoreNullFields": "false"})
        cols.append(c.alias(f.name))
    return table.select(*cols)


def tsv_rows(table: DataFrame, row_filter=None, columns: list[str] | None = None) -> DataFrame:
    """The exported rows: optional filter, optional columns, every value as text."""
    if row_filter is not None:
        table = table.transform(row_filter)
    if columns is not None:
        table = table.select(*columns)
    table = nested_to_json(table)
    return table.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in table.columns])


def export_tsv(table: DataFrame, path: str, row_filter=None, columns: list[str] | None = None,
               single_file: bool = False, mode: str = "errorifexists") -> DataFrame:
    """Write a tab-separated export with a header line; return the exported rows.

    Values are written untrimmed, null as an empty field, and fields holding
    a tab, quote or newline are quoted (quotes doubled).  Every task writes
    its own part file; joined in the order of their names they are one TSV,
    whose header line is the first part.  ``single_file`` gathers the output
    into one file through one task; ask for it only for filtered subsets of
    bounded size.
    """
    rows = tsv_rows(table, row_filter, columns)
    style = {"sep": "\t", "quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false"}
    header = rows.sparkSession.createDataFrame([("\t".join(rows.columns),)], "value string").coalesce(1)
    lines = header.union(rows.select(F.to_csv(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), style)))
    (lines.coalesce(1) if single_file else lines).write.mode(mode).text(path)
    return rows


def vcf_lines_out(variants: DataFrame, contigs: DataFrame) -> DataFrame:
    """VCF text lines (line_no, line): header, then records in contig order.

    ``variants`` has chrom, pos, ref, alt, qual (text as written, or null)
    and filter (text, or null); ``contigs`` has contig, length, ordinal.
    Rows without chrom, pos or ref are no VCF records and are left out.
    Record numbering is a distributed rank, not a single-task sort.
    """
    variants = variants.where("chrom IS NOT NULL AND pos IS NOT NULL AND ref IS NOT NULL")
    c = broadcast_if_small(contigs.select(F.col("contig").alias("_c"), F.col("ordinal").alias("_o"),
                                          F.col("length").alias("_len")))
    header_contigs = c.select((F.col("_o") + 2).cast("long").alias("line_no"),
                              F.concat(F.lit("##contig=<ID="), F.col("_c"), F.lit(",length="),
                                       F.col("_len").cast("string"), F.lit(">")).alias("line"))
    n_contigs = c.agg(F.count(F.lit(1)).alias("_nc"))
    first = F.lit(1).cast("long").alias("line_no")
    top = (n_contigs.select(first, F.lit("##fileformat=VCFv4.2").alias("line"))
           .unionByName(header_contigs)
           .unionByName(n_contigs.select((F.col("_nc") + 2).cast("long").alias("line_no"),
                                         F.lit("#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO").alias("line"))))
    v = variants.join(c, F.col("chrom") == F.col("_c"), "left").withColumn("_g", F.lit(0))
    ranked = rank_within(v, "_g", [F.col("_o").asc_nulls_last(), F.col("chrom"), F.col("pos"),
                                   F.col("ref"), F.col("alt")])
    text = F.concat_ws("\t", F.col("chrom"), F.col("pos").cast("string"), F.lit("."), F.col("ref"),
                       F.coalesce(F.col("alt"), F.lit(".")), F.coalesce(F.col("qual"), F.lit(".")),
                       F.coalesce(F.col("filter"), F.lit(".")), F.lit("."))
    recs = ranked.join(F.broadcast(n_contigs.withColumn("_g", F.lit(0))), "_g")
    recs = recs.select((F.col("rank") + F.col("_nc") + 3).alias("line_no"), text.alias("line"))
    return top.unionByName(recs)


def write_vcf(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write VCF lines as gzip text; range partitioning keeps header lines first."""
    (lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line")
     .write.mode(mode).option("compression", "gzip").text(path))


# -- JSON responses -----------------------------------------------------------
#
# A query's answer is served as one JSON document.  Rows are numbered only
# after the limit, so the window that keeps their order never holds more
# than ``limit`` rows; statistics tables are bounded by their grouping keys
# (contigs, top genes).


def result_json(rows: DataFrame, order: list, limit: int = 100, count_all: bool = False) -> DataFrame:
    """One row with column ``json``: ``{"total_count", "returned_count", "variants"}``.

    ``variants`` holds the first ``limit`` rows in ``order`` as JSON objects
    (nulls kept).  ``total_count`` equals ``returned_count`` unless
    ``count_all`` is set, in which case it counts every matching row.
    """
    top = rows.orderBy(*order).limit(limit)
    numbered = top.select(F.row_number().over(Window.orderBy(*order)).alias("_i"),
                          F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_r"))
    got = numbered.agg(F.count(F.lit(1)).alias("returned_count"),
                       F.array_sort(F.collect_list(F.struct("_i", "_r"))).alias("_rs"))
    if count_all:
        # Two one-row aggregates, combined by a union and an aggregate (no join).
        total = rows.agg(F.count(F.lit(1)).alias("total_count"))
        both = (got.select(F.lit(None).cast("long").alias("total_count"), "returned_count", "_rs")
                .unionByName(total.select("total_count", F.lit(None).cast("long").alias("returned_count"),
                                          F.lit(None).cast(got.schema["_rs"].dataType).alias("_rs"))))
        got = both.agg(F.max("total_count").alias("total_count"), F.max("returned_count").alias("returned_count"),
                       F.first("_rs", ignorenulls=True).alias("_rs"))
    else:
        got = got.withColumn("total_count", F.col("returned_count"))
    doc = F.struct(F.col("total_count"), F.col("returned_count"),
                   F.transform("_rs", lambda x: x["_r"]).alias("variants"))
    return got.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def columns_json(stats: DataFrame, order: list, key: str = "stats") -> DataFrame:
    """One row with column ``json``: ``{key: {column: [values in order]}}``."""
    numbered = stats.select(F.row_number().over(Window.orderBy(*order)).alias("_i"),
                            *[F.col(f"`{c}`") for c in stats.columns])
    agg = numbered.agg(F.array_sort(F.collect_list(F.struct("_i", *[F.col(f"`{c}`") for c in stats.columns])))
                       .alias("_rs"))
    def field_of(name):
        return lambda x: x[name]

    cols = F.struct(*[F.transform("_rs", field_of(c)).alias(c) for c in stats.columns])
    return agg.select(F.to_json(F.struct(cols.alias(key)), {"ignoreNullFields": "false"}).alias("json"))
