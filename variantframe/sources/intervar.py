"""Classifier (InterVar) TSV output to a per-sample ACMG table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.functions.acmg import with_acmg_call
from variantframe.functions.contigs import strip_chr
from variantframe.functions.text import file_stem, to_long
from variantframe.operators.joins import broadcast_if_small

# Header names of the six columns read from the classifier output.
ACMG_SOURCE_COLUMNS = {
    "chrom": "#Chr",
    "start": "Start",
    "ref": "Ref",
    "alt": "Alt",
    "gene": "Ref.Gene",
    "evidence": "InterVar: InterVar and Evidence",
}


def _acmg_rows(lines: DataFrame) -> DataFrame:
    """Valid classifier rows with their class, evidence and line order."""
    # The first line of each file is its header.  Finding it is a hash
    # aggregate of line numbers; the per-file layouts (one row per file) are
    # broadcast after a size check, so data lines are never shuffled by file.
    first = broadcast_if_small(lines.groupBy("file_name").agg(F.min("line_no").alias("header_no")))
    headers = lines.join(first, ["file_name"]).where(F.col("line_no") == F.col("header_no")).select(
        "file_name", "header_no", F.col("line").alias("header"))
    names = F.transform(F.split("header", "\t", -1), lambda x: F.trim(x))
    positions = [(F.array_position(names, src) - 1).alias("i_" + col)
                 for col, src in ACMG_SOURCE_COLUMNS.items()]
    layout = broadcast_if_small(headers.select("file_name", "header_no", *positions))

    def field(col):
        i = F.col("i_" + col)
        return F.when(i >= 0, F.get("f", i))

    # Split before the join: filters on the fields become part of its condition and would split the line for each.
    rows = (lines.select("file_name", "line_no", F.split("line", "\t", -1).alias("f")).join(layout, "file_name")
            .where(F.col("line_no") > F.col("header_no"))
            .select("file_name", "line_no",
                    *[field(c).alias(c) for c in ACMG_SOURCE_COLUMNS]))
    six = [F.col(c) for c in ACMG_SOURCE_COLUMNS]
    complete = F.lit(True)
    for c in six:
        complete = complete & c.isNotNull() & (c != "")
    rows = (rows.where(complete & ~F.col("gene").isin(".", "NONE"))
            .select(file_stem(F.col("file_name")).alias("sample"), "line_no", "chrom",
                    to_long(F.col("start")).alias("start"), "ref", "alt", "gene", "evidence"))
    return (with_acmg_call(rows, "evidence").drop("evidence")
            .where(F.col("acmg_classification").isNotNull() & F.col("start").isNotNull()))


ACMG_KEY = ["sample", "chrom", "start", "ref", "alt", "gene"]


def acmg_table(lines: DataFrame) -> DataFrame:
    """One row per (sample, chrom, start, ref, alt, gene); the latest line wins.

    The sample is the file name before its first dot.  Rows with a missing
    gene (null, empty, ``.`` or ``NONE``), an empty one of the six fields, or
    no parseable class are dropped.
    """
    latest = F.max_by(F.struct("acmg_classification", "acmg_evidences"), "line_no")
    return (_acmg_rows(lines)
            .groupBy(*ACMG_KEY).agg(latest.alias("a"))
            .select(*ACMG_KEY, "a.acmg_classification", "a.acmg_evidences"))


def acmg_lookup(lines: DataFrame) -> DataFrame:
    """ACMG rows keyed for joins: contig without ``chr``; the latest line wins."""
    key = ["sample", "chrom_key", "start", "ref", "alt", "gene"]
    latest = F.max_by(F.struct("acmg_classification", "acmg_evidences"), "line_no")
    return (_acmg_rows(lines)
            .withColumn("chrom_key", strip_chr(F.col("chrom")))
            .groupBy(*key).agg(latest.alias("a"))
            .select(*key, "a.acmg_classification", "a.acmg_evidences"))
