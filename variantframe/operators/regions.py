"""Set operations on region files, and depth of coverage, as sweeps along the contigs.

Intervals become events at their borders.  Running totals over the events
(``operators.sweep``) tell how many intervals cover the stretch between two
of them, so overlapping and repeated intervals need no pairwise comparison
and a contig may be spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.operators.intervals import overlap_join
from variantframe.operators.joins import broadcast_if_small
from variantframe.operators.reads import (DUPLICATE, SECONDARY, SUPPLEMENTARY, TARGET_PARTS, UNMAPPED, has)
from variantframe.operators.sweep import in_ranges, running

#: Each operation with the rule for a base, given whether it lies in a and in b.
OPERATIONS = {"union": lambda a, b: a | b, "intersection": lambda a, b: a & b,
              "only_a": lambda a, b: a & ~b, "only_b": lambda a, b: b & ~a}


def border_events(intervals: DataFrame, keys: list[str], weight: Column) -> DataFrame:
    """``keys``, ``at`` and ``change``: by how much each border changes the running total; 0 drops out."""
    ends = F.inline(F.array(F.struct(F.col("start").alias("at"), weight.alias("change")),
                            F.struct(F.col("end").alias("at"), (-weight).alias("change"))))
    return intervals.where("start < end").select(*keys, ends)


def combine_regions(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union, intersection and differences of two sets of bases.

    ``a`` and ``b`` have chrom, start and end (0-based, half-open).  Each row
    is an operation and one of its longest stretches, so rows of one operation
    neither overlap nor touch.  Contigs are compared as exact text; empty
    intervals hold nothing.
    """
    events = (border_events(a, ["chrom"], F.lit(1)).select("*", F.lit("a").alias("side"))
              .unionByName(border_events(b, ["chrom"], F.lit(1)).select("*", F.lit("b").alias("side"))))
    borders = events.groupBy("chrom", "at").agg(*[
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col("change"))), F.lit(0)).alias(side) for side in "ab"])
    swept = running(in_ranges(borders, ["chrom"], ["at"]), ["chrom"], ["at"],
                    {f"{side}_before": ("sum", F.col(side)) for side in "ab"})
    before = [F.coalesce(F.col(f"{side}_before"), F.lit(0)) for side in "ab"]
    after = [n + F.col(side) for n, side in zip(before, "ab")]
    # A stretch of an operation starts or ends where its rule changes between the bases on both sides.
    rules = F.array(*[F.struct(F.lit(name).alias("operation"), rule(*[n > 0 for n in before]).alias("was"),
                               rule(*[n > 0 for n in after]).alias("is")) for name, rule in OPERATIONS.items()])
    turns = swept.select("chrom", "at", F.inline(rules)).where("was <> is").select(
        "operation", "chrom", "at", F.col("is").cast("int").alias("starts"))
    key = ["operation", "chrom"]
    numbered = running(in_ranges(turns, key, ["at"]), key, ["at"], {"earlier": ("sum", F.col("starts"))})
    number = F.coalesce("earlier", F.lit(0)) + F.col("starts")
    return (numbered.groupBy(*key, number.alias("number")).agg(F.min("at").alias("start"), F.max("at").alias("end"))
            .drop("number"))


def aligned_blocks(cigar: Column, pos: Column) -> Column:
    """(start, end) of the stretches where a read has bases aligned (0-based, half-open)."""
    steps = F.transform(F.regexp_extract_all(cigar, F.lit(r"(\d+[MDN=X])"), 1), lambda o: F.struct(
        F.regexp_extract(o, r"(\d+)", 1).cast("long").alias("n"), F.substring(o, -1, 1).isin("M", "=", "X").alias("aligned")))
    start = F.struct((pos - 1).alias("at"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("blocks"))
    walked = F.aggregate(steps, start, lambda done, s: F.struct(
        (done["at"] + s["n"]).alias("at"),
        F.when(s["aligned"], F.array_append(done["blocks"], F.struct(
            done["at"].alias("start"), (done["at"] + s["n"]).alias("end")))).otherwise(done["blocks"]).alias("blocks")))
    return walked["blocks"]


def depth_segments(reads: DataFrame) -> DataFrame:
    """Stretches of equal depth above 0: sample, contig, from, to and depth.

    Counted are aligned bases of mapped primary reads that aren't duplicates and have mapq of at least 1.
    """
    flag = F.col("flag")
    counted = ~has(flag, UNMAPPED) & ~has(flag, SECONDARY) & ~has(flag, SUPPLEMENTARY) & ~has(flag, DUPLICATE)
    key = ["sample", "contig"]
    blocks = reads.where(counted & (F.col("mapq") >= 1)).select(
        F.regexp_replace("file_name", r"\.sam$", "").alias("sample"), F.col("rname").alias("contig"),
        F.inline(aligned_blocks(F.col("cigar"), F.col("pos"))))
    events = border_events(blocks, key, F.lit(1)).groupBy(*key, "at").agg(F.sum("change").alias("change")).where(
        "change <> 0")
    swept = running(in_ranges(events, key, ["at"]), key, ["at"],
                    {"depth": ("sum", F.col("change")), "from": ("max", F.col("at"))})
    return swept.where("depth > 0").select(*key, "from", F.col("at").alias("to"), "depth")


def target_coverage(reads: DataFrame, lines: DataFrame, targets: DataFrame, well_covered: int = 20) -> DataFrame:
    """Mean depth of every target and sample, and the shares of its bases with a depth of 1 and of ``well_covered``.

    ``reads`` have duplicates marked, ``lines`` names all samples, ``targets``
    are BED intervals.  Every target line has a row for every sample; an empty
    interval has nulls.
    """
    target = targets.select("line_no", "chrom", "start", "end")
    overlaps = overlap_join(depth_segments(reads), target.select("line_no", "chrom", "start", "end"),
                            ("contig", "from", "to"), ("chrom", "start", "end"))
    bases = F.least("to", "end") - F.greatest("from", "start")
    sums = overlaps.groupBy("sample", "line_no").agg(
        F.sum(bases * F.col("depth")).alias("total"), F.sum(bases).alias("covered"),
        F.coalesce(F.sum(F.when(F.col("depth") >= well_covered, bases)), F.lit(0)).alias("well"))
    # Samples and targets meet on parts of the targets, so that no task builds the whole result.
    samples = broadcast_if_small(lines.select(F.regexp_replace("file_name", r"\.sam$", "").alias("sample")).distinct()
                                 .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(TARGET_PARTS - 1)))))
    grid = target.withColumn("_part", F.pmod("line_no", F.lit(TARGET_PARTS)).cast("int")).join(samples, "_part")

    def per_base(name: str) -> Column:
        return F.when(F.col("end") > F.col("start"),
                      F.coalesce(name, F.lit(0)) / (F.col("end") - F.col("start")))

    return grid.join(sums, ["sample", "line_no"], "left").select(
        "sample", "line_no", "chrom", "start", "end", per_base("total").alias("mean_depth"),
        per_base("covered").alias("share_1"), per_base("well").alias(f"share_{well_covered}"))
