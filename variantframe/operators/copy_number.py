"""Copy-number calls from reads per capture target.

Targets with few reads are pooled with their neighbours.  A sample's share of
reads on such a stretch is compared with the median share over all samples, which
the losses and gains of a few of them do not shift.
Neighbouring stretches that deviate in the same direction are joined to one
call, which stands if its reads differ from the expected number by more than
counting noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize

TARGET = ["chrom", "start", "end"]


def pooled_targets(counts: DataFrame, min_reads: float) -> DataFrame:
    """``counts`` summed over stretches of neighbouring targets that have about ``min_reads`` reads in a mean sample."""
    along = Window.partitionBy("chrom").orderBy("start", "end")  # as many rows as the kit has targets there
    stretches = materialize(counts.groupBy(*TARGET).agg(F.avg("reads").alias("mean"))
                            .withColumn("stretch", F.floor(F.sum("mean").over(along) / min_reads)).drop("mean"))
    return (counts.join(stretches, TARGET).groupBy("sample", "chrom", "stretch")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("targets"),
                 F.sum("reads").alias("reads")))


def copy_number_calls(counts: DataFrame, lost: float = 0.7, gained: float = 1.3, min_expected: float = 10,
                      min_deviation: float = 4) -> DataFrame:
    """Deletions and duplications per sample from ``counts`` (sample, chrom, start, end, read_count).

    A stretch counts as lost or gained when its reads are at most ``lost`` or
    at least ``gained`` times the expected number; a rest where fewer than half
    of ``min_expected`` reads are expected is skipped.  A call deviates by
    ``min_deviation`` standard deviations of a Poisson count or more.  Returns
    sample, chrom, start, end, kind, targets, reads, expected_reads and
    log2_ratio (null without reads).  Repeated targets count once; a sample
    without reads, or without other samples, has no calls.
    """
    counts = materialize(counts.groupBy("sample", *TARGET).agg(F.max("read_count").alias("reads")))
    counts = materialize(pooled_targets(counts, min_expected))
    totals = counts.groupBy("sample").agg(F.sum("reads").alias("total")).where("total > 0")
    shares = materialize(counts.join(totals, "sample").withColumn("share", F.col("reads") / F.col("total")))
    everyone = shares.groupBy(*TARGET).agg(F.median("share").alias("usual"), F.count("*").alias("samples"))
    expected = F.col("total") * F.col("usual")
    ratio = F.col("reads") / F.col("expected")
    tested = (shares.join(everyone, TARGET).where("samples > 1").withColumn("expected", expected)
              .where(F.col("expected") >= min_expected / 2)
              .withColumn("kind", F.when(ratio <= lost, "deletion").when(ratio >= gained, "duplication")
                          .otherwise("normal")))
    # One contig of one sample holds as many rows as the kit has targets there.
    along = Window.partitionBy("sample", "chrom").orderBy("start", "end")
    begins = (~F.col("kind").eqNullSafe(F.lag("kind").over(along))).cast("int")
    runs = tested.withColumn("begins", begins).withColumn("run", F.sum("begins").over(along))
    calls = (runs.where("kind <> 'normal'").groupBy("sample", "chrom", "run", "kind")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("targets").alias("targets"),
                  F.sum("reads").alias("reads"), F.sum("expected").alias("expected_reads")))
    deviation = F.abs(F.col("reads") - F.col("expected_reads")) / F.sqrt("expected_reads")
    return calls.where(deviation >= min_deviation).select(
        "sample", *TARGET, "kind", "targets", "reads", "expected_reads",
        F.when(F.col("reads") > 0, F.log2(F.col("reads") / F.col("expected_reads"))).alias("log2_ratio"))
