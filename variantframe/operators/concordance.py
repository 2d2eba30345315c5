"""Call-set accuracy against a truth set: labels, metrics and the wide report.

Matching is allele-level: a variant is (chrom, pos, ref, alt) after
splitting and left alignment, with an unphased, sorted genotype.  The three
labels fall out of one full outer join on allele and genotype: matched rows
are TP, unmatched calls FP, unmatched truth FN -- so a genotype mismatch at a
shared allele yields one FP and one FN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantframe.operators.normalize import allele_class, snp_or_indel
from variantframe.operators.sweep import in_ranges, running

VARIANT = ["chrom", "pos", "ref", "alt"]


def unphased_genotype(gt):
    """``0|1`` and ``1/0`` become ``0/1``: alleles sorted, joined by ``/``."""
    return F.when(gt.isNotNull(), F.array_join(F.array_sort(F.split(gt, r"[/|]", -1)), "/"))


def is_called(gt):
    """A genotype that carries an ALT allele and no missing allele."""
    alleles = F.split(gt, r"[/|]", -1)
    return (gt.isNotNull() & ~F.exists(alleles, lambda a: a == ".")
            & F.exists(alleles, lambda a: a != "0"))


def compared(calls: DataFrame, truth: DataFrame, callers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The distinct calls and truth variants that are compared, each with an unphased genotype.

    ``calls``: sample_id, caller, chrom, pos, ref, alt, gt.
    ``truth``: sample_id, chrom, pos, ref, alt, gt.  Truth rows are repeated
    for each caller of their sample: those of ``callers`` (sample_id, caller),
    or else those that have calls.  Genotypes 0/0 or missing are ignored;
    repeated identical records count once.  ``quality`` is the highest ``qual``
    of a call's records, 0 without one.
    """
    def prep(df):
        return (df.where(is_called(F.col("gt")))
                .withColumn("gt", unphased_genotype(F.col("gt"))))

    quality = F.coalesce("qual", F.lit(0.0)) if "qual" in calls.columns else F.lit(0.0)
    c = prep(calls).groupBy("sample_id", "caller", *VARIANT, "gt").agg(F.max(quality).alias("quality"))
    callers = (calls if callers is None else callers).select("sample_id", "caller").distinct()
    t = (prep(truth).select("sample_id", *VARIANT, "gt").distinct()
         .join(callers, "sample_id"))
    return c, t


def concordance(calls: DataFrame, truth: DataFrame, callers: DataFrame | None = None) -> DataFrame:
    """TP/FP/FN label per distinct call and truth variant, of those that :func:`compared` gives."""
    return labels_with_quality(calls, truth, callers).drop("quality")


def labels_with_quality(calls: DataFrame, truth: DataFrame, callers: DataFrame | None = None) -> DataFrame:
    """The labels of :func:`concordance` with the quality of each call, null for missed variants."""
    c, t = compared(calls, truth, callers)
    key = ["sample_id", "caller", *VARIANT, "gt"]
    j = (c.withColumn("_c", F.lit(True))
         .join(t.withColumn("_t", F.lit(True)), key, "full_outer"))
    label = (F.when(F.col("_c") & F.col("_t"), F.lit("TP"))
             .when(F.col("_c"), F.lit("FP")).otherwise(F.lit("FN")))
    cls = allele_class(F.col("ref"), F.col("alt"))
    return j.select("sample_id", "caller", *VARIANT,
                    snp_or_indel(cls, F.col("ref"), F.col("alt")).alias("type"),
                    label.alias("label"), "quality")


def accuracy_metrics(labels: DataFrame) -> DataFrame:
    """Recall, precision and F1 per sample, caller and type; null on a zero denominator."""
    m = (labels.groupBy("sample_id", "caller", "type")
         .agg(F.count_if(F.col("label") == "TP").alias("tp"),
              F.count_if(F.col("label") == "FP").alias("fp"),
              F.count_if(F.col("label") == "FN").alias("fn")))
    return with_ratios(m)


def with_ratios(m: DataFrame) -> DataFrame:
    """Add recall, precision and f1 to the counts tp, fp and fn."""
    tp = F.col("tp").cast("double")
    m = (m.withColumn("recall", F.try_divide(tp, (F.col("tp") + F.col("fn")).cast("double")))
         .withColumn("precision", F.try_divide(tp, (F.col("tp") + F.col("fp")).cast("double"))))
    return m.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall")))


def accuracy_by_quality(labels: DataFrame) -> DataFrame:
    """The metrics of each caller if only calls of at least ``min_quality`` counted, for every quality it gives.

    ``labels`` come from :func:`labels_with_quality`.
    """
    key = ["sample_id", "caller", "type"]
    truth = labels.groupBy(*key).agg(F.count_if(F.col("label").isin("TP", "FN")).alias("truth"))
    steps = labels.where("label <> 'FN'").groupBy(*key, F.col("quality").alias("min_quality")).agg(
        F.count_if(F.col("label") == "TP").alias("tp"), F.count_if(F.col("label") == "FP").alias("fp"))
    steps = in_ranges(steps.withColumn("_down", -F.col("min_quality")), key, ["_down"])
    swept = running(steps, key, ["_down"], {f"{c}_above": ("sum", F.col(c)) for c in ("tp", "fp")})
    sums = swept.withColumns({c: F.col(c) + F.coalesce(f"{c}_above", F.lit(0)) for c in ("tp", "fp")})
    counts = sums.join(truth, key).select(*key, "min_quality", "tp", "fp", (F.col("truth") - F.col("tp")).alias("fn"))
    return with_ratios(counts)


def accuracy_report(metrics: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per dataset, sample and caller with SNP and INDEL metrics.

    ``datasets`` maps sample_id to its dataset (the sample sheet).  ``best_*``
    marks every caller whose F1 equals the best F1 among the callers of the
    same sample (ties all true), null where the F1 is null.  One pivot pass
    over the (small) metrics table.
    """
    wide = (metrics.groupBy("sample_id", "caller").pivot("type", ["SNP", "INDEL"])
            .agg(F.first("recall").alias("recall"), F.first("precision").alias("precision"),
                 F.first("f1").alias("f1")))
    for t, p in (("SNP", "snp"), ("INDEL", "indel")):
        for m in ("recall", "precision", "f1"):
            wide = wide.withColumnRenamed(f"{t}_{m}", f"{p}_{m}")
    wide = wide.join(datasets.select("sample_id", "dataset").distinct(), "sample_id", "left")
    w = Window.partitionBy("dataset", "sample_id")
    for p in ("snp", "indel"):
        f1 = F.col(f"{p}_f1")
        wide = wide.withColumn(f"best_{p}", F.when(f1.isNotNull(), f1 == F.max(f1).over(w)))
    return wide.select("dataset", "sample_id", "caller", "snp_recall", "snp_precision", "snp_f1",
                       "indel_recall", "indel_precision", "indel_f1", "best_snp", "best_indel")
