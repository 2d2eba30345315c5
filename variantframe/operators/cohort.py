"""Questions across samples: quality per sample file, carriers per variant, inheritance patterns per gene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.operators.filters import is_protein_altering, is_rare
from variantframe.operators.normalize import allele_class
from variantframe.sources.vcf import genotype_columns

TRANSITIONS = ["AG", "GA", "CT", "TC"]


def sample_quality(records: DataFrame) -> DataFrame:
    """Per file: records, SNVs and indels, transition and heterozygous ratios, missing genotypes and mean depth.

    One pass with a partial aggregate: a file that holds most records sends
    one row per task.  Ratios over nothing are null.
    """
    genotype = genotype_columns(F.col("fmt"))
    classes = F.transform("alts", lambda a: allele_class(F.col("ref"), a))
    changes = F.transform(F.filter("alts", lambda a: (F.length("ref") == 1) & (F.length(a) == 1)),
                          lambda a: F.upper(F.concat("ref", a)))
    rows = records.select(
        "file_name", F.array_contains("filters", "PASS").alias("pass"), genotype["gt"].alias("gt"),
        genotype["dp"].alias("dp"), F.size(F.filter(classes, lambda c: c == "SNV")).alias("snv"),
        F.size(F.filter(classes, lambda c: c.isin("insertion", "deletion", "indel"))).alias("indel"),
        F.size(F.filter(changes, lambda c: c.isin(TRANSITIONS))).alias("ts"),
        F.size(F.filter(changes, lambda c: c.rlike("^[ACGT]{2}$") & ~c.isin(TRANSITIONS))).alias("tv"))
    counted = rows.groupBy("file_name").agg(
        F.count("*").alias("records"), F.count_if("pass").alias("passed"), F.sum("snv").alias("snvs"),
        F.sum("indel").alias("indels"), F.sum("ts").alias("transitions"), F.sum("tv").alias("transversions"),
        F.count_if(F.col("gt") == 1).alias("het"), F.count_if(F.col("gt") == 3).alias("hom_alt"),
        F.count_if(F.coalesce("gt", F.lit(2)) == 2).alias("missing"), F.avg("dp").alias("mean_depth"))
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return counted.select("file_name", "records", "passed", "snvs", "indels", "transitions", "transversions",
                          ratio("transitions", "transversions").alias("ti_tv"), "het", "hom_alt", "missing",
                          ratio("het", "hom_alt").alias("het_hom"), "mean_depth")


def cohort_carriers(alleles: DataFrame, samples: int) -> DataFrame:
    """Per normalized variant: samples that carry it, those homozygous for it, and the carriers' share.

    ``alleles`` has file_name, chrom, pos, ref, alt and gt, in which 1 is the
    row's allele; every file is one of ``samples`` samples and counts once.
    """
    variant = ["chrom", "pos", "ref", "alt"]
    called = F.split("gt", "[/|]")
    per_sample = (alleles.where(~F.col("alt").isin(".", "*") & F.array_contains(called, "1"))
                  .groupBy(*variant, "file_name").agg(F.max(F.forall(called, lambda a: a == "1")).alias("both")))
    return (per_sample.groupBy(*variant).agg(F.count("*").alias("carriers"), F.count_if("both").alias("homozygotes"))
            .withColumn("samples", F.lit(samples).cast("long"))
            .withColumn("carrier_share", F.col("carriers") / F.col("samples")))


def inheritance_candidates(pairs: DataFrame, max_af: float = 0.01) -> DataFrame:
    """Per sample, genes whose rare protein-altering variants fit the gene's inheritance mode.

    ``pairs`` is the variant-gene table with file_name.  A dominant gene needs
    one variant, a recessive one a homozygous or two heterozygous variants.
    """
    hits = (pairs.where(is_rare(F.col("gnomadg_af"), max_af) & is_protein_altering(F.col("consequence")) & F.col("gt").isin(1, 3))
            .groupBy("file_name", "gene", "variant_id")
            .agg((F.max("gt") == 3).alias("hom"), F.first("omim_inheritance").alias("omim_inheritance")))
    genes = hits.groupBy("file_name", "gene").agg(
        F.first("omim_inheritance").alias("omim_inheritance"), F.count_if(~F.col("hom")).alias("het_variants"),
        F.count_if("hom").alias("hom_variants"))
    modes = F.split("omim_inheritance", r"[,;\s]+")
    recessive = F.array_contains(modes, "AR") & ((F.col("hom_variants") > 0) | (F.col("het_variants") > 1))
    fits = F.array_compact(F.array(F.when(F.array_contains(modes, "AD"), "dominant"), F.when(recessive, "recessive")))
    return genes.select("file_name", "gene", F.explode(fits).alias("pattern"), "omim_inheritance",
                        "het_variants", "hom_variants")
