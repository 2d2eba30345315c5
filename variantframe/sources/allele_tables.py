"""Genome-wide allele-keyed annotation files as tables.

Each reader takes the file's text lines (``file_name``, ``line_no``,
``line``) and returns one row per (contig, pos, ref, alt) entry of the file:

* ``clinvar_table``  -- ClinVar VCF: significance, conflicts, variation id,
  review status and gene info per ALT allele;
* ``cadd_table``     -- CADD TSV (``Chrom Pos Ref Alt RawScore PHRED``);
* ``spliceai_table`` -- SpliceAI VCF: one row per allele and gene from the
  ``SpliceAI=ALLELE|SYMBOL|DS_AG|DS_AL|DS_DG|DS_DL|DP_AG|DP_AL|DP_DG|DP_DL``
  INFO value;
* ``known_variants_table`` -- a known-variant VCF (dbSNP style ids) whose
  INFO carries 1000 Genomes and gnomAD frequencies per ALT allele.

All are narrow scans: no shuffle, no driver work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.functions.text import blank_to_null, to_double, to_long
from variantframe.sources.lines import data_lines
from variantframe.sources.vcf import vcf_records

ALLELE_KEY = ["chrom", "pos", "ref", "alt"]


def _per_alt(records: DataFrame) -> DataFrame:
    return records.select("*", F.posexplode("alts").alias("alt_idx", "alt")).where(
        F.col("alt").isNotNull() & (F.col("alt") != "") & (F.col("alt") != "."))


def _info(name: str):
    return blank_to_null(F.col("info").getItem(name))


# ClinVar INFO keys read, with the column each becomes.
CLINVAR_FIELDS = [("CLNSIG", "clinvar_clnsig"), ("CLNSIGCONF", "clinvar_clnsigconf"),
                  ("CLNREVSTAT", "clinvar_clnrevstat"), ("GENEINFO", "clinvar_geneinfo")]


def clinvar_table(lines: DataFrame) -> DataFrame:
    """ClinVar records as (chrom, pos, ref, alt, clinvar_id, significance fields)."""
    r = _per_alt(vcf_records(lines))
    return r.select(*ALLELE_KEY, F.col("id").alias("clinvar_id"),
                    *[_info(k).alias(out) for k, out in CLINVAR_FIELDS])


def cadd_table(lines: DataFrame) -> DataFrame:
    """CADD scores as (chrom, pos, ref, alt, cadd_raw, cadd_phred) doubles."""
    f = F.split("line", "\t", -1)
    return (data_lines(lines).select(f.alias("f")).where(F.size("f") >= 6)
            .select(F.get("f", 0).alias("chrom"), to_long(F.get("f", 1)).alias("pos"),
                    F.get("f", 2).alias("ref"), F.get("f", 3).alias("alt"),
                    to_double(F.get("f", 4)).alias("cadd_raw"), to_double(F.get("f", 5)).alias("cadd_phred"))
            .where(F.col("pos").isNotNull()))


# SpliceAI sub-fields after ALLELE and SYMBOL, in their INFO order, with the
# column each becomes.
SPLICEAI_FIELDS = [("DS_AG", "spliceai_pred_ds_ag"), ("DS_AL", "spliceai_pred_ds_al"),
                   ("DS_DG", "spliceai_pred_ds_dg"), ("DS_DL", "spliceai_pred_ds_dl"),
                   ("DP_AG", "spliceai_pred_dp_ag"), ("DP_AL", "spliceai_pred_dp_al"),
                   ("DP_DG", "spliceai_pred_dp_dg"), ("DP_DL", "spliceai_pred_dp_dl")]


def spliceai_table(lines: DataFrame) -> DataFrame:
    """SpliceAI predictions as one row per (chrom, pos, ref, alt, symbol).

    Delta scores are doubles, delta positions ints; an entry whose allele is
    not one of the record's ALTs is dropped.
    """
    r = vcf_records(lines)
    e = r.select("chrom", "pos", "ref", "alts",
                 F.explode(F.split(F.col("info").getItem("SpliceAI"), ",", -1)).alias("_e"))
    p = F.split("_e", r"\|", -1)
    vals = []
    for i, (_, out) in enumerate(SPLICEAI_FIELDS):
        v = F.get(p, i + 2)
        vals.append((to_double(v) if out.startswith("spliceai_pred_ds") else to_long(v).cast("int")).alias(out))
    return (e.where((F.size(p) >= 10) & F.array_contains("alts", F.get(p, 0)))
            .select("chrom", "pos", "ref", F.get(p, 0).alias("alt"),
                    blank_to_null(F.get(p, 1)).alias("spliceai_pred_symbol"), *vals)
            .where(F.col("spliceai_pred_symbol").isNotNull()))


# INFO keys of population frequencies in a known-variant file, with the
# column each becomes (the annotated table's names).
FREQUENCY_FIELDS = [
    ("AF", "af"), ("AFR_AF", "afr_af"), ("AMR_AF", "amr_af"), ("EAS_AF", "eas_af"),
    ("EUR_AF", "eur_af"), ("SAS_AF", "sas_af"),
    ("gnomADe_AF", "gnomade_af"), ("gnomADe_AFR_AF", "gnomade_afr_af"),
    ("gnomADe_AMR_AF", "gnomade_amr_af"), ("gnomADe_ASJ_AF", "gnomade_asj_af"),
    ("gnomADe_EAS_AF", "gnomade_eaf_af"), ("gnomADe_FIN_AF", "gnomade_fin_af"),
    ("gnomADe_MID_AF", "gnomade_mid_af"), ("gnomADe_NFE_AF", "gnomade_nfe_af"),
    ("gnomADe_REMAINING_AF", "gnomade_remaining_af"), ("gnomADe_SAS_AF", "gnomade_sas_af"),
    ("gnomADg_AF", "gnomadg_af"), ("gnomADg_AFR_AF", "gnomadg_afr_af"),
    ("gnomADg_AMI_AF", "gnomadg_ami_af"), ("gnomADg_AMR_AF", "gnomadg_amr_af"),
    ("gnomADg_ASJ_AF", "gnomadg_asj_af"), ("gnomADg_EAS_AF", "gnomadg_eass_af"),
    ("gnomADg_FIN_AF", "gnomadg_fin_af"), ("gnomADg_MID_AF", "gnomadg_mid_af"),
    ("gnomADg_NFE_AF", "gnomadg_nfe_af"), ("gnomADg_REMAINING_AF", "gnomadg_remaining_af"),
    ("gnomADg_SAS_AF", "gnomadg_sas_af"),
]


def known_variants_table(lines: DataFrame) -> DataFrame:
    """Known variants as (chrom, pos, ref, alt, ids, frequency doubles).

    ``ids`` is the ID column split on ``;``; a per-allele INFO list
    (``Number=A``) gives each ALT its own value.
    """
    r = _per_alt(vcf_records(lines))
    ids = F.when(F.col("id").isNotNull(), F.split("id", ";", -1))
    keys = F.array(*[F.lit(k) for k, _ in FREQUENCY_FIELDS])
    # One pass over INFO for all keys keeps the generated code small.
    vals = F.transform(keys, lambda k: F.get(F.split(F.col("info")[k], ",", -1), F.col("alt_idx").cast("int")))
    v = r.select(*ALLELE_KEY, ids.alias("ids"), vals.alias("_v"))
    return v.select(*ALLELE_KEY, "ids",
                    *[to_double(F.get("_v", i)).alias(out) for i, (_, out) in enumerate(FREQUENCY_FIELDS)])
