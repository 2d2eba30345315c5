"""CSQ transcript entries: per-file layouts, picking and field projection.

The CSQ INFO value holds one comma-separated entry per transcript, each a
pipe-separated list whose field order is declared by the file's header.  The
order differs between files, so every file's header is turned into a row of
field positions (its *layout*), joined to the records once, and all fields
are then read by position inside the row -- no explode, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.functions.text import blank_to_null, strip_ws
from variantframe.operators.joins import broadcast_if_small
from variantframe.sources.lines import computed_once
from variantframe.sources.lookups import hgnc_key

# CSQ sub-fields carried into the annotated table and their column names, in
# table order.  The two ClinVar significance fields are read but replaced by
# one derived label.
CSQ_FIELD_MAPPING = [
    ("Consequence", "consequence"),
    ("Feature", "feature"),
    ("EXON", "exon"),
    ("INTRON", "intron"),
    ("HGVSc", "hgvsc"),
    ("HGVSp", "hgvsp"),
    ("Existing_variation", "rsid"),
    ("HGNC_ID", "hgnc_id"),
    ("MANE", "mane"),
    ("SIFT", "sift"),
    ("PolyPhen", "polyPhen"),
    ("REVEL", "revel"),
    ("CLIN_SIG", "clinsig"),
    ("am_class", "am_class"),
    ("am_pathogenicity", "am_pathogenicity"),
    ("CADD_PHRED", "cadd_phred"),
    ("CADD_RAW", "cadd_raw"),
    ("SpliceAI_pred_DP_AG", "spliceai_pred_dp_ag"),
    ("SpliceAI_pred_DP_AL", "spliceai_pred_dp_al"),
    ("SpliceAI_pred_DP_DG", "spliceai_pred_dp_dg"),
    ("SpliceAI_pred_DP_DL", "spliceai_pred_dp_dl"),
    ("SpliceAI_pred_DS_AG", "spliceai_pred_ds_ag"),
    ("SpliceAI_pred_DS_AL", "spliceai_pred_ds_al"),
    ("SpliceAI_pred_DS_DG", "spliceai_pred_ds_dg"),
    ("SpliceAI_pred_DS_DL", "spliceai_pred_ds_dl"),
    ("SpliceAI_pred_SYMBOL", "spliceai_pred_symbol"),
    ("AF", "af"),
    ("AFR_AF", "afr_af"),
    ("AMR_AF", "amr_af"),
    ("EAS_AF", "eas_af"),
    ("EUR_AF", "eur_af"),
    ("SAS_AF", "sas_af"),
    ("gnomADe_AF", "gnomade_af"),
    ("gnomADe_AFR_AF", "gnomade_afr_af"),
    ("gnomADe_AMR_AF", "gnomade_amr_af"),
    ("gnomADe_ASJ_AF", "gnomade_asj_af"),
    ("gnomADe_EAS_AF", "gnomade_eaf_af"),
    ("gnomADe_FIN_AF", "gnomade_fin_af"),
    ("gnomADe_MID_AF", "gnomade_mid_af"),
    ("gnomADe_NFE_AF", "gnomade_nfe_af"),
    ("gnomADe_REMAINING_AF", "gnomade_remaining_af"),
    ("gnomADe_SAS_AF", "gnomade_sas_af"),
    ("gnomADg_AF", "gnomadg_af"),
    ("gnomADg_AFR_AF", "gnomadg_afr_af"),
    ("gnomADg_AMI_AF", "gnomadg_ami_af"),
    ("gnomADg_AMR_AF", "gnomadg_amr_af"),
    ("gnomADg_ASJ_AF", "gnomadg_asj_af"),
    ("gnomADg_EAS_AF", "gnomadg_eass_af"),
    ("gnomADg_FIN_AF", "gnomadg_fin_af"),
    ("gnomADg_MID_AF", "gnomadg_mid_af"),
    ("gnomADg_NFE_AF", "gnomadg_nfe_af"),
    ("gnomADg_REMAINING_AF", "gnomadg_remaining_af"),
    ("gnomADg_SAS_AF", "gnomadg_sas_af"),
    ("MAX_AF", "max_af"),
    ("MAX_AF_POPS", "max_af_pops"),
    ("CLINVAR_CLNSIG", "clinvar_clnsig"),
    ("CLINVAR_CLNSIGCONF", "clinvar_clnsigconf"),
    ("CLINVAR_ID", "clinvar_id"),
    ("CLINVAR_CLNREVSTAT", "clinvar_clnrevstat"),
    ("CLINVAR_GENEINFO", "clinvar_geneinfo"),
    ("Gene", "ensg"),
]

# Fields that steer the logic but are not output.
CONTROL_FIELDS = ["SYMBOL", "PICK", "BAM_EDIT", "HGNC_ID", "CLINVAR_CLNSIG", "CLINVAR_CLNSIGCONF"]

DROPPED_AFTER_LABEL = ["clinvar_clnsig", "clinvar_clnsigconf"]


def csq_output_columns(mapping=None) -> list[str]:
    """Columns of the carried fields; the default list has a label in place of two of them."""
    if mapping:
        return [out for _, out in mapping]
    return [out for _, out in CSQ_FIELD_MAPPING if out not in DROPPED_AFTER_LABEL]


def _pos_col(name: str) -> str:
    return "csq_i_" + name


def csq_layouts(catalog: DataFrame, mapping=None) -> DataFrame:
    """One row per file with a CSQ header: standard contigs and field positions."""
    mapping = mapping or CSQ_FIELD_MAPPING
    names = sorted({src for src, _ in mapping} | set(CONTROL_FIELDS))
    fields = F.col("csq_fields")
    pos = [F.when(F.array_position(fields, n) > 0,
                  (F.array_position(fields, n) - 1).cast("int")).alias(_pos_col(n))
           for n in names]
    return (catalog.where(F.col("csq_fields").isNotNull())
            .select("file_name", "standard_contigs", *pos))


def field(entry: Column, name: str) -> Column:
    """Field ``name`` of a split CSQ entry, by the record's file layout."""
    return F.get(entry, F.col(_pos_col(name)))


def csq_entries(info: Column) -> Column:
    """The CSQ value as an array of entries, each split into its fields."""
    return F.transform(F.split(info.getItem("CSQ"), ",", -1), lambda e: F.split(e, r"\|", -1))


def not_failed(entry: Column) -> Column:
    return ~F.get(entry, F.col(_pos_col("BAM_EDIT"))).eqNullSafe("FAILED")


def is_picked(entry: Column) -> Column:
    return not_failed(entry) & F.coalesce(F.get(entry, F.col(_pos_col("PICK"))) == "1", F.lit(False))


def usable_records(records: DataFrame, catalog: DataFrame, mapping=None) -> DataFrame:
    """Records of annotatable files on their declared standard contigs.

    Adds ``csq`` (split entries), ``alt`` (the first ALT), ``on_contig`` and
    ``usable`` (has an ALT and a non-empty CSQ); the per-file field positions
    come along as columns.  The layout table has one row per file and is
    broadcast after a size check, so the records are not shuffled.
    """
    layouts = broadcast_if_small(csq_layouts(catalog, mapping))
    r = (records.join(layouts, "file_name")
         .where(F.array_contains(F.col("standard_contigs"), F.col("chrom")))
         .withColumn("alt", F.get(F.col("alts"), 0))
         .withColumn("csq", F.when(F.col("info").getItem("CSQ") != "", csq_entries(F.col("info")))))
    return computed_once(r).withColumn(
        "usable", F.col("alt").isNotNull() & (F.col("alt") != "") & F.col("csq").isNotNull())


def first_picked(csq: Column) -> Column:
    return F.get(F.filter(csq, is_picked), 0)


def last_picked(csq: Column) -> Column:
    return F.try_element_at(F.filter(csq, is_picked), F.lit(-1))


def filled(entry: Column) -> Column:
    """An entry with null for its blank fields."""
    return F.transform(entry, blank_to_null)


def project_entry(entry: Column, mapping=None) -> list[Column]:
    """All mapped fields of one entry that :func:`filled` gave; missing fields become null."""
    mapping = mapping or CSQ_FIELD_MAPPING
    return [field(entry, src).alias(out) for src, out in mapping]


def entry_gene_keys(entry: Column) -> tuple[Column, Column]:
    """(HGNC lookup key, trimmed SYMBOL) of an entry; empty values are null."""
    key = hgnc_key(field(entry, "HGNC_ID"))
    sym = strip_ws(field(entry, "SYMBOL"))
    return F.when(key != "", key), F.when(sym != "", sym)
