"""Annotation jobs: annotated VCF lines plus lookups to analysis tables.

Three grains are produced from the same inputs:

* ``annotate_picked``    -- one row per usable record, fields of the first
  non-failed ``PICK=1`` transcript entry, one resolved ``gene``;
* ``annotate_all_genes`` -- one row per usable record, fields of the last
  such entry, every resolved gene of the record and the most significant
  ACMG call over those genes;
* ``annotate_pairs``     -- one row per record and distinct resolved gene.

A record is usable when its file has a CSQ header and declares standard
contigs, it lies on one of those contigs, has an ALT allele (the first one
is used) and a non-empty CSQ value.  Repeated input lines stay repeated rows.

Plan shape: the per-file layouts and the gene-level lookups are broadcast
(after a size check), so CSQ projection, gene resolution and OMIM lookups are
narrow; the ACMG table grows with the call set and is a shuffle join on the
full allele key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantframe.functions.acmg import acmg_rank
from variantframe.functions.clinvar import clinvar_label
from variantframe.functions.contigs import strip_chr
from variantframe.functions.hashing import pair_id, variant_id
from variantframe.functions.text import blank_to_null, file_stem
from variantframe.operators import csq as C
from variantframe.operators.genes import resolve_gene
from variantframe.sources.intervar import acmg_lookup
from variantframe.sources.lines import header_lines
from variantframe.sources.lookups import inheritance_lookup, phenotypes_per_gene
from variantframe.sources.vcf import genotype_columns, vcf_catalog, vcf_records

CORE_COLUMNS = ["chrom", "pos", "ref", "alt", "qual", "gene", "variant_id"]
GENOTYPE_COLUMNS = ["gt", "dp", "gq", "ad"]
JOINED_COLUMNS = ["omim_inheritance", "omim_phenotype", "acmg_classification",
                  "acmg_evidences", "clinvar_clinsig_final"]
SOURCE_COLUMNS = ["file_name", "line_no"]
LABEL = "clinvar_clinsig_final"


def joined_columns(mapping=None) -> list[str]:
    """Columns from lookups; the ClinVar label belongs to the default list of CSQ fields."""
    return [c for c in JOINED_COLUMNS if not (mapping and c == LABEL)]


def picked_columns(mapping=None) -> list[str]:
    """Column order of the picked table."""
    return CORE_COLUMNS + GENOTYPE_COLUMNS + C.csq_output_columns(mapping) + joined_columns(mapping)


def _label(entry) -> Column:
    return clinvar_label(*(blank_to_null(C.field(entry, f)) for f in ("CLINVAR_CLNSIG", "CLINVAR_CLNSIGCONF"))).alias(LABEL)


def base_records(vcf_lines: DataFrame, mapping=None) -> DataFrame:
    """Records of annotatable files on declared standard contigs (see csq)."""
    return C.usable_records(vcf_records(vcf_lines), vcf_catalog(header_lines(vcf_lines)), mapping)


def _gene_names(entry) -> Column:
    key, symbol = C.entry_gene_keys(entry)
    return F.struct(key.alias("key"), symbol.alias("symbol"))


def _from_entry(df: DataFrame, entry, mapping, ad_as_depth: bool = False, keep: tuple = ()) -> DataFrame:
    """Project the chosen entry and the genotype, keeping the gene keys and the columns ``keep``."""
    key, sym = C.entry_gene_keys(entry)
    g = genotype_columns(F.col("fmt"))
    ad = g["alt_depth"] if ad_as_depth else g["ad"]
    # A column of its own: many fields are read from it, and each would look for blanks by itself.
    return df.withColumn("_filled", C.filled(entry)).select(
        *SOURCE_COLUMNS, *keep, "chrom", "pos", "ref", "alt", "qual",
        key.alias("_hgnc_key"), sym.alias("_symbol"),
        g["gt"].alias("gt"), g["dp"].alias("dp"), g["gq"].alias("gq"), ad.alias("ad"),
        *C.project_entry(F.col("_filled"), mapping), _label(entry))


def _add_omim(df: DataFrame, gene_modes: DataFrame, omim_rows: DataFrame) -> DataFrame:
    inh = inheritance_lookup(gene_modes).select(
        F.col("gene").alias("_ig"), F.col("inheritance").alias("omim_inheritance"))
    phe = phenotypes_per_gene(omim_rows).select(
        F.col("gene").alias("_pg"), F.col("phenotypes").alias("omim_phenotype"))
    return (df.join(inh, F.col("gene") == F.col("_ig"), "left")
            .join(phe, F.col("gene") == F.col("_pg"), "left")
            .drop("_ig", "_pg"))


def _add_acmg(df: DataFrame, acmg_lines: DataFrame | None, match_indels: bool = False) -> DataFrame:
    """Left join ACMG class and evidence on (sample, contig key, pos, ref, alt, gene).

    A null gene never matches.  With ``match_indels`` the record's alleles
    are first rewritten in the classifier's anchor-less ``-`` form.
    """
    if acmg_lines is None:
        return (df.withColumn("acmg_classification", F.lit(None).cast("string"))
                .withColumn("acmg_evidences", F.lit(None).cast("string")))
    lk = acmg_lookup(acmg_lines).select(
        F.col("sample").alias("_as"), F.col("chrom_key").alias("_ac"), F.col("start").alias("_ap"),
        F.col("ref").alias("_ar"), F.col("alt").alias("_aa"), F.col("gene").alias("_ag"),
        "acmg_classification", "acmg_evidences")
    pos, ref, alt = F.col("pos"), F.col("ref"), F.col("alt")
    if match_indels:
        pos, ref, alt = anchorless(F.col("pos"), F.col("ref"), F.col("alt"))
    cond = ((file_stem(F.col("file_name")) == F.col("_as"))
            & (strip_chr(F.col("chrom")) == F.col("_ac")) & (pos == F.col("_ap"))
            & (ref == F.col("_ar")) & (alt == F.col("_aa")) & (F.col("gene") == F.col("_ag")))
    return df.join(lk, cond, "left").drop("_as", "_ac", "_ap", "_ar", "_aa", "_ag")


def anchorless(pos, ref, alt):
    """Alleles in the classifier's indel form: shared first base removed, ``-`` for empty.

    (100, A, AGG) becomes (100, -, GG) and (100, AGG, A) becomes (101, GG, -).
    SNVs and other substitutions are unchanged.
    """
    shared = (F.length(ref) != F.length(alt)) & (F.substring(ref, 1, 1) == F.substring(alt, 1, 1))
    r2 = F.substring(ref, 2, 1 << 30)
    a2 = F.substring(alt, 2, 1 << 30)
    new_pos = F.when(shared & (F.length(ref) > 1), pos + 1).otherwise(pos)
    new_ref = F.when(shared, F.when(r2 == "", F.lit("-")).otherwise(r2)).otherwise(ref)
    new_alt = F.when(shared, F.when(a2 == "", F.lit("-")).otherwise(a2)).otherwise(alt)
    return new_pos, new_ref, new_alt


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumn("variant_id", variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")))


def picked_entries(vcf_lines, gene_ids, mapping=None) -> DataFrame:
    """Source line, allele, genotype, gene and mapped fields of every usable record's first picked entry."""
    u = base_records(vcf_lines, mapping).where("usable")
    p = u.withColumn("_entry", C.first_picked(F.col("csq"))).where(F.col("_entry").isNotNull())
    p = _from_entry(p, F.col("_entry"), mapping)
    return resolve_gene(p, F.col("_hgnc_key"), F.col("_symbol"), gene_ids).drop("hgnc_hit")


def picked_with_source(vcf_lines, gene_ids, gene_modes, omim_rows, acmg_lines=None,
                       mapping=None, match_indels=False) -> DataFrame:
    """The picked table with ``file_name`` and ``line_no`` of each source line."""
    p = picked_entries(vcf_lines, gene_ids, mapping)
    p = _add_omim(p, gene_modes, omim_rows)
    p = _add_acmg(p, acmg_lines, match_indels)
    p = _finish(p)
    return p.select(*SOURCE_COLUMNS, *picked_columns(mapping))


def annotate_picked(vcf_lines, gene_ids, gene_modes, omim_rows, acmg_lines=None,
                    mapping=None, match_indels=False) -> DataFrame:
    """The default annotated table: one row per usable record and its picked entry.

    Records without a non-failed ``PICK=1`` entry are dropped; a picked entry
    without a gene is kept with a null gene.  ``mapping`` lists the CSQ
    fields to carry as (field, column) pairs.
    """
    return picked_with_source(vcf_lines, gene_ids, gene_modes, omim_rows, acmg_lines,
                              mapping, match_indels).drop(*SOURCE_COLUMNS)


def summary_records(vcf_lines, gene_ids, acmg_lines=None, match_indels=False) -> DataFrame:
    """Every record on a declared standard contig: whether the picked table has it, its gene and ACMG class.

    The input of ``stats.run_summary``; the lines are parsed once.
    """
    u = base_records(vcf_lines).withColumn("_entry", F.when(F.col("usable"), C.first_picked(F.col("csq"))))
    p = _from_entry(u, F.col("_entry"), None, keep=(F.col("_entry").isNotNull().alias("extracted"),))
    p = resolve_gene(p, F.col("_hgnc_key"), F.col("_symbol"), gene_ids)
    return _add_acmg(p, acmg_lines, match_indels).select("chrom", "extracted", "gene", "acmg_classification")


def pair_rows(vcf_lines, gene_ids, mapping=None) -> DataFrame:
    """Source line, variant, genotype, gene and mapped fields of every pair that :func:`annotate_pairs` gives.

    Entries that repeat a record's gene names are dropped inside the row, and
    only finished columns are shuffled.  The shuffle is by source line, which
    is near-unique, so hot genes or files do not concentrate in one task;
    ``_row`` keeps repeated lines apart.
    """
    u = base_records(vcf_lines, mapping).where("usable")
    u = u.withColumn("_kept", F.filter("csq", C.not_failed)).withColumn("_row", F.monotonically_increasing_id())
    u = u.withColumn("_names", F.transform("_kept", _gene_names))
    first = F.filter(F.arrays_zip("_names", "_kept"),
                     lambda e, i: F.array_position(F.col("_names"), e["_names"]) == i + 1)
    e = u.withColumn("_firsts", first).select(
        *[c for c in u.columns if c not in ("csq", "info", "_kept", "_names")],
        F.posexplode("_firsts").alias("_at", "_first"))
    e = _from_entry(e, F.col("_first")["_kept"], mapping, keep=("_row", "_at"))
    e = resolve_gene(e, F.col("_hgnc_key"), F.col("_symbol"), gene_ids).where(F.col("gene").isNotNull())
    w = Window.partitionBy(*SOURCE_COLUMNS, "_row", "gene").orderBy("_at")
    return _finish(e.repartition(*SOURCE_COLUMNS).withColumn("_rn", F.row_number().over(w)).where("_rn = 1"))


def annotate_pairs(vcf_lines, gene_ids, gene_modes, omim_rows, acmg_lines=None,
                   mapping=None, match_indels=False, keep_source=False) -> DataFrame:
    """One row per usable record and distinct resolved gene (PICK ignored).

    Failed entries and entries without a gene are skipped; each gene takes
    the fields of its first entry in CSQ order.
    """
    p = _add_omim(pair_rows(vcf_lines, gene_ids, mapping), gene_modes, omim_rows)
    p = _add_acmg(p, acmg_lines, match_indels)
    p = p.withColumn("pair_id", pair_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt"), F.col("gene")))
    cols = CORE_COLUMNS + ["pair_id"] + GENOTYPE_COLUMNS + C.csq_output_columns(mapping) + joined_columns(mapping)
    return p.select(*(SOURCE_COLUMNS if keep_source else []), *cols)


ACMG_STRUCT = "struct<gene:string,ACMG_classification:string,ACMG_evidences:string>"


def all_genes_columns(mapping=None) -> list[str]:
    csq = C.csq_output_columns(mapping)
    return (["chrom", "pos", "ref", "alt", "qual", "genes", "variant_id"] + GENOTYPE_COLUMNS + csq
            + ["omim_inheritance", "omim_phenotype", "ACMG_classification", "ACMG_evidences",
               "ACMG_data", "clinvar_clinsig_final"])


def annotate_all_genes(vcf_lines, gene_ids, gene_modes, omim_rows, acmg_lines=None,
                       mapping=None, keep_source=False) -> DataFrame:
    """One row per usable record with its last picked entry and every gene.

    ``genes`` is the sorted set of resolved genes over all non-failed
    entries (empty if none).  OMIM texts are joined per gene in that order.
    ``ACMG_data`` holds the sample's ACMG rows at the allele whose gene is in
    ``genes``; the best class (Pathogenic first, first gene on a tie) gives
    ``ACMG_classification`` and ``ACMG_evidences``.

    Plan: each record's distinct gene names are exploded and resolved, then
    the record is put together again by an aggregate.  A record's rows lie in
    one task, so they are merged before the shuffle, which carries each record
    once; ``_row`` keeps repeated lines apart.
    """
    u = base_records(vcf_lines, mapping).where("usable")
    u = u.withColumn("_entry", C.last_picked(F.col("csq"))).where(F.col("_entry").isNotNull())
    names = F.array_distinct(F.transform(F.filter("csq", C.not_failed), _gene_names))
    rows = _from_entry(u, F.col("_entry"), mapping, ad_as_depth=True,
                       keep=(F.monotonically_increasing_id().alias("_row"), names.alias("_names")))
    rows = rows.drop("_hgnc_key", "_symbol")
    carried = [c for c in rows.columns if c not in (*SOURCE_COLUMNS, "_row", "_names")]

    inh = inheritance_lookup(gene_modes).select(
        F.col("gene").alias("_ig"), F.col("inheritance").alias("_inh"))
    phe = phenotypes_per_gene(omim_rows).select(
        F.col("gene").alias("_pg"), F.col("phenotypes").alias("_phe"))
    named = rows.withColumn("_name", F.explode("_names")).drop("_names")
    named = (resolve_gene(named, F.col("_name.key"), F.col("_name.symbol"), gene_ids)
             .join(inh, F.col("gene") == F.col("_ig"), "left")
             .join(phe, F.col("gene") == F.col("_pg"), "left"))
    found = F.when(F.col("gene").isNotNull(), F.struct("gene", "_inh", "_phe"))
    rows = (named.groupBy(*SOURCE_COLUMNS, "_row")
            .agg(F.array_sort(F.collect_set(found)).alias("_g"), *[F.first(c).alias(c) for c in carried]))

    def joined(field):
        vals = F.filter(F.transform("_g", lambda x: x[field]), lambda v: v.isNotNull() & (v != ""))
        return F.when(F.size(vals) > 0, F.array_join(vals, " | "))

    rows = rows.withColumns({"genes": F.transform("_g", lambda x: x["gene"]),
                             "omim_inheritance": joined("_inh"), "omim_phenotype": joined("_phe")})

    if acmg_lines is not None:
        site = (acmg_lookup(acmg_lines)
                .groupBy("sample", "chrom_key", "start", "ref", "alt")
                .agg(F.collect_list(F.struct(
                    F.col("gene"), F.col("acmg_classification").alias("ACMG_classification"),
                    F.col("acmg_evidences").alias("ACMG_evidences"))).alias("_site"))
                .select(F.col("sample").alias("_as"), F.col("chrom_key").alias("_ac"),
                        F.col("start").alias("_ap"), F.col("ref").alias("_ar"),
                        F.col("alt").alias("_aa"), "_site"))
        cond = ((file_stem(F.col("file_name")) == F.col("_as"))
                & (strip_chr(F.col("chrom")) == F.col("_ac")) & (F.col("pos") == F.col("_ap"))
                & (F.col("ref") == F.col("_ar")) & (F.col("alt") == F.col("_aa")))
        rows = rows.join(site, cond, "left").drop("_as", "_ac", "_ap", "_ar", "_aa")
        hits = F.array_sort(F.filter("_site", lambda x: F.array_contains(F.col("genes"), x["gene"])))
        rows = rows.withColumn("ACMG_data", F.when(F.size(hits) > 0, hits))
    else:
        rows = rows.withColumn("ACMG_data", F.lit(None).cast(f"array<{ACMG_STRUCT}>"))

    ranked = F.filter(F.transform("ACMG_data", lambda x: F.struct(
        acmg_rank(x["ACMG_classification"]).alias("r"), x["gene"].alias("g"),
        x["ACMG_classification"].alias("c"), x["ACMG_evidences"].alias("e"))),
        lambda s: s["r"].isNotNull())
    best = F.array_min(ranked)
    rows = (rows.withColumn("ACMG_classification", best["c"])
            .withColumn("ACMG_evidences", best["e"]))
    rows = _finish(rows)
    return rows.select(*(SOURCE_COLUMNS if keep_source else []), *all_genes_columns(mapping))
