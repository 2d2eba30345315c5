"""Enrich annotated variants with score tables and derived frequencies.

Score tables are genome-wide and dwarf a call set, and Spark cannot
broadcast the preserved side of a left join.  Each score table is therefore
first cut to the alleles the calls use (a semi join; the planner broadcasts
the call keys when they are small), then reduced to one row per allele, and
only then left-joined, so the join never multiplies rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.functions.contigs import canonical_contig
from variantframe.functions.text import to_double, to_long

ALLELE = ["pos", "ref", "alt"]


def contig_name_keys(*names: DataFrame) -> DataFrame:
    """One row per distinct contig name (column ``name``) with its canonical form."""
    allnames = reduce(lambda a, b: a.unionByName(b), [n.select("name") for n in names]).distinct()
    return allnames.where(F.col("name").isNotNull()).select(
        "name", canonical_contig(F.col("name")).alias("canonical"))


def _keyed(calls: DataFrame) -> DataFrame:
    """``calls`` with their canonical contig in ``_ck``, unless they have it (see :func:`distinct_alleles`)."""
    return calls if "_ck" in calls.columns else calls.withColumn("_ck", canonical_contig(F.col("chrom")))


def distinct_alleles(calls: DataFrame) -> DataFrame:
    """Each allele of the calls once: canonical contig ``_ck``, ``pos``, ``ref`` and ``alt``.

    The joins below take this table in place of calls and keep ``_ck``, so
    that a chain of them deals the alleles out once; :func:`add_by_allele`
    then brings all that was found to the calls in one join.
    """
    return _keyed(calls).select("_ck", *ALLELE).distinct()


def lines_at(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Data lines at the positions of ``wanted``, which comes from :func:`distinct_alleles`.

    ``lines`` start with contig and position, as in a VCF file.  Finding a
    line's position costs far less than parsing all of its fields.
    """
    f = F.split("line", "\t", 3)
    placed = lines.withColumns({"_ck": canonical_contig(F.get(f, 0)), "_pos": to_long(F.get(f, 1))})
    places = wanted.select("_ck", F.col("pos").alias("_pos"))
    return placed.join(places, ["_ck", "_pos"], "left_semi").select(*lines.columns)


def add_by_allele(calls: DataFrame, found: DataFrame) -> DataFrame:
    """``calls`` with the further columns of ``found``, which has one row per allele."""
    added = [c for c in found.columns if c not in ("_ck", *ALLELE)]
    return _keyed(calls).join(found, ["_ck", *ALLELE], "left").select(*calls.columns, *added)


def _cut(scores: DataFrame, calls: DataFrame, keys=ALLELE) -> DataFrame:
    wanted = calls if "_ck" in calls.columns else _keyed(calls).select("_ck", *keys).distinct()
    s = scores.withColumn("_ck", canonical_contig(F.col("chrom")))
    return s.join(wanted, ["_ck", *keys], "left_semi")


def _attach(calls: DataFrame, scores: DataFrame, aggs, keys=ALLELE, wanted: DataFrame | None = None) -> DataFrame:
    """Cut ``scores`` to the wanted alleles, reduce to one row per key, left join.

    ``wanted`` is a stored table of :func:`distinct_alleles`.  Without it they are
    taken from ``calls``, which are then computed twice; in a chain of
    lookups that doubles the plan with each.
    """
    one = (_cut(scores, calls, keys) if wanted is None else _cut(scores, wanted)).groupBy("_ck", *keys).agg(*aggs)
    joined = _keyed(calls).join(one, ["_ck", *keys], "left")
    return joined if "_ck" in calls.columns else joined.drop("_ck")


def _joined_values(c: str):
    """Distinct non-null values of ``c`` in sorted order, joined by ``&`` (null if none)."""
    vals = F.array_sort(F.collect_set(c))
    return F.when(F.size(vals) > 0, F.array_join(vals, "&"))


def join_revel(picked: DataFrame, revel: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Add ``revel_score``: the allele's highest score on the canonical contig."""
    return _attach(picked, revel, [F.max("score").alias("revel_score")], wanted=wanted)


def join_alphamissense(picked: DataFrame, missense: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Add ``am_score`` and ``am_label`` from one score row (highest score per allele)."""
    best = F.min(F.when(F.col("am_pathogenicity").isNotNull(),
                        F.struct((-F.col("am_pathogenicity")).alias("neg"), F.col("am_class").alias("cls"))))
    return _attach(picked, missense, [best.alias("_b")], wanted=wanted).select(
        *picked.columns, (-F.col("_b.neg")).alias("am_score"), F.col("_b.cls").alias("am_label"))


# Score and frequency columns that get a double-typed copy.
NUMERIC_COLUMNS = ["revel", "am_pathogenicity", "cadd_phred", "cadd_raw", "af", "afr_af", "amr_af",
                   "eas_af", "eur_af", "sas_af", "gnomade_af", "gnomade_afr_af", "gnomade_amr_af",
                   "gnomade_asj_af", "gnomade_eaf_af", "gnomade_fin_af", "gnomade_mid_af",
                   "gnomade_nfe_af", "gnomade_remaining_af", "gnomade_sas_af", "gnomadg_af",
                   "gnomadg_afr_af", "gnomadg_ami_af", "gnomadg_amr_af", "gnomadg_asj_af",
                   "gnomadg_eass_af", "gnomadg_fin_af", "gnomadg_mid_af", "gnomadg_nfe_af",
                   "gnomadg_remaining_af", "gnomadg_sas_af", "max_af"]


def numeric_scores(table: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Add ``<name>_num`` doubles; text that is not one number gives null."""
    present = [c for c in columns if c in table.columns]
    return table.select("*", *[to_double(F.col(c)).alias(c + "_num") for c in present])


# Sub-population frequency columns, in table order: 1000 Genomes, gnomAD
# exomes, gnomAD genomes (totals excluded).
SUBPOPULATION_COLUMNS = ["afr_af", "amr_af", "eas_af", "eur_af", "sas_af",
                         "gnomade_afr_af", "gnomade_amr_af", "gnomade_asj_af", "gnomade_eaf_af",
                         "gnomade_fin_af", "gnomade_mid_af", "gnomade_nfe_af",
                         "gnomade_remaining_af", "gnomade_sas_af",
                         "gnomadg_afr_af", "gnomadg_ami_af", "gnomadg_amr_af", "gnomadg_asj_af",
                         "gnomadg_eass_af", "gnomadg_fin_af", "gnomadg_mid_af", "gnomadg_nfe_af",
                         "gnomadg_remaining_af", "gnomadg_sas_af"]


def max_population_frequency(table: DataFrame, columns=SUBPOPULATION_COLUMNS) -> DataFrame:
    """Add ``max_af_calc`` and ``max_af_pops_calc`` (columns reaching it, joined by ``&``)."""
    vals = F.array(*[F.struct(F.lit(c).alias("name"), to_double(F.col(c)).alias("v")) for c in columns])
    top = F.array_max(F.transform(vals, lambda x: x["v"]))
    pops = F.array_join(F.transform(F.filter(vals, lambda x: x["v"] == top), lambda x: x["name"]), "&")
    return (table.withColumn("max_af_calc", top)
            .withColumn("max_af_pops_calc", F.when(top.isNotNull(), pops)))


def join_clinvar(calls: DataFrame, clinvar: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Add ClinVar significance, conflicts, id, review status and gene info by exact allele.

    ``clinvar`` comes from ``sources.allele_tables.clinvar_table``.  Contig
    names are compared in canonical form, so a ClinVar file without ``chr``
    prefixes matches ``chr``-named calls.  When several ClinVar records share
    an allele their distinct values are joined by ``&``.
    """
    fields = ["clinvar_clnsig", "clinvar_clnsigconf", "clinvar_id", "clinvar_clnrevstat",
              "clinvar_geneinfo"]
    return _attach(calls, clinvar, [_joined_values(c).alias(c) for c in fields], wanted=wanted)


def join_cadd(calls: DataFrame, snv: DataFrame, indel: DataFrame | None = None,
              wanted: DataFrame | None = None) -> DataFrame:
    """Add ``cadd_raw`` and ``cadd_phred`` from the SNV and indel score tables.

    The two tables are unioned; an allele scored more than once keeps the row
    with the highest PHRED (raw score from the same row).
    """
    scores = snv if indel is None else snv.unionByName(indel)
    best = F.max(F.when(F.col("cadd_phred").isNotNull(), F.struct("cadd_phred", "cadd_raw")))
    out = _attach(calls, scores, [best.alias("_cadd")], wanted=wanted)
    return (out.withColumn("cadd_raw", F.col("_cadd.cadd_raw"))
            .withColumn("cadd_phred", F.col("_cadd.cadd_phred")).drop("_cadd"))


SPLICEAI_COLUMNS = ["spliceai_pred_ds_ag", "spliceai_pred_ds_al", "spliceai_pred_ds_dg",
                    "spliceai_pred_ds_dl", "spliceai_pred_dp_ag", "spliceai_pred_dp_al",
                    "spliceai_pred_dp_dg", "spliceai_pred_dp_dl"]


def join_spliceai(entries: DataFrame, spliceai: DataFrame, symbol: str = "symbol",
                  wanted: DataFrame | None = None) -> DataFrame:
    """Add the four splice delta scores, four positions and the SpliceAI symbol.

    Matched by allele and gene: ``entries`` carries the gene symbol of each
    transcript entry in column ``symbol``.  When one allele and gene is
    predicted more than once, the prediction with the largest delta score wins.
    """
    s = spliceai.withColumnRenamed("spliceai_pred_symbol", "_sym")
    top = F.greatest(*[F.col(c) for c in SPLICEAI_COLUMNS[:4]])
    best = F.max(F.struct(top.alias("_top"), *SPLICEAI_COLUMNS))
    calls = entries.withColumn("_sym", F.col(symbol))
    out = _attach(calls, s, [best.alias("_s")], keys=[*ALLELE, "_sym"], wanted=wanted)
    return out.select(*entries.columns, *[F.col(f"_s.{c}").alias(c) for c in SPLICEAI_COLUMNS],
                      F.when(F.col("_s").isNotNull(), F.col("_sym")).alias("spliceai_pred_symbol"))


def join_known_variants(calls: DataFrame, known: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Add ``known_ids`` (``&``-joined) and the population frequencies by allele.

    ``known`` comes from ``sources.allele_tables.known_variants_table``; the
    frequency columns keep their names.  An allele listed more than once
    keeps each frequency's highest value.
    """
    freqs = [c for c in known.columns if c not in ("chrom", "pos", "ref", "alt", "ids")]
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("ids", F.array().cast("array<string>"))))))
    aggs = [F.when(F.size(ids) > 0, F.array_join(ids, "&")).alias("known_ids"),
            *[F.max(c).alias(c) for c in freqs]]
    return _attach(calls, known, aggs, wanted=wanted)
