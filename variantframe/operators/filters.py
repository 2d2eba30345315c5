"""Variant queries over the annotated tables.

Each function validates its parameters, builds the predicate from built-in
expressions (so Catalyst can push equality and range filters into the
Parquet scan and prune ``chrom`` partitions) and returns a DataFrame; the
caller chooses the action.  "First N" queries sort by a total order and
limit, which Spark plans as a top-k (``TakeOrderedAndProject``) instead of a
global sort.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.functions.text import to_double
from variantframe.operators.joins import broadcast_if_small

STANDARD_PROJECTION = ["chrom", "pos", "ref", "alt", "qual", "gene", "consequence", "hgvsc",
                       "hgvsp", "clinsig", "am_class", "am_pathogenicity",
                       "acmg_classification", "acmg_evidences"]

# Consequence terms that change the protein sequence.
PROTEIN_ALTERING = ["missense_variant", "stop_gained", "stop_lost", "start_lost",
                    "frameshift_variant", "inframe_insertion", "inframe_deletion",
                    "protein_altering_variant"]


def _check_limit(limit: int, hi: int = 10000) -> None:
    if not isinstance(limit, int) or limit < 1 or limit > hi:
        raise ValueError(f"limit must be an integer in 1..{hi}, got {limit!r}")


def _check_af(max_af: float) -> None:
    if max_af is None or not (0.0 <= float(max_af) <= 1.0):
        raise ValueError(f"max_af must lie in [0, 1], got {max_af!r}")


def locus_order(with_chrom: bool = True) -> list[Column]:
    """Locus order with text contigs (chr10 before chr2) and null genes last."""
    cols = [F.col("chrom").asc()] if with_chrom else []
    return cols + [F.col("pos").asc(), F.col("ref").asc_nulls_last(),
                   F.col("alt").asc_nulls_last(), F.col("gene").asc_nulls_last()]


def standard_projection(table: DataFrame) -> DataFrame:
    """The 14-column standard view of the annotated table."""
    return table.select(*STANDARD_PROJECTION)


def is_rare(af: Column, max_af: float) -> Column:
    """Rare: frequency unknown (null), or a number strictly below ``max_af``.

    Text that is not a single number (such as ``0.1&0.2``) is not rare.
    """
    return af.isNull() | F.coalesce(to_double(af) < F.lit(float(max_af)), F.lit(False))


def mentions_pathogenic(clinsig: Column, ignore_case: bool = False) -> Column:
    """Substring ``pathogenic`` (so likely_pathogenic and conflicting ... match)."""
    if ignore_case:
        return F.lower(clinsig).contains("pathogenic")
    return clinsig.contains("pathogenic")


def is_high_impact(consequence: Column, ignore_case: bool = False) -> Column:
    c = F.lower(consequence) if ignore_case else consequence
    return c.contains("stop_gained") | c.contains("frameshift")


def is_protein_altering(consequence: Column) -> Column:
    terms = F.array(*[F.lit(t) for t in PROTEIN_ALTERING])
    return F.coalesce(F.arrays_overlap(F.split(consequence, "&"), terms), F.lit(False))


def _on_chrom(df: DataFrame, chrom: str | None) -> DataFrame:
    return df.where(F.col("chrom") == chrom) if chrom else df


def variants_by_chromosome(picked: DataFrame, chrom: str, min_pos: int | None = None,
                           max_pos: int | None = None, limit: int = 100) -> DataFrame:
    """Rows of one contig (exact name), optionally within inclusive bounds, by position."""
    _check_limit(limit)
    df = picked.where(F.col("chrom") == chrom)
    if min_pos is not None:
        df = df.where(F.col("pos") >= min_pos)
    if max_pos is not None:
        df = df.where(F.col("pos") <= max_pos)
    return standard_projection(df).orderBy(*locus_order(with_chrom=False)).limit(limit)


def variants_by_region(picked: DataFrame, chrom: str, start: int, end: int,
                       limit: int = 100) -> DataFrame:
    """Rows with ``start <= pos <= end`` on one contig; rejects bad bounds."""
    _check_limit(limit)
    if start is None or end is None or start < 0 or end < 0 or end <= start:
        raise ValueError(f"need 0 <= start < end, got start={start!r} end={end!r}")
    df = picked.where((F.col("chrom") == chrom) & F.col("pos").between(start, end))
    return standard_projection(df).orderBy(*locus_order(with_chrom=False)).limit(limit)


def variants_by_gene(picked: DataFrame, gene: str, limit: int = 100) -> DataFrame:
    """Rows whose gene equals ``gene`` exactly, by locus."""
    _check_limit(limit)
    df = picked.where(F.col("gene") == gene)
    return standard_projection(df).orderBy(*locus_order()).limit(limit)


def variants_by_gene_membership(all_genes: DataFrame, gene: str) -> DataFrame:
    """All-genes rows whose ``genes`` list contains ``gene``."""
    return all_genes.where(F.array_contains(F.col("genes"), gene))


PATHOGENIC_COLUMNS = ["chrom", "pos", "ref", "alt", "gene", "consequence", "clinsig", "hgvsc",
                      "variant_id", "pair_id"]
RARE_COLUMNS = ["chrom", "pos", "ref", "alt", "gene", "gnomadg_af", "consequence",
                "variant_id", "pair_id"]
SEARCH_COLUMNS = ["chrom", "pos", "ref", "alt", "gene", "consequence", "clinsig", "gnomadg_af",
                  "variant_id", "pair_id"]


def pathogenic_variants(pairs: DataFrame, chrom: str | None = None, limit: int = 100,
                        ignore_case: bool = False) -> DataFrame:
    """Rows whose ClinVar significance mentions ``pathogenic``, first N by locus."""
    _check_limit(limit)
    df = _on_chrom(pairs, chrom).where(mentions_pathogenic(F.col("clinsig"), ignore_case))
    return df.select(*PATHOGENIC_COLUMNS).orderBy(*locus_order()).limit(limit)


def rare_variants(pairs: DataFrame, max_af: float = 0.01, chrom: str | None = None,
                  limit: int = 100) -> DataFrame:
    """Rows with unknown or below-threshold genome frequency, first N by locus."""
    _check_af(max_af)
    _check_limit(limit)
    df = _on_chrom(pairs, chrom).where(is_rare(F.col("gnomadg_af"), max_af))
    return df.select(*RARE_COLUMNS).orderBy(*locus_order()).limit(limit)


def high_impact_variants(picked: DataFrame, chrom: str | None = None, limit: int = 100,
                         ignore_case: bool = False) -> DataFrame:
    """Rows whose consequence includes a stop gain or a frameshift, first N by locus."""
    _check_limit(limit)
    df = _on_chrom(picked, chrom).where(is_high_impact(F.col("consequence"), ignore_case))
    return standard_projection(df).orderBy(*locus_order()).limit(limit)


def alphamissense_annotated(picked: DataFrame, limit: int = 30, max_af: float | None = None) -> DataFrame:
    """Rows with a missense pathogenicity class, first N by locus.

    ``max_af`` is accepted for compatibility and deliberately ignored.
    """
    _check_limit(limit)
    df = picked.where(F.col("am_class").isNotNull())
    return standard_projection(df).orderBy(*locus_order()).limit(limit)


def acmg_classified(picked: DataFrame, limit: int = 30) -> DataFrame:
    """Rows that carry an ACMG class, first N by locus."""
    _check_limit(limit)
    df = picked.where(F.col("acmg_classification").isNotNull())
    return standard_projection(df).orderBy(*locus_order()).limit(limit)


ACMG_PATHOGENIC_CLASSES = ["Pathogenic", "Likely pathogenic"]

# The same ACMG filter as SQL over a view of the picked table.
ACMG_PATHOGENIC_SQL = """
SELECT chrom, pos, ref, alt, gene, acmg_classification, acmg_evidences
FROM {view}
WHERE acmg_classification IN ('Pathogenic', 'Likely pathogenic')
"""


def acmg_pathogenic(picked: DataFrame) -> DataFrame:
    """Rows classed Pathogenic or Likely pathogenic (exact, case-sensitive)."""
    return (picked.where(F.col("acmg_classification").isin(ACMG_PATHOGENIC_CLASSES))
            .select("chrom", "pos", "ref", "alt", "gene", "acmg_classification", "acmg_evidences"))


def acmg_pathogenic_sql(picked: DataFrame, view: str = "variants") -> DataFrame:
    """:func:`acmg_pathogenic` through Spark SQL over a temporary view."""
    picked.createOrReplaceTempView(view)
    return picked.sparkSession.sql(ACMG_PATHOGENIC_SQL.format(view=view))


def impact_or_cadd(picked: DataFrame) -> DataFrame:
    """High-impact rows, or rows with a CADD PHRED above 20."""
    cadd = F.coalesce(to_double(F.col("cadd_phred")) > 20, F.lit(False))
    return (picked.where(is_high_impact(F.col("consequence")) | cadd)
            .select("chrom", "pos", "ref", "alt", "gene", "consequence", "cadd_phred"))


def search_variants(pairs: DataFrame, chrom: str = "", gene: str = "", consequence: str = "",
                    max_af: float | None = None, pathogenic: bool = False,
                    limit: int = 100) -> DataFrame:
    """AND of the given filters (empty string = not given), first N by locus.

    ``consequence`` is a regular expression searched anywhere; ``max_af``
    uses the rare rule and 0 is a real threshold.  A null value fails its
    filter.
    """
    _check_limit(limit)
    return search_matches(pairs, chrom, gene, consequence, max_af, pathogenic).orderBy(
        *locus_order()).limit(limit)


def search_matches(pairs: DataFrame, chrom: str = "", gene: str = "", consequence: str = "",
                   max_af: float | None = None, pathogenic: bool = False) -> DataFrame:
    """Every row passing the filters of :func:`search_variants`, unordered and unlimited."""
    preds = []
    if chrom:
        preds.append(F.col("chrom") == chrom)
    if gene:
        preds.append(F.col("gene") == gene)
    if consequence:
        preds.append(F.coalesce(F.col("consequence").rlike(consequence), F.lit(False)))
    if max_af is not None and max_af != "":
        _check_af(max_af)
        preds.append(is_rare(F.col("gnomadg_af"), max_af))
    if pathogenic:
        preds.append(F.coalesce(mentions_pathogenic(F.col("clinsig")), F.lit(False)))
    df = pairs.where(reduce(and_, preds)) if preds else pairs
    return df.select(*SEARCH_COLUMNS)


_LABEL = r"^([^(]*)"
_SCORE = r"\(([^)]*)\)"


def damaging_predictions(picked: DataFrame) -> DataFrame:
    """SIFT ``deleterious*`` or PolyPhen ``*damaging*``, with labels and scores split."""
    sift, poly = F.col("sift"), F.col("polyPhen")
    keep = F.coalesce(sift.startswith("deleterious"), F.lit(False)) | \
        F.coalesce(poly.contains("damaging"), F.lit(False))

    def label(c):
        return F.when(c.isNotNull(), F.regexp_extract(c, _LABEL, 1))

    def score(c):
        return to_double(F.when(c.rlike(_SCORE), F.regexp_extract(c, _SCORE, 1)))

    return picked.where(keep).select(
        "chrom", "pos", "ref", "alt", "gene",
        label(sift).alias("sift_label"), score(sift).alias("sift_score"),
        label(poly).alias("polyphen_label"), score(poly).alias("polyphen_score"))


def variants_by_id(stored: DataFrame, ids: DataFrame | list[str]) -> DataFrame:
    """Every row of a stored picked table whose ``variant_id`` is in ``ids``: a list, or a table with that column.

    Repeated ids don't repeat rows.  A short list is searched with the table's bloom filters.
    """
    if isinstance(ids, DataFrame):
        found = stored.join(broadcast_if_small(ids.select("variant_id").distinct()), "variant_id", "left_semi")
    else:
        found = stored.where(F.col("variant_id").isin(list(ids)))
    return found.select("file_name", "variant_id", "chrom", "pos", "ref", "alt", "gene", "gt", "consequence", "clinsig",
                        "gnomadg_af", "acmg_classification")


def prioritized_variants(picked: DataFrame, max_af: float = 0.01) -> DataFrame:
    """Rare, ClinVar-pathogenic and protein-altering rows."""
    _check_af(max_af)
    keep = is_rare(F.col("gnomadg_af"), max_af) & \
        F.coalesce(mentions_pathogenic(F.col("clinsig")), F.lit(False)) & \
        is_protein_altering(F.col("consequence"))
    return picked.where(keep).select("chrom", "pos", "ref", "alt", "gene", "consequence",
                                     "clinsig", "gnomadg_af")


def rare_pathogenic(picked: DataFrame, max_af: float = 0.01) -> DataFrame:
    """Rare rows with a pathogenic ClinVar mention, all of them, by locus."""
    _check_af(max_af)
    keep = is_rare(F.col("gnomadg_af"), max_af) & \
        F.coalesce(mentions_pathogenic(F.col("clinsig")), F.lit(False))
    return (picked.where(keep)
            .select("chrom", "pos", "ref", "alt", "gene", "clinsig", "gnomadg_af", "consequence")
            .orderBy(*locus_order()))
