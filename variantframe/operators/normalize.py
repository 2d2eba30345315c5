"""Allele normalisation: classification, multi-allelic splitting, REF checks
and left alignment against the reference genome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.sources.genome import DEFAULT_TILE, SHORT_SPAN, fetch_any, overlapping_tiles


def allele_class(ref, alt):
    """SNV, insertion, deletion, substitution or indel (case-insensitive)."""
    r, a = F.upper(ref), F.upper(alt)
    lr, la = F.length(r), F.length(a)
    return (F.when((lr == 1) & (la == 1), F.lit("SNV"))
            .when((la > lr) & a.startswith(r), F.lit("insertion"))
            .when((lr > la) & r.startswith(a), F.lit("deletion"))
            .when((lr == la) & (lr > 1), F.lit("substitution"))
            .otherwise(F.lit("indel")))


def snp_or_indel(cls, ref, alt):
    """SNP for SNVs and equal-length substitutions, INDEL otherwise."""
    return F.when(cls.isin("SNV") | ((cls == "substitution") & (F.length(ref) == F.length(alt))),
                  F.lit("SNP")).otherwise(F.lit("INDEL"))


def shared_start(ref: Column, alt: Column) -> Column:
    """Number of bases that REF and ALT have in common at the start."""
    shorter = F.least(F.length(ref), F.length(alt))
    same = F.transform(F.sequence(F.lit(1), shorter), lambda k: F.substring(ref, k, 1) == F.substring(alt, k, 1))
    differs = F.array_position(same, False)
    return F.when(differs == 0, shorter).otherwise(differs - 1).cast("int")


def variant_class(records: DataFrame) -> DataFrame:
    """One row per record and ALT allele (0-based ``allele``) with its class."""
    e = records.select("file_name", "line_no", "ref", F.posexplode("alts").alias("allele", "alt"))
    cls = allele_class(F.col("ref"), F.col("alt"))
    return e.select("file_name", "line_no", F.col("allele").cast("int"), cls.alias("variant_class"),
                    snp_or_indel(cls, F.col("ref"), F.col("alt")).alias("type"))


def _reindex_gt(gt, i):
    """Genotype for ALT ``i``: i -> 1, other ALTs and 0 -> 0, '.' kept, separators kept."""
    tokens = F.split(gt, r"[/|]", -1)
    seps = F.concat(F.array(F.lit("")), F.regexp_extract_all(gt, F.lit(r"[/|]"), 0))
    mapped = F.transform(tokens, lambda t: F.when(t == ".", F.lit("."))
                         .when(t == i.cast("string"), F.lit("1")).otherwise(F.lit("0")))
    return F.when(gt.isNotNull(), F.array_join(F.zip_with(seps, mapped, lambda s, m: F.concat(s, m)), ""))


def split_multiallelic(records: DataFrame) -> DataFrame:
    """One row per record and ALT allele i (1-based), genotype and depths re-indexed.

    ``gt`` maps allele i to 1 and every other allele to 0; ``ad`` keeps the
    REF depth and the i-th ALT depth (null when AD has no value for i).
    Single-ALT records pass unchanged with i = 1.
    """
    e = records.select("file_name", "line_no", "chrom", "pos", "id", "ref", "qual", "filters", "fmt",
                       F.posexplode("alts").alias("k", "alt"))
    i = (F.col("k") + 1).cast("int")
    ad = F.split(F.col("fmt").getItem("AD"), ",", -1)
    ref_d, alt_d = F.get(ad, 0), F.get(ad, i)
    return e.select("file_name", "line_no", i.alias("allele"), "chrom", "pos", "id", "ref", "alt", "qual",
                    "filters",
                    _reindex_gt(F.col("fmt").getItem("GT"), i).alias("gt"),
                    F.when(ref_d.isNotNull() & alt_d.isNotNull() & (alt_d != ""),
                           F.concat_ws(",", ref_d, alt_d)).alias("ad"))


def filter_status(records: DataFrame, allowed=("PASS", "LowQual")) -> DataFrame:
    """Calls whose FILTER shares a value with ``allowed`` (``.`` only if allowed)."""
    filters = F.when(F.size("filters") == 0, F.array(F.lit("."))).otherwise(F.col("filters"))
    keep = F.arrays_overlap(filters, F.array(*[F.lit(a) for a in allowed]))
    return records.where(keep).select(
        "file_name", "line_no", "chrom", "pos", "ref", F.get(F.col("alts"), 0).alias("alt"),
        F.array_join(filters, ";").alias("filter"))


def check_ref(records: DataFrame, tiles: DataFrame, width: int = DEFAULT_TILE) -> DataFrame:
    """Every record with the genome bases under its REF and whether they agree."""
    r = records.select("file_name", "line_no", "chrom", "pos", "ref")
    ext = overlapping_tiles(tiles, min(SHORT_SPAN, width), width)
    g = fetch_any(r, tiles, ext, F.col("chrom"), F.col("pos"), F.length("ref"), width, "genome_ref")
    return g.withColumn("ref_ok", F.when(F.col("genome_ref").isNotNull(),
                                         F.upper("ref") == F.col("genome_ref")))


# Left-alignment -------------------------------------------------------------
#
# After removing the common suffix, a variant whose alleles still both hold
# bases is only trimmed.  Otherwise it is a pure insertion or deletion of S
# at a point p, and shifting it left one base at a time (the classic
# normalisation loop) stops at the first base where (flank + S) is no longer
# periodic with period |S|.  That shift is computed from a bounded left
# flank; rows whose shift reaches the flank's edge are redone with a wider
# flank until none do, so there is no cap on the shift.

_FLANKS = [64, 4096, 262144, 16777216]


def _suffix_trim(ref, alt):
    """Length of the common suffix, stopping when either allele would be used up."""
    n = F.least(F.length(ref), F.length(alt))
    eq = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                     lambda k: (k <= n) & (F.substring(ref, -k, 1) == F.substring(alt, -k, 1)))
    first_diff = F.array_position(eq, F.lit(False))
    return F.when(n == 0, F.lit(0)).when(first_diff == 0, n).otherwise(first_diff - 1)


def _prefix_trim(ref, alt):
    """Leading shared bases that can go while both alleles keep at least one."""
    n = F.least(F.length(ref), F.length(alt)) - 1
    eq = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                     lambda k: (k <= n) & (F.substring(ref, k, 1) == F.substring(alt, k, 1)))
    first_diff = F.array_position(eq, F.lit(False))
    return F.when(n <= 0, F.lit(0)).when(first_diff == 0, n).otherwise(first_diff - 1)


def _shift_stage(rows: DataFrame, tiles: DataFrame, ext: DataFrame, flank: int, width: int) -> DataFrame:
    """Shift pure indels using ``flank`` bases; mark rows that reach the edge."""
    p, s = F.col("_p"), F.col("_s")
    fl_len = F.least(F.lit(flank), p - 1)
    f = fetch_any(rows, tiles, ext, F.col("chrom"), p - fl_len, fl_len, width, "_flank")
    f = f.withColumn("_flank", F.coalesce(F.col("_flank"), F.lit("")))
    f = f.withColumn("_t", F.concat("_flank", s)).withColumn("_bases", F.split("_t", ""))
    t, m, ls = F.col("_t"), F.length("_flank"), F.length(s)
    # eq[j] for j = m-1 .. 0: T[j] == T[j + |S|]  (0-based), scanned right to left
    eqs = F.transform(F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0))),
                      lambda j: (m > 0) & (F.get("_bases", (m - j - 1).cast("int"))
                                           == F.get("_bases", (m - j - 1 + ls).cast("int"))))
    first_break = F.array_position(eqs, F.lit(False))
    k = F.when(m == 0, F.lit(0)).when(first_break == 0, m).otherwise(first_break - 1)
    at_edge = (m > 0) & (first_break == 0) & (m == F.lit(flank))
    new_s = F.substring(t, (m - k + 1).cast("int"), ls.cast("int"))
    anchor = F.substring(t, (m - k).cast("int"), 1)
    # At the contig's first base no base is left to anchor on; the one after the event serves.
    after = F.when(m == 0, F.col("_next")).otherwise(F.substring(t, (ls + 1).cast("int"), 1))
    first = p - k == 1
    return f.select(*rows.columns, k.alias("_k"), new_s.alias("_ns"), F.when(first, after).otherwise(anchor)
                    .alias("_anchor"), at_edge.alias("_edge"), first.alias("_first"))


def left_align(split: DataFrame, tiles: DataFrame, width: int = DEFAULT_TILE,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Leftmost, most-trimmed form of each (split) allele against the genome.

    SNVs and ALT ``.``/``*``/symbolic alleles are unchanged, as are records
    whose REF disagrees with the genome (``ref_mismatch`` true) or lies on an
    unknown contig (``ref_mismatch`` null).  Needs a unique
    (file_name, line_no, allele) per row.
    """
    key = ["file_name", "line_no", "allele", *carry]
    base = split.select(*key, "chrom", "pos", "ref", "alt")
    # Tiles overlapping their successor serve REF checks and short flanks
    # with one join each; built once per call.
    ext = materialize(overlapping_tiles(tiles, min(SHORT_SPAN, width), width))
    chk = fetch_any(base, tiles, ext, F.col("chrom"), F.col("pos"), F.length("ref"), width, "_g")
    chk = chk.withColumn("ref_mismatch", F.when(F.col("_g").isNotNull(), F.upper("ref") != F.col("_g")))
    skip = (~F.col("alt").rlike(r"^[ACGTNacgtn]+$") | ~F.col("ref").rlike(r"^[ACGTNacgtn]+$")
            | ((F.length("ref") == 1) & (F.length("alt") == 1))
            | F.coalesce(F.col("ref_mismatch"), F.lit(True)) | (F.upper("ref") == F.upper("alt")))
    # Stored, as the three kinds of alleles below would each parse and look up all calls again.
    chk = materialize(chk.withColumn("_skip", skip).drop("_g"))
    unchanged = chk.where("_skip").select(*key, "chrom", "pos", "ref", "alt", "ref_mismatch")

    w = chk.where(~F.col("_skip"))
    sfx = _suffix_trim(F.upper("ref"), F.upper("alt"))
    w = (w.withColumn("_ts", sfx)
         .withColumn("_r", F.substring(F.upper("ref"), 1, (F.length("ref") - F.col("_ts")).cast("int")))
         .withColumn("_a", F.substring(F.upper("alt"), 1, (F.length("alt") - F.col("_ts")).cast("int"))))
    pure = (F.length("_r") == 0) | (F.length("_a") == 0)

    trimmed = w.where(~pure)
    pt = _prefix_trim(F.col("_r"), F.col("_a"))
    trimmed = trimmed.select(*key, "chrom", (F.col("pos") + pt).alias("pos"),
                             F.substring("_r", (pt + 1).cast("int"), 1 << 30).alias("ref"),
                             F.substring("_a", (pt + 1).cast("int"), 1 << 30).alias("alt"), "ref_mismatch")

    indel = (w.where(pure)
             .select(*key, "chrom", "ref_mismatch",
                     F.when(F.length("_r") == 0, F.lit(True)).otherwise(F.lit(False)).alias("_ins"),
                     F.concat("_r", "_a").alias("_s"),
                     F.substring(F.upper("ref"), (F.length("_r") + 1).cast("int"), 1).alias("_next"), "pos"))
    # The event sits just before genome position _p (1-based).
    indel = indel.withColumn("_p", F.col("pos"))
    done = []
    pending = indel.drop("pos")
    for flank in _FLANKS:
        st = materialize(_shift_stage(pending, tiles, ext, flank, width))
        finished = st.where(~F.col("_edge"))
        done.append(finished)
        pending = st.where("_edge").select(*pending.columns)
        if flank == _FLANKS[-1] or pending.isEmpty():
            if flank == _FLANKS[-1]:
                done.append(_shift_stage(pending, tiles, ext, 1 << 62, width))
            break
    shifted = done[0]
    for d in done[1:]:
        shifted = shifted.unionByName(d)
    np_ = F.col("_p") - F.col("_k")
    longer = F.when(F.col("_first"), F.concat("_ns", "_anchor")).otherwise(F.concat("_anchor", "_ns"))
    shifted = shifted.select(
        *key, "chrom", F.greatest(np_ - 1, F.lit(1)).alias("pos"),
        F.when(F.col("_ins"), F.col("_anchor")).otherwise(longer).alias("ref"),
        F.when(F.col("_ins"), longer).otherwise(F.col("_anchor")).alias("alt"), "ref_mismatch")
    return unchanged.unionByName(trimmed).unionByName(shifted)


# Allele classes of every VCF record's ALT alleles in SQL (DuckDB dialect).
VARIANT_CLASS_SQL = r"""
WITH rec AS (
  SELECT file_name, line_no, string_split(line, chr(9)) AS f
  FROM vcf_lines WHERE NOT starts_with(line, '#')),
r AS (
  SELECT file_name, line_no, upper(f[4]) AS ref,
         CASE WHEN f[5] = '.' THEN []::VARCHAR[] ELSE string_split(f[5], ',') END AS alts
  FROM rec WHERE len(f) >= 8),
e AS (
  SELECT file_name, line_no, ref, upper(unnest(alts)) AS alt, generate_subscripts(alts, 1) AS i
  FROM r),
c AS (
  SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS allele, ref, alt,
         CASE WHEN length(ref) = 1 AND length(alt) = 1 THEN 'SNV'
              WHEN length(alt) > length(ref) AND starts_with(alt, ref) THEN 'insertion'
              WHEN length(ref) > length(alt) AND starts_with(ref, alt) THEN 'deletion'
              WHEN length(ref) = length(alt) AND length(ref) > 1 THEN 'substitution'
              ELSE 'indel' END AS variant_class
  FROM e)
SELECT file_name, line_no, allele, variant_class,
       CASE WHEN variant_class = 'SNV'
                 OR (variant_class = 'substitution' AND length(ref) = length(alt))
            THEN 'SNP' ELSE 'INDEL' END AS type
FROM c
"""

# Calls whose FILTER includes PASS or LowQual, in SQL (DuckDB dialect).
FILTER_STATUS_SQL = r"""
WITH rec AS (
  SELECT file_name, line_no, string_split(line, chr(9)) AS f
  FROM call_lines WHERE NOT starts_with(line, '#')),
r AS (
  SELECT file_name, line_no, f[1] AS chrom,
         CASE WHEN regexp_full_match(f[2], '\s*[+-]?\d+\s*')
              THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS pos,
         f[4] AS ref,
         CASE WHEN f[5] = '.' THEN NULL ELSE string_split(f[5], ',')[1] END AS alt,
         CASE WHEN f[7] = '.' THEN ['.'] ELSE string_split(f[7], ';') END AS filters
  FROM rec WHERE len(f) >= 8)
SELECT file_name, line_no, chrom, pos, ref, alt, array_to_string(filters, ';') AS filter
FROM r WHERE list_has_any(filters, ['PASS', 'LowQual'])
"""

# Every VCF record with the genome bases under its REF, in SQL (DuckDB dialect).
CHECK_REF_SQL = r"""
WITH t AS (
  SELECT line_id, line,
         max(CASE WHEN starts_with(line, '>') THEN line_id END) OVER (ORDER BY line_id) AS hid
  FROM genome_lines),
hd AS (
  SELECT line_id AS hid, regexp_extract(line, '^>(\S*)', 1) AS contig
  FROM genome_lines WHERE starts_with(line, '>')),
s AS (
  SELECT hd.contig, upper(string_agg(t.line, '' ORDER BY t.line_id)) AS seq
  FROM t JOIN hd USING (hid) WHERE NOT starts_with(t.line, '>') GROUP BY hd.contig),
rec AS (
  SELECT file_name, line_no, string_split(line, chr(9)) AS f
  FROM vcf_lines WHERE NOT starts_with(line, '#')),
r AS (
  SELECT file_name, line_no, f[1] AS chrom,
         CASE WHEN regexp_full_match(f[2], '\s*[+-]?\d+\s*')
              THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS pos,
         f[4] AS ref
  FROM rec WHERE len(f) >= 8),
g AS (
  SELECT r.file_name, r.line_no, r.chrom, r.pos, r.ref,
         CASE WHEN length(r.ref) >= 1 AND r.pos >= 1 AND r.pos + length(r.ref) - 1 <= length(s.seq)
              THEN substr(s.seq, CAST(r.pos AS BIGINT), length(r.ref)) END AS genome_ref
  FROM r LEFT JOIN s ON r.chrom = s.contig)
SELECT file_name, line_no, chrom, pos, ref, genome_ref,
       CASE WHEN genome_ref IS NOT NULL THEN upper(ref) = genome_ref END AS ref_ok
FROM g
"""

# One row per record and ALT allele with genotype and depths re-indexed, in SQL
# (DuckDB dialect).
SPLIT_MULTIALLELIC_SQL = r"""
WITH rec AS (
  SELECT file_name, line_no, string_split(line, chr(9)) AS f
  FROM vcf_lines WHERE NOT starts_with(line, '#')),
r AS (
  SELECT file_name, line_no, f[1] AS chrom,
         CASE WHEN regexp_full_match(f[2], '\s*[+-]?\d+\s*')
              THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS BIGINT) END AS pos,
         f[4] AS ref,
         CASE WHEN f[5] = '.' THEN []::VARCHAR[] ELSE string_split(f[5], ',') END AS alts,
         CASE WHEN f[9] IS NOT NULL AND f[10] IS NOT NULL THEN string_split(f[9], ':') END AS fk,
         CASE WHEN f[9] IS NOT NULL AND f[10] IS NOT NULL THEN string_split(f[10], ':') END AS fv
  FROM rec WHERE len(f) >= 8),
v AS (
  SELECT file_name, line_no, chrom, pos, ref, alts,
         fv[list_position(fk, 'GT')] AS gt0, string_split(fv[list_position(fk, 'AD')], ',') AS ad0
  FROM r),
e AS (
  SELECT file_name, line_no, chrom, pos, ref, gt0, ad0,
         unnest(alts) AS alt, generate_subscripts(alts, 1) AS i
  FROM v),
g AS (
  SELECT *, string_split_regex(gt0, '[/|]') AS toks,
         list_concat([''], regexp_extract_all(gt0, '[/|]')) AS seps, CAST(i AS VARCHAR) AS si
  FROM e)
SELECT file_name, line_no, CAST(i AS INTEGER) AS allele, chrom, pos, ref, alt,
       CASE WHEN gt0 IS NOT NULL THEN array_to_string(list_transform(
           list_zip(seps, toks), lambda p: p[1] || CASE WHEN p[2] = '.' THEN '.' WHEN p[2] = si THEN '1' ELSE '0' END), '')
       END AS gt,
       CASE WHEN ad0[1] IS NOT NULL AND ad0[i + 1] IS NOT NULL AND ad0[i + 1] <> ''
            THEN ad0[1] || ',' || ad0[i + 1] END AS ad
FROM g
"""
