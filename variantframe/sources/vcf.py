"""VCF text to typed variant records, header catalogues and genotype fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.functions.contigs import STANDARD_CONTIGS
from variantframe.functions.text import file_stem, to_double, to_int, to_long
from variantframe.sources.lines import computed_once, data_lines

RECORD_COLUMNS = ["file_name", "line_no", "chrom", "pos", "id", "ref", "alts", "qual",
                  "filters", "info", "fmt"]


def _split_list(c: Column, sep: str) -> Column:
    """``.`` (missing) gives an empty list, anything else is split on ``sep``."""
    return F.when(c == ".", F.array().cast("array<string>")).otherwise(F.split(c, sep, -1))


def _info_entries(info: Column) -> Column:
    """Key and value of every item of an INFO text; flags have the value ``""``."""
    return F.transform(F.filter(F.split(info, ";", -1), lambda x: x != ""), lambda x: F.struct(
        F.substring_index(x, "=", 1).alias("key"),
        F.when(F.instr(x, "=") > 0, F.substring(x, F.instr(x, "=") + 1, 1 << 30)).otherwise(F.lit("")).alias("value")))


def _format_entries(fields: Column) -> Column:
    """FORMAT keys with the first sample's values; keys beyond the last value have null."""
    keys = F.split(F.get(fields, 8), ":", -1)
    return F.arrays_zip(keys.alias("key"), F.slice(F.split(F.get(fields, 9), ":", -1), 1, F.size(keys)).alias("value"))


def _first_of_each(entries: str, keys: str) -> Column:
    """Entries as a map; a repeated key keeps its first value.

    Both are names of columns, computed before: inside the filter they would
    be parsed anew for every entry.
    """
    first = F.filter(entries, lambda e, i: F.array_position(F.col(keys), e["key"]) == i + 1)
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_from_entries(entries)).otherwise(
        F.map_from_entries(first))


def _split_records(lines: DataFrame) -> DataFrame:
    return computed_once(data_lines(lines).select("file_name", "line_no", F.split("line", "\t", -1).alias("f")))


def vcf_records(lines: DataFrame) -> DataFrame:
    """One typed record per data line with at least eight tab-separated fields.

    Repeated lines stay repeated rows.  ``id`` ``.`` gives null, ``alts`` and
    ``filters`` are lists (``.`` gives an empty list), ``qual`` is a double
    (``.`` or unparseable gives null), ``info`` a map and ``fmt`` the first
    sample's FORMAT values by key (null without a sample).
    """
    f = F.col("f")
    parsed = _split_records(lines).where(F.size(f) >= 8).withColumns(
        {"_info": _info_entries(F.get(f, 7)), "_format": _format_entries(f)})
    parsed = parsed.withColumns({"_info_keys": F.transform("_info", lambda e: e["key"]),
                                 "_format_keys": F.transform("_format", lambda e: e["key"])})
    return (parsed.select(
                "file_name", "line_no",
                F.get(f, 0).alias("chrom"),
                to_long(F.get(f, 1)).alias("pos"),
                F.when(F.get(f, 2) != ".", F.get(f, 2)).alias("id"),
                F.get(f, 3).alias("ref"),
                _split_list(F.get(f, 4), ",").alias("alts"),
                to_double(F.get(f, 5)).alias("qual"),
                _split_list(F.get(f, 6), ";").alias("filters"),
                F.when(F.get(f, 7) == ".", F.create_map().cast("map<string,string>"))
                .otherwise(_first_of_each("_info", "_info_keys")).alias("info"),
                _first_of_each("_format", "_format_keys").alias("fmt"),
            ))


def vcf_bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be records because they have fewer than eight fields."""
    return (_split_records(lines)
            .where(F.size("f") < 8)
            .select("file_name", "line_no", F.size("f").alias("field_count")))


_CONTIG_ID = r"^##contig=<(?:.*,)?ID=([^,>]+)"
_CSQ_FORMAT = r'Format:([^"]*)'


def vcf_catalog(lines: DataFrame) -> DataFrame:
    """One row per VCF file describing its header.

    ``contigs`` are the declared contig ids in line order; ``csq_fields`` the
    CSQ sub-field names (null without a CSQ header line);
    ``standard_contigs`` the declared standard chromosomes; ``annotatable``
    whether the file has both.  A file without header lines has its row too.
    The partial aggregation collapses lines to one row per file before the
    shuffle.
    """
    line = F.col("line")
    contig = F.when(line.startswith("##contig=<"), F.regexp_extract(line, _CONTIG_ID, 1))
    is_csq = line.startswith("##INFO=<ID=CSQ,")
    csq_text = F.when(is_csq & line.contains("Format:"),
                      F.regexp_extract(line, _CSQ_FORMAT, 1))
    sample = F.when(line.startswith("#CHROM"), F.get(F.split(line, "\t", -1), 9))
    agg = (lines.select("file_name", "line_no", contig.alias("contig"),
                    csq_text.alias("csq"), sample.alias("sample"),
                    line.startswith("#CHROM").alias("is_chrom"))
           .groupBy("file_name")
           .agg(F.array_sort(F.collect_list(F.when(F.col("contig") != "",
                                                   F.struct("line_no", "contig")))).alias("c"),
                F.min_by("csq", F.when(F.col("csq").isNotNull(), F.col("line_no"))).alias("csq"),
                F.min_by("sample", F.when(F.col("is_chrom"), F.col("line_no"))).alias("sample")))
    contigs = F.transform("c", lambda s: s["contig"])
    fields = F.transform(F.split(F.trim(F.col("csq")), r"\|", -1), lambda x: F.trim(x))
    std = F.filter(contigs, lambda x: x.isin(STANDARD_CONTIGS))
    return (agg.select(
        "file_name", "sample",
        contigs.alias("contigs"),
        F.when(F.col("csq").isNotNull(), fields).alias("csq_fields"),
        std.alias("standard_contigs"))
        .withColumn("annotatable", F.col("csq_fields").isNotNull() & (F.size("standard_contigs") > 0)))


def genotype_columns(fmt: Column) -> dict[str, Column]:
    """Genotype code, depth, quality and allele depths from a FORMAT map.

    ``gt``: 0 hom-ref, 1 het (including two different ALT alleles), 2 unknown
    (any ``.`` allele), 3 hom-alt (haploid ALT included).  ``dp`` is FORMAT DP,
    else the sum of the numeric AD values.  ``ad`` is ``ref:alt`` from the
    first two AD values and ``alt_depth`` the second AD value.
    """
    gt_text = fmt.getItem("GT")
    alleles = F.split(gt_text, r"[/|]", -1)
    gt = (F.when(gt_text.isNull() | (gt_text == ""), F.lit(None).cast("int"))
          .when(F.exists(alleles, lambda a: a == "."), F.lit(2))
          .when(F.forall(alleles, lambda a: a == "0"), F.lit(0))
          .when(F.size(F.array_distinct(alleles)) == 1, F.lit(3))
          .otherwise(F.lit(1)))
    ad_vals = F.transform(F.split(fmt.getItem("AD"), ",", -1), lambda x: to_int(x))
    ad_nums = F.filter(ad_vals, lambda x: x.isNotNull())
    ad_sum = F.when(F.size(ad_nums) > 0,
                    F.aggregate(ad_nums, F.lit(0).cast("long"), lambda acc, x: acc + x))
    dp = F.coalesce(to_int(fmt.getItem("DP")), ad_sum.try_cast("int"))
    a0, a1 = F.get(ad_vals, 0), F.get(ad_vals, 1)
    ad = F.when(a0.isNotNull() & a1.isNotNull(),
                F.concat(a0.cast("string"), F.lit(":"), a1.cast("string")))
    return {
        "gt": gt,
        "dp": dp,
        "gq": to_double(fmt.getItem("GQ")),
        "ad": ad,
        "alt_depth": a1,
    }


def genotype_fields(records: DataFrame) -> DataFrame:
    """Per record: ``gt, dp, gq, ad, alt_depth`` from the first sample."""
    cols = genotype_columns(F.col("fmt"))
    return records.select("file_name", "line_no", *[c.alias(n) for n, c in cols.items()])


def sample_of(file_name: Column) -> Column:
    """Sample name of a per-sample file: its name before the first dot."""
    return file_stem(file_name)


# Genotype code, depth, quality and allele depths of each record, in SQL
# (DuckDB dialect).
GENOTYPE_FIELDS_SQL = r"""
WITH rec AS (
  SELECT file_name, line_no, string_split(line, chr(9)) AS f
  FROM vcf_lines WHERE NOT starts_with(line, '#')),
r AS (
  SELECT file_name, line_no,
         CASE WHEN f[9] IS NOT NULL AND f[10] IS NOT NULL THEN string_split(f[9], ':') END AS fk,
         CASE WHEN f[9] IS NOT NULL AND f[10] IS NOT NULL THEN string_split(f[10], ':') END AS fv
  FROM rec WHERE len(f) >= 8),
v AS (
  SELECT file_name, line_no, fv[list_position(fk, 'GT')] AS gt_text,
         fv[list_position(fk, 'DP')] AS dp_text, fv[list_position(fk, 'GQ')] AS gq_text,
         list_transform(string_split(fv[list_position(fk, 'AD')], ','), lambda x:
             CASE WHEN regexp_full_match(x, '\s*[+-]?\d+\s*')
                  THEN TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS ad_vals
  FROM r),
w AS (
  SELECT *, string_split_regex(gt_text, '[/|]') AS alleles,
         list_filter(ad_vals, lambda x: x IS NOT NULL) AS ad_nums
  FROM v)
SELECT file_name, line_no,
       CASE WHEN gt_text IS NULL OR gt_text = '' THEN NULL
            WHEN list_contains(alleles, '.') THEN 2
            WHEN len(list_filter(alleles, lambda a: a <> '0')) = 0 THEN 0
            WHEN len(list_distinct(alleles)) = 1 THEN 3
            ELSE 1 END AS gt,
       coalesce(CASE WHEN regexp_full_match(dp_text, '\s*[+-]?\d+\s*')
                     THEN TRY_CAST(regexp_replace(dp_text, '^\s+|\s+$', '', 'g') AS INTEGER) END,
                CASE WHEN len(ad_nums) > 0 THEN TRY_CAST(list_sum(ad_nums) AS INTEGER) END) AS dp,
       CASE WHEN regexp_full_match(gq_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(regexp_replace(gq_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS gq,
       CASE WHEN ad_vals[1] IS NOT NULL AND ad_vals[2] IS NOT NULL
            THEN CAST(ad_vals[1] AS VARCHAR) || ':' || CAST(ad_vals[2] AS VARCHAR) END AS ad,
       ad_vals[2] AS alt_depth
FROM w
"""
