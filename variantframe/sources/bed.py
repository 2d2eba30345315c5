"""BED interval files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.functions.text import to_long


def bed_intervals(lines: DataFrame) -> DataFrame:
    """0-based half-open intervals, one per data line.

    Empty lines and ``#``, ``track`` and ``browser`` lines are skipped, as are
    lines whose start or end is not an integer or whose end precedes start.
    """
    line = F.col("line")
    f = F.split(line, "\t", -1)
    data = lines.where((line != "") & ~line.startswith("#") & ~line.startswith("track")
                       & ~line.startswith("browser"))
    out = data.select("file_name", "line_no",
                      F.get(f, 0).alias("chrom"),
                      to_long(F.get(f, 1)).alias("start"),
                      to_long(F.get(f, 2)).alias("end"),
                      F.get(f, 3).alias("name"))
    return out.where(F.col("start").isNotNull() & F.col("end").isNotNull()
                     & (F.col("end") >= F.col("start")))


# BED lines to intervals in SQL (DuckDB dialect).
BED_INTERVALS_SQL = r"""
SELECT file_name, line_no, chrom, "start", "end", name FROM (
  SELECT file_name, line_no, f[1] AS chrom,
         CASE WHEN regexp_matches(f[2], '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS "start",
         CASE WHEN regexp_matches(f[3], '^\s*[+-]?\d+\s*$') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS "end",
         CASE WHEN len(f) >= 4 THEN f[4] END AS name
  FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM region_lines
        WHERE line <> '' AND NOT starts_with(line, '#') AND NOT starts_with(line, 'track')
          AND NOT starts_with(line, 'browser')))
WHERE "start" IS NOT NULL AND "end" IS NOT NULL AND "end" >= "start"
"""
