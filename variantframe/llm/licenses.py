"""Licence scan: canonical texts looked up by digest among known licences.

Texts that a lawyer would call the same differ in case, punctuation, line
breaks, copyright lines and spelling.  All of that is normalised away on both
sides, so that one hash join on the digest of the entire text finds the
licence.  A document is looked up as a whole, and so is each of its lines and
paragraphs, because a licence is often named by a notice within other text.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as the same, each with the form it is given.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
             "non infringement": "noninfringement", "organisation": "organization", "copyright owner": "copyright holder",
             "merchantibility": "merchantability", "https": "http", "per cent": "percent"}

#: A line that names a copyright's year or holder; one that merely starts with the word stays.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\s*(?:\(c\)|©|<|[0-9]{4})|\(c\)|©)[^\n]*$"
                  r"|^\s*all rights reserved\.?\s*$")
#: One of these stands in every such line.
COPYRIGHT_MARKS = ["copyright", "(c)", "©", "all rights reserved"]


def canonical(text: Column) -> Column:
    """A text in lower case, without copyright lines, punctuation and differences of spelling."""
    low = F.lower(text)
    marked = reduce(Column.__or__, (low.contains(mark) for mark in COPYRIGHT_MARKS))
    kept = F.when(marked, F.regexp_replace(low, COPYRIGHT_LINE, " ")).otherwise(low)
    # Words keep a space of their own on each side, so that two neighbours can both be replaced.
    plain = F.concat(F.lit(" "), F.regexp_replace(kept, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for spelling, form in SPELLINGS.items():
        for end in ("", "s"):
            words = spelling.replace(" ", "  ") + end, form.replace(" ", "  ") + end
            plain = F.replace(plain, *(F.lit(f" {w} ") for w in words))
    return F.trim(F.replace(plain, F.lit("  "), F.lit(" ")))


def known_licenses(spark: SparkSession) -> DataFrame:
    """license_id and text of the licences and notices that come with the package."""
    texts = sorted((f.name.split(".notice")[0].removesuffix(".txt"), f.read_text())
                   for f in (files(__package__) / "license_texts").iterdir() if f.name.endswith(".txt"))
    return spark.createDataFrame(texts, "license_id string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the licences of ``known`` (license_id, text) it is or names.

    Returns doc_id, digest (of the whole canonical text), license_id (the
    licence that the whole text is, or null; the first by name if several
    have the same text) and notices (licences that a line or paragraph is,
    sorted, each once).  Texts without letters and digits, null ones too,
    match nothing.  Repeated rows are looked up each; rows that repeat a
    doc_id share their notices; other columns are ignored.
    """
    digests = (known.select("license_id", canonical(F.col("text")).alias("plain")).where("plain <> ''")
               .groupBy(F.sha2("plain", 256).alias("digest")).agg(F.min("license_id").alias("license_id")))
    whole = docs.select("doc_id", F.sha2(canonical(F.coalesce("text", F.lit(""))), 256).alias("digest"))
    # Paragraphs of one line are among the lines already.
    paragraphs = F.filter(F.split("text", r"\n[^\p{L}\p{N}\n]*\n"), lambda p: F.trim(p, F.lit("\n")).contains("\n"))
    lines = docs.select("doc_id", F.explode(F.concat(F.split("text", "\n"), paragraphs)).alias("line"))
    # Never null, or the join would first test the digest for null and so compute it twice.
    digest = F.coalesce(F.sha2(canonical(F.col("line")), 256), F.lit(""))
    notices = (lines.select("doc_id", digest.alias("digest")).join(digests, "digest")
               .groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set("license_id")).alias("notices")))
    return (whole.join(digests, "digest", "left").join(notices, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "digest", "license_id",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
