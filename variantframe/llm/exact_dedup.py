"""Exact deduplication by recipes of content-defined chunks.

A text is cut where its own content says so: at the first line or sentence
end after ``MIN_CHARS`` characters, and after ``MAX_CHARS`` at the latest.
Chunks get short identifiers, which are verified: one pass over the distinct
chunks proves that no two different ones share an identifier.  A document is
then an ordered list of identifiers, and equal lists are equal documents, so
long texts never take part in the comparison itself.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.llm.rows import numbered, without_rows

MIN_CHARS, MAX_CHARS = 1024, 8192


def chunks(text: Column, min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS) -> Column:
    """Content-defined chunks; joined in order they give the text again."""
    pattern = f"(?s).{{{min_chars},{max_chars - 1}}}?[\\n.!?]|.{{1,{max_chars}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_id(chunk: Column, salt: int, bits: int) -> Column:
    """An identifier of two numbers, each cut to its lower ``bits`` bits."""
    halves = [F.xxhash64(F.lit(2 * salt + half), chunk) for half in (0, 1)]
    return F.array(*(h if bits == 64 else h.bitwiseAND(F.lit((1 << bits) - 1)) for h in halves))


def verified_salt(texts: DataFrame, bits: int = 64) -> int:
    """The first salt under which every identifier stands for one chunk text only.

    Copies of a chunk are merged before the shuffle, so text that fills a
    third of the table is sent once per task.
    """
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    for salt in count():
        distinct = pieces.select(chunk_id(F.col("chunk"), salt, bits).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").agg(F.count("*").alias("texts")).where("texts > 1").isEmpty():
            return salt


def exact_duplicates(docs: DataFrame, bits: int = 64) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which document of its group of equal texts stays.

    Returns doc_id, keep_id (the group's largest doc_id), group_size, kept,
    text_sha256 and n_chunks.  A null text counts as empty, and empty texts
    equal each other.  Rows that repeat both text and doc_id are one document:
    all are kept or none.  A null doc_id is kept only where its whole group
    has none.  Other columns are ignored; no rows give no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    salt = verified_salt(texts, bits)
    recipes = materialize(texts.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.flatten(F.transform(chunks(F.col("text")), lambda c: chunk_id(c, salt, bits))).alias("recipe")))
    # Stored, so that the join below shuffles both sides and can split a group that fills many tasks.
    groups = materialize(recipes.groupBy("recipe")
                         .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                         .where("group_size > 1"))
    return (recipes.join(groups, "recipe", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    "text_sha256", (F.size("recipe") / 2).cast("int").alias("n_chunks"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts: one with the largest doc_id, or any if none has a doc_id."""
    rows, number = numbered(docs)
    found = exact_duplicates(rows.select(F.struct("doc_id", number).alias("doc_id"), "text"))
    return without_rows(rows, number, found.where(~F.col("kept")).select(f"doc_id.{number}"))
