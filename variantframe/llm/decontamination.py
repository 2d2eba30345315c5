"""Benchmark decontamination by a prefix-filtered set join.

An item's text is split into windows of ``WINDOW`` consecutive words, and a
window into overlapping shingles of ``SHINGLE`` words.  A document can only
contain a window if it contains the window's rarest shingle, so this one
shingle, the window's prefix, is all that is joined.  Where it stands in the
document and in the window fixes the only possible start; length and position
bounds discard starts that would overrun the text, and the words themselves
are compared at the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.llm.rows import numbered, without_rows

WINDOW, SHINGLE = 10, 3
#: What separates words: all of ASCII but digits and lower-case letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text, with A-Z in lower case; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAKS), "")


def shingle_hash(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *(F.get(words, at + k) for k in range(length)))


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows as item_id, phrase (space-joined words) and length; short items are one window."""
    listed = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (listed.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, window))).alias("w"))
            .select("item_id", F.array_join("w", " ").alias("phrase"), F.size("w").alias("length")).distinct())


def window_shingles(windows: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Each distinct phrase's shingles: phrase, length, place (from 0) and hash."""
    phrases = windows.select("phrase", "length").distinct().withColumn("words", F.split("phrase", " "))
    parts = [phrases.where(F.least("length", F.lit(shingle)) == n)
             .select("phrase", "length", "words", F.explode(F.sequence(F.lit(0), F.col("length") - n)).alias("place"))
             .select("phrase", "length", "place", shingle_hash(F.col("words"), F.col("place"), n).alias("hash"))
             for n in range(1, shingle + 1)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def document_hits(docs: DataFrame, hashes: DataFrame, lengths: list[int]) -> DataFrame:
    """Where documents hold a shingle of the benchmark: doc_id, position (from 0) and hash."""
    split = docs.select("doc_id", words(F.col("text")).alias("words"))
    placed = split.select("doc_id", "words", F.posexplode("words").alias("position", "word"))
    hits = None
    for n in lengths:
        found = (placed.where(F.col("position") + n <= F.size("words"))
                 .select("doc_id", "position", shingle_hash(F.col("words"), F.col("position"), n).alias("hash"))
                 .join(hashes, "hash", "left_semi"))
        hits = found if hits is None else hits.unionByName(found)
    return hits


def contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the benchmark windows of ``items`` (item_id, text) it holds.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items, item_ids (sorted as strings; items with an occurring window) and
    contaminated (n_hit > 0).  Null and empty texts have no words and hit
    nothing; an item without words has no window; items with a null item_id
    count as hits but are not listed.  Rows that repeat a doc_id are judged
    each by its own text.  Other columns are ignored.
    """
    windows = materialize(benchmark_windows(items, window))
    shingles = materialize(window_shingles(windows, shingle))
    # At most ``shingle`` numbers: how many words the shingles have.
    lengths = sorted(r.n for r in windows.select(F.least("length", F.lit(shingle)).alias("n")).distinct().collect())
    if not lengths:
        lengths = [shingle]
    hits = materialize(document_hits(docs, shingles.select("hash").distinct(), lengths))

    frequency = hits.groupBy("hash").agg(F.count("*").alias("n"))
    prefixes = (shingles.join(frequency, "hash")
                .groupBy("phrase", "length").agg(F.count("*").alias("found"),
                                                 F.min(F.struct("n", "hash", "place")).alias("rarest"))
                # A shingle that no document holds rules its window out.
                .where(F.col("found") == F.greatest(F.col("length") - shingle + 1, F.lit(1)))
                .select("phrase", "length", "rarest.hash", "rarest.place"))
    phrases = materialize(prefixes.join(windows.groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids")),
                                        "phrase"))
    listed = materialize(phrases.groupBy("hash").agg(F.collect_list(F.struct("place", "length", "phrase", "item_ids"))
                                                     .alias("windows")))
    candidates = (hits.join(listed, "hash").groupBy("doc_id")
                  .agg(F.collect_list(F.struct("position", "windows")).alias("candidates")))

    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    joined = texts.join(candidates.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    starts = F.flatten(F.transform(F.coalesce("candidates", F.array()), lambda c: F.transform(
        c["windows"], lambda w: F.struct((c["position"] - w["place"] + 1).alias("start"), w["length"].alias("length"),
                                         w["phrase"].alias("phrase"), w["item_ids"].alias("item_ids")))))
    found = F.filter(starts, lambda m: (m["start"] >= 1) & (m["start"] + m["length"] - 1 <= F.size("words"))
                     & (F.array_join(F.slice("words", m["start"], m["length"]), " ") == m["phrase"]))
    covered = F.aggregate(
        F.array_sort(F.transform("found", lambda m: F.struct(m["start"].alias("start"),
                                                             (m["start"] + m["length"]).alias("end")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total")),
        lambda a, m: F.struct(F.greatest(a["end"], m["end"]).alias("end"),
                              (a["total"] + F.greatest(m["end"] - F.greatest(a["end"], m["start"]), F.lit(0)))
                              .alias("total")),
        lambda a: a["total"])
    ids = F.array_sort(F.array_distinct(F.transform(F.flatten(F.col("found.item_ids")), lambda i: i.cast("string"))))
    return (joined.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found"))
            .select("doc_id", "n_words", covered.alias("n_hit"), ids.alias("item_ids"))
            .withColumns({"n_items": F.size("item_ids").cast("long"), "contaminated": F.col("n_hit") > 0}))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a window of the benchmark."""
    rows, number = numbered(docs)
    hit = contaminated(rows.select(F.col(number).alias("doc_id"), "text"), items).where("contaminated")
    return without_rows(rows, number, hit.select(F.col("doc_id").alias(number)))
