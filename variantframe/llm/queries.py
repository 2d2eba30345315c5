"""Ready-made corpus jobs: functions of (spark, folder) over a folder of Parquet tables."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from variantframe.checkpoints import output_folder
from variantframe.llm import (archives, centroids, decontamination, exact_dedup, licenses, packing, periodic_runs,
                              personal_data, quality, repeated_text, secrets, simhash)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the personal data written plainly (counts and digest) and all of it (spans)."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    return found.select(
        "doc_id", *[_counted(plain, kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain)).cast("long").alias("n_disguised"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document would be marked as good."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones hold."""
    return repeated_text.remove_repeated(_table(spark, folder, "documents")).drop("kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same fingerprint."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), packing.tokenizer_path())


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that documents are or name."""
    return licenses.scan_licenses(_table(spark, folder, "documents"), licenses.known_licenses(spark))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    found = decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to packages of WARC records and read back."""
    packages = archives.write_packages(_table(spark, folder, "pages"), output_folder(spark, "packages"))
    return archives.read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                   "refers_to", "url")


def summarized_runs(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs in short: their number, the one with most periods, and digests.

    Of runs with equally many periods the first counts, then the one with the smaller period.
    """
    found = periodic_runs.periodic_runs(docs)
    # Equal fractions give equal doubles, and others differ as long as a text has fewer than 90 million words.
    ranked = F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("repeats"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("most", F.array_min(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding vector, how far it is from the centre, and how tight the clusters are."""
    assigned, centres = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    spread = {r.cluster: r.s for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    clusters = spark.createDataFrame(
        [(number, spread.get(number, 0), sum(spread.values()), digest) for number, digest in enumerate(digests)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the secrets written plainly (counts and digest) and all of them (spans)."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["layers"] == "")
    return found.select(
        "doc_id", *[_counted(plain, kind).alias(f"n_{kind}") for kind in secrets.KINDS], F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), (F.size("spans") - F.size(plain)).cast("long").alias("n_encoded"),
        "unread")
