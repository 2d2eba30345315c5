"""Near-duplicate detection by SimHash fingerprints and bit-sliced distances.

Fingerprints within ``radius`` differing bits agree on some choice of
``PARTS - radius`` of ``PARTS`` bit ranges, so only fingerprints that share
such a choice meet.  Inside a group the fingerprints lie in vertical bit
planes, 64 to a machine word: one step of a carry-save counter adds a bit to
64 distances at once, and words whose 64 distances all exceed the radius are
abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.llm.components import connected_components
from variantframe.llm.rows import numbered, without_rows

SHINGLE, RADIUS, SEED = 3, 2, 42
#: Fingerprints compared with each other at once; larger groups are cut into pairs of such blocks.
BLOCK = 4096
#: Words of 64 distances, and rows, that a task holds at once.
WORDS, ROWS = 1 << 16, 1 << 17
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    spans = zip((ends - lengths)[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and fingerprint (as a signed number) of every row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {ids}, fingerprint bigint")


def _upto(n: np.ndarray) -> np.ndarray:
    """Words with the lowest n bits set, n cut to 0..64."""
    n = np.clip(n, 0, 64)
    return np.where(n == 64, ALL, (np.uint64(1) << np.minimum(n, 63).astype(np.uint64)) - np.uint64(1))


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j < ends[i], whose fingerprints differ in at most ``radius`` bits."""
    n = len(prints)
    bits = ((prints[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)).astype(np.uint8)
    packed = np.packbits(np.pad(bits, ((0, 0), (0, -n % 64))), axis=1, bitorder="little").view(np.uint64)
    first = np.arange(n) // 64
    spans = (ends - 1) // 64 - first + 1
    levels = radius.bit_length()
    bias = (1 << levels) - 1 - radius
    cuts = np.searchsorted(np.cumsum(spans), np.arange(WORDS, spans.sum() + WORDS, WORDS), side="left") + 1
    for a, b in zip(np.r_[0, cuts[:-1]], np.minimum(cuts, n)):
        if a >= b:
            continue
        row = np.repeat(np.arange(a, b), spans[a:b])
        word = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(spans[a:b]) - spans[a:b], spans[a:b])
        over = _upto(row + 1 - 64 * word) | ~_upto(ends[row] - 64 * word)
        counters = [np.full(len(row), ALL if bias >> k & 1 else np.uint64(0)) for k in range(levels)]
        for plane in range(64):
            carry = packed[plane, word] ^ (bits[plane, row].astype(np.uint64) * ALL)
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            over |= carry
            if plane % 8 == 7:
                alive = over != ALL
                if 4 * alive.sum() < 3 * len(alive):
                    row, word, over, counters = row[alive], word[alive], over[alive], [c[alive] for c in counters]
        cell, bit = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield row[cell], word[cell] * 64 + bit


def _unite(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``parent`` (each index's smallest known relative) after linking i and j pairwise."""
    while True:
        a, b = parent[i], parent[j]
        if not (apart := a != b).any():
            return parent
        i, j = i[apart], j[apart]
        parent[np.maximum(a, b)[apart]] = np.minimum(a, b)[apart]
        while (parent != (higher := parent[parent])).any():
            parent = higher


def _linked(radius: int):
    """Per group of rows that stand together: ties from each fingerprint's document to one it is linked with."""
    def ties(table: pa.Table) -> pa.RecordBatch:
        group = table["group"].to_numpy()
        prints, docs = table["fingerprint"].to_numpy().view(np.uint64), table["first_id"].to_numpy()
        change = np.r_[np.nonzero(group[1:] != group[:-1])[0] + 1, len(group)]
        ends = np.repeat(change, np.diff(np.r_[0, change]))
        parent = np.arange(len(group))
        for i, j in close_pairs(prints, ends, radius):
            parent = _unite(parent, i, j)
        tied = docs != docs[parent]
        return pa.RecordBatch.from_arrays([pa.array(docs[tied]), pa.array(docs[parent][tied])], names=["a", "b"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, held)) >= ROWS and len(batch):
                table = pa.Table.from_batches(held)
                group = table["group"].to_numpy()
                cut = int(np.searchsorted(group == group[-1], True))  # the last group may go on
                if cut:
                    yield ties(table.slice(0, cut).combine_chunks())
                    held = table.slice(cut).combine_chunks().to_batches()
            held.append(batch)
        if sum(map(len, held)):
            yield ties(pa.Table.from_batches(held).combine_chunks())

    return rows


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all ``prints`` (fingerprint, first_id) within ``radius`` bits.

    Not every close pair is listed, but any two close fingerprints are
    connected by the links.  Fingerprints must be distinct.
    """
    parts = radius + 3
    edges = [64 * k // parts for k in range(parts + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in kept) for kept in combinations(range(parts), 3)]
    keys = F.array(*(F.struct(F.lit(n).alias("band"), F.col("fingerprint").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m).cast("long")).alias("key")) for n, m in enumerate(masks)))
    banded = prints.select("fingerprint", "first_id", F.explode(keys).alias("k")).select(
        "fingerprint", "first_id", "k.band", "k.key")
    sizes = materialize(banded.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    met = (banded.join(sizes, ["band", "key"]).withColumn("blocks", blocks).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("fingerprint", "first_id", F.xxhash64(
               "band", "key", F.least("own", "other"), F.greatest("own", "other")).alias("group")))
    return (met.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_linked(radius), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs`` (doc_id bigint, text) with its group of near-duplicates.

    Returns doc_id, fingerprint (signed), component_id (the smallest doc_id
    reachable over fingerprints at most ``radius`` bits apart) and kept
    (doc_id is component_id).  Null and empty texts have fingerprint 0 and are
    linked like any other.  Rows without doc_id take no part in linking; where
    all of a fingerprint's rows lack one, component_id is null.  Other columns
    are ignored.
    """
    prints = materialize(fingerprints(docs, shingle))
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(near_links(firsts.where("first_id IS NOT NULL"), radius))
    groups = materialize(firsts.join(components, F.col("first_id") == F.col("node"), "left")
                         .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near-duplicates: one with the smallest doc_id, or any if none has a doc_id.

    Rows without doc_id are linked like all others.
    """
    rows, number = numbered(docs)
    groups = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), shingle, radius)
    members = materialize(groups.select(F.col("doc_id").alias(number), "component_id")
                          .join(rows.select(number, "doc_id"), number))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", number))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{number}")
    return without_rows(rows, number, members.join(kept, number, "left_anti"))
