"""Document quality from statistics of the text, by histogram gradient-boosted trees.

Every text is read once and becomes a short list of statistics.  The trees
are grown on a bounded sample of labelled documents, on counts per bin of
each statistic.  They are complete binary trees laid out in flat arrays, so a
batch of documents descends all of them together, level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize

#: At most so many labelled documents are learned from, those with the lowest hash of their id.
TRAIN_ROWS = 20_000
TREES, DEPTH, BINS, RATE, PENALTY = 60, 4, 64, 0.2, 1.0
ACCEPT = 0.3

KINDS = np.select([np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for chars in (
    bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b"\n\r", b"\t\v\f ", b".,;:'\"()-!?", bytes(128))],
    range(7), np.where(np.arange(256) < 128, 7, 8))
NAMES = ["upper", "lower", "digit", "line_break", "space", "punctuation", "zero", "symbol", "beyond_ascii",
         "log_bytes", "word_bytes", "distinct_words", "repeated_words", "top_symbol", "line_bytes", "distinct_lines"]


def statistics(text: str | None) -> np.ndarray:
    """The numbers called ``NAMES``; those of an empty text are 0."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return np.zeros(len(NAMES))
    octets = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line]
    n = len(words)
    return np.r_[np.bincount(KINDS, octets, 9) / len(data),
                 np.log(len(data)), (len(data) - octets[[9, 10, 11, 12, 13, 32]].sum()) / n, len(set(words)) / n,
                 sum(map(eq, words, words[1:])) / n, octets[KINDS == 7].max() / n,
                 np.log(len(data) / len(lines)), len(set(lines)) / len(lines)]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and stats (one number per name in ``NAMES``) of every row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(stats, pa.list_(pa.float64()))],
                                             names=["doc_id", "stats"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {ids}, stats array<double>")


@dataclass
class Forest:
    """Trees as rows of flat arrays: node k's children are 2k + 1 (at most the threshold) and 2k + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        for _ in range(int(np.log2(self.leaf.shape[1]))) if len(trees) else ():
            value = np.take_along_axis(x, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        total = self.leaf[trees, node - self.feature.shape[1]].sum(axis=1) if len(trees) else 0
        return 1 / (1 + np.exp(-(self.base + total * np.ones(len(x)))))


def grow(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Boosted trees for labels 0 and 1; without both labels, a constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if not 0 < y.sum() < len(y):
        trees = 0
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T] if len(x) else []
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1) if len(x) else x
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    raw = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = p - y, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            start, wide = 2 ** level - 1, 2 ** level
            best = np.full(wide, 1e-6)
            cut = np.full(wide, BINS)
            for f, e in enumerate(edges):
                cell = (node - start) * BINS + binned[:, f]
                g, h = (np.bincount(cell, w, wide * BINS).reshape(wide, BINS).cumsum(axis=1) for w in (slope, bend))
                gain = (g ** 2 / (h + PENALTY) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + PENALTY)
                        - g[:, -1:] ** 2 / (h[:, -1:] + PENALTY))[:, :len(e)]
                if not len(e):
                    continue
                at = gain.argmax(axis=1)
                better = (top := gain[np.arange(wide), at]) > best
                best[better], cut[better] = top[better], at[better]
                feature[t, start:start + wide][better] = f
                threshold[t, start:start + wide][better] = e[at[better]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[t, node]] > cut[node - start])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        leaf[t] = -RATE * g / (h + PENALTY)
        raw += leaf[t, node - inner]
    return Forest(feature, threshold, leaf, base)


def held_out(doc_id):
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Forest:
    """Trees grown on at most ``train_rows`` labelled documents outside the held-out fifth.

    ``docs`` have a doc_id and stats, or else a text; then only the texts that are learned from are looked at.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
    labelled = docs.join(known.select("doc_id", "quality"), "doc_id")
    # The lowest hashes lie below this bound; without it every task would send train_rows rows to be merged.
    share = min(1.0, (2 * train_rows + 100) / max(1, labelled.count()))
    sample = labelled.where(F.xxhash64("doc_id") <= int(share * (2 ** 64 - 2 ** 12)) - 2 ** 63)
    if "stats" not in docs.columns:
        sample = document_statistics(sample.select(F.struct("doc_id", "quality").alias("doc_id"), "text")).select(
            "doc_id.*", "stats")
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(train_rows).select("stats", "quality").collect()
    return grow(np.array([r.stats for r in sample]).reshape(len(sample), len(NAMES)),
                np.array([float(r.quality > 0) for r in sample]))


def quality_scores(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how likely ``labels`` (doc_id, quality) would mark it 1.

    Returns doc_id, held_out (never learned from), score (0 to 1) and
    predicted (1 from a score of ``ACCEPT`` on).  Null and empty texts get the
    score of all-zero statistics.  Without labels of both kinds, all scores
    are the share of label 1.  Repeated rows are scored each; rows and labels
    without doc_id are not learned from; other columns are ignored.
    """
    stats = materialize(document_statistics(docs))
    forest = learn(stats, labels, train_rows)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["stats"].flatten().to_numpy().reshape(len(batch), len(NAMES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(forest.score(x))], names=["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return (stats.mapInArrow(rows, f"doc_id {ids}, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= ACCEPT).cast("int").alias("predicted")))


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is predicted to be of low quality."""
    forest = learn(docs.select("doc_id", "text"), labels)

    # Each row is judged where it stands, so that no key has to lead back to it.
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch["text"]]).reshape(len(batch), len(NAMES))
            yield batch.filter(pa.array(forest.score(x) >= ACCEPT))

    return docs.mapInArrow(good, docs.schema)
