"""Removal of passages that earlier documents already hold, by distributed prefix doubling.

Every position of every text would have to be named by the ``LENGTH`` bytes
that start there, and names compared across documents.  As in suffix sorting
by prefix doubling, names of short strings come first, pairs of them at a
growing offset name longer strings, and positions leave as soon as a name is
unique.  Names are hashes, so any task can form them, and Spark only has to
bring equal ones together.  Three rounds settle all positions:

1. Half-length strings, but only at anchors.  The anchor of a position is the
   half-length string with the lowest hash among those in its ``LENGTH``
   bytes, so equal stretches have equal anchors.  Where it occurs in one
   document only, its positions are unique and leave.
2. Runs: neighbouring positions with a common anchor, named as one string.
   Where an earlier document has the same run, all of its positions repeat.
3. Single positions of the remaining runs, each named by a pair: the names of
   its first and second half.

Texts are stored once in the shared checkpoint folder and read there again in
each round, so that only names and one-bit answers cross the network.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize, output_folder
from variantframe.llm.archives import file_system

LENGTH = 50
#: Bytes of text that a task holds, that it names at once, and whose names meet in one group.
BLOCK, PIECE, GROUP = 1 << 20, 1 << 17, 8 << 20
FACTOR = 0x9E3779B97F4A7C15
TERMS = np.random.default_rng(42).integers(1, 2 ** 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = np.uint64((1 << 24) - 1)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_powers: list[np.ndarray] = []


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers, or more, of ``FACTOR`` and of its inverse, modulo 2 ** 64."""
    if not _powers or len(_powers[0]) < n:
        _powers.clear()
        for f in (FACTOR, pow(FACTOR, -1, 1 << 64)):
            steps = np.full(max(n, PIECE + LENGTH), f, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps, dtype=np.uint64))
    return _powers


class Piece:
    """Neighbouring bytes of a block, at most ``PIECE`` positions, and the names of strings in them."""

    def __init__(self, data: np.ndarray, length: int):
        up, self.down = powers(len(data) + 1)
        self.length, self.half = length, length // 2
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(TERMS[data] * up[:len(data)], out=self.sums[1:])

    def names(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[start + size] - self.sums[start]) * self.down[start])

    def runs(self, fits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, positions, anchor's name and own name of each run of the positions that ``fits`` marks."""
        n = len(self.sums) - self.half
        halves = mixed((self.sums[self.half:] - self.sums[:-self.half]) * self.down[:n])
        low, width, span = (halves & ~PLACE) | np.arange(n, dtype=np.uint64), 1, self.length - self.half + 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
        at = np.flatnonzero(fits)
        anchor = (low[at] & PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)][:len(at)])
        count = np.diff(np.r_[first, len(at)])
        start = at[first]
        return start, count, halves[anchor[first]], self.names(start, count + self.length - 1)

    def pairs(self, start: np.ndarray) -> np.ndarray:
        """Names of the strings of full length at ``start``, from those of their two halves."""
        rest = self.length - self.half
        return mixed(self.names(start, self.half) * np.uint64(FACTOR) + self.names(start + self.half, rest))


class Answers:
    """What one round says about names: whether an earlier document has them, and whether any other has."""

    def __init__(self, names: np.ndarray, docs: np.ndarray, told: list[dict] | None):
        self.unique, first, inverse = np.unique(names, return_index=True, return_inverse=True)
        self.docs = docs[first]  # documents are in order: the earliest of the block
        if told is not None:
            later = docs > self.docs[inverse]
            earlier, others = (np.concatenate([np.zeros(0, bool)] + [
                np.unpackbits(np.frombuffer(t[k], np.uint8), count=t["n"]).astype(bool) for t in told])
                for k in ("earlier", "others"))
            others[inverse[later]] = True
            self.earlier, self.others = earlier[inverse] | later, others[inverse]


class Block:
    """Documents in order of their ids, and what the rounds so far say about them."""

    def __init__(self, ids: np.ndarray, texts: list[bytes], length: int):
        self.length, self.ids = length, ids
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def pieces(self) -> Iterator[tuple[int, int, Piece]]:
        for at in range(0, len(self.data) - self.length + 1, PIECE):
            positions = min(PIECE, len(self.data) - self.length + 1 - at)
            yield at, positions, Piece(self.data[at:at + positions + self.length - 1], self.length)

    def asked(self, told: list[list[dict]]) -> Answers | np.ndarray:
        """The next round's names after the rounds in ``told``; after all three, the positions that repeat."""
        parts, fits = [], np.ones(len(self.data) + 1, dtype=bool)
        for short in range(1, self.length):  # too near to the document's end
            at = self.ends - short
            fits[at[at >= 0]] = False
        for at, positions, piece in self.pieces():
            start, *rest = piece.runs(fits[at:at + positions])
            parts.append((start + at, *rest))
        start, count, anchor, run = (np.concatenate(p) for p in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
        docs = self.ids[np.searchsorted(self.ends, start, side="right")]
        answers = Answers(anchor, docs, told[0] if told else None)
        if not told:
            return answers
        shared = answers.others
        start, count, run, docs = start[shared], count[shared], run[shared], docs[shared]
        answers = Answers(run, docs, told[1] if len(told) > 1 else None)
        if len(told) == 1:
            return answers
        repeats = np.zeros(len(self.data), dtype=bool)
        repeats[self._positions(start[answers.earlier], count[answers.earlier])] = True
        left = ~answers.earlier
        single = self._positions(start[left], count[left])
        names = [piece.pairs(single[(single >= at) & (single < at + n)] - at) for at, n, piece in self.pieces()]
        answers = Answers(np.concatenate([np.zeros(0, np.uint64), *names]), np.repeat(docs[left], count[left]),
                          told[2] if len(told) > 2 else None)
        if len(told) == 2:
            return answers
        repeats[single[answers.earlier]] = True
        return np.flatnonzero(repeats)

    @staticmethod
    def _positions(start: np.ndarray, count: np.ndarray) -> np.ndarray:
        return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def store_blocks(docs: DataFrame) -> DataFrame:
    """Write the texts to one file per task; returns path, part (row group) and bytes of each block."""
    folder = output_folder(docs.sparkSession, "texts")
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.large_binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = file_system(folder)
        store.create_dir(inside, recursive=True)
        name, sizes, held, size = f"{uuid.uuid4().hex}.parquet", [], [], 0
        with pq.ParquetWriter(f"{inside}/{name}", schema, filesystem=store, compression="zstd") as file:
            def write() -> None:
                table = pa.Table.from_pylist(held, schema=schema).sort_by("doc_id")  # those without id come last
                file.write_table(table, row_group_size=len(held))
                sizes.append(size)

            for doc_id, text in (row for b in batches for row in zip(b["doc_id"], b["text"])):
                text = (text.as_py() or "").encode("utf-8", "surrogatepass")
                if held and size + len(text) > BLOCK:
                    write()
                    held, size = [], 0
                held.append({"doc_id": doc_id.as_py(), "text": text})
                size += len(text)
            if held:
                write()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"] * len(sizes), pa.string()),
                                          pa.array(range(len(sizes)), pa.int32()), pa.array(sizes, pa.int64())],
                                         names=["path", "part", "bytes"])

    return materialize(docs.select("doc_id", "text").mapInArrow(rows, "path string, part int, bytes bigint"))


def load_block(row: dict, length: int) -> tuple[Block, pa.Array]:
    store, inside = file_system(row["path"])
    table = pq.ParquetFile(store.open_input_file(inside)).read_row_group(row["part"]).combine_chunks()
    ids = table["doc_id"].fill_null(2 ** 63 - 1).to_numpy()
    return Block(ids, table["text"].to_pylist(), length), table["doc_id"].combine_chunks()


def ask(blocks: DataFrame, groups: int, length: int) -> DataFrame:
    """``blocks`` with one more list of answers in ``told``."""
    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for b in batches for row in b.to_pylist()):
            asked = load_block(row, length)[0].asked(row["told"])
            group = ((asked.unique >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(group, np.arange(groups + 1))
            out = []
            for g in np.unique(group).tolist():
                names = asked.unique[cuts[g]:cuts[g + 1]]
                docs, owner = np.unique(asked.docs[cuts[g]:cuts[g + 1]], return_inverse=True)
                kind = np.uint16 if len(docs) < 1 << 16 else np.uint32
                out.append({"group": g, "path": row["path"], "part": row["part"], "names": names.tobytes(),
                            "docs": docs.tobytes(), "owner": owner.astype(kind).tobytes()})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [("group", pa.int64()), ("path", pa.string()), ("part", pa.int32()), ("names", pa.binary()),
                 ("docs", pa.binary()), ("owner", pa.binary())]))

    def compared(table: pa.Table) -> pa.Table:
        rows, names, docs = table.to_pylist(), [], []
        for row in rows:
            names.append(np.frombuffer(row["names"], np.uint64))
            kind = np.uint16 if len(row["docs"]) < 8 << 16 else np.uint32
            docs.append(np.frombuffer(row["docs"], np.int64)[np.frombuffer(row["owner"], kind)])
        sizes = [len(n) for n in names]
        docs = np.concatenate(docs)
        _, name, count = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
        first = np.full(len(count), 2 ** 63 - 1)
        np.minimum.at(first, name, docs)
        cuts = np.cumsum(sizes)[:-1]
        bits = [[np.packbits(part).tobytes() for part in np.split(flags, cuts)]
                for flags in (first[name] < docs, count[name] > 1)]
        return pa.table({"path": [r["path"] for r in rows], "part": pa.array([r["part"] for r in rows], pa.int32()),
                         "group": [r["group"] for r in rows], "n": sizes, "earlier": bits[0], "others": bits[1]})

    answers = (blocks.mapInArrow(questions, "group bigint, path string, part int, names binary, docs binary, owner binary")
               .groupBy("group").applyInArrow(compared, "path string, part int, group bigint, n bigint, "
                                                        "earlier binary, others binary")
               .groupBy("path", "part").agg(F.array_sort(F.collect_list(F.struct("group", "n", "earlier", "others")))
                                            .alias("new")))
    return materialize(blocks.join(answers, ["path", "part"], "left").select(
        "path", "part", "bytes", F.concat("told", F.array(F.coalesce("new", F.array()))).alias("told")))


def remove_repeated(docs: DataFrame, length: int = LENGTH, keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id bigint, text) without the bytes that earlier documents hold.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller doc_id, as the texts came in.  Returns doc_id,
    n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and kept
    (the other bytes, if ``keep_text``; removal may cut a character).  A null
    text counts as empty; texts shorter than ``length`` stay.  Rows that
    repeat a doc_id are one document and remove nothing from each other; rows
    without doc_id come after all others.  Other columns are ignored.
    """
    stored = store_blocks(docs)
    total = stored.agg(F.sum("bytes")).first()[0] or 0
    answer = "struct<group: bigint, n: bigint, earlier: binary, others: binary>"
    blocks = stored.withColumn("told", F.array().cast(f"array<array<{answer}>>"))
    # The rows are small and the texts they point at are large, so the bytes of text decide the number of tasks.
    tasks = max(total // GROUP + 1, docs.sparkSession.sparkContext.defaultParallelism)
    for _ in range(3):
        blocks = ask(blocks.repartition(tasks, "path", "part"), total // GROUP + 1, length)
    blocks = blocks.repartition(tasks, "path", "part")

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for b in batches for row in b.to_pylist()):
            block, ids = load_block(row, length)
            starts = block.asked(row["told"])
            edges = np.zeros(len(block.data) + 1, dtype=np.int8)
            # Of positions closer than ``length``, the covered stretches join.
            apart = np.diff(starts) > length
            edges[starts[np.r_[True, apart][:len(starts)]]] += 1
            edges[starts[np.r_[apart, True][:len(starts)]] + length] -= 1
            gone = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
            out = []
            for doc_id, a, b in zip(ids.to_pylist(), np.r_[0, block.ends], block.ends):
                lost = gone[a:b]
                kept = block.data[a:b][~lost].tobytes()
                spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
                out.append({"doc_id": doc_id, "n_bytes": int(b - a), "n_removed": int(lost.sum()), "n_spans": spans,
                            "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept if keep_text else None})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return blocks.mapInArrow(rows, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                   "kept_sha256 string, kept binary")
