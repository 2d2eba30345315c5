"""Packing tokenised documents into sequences of fixed capacity, best two fit.

How well pieces fit depends on their lengths alone, and there are at most
``capacity`` different lengths.  So only a count per length reaches the
driver.  There a sequence is filled greedily, then its smallest piece gives
way to two unpacked ones that fill the gap more tightly; the resulting
pattern of lengths is repeated as long as the counts allow.  Every piece then
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize

CAPACITY, END = 2048, 0
#: Words whose ids a Python worker remembers; the memory starts anew when full.
MEMORY = 1_200_000


class Encoder(dict):
    """Token ids of a text as little-endian 32-bit numbers; remembers the ids of words.

    A space before a word always starts a token, so words can be encoded one
    by one.  A space inside a longer run of white space need not, and texts
    with such a space or the name of a special token are encoded whole.
    Of a word made of letters alone, only the merges are left to the tokenizer.
    """

    letters = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
    marks = re.compile(r"(?<=[A-Za-z0-9À-ÖØ-öø-ÿ])[.,;:!?#$%&*]+\Z")
    inside_run = re.compile(r" (?<=\s\s)(?:\s|\Z)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        # How the merges spell a space and each letter: one sign for each byte.
        self.signs = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(32, 256) if chr(c) == " " or chr(c).isalpha()}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
            self.parts.clear()
        head, line, tail = word.rpartition("\n")
        if head and tail and not (head[-1].isspace() or tail[0].isspace()):  # a single line end is a token
            ids = self[head] + self.part(line + tail)
        elif marks := self.marks.search(word):  # marks after a letter or digit start a token
            ids = self[word[:marks.start()]] + self.part(marks[0])
        elif self.letters.fullmatch(word):
            ids = array("I", [t.id for t in self.model.tokenize(f" {word}".translate(self.signs))]).tobytes()
        else:
            ids = self.encode(" " + word)
        self[word] = ids
        return ids

    def part(self, text: str) -> bytes:
        """The ids of a part of a word, remembered like those of words."""
        if text not in self.parts:
            self.parts[text] = self.encode(text)
        return self.parts[text]

    def __call__(self, text: str) -> bytes:
        if self.inside_run.search(text) or any(name in text for name in self.special):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's own encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def cuts(length: int, capacity: int) -> list[int]:
    """Borders of a document's pieces: all of ``capacity``, but for the first, which takes the rest."""
    return [0, *range((length - 1) % capacity + 1, length + 1, capacity)]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece, with its rank by length in its task.

    A document is its text's ids and the id ``END``.  ``keep_ids`` adds the ids.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {doc_id}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, rank bigint"
              + ", ids array<int>" * keep_ids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(path), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            out = []
            for row, text in enumerate(batch["text"]):
                ids = encode(text.as_py() or "") + END.to_bytes(4, "little")
                borders = cuts(len(ids) // 4, capacity)
                for piece, (a, b) in enumerate(zip(borders, borders[1:])):
                    part = ids[4 * a:4 * b]
                    out.append((row, piece, a, b - a, zlib.crc32(part), task, seen[b - a],
                                *[np.frombuffer(part, "<i4")] * keep_ids))
                    seen[b - a] += 1
            rows, *columns = zip(*out) if out else [()] * (7 + keep_ids)
            types = [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"][:7 + keep_ids])

    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def best_two_fit(counts: dict[int, int], capacity: int = CAPACITY) -> Iterator[tuple[list[int], int]]:
    """Patterns (lengths of one sequence, times to use it) that use up ``counts`` (pieces per length)."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes = np.arange(capacity + 1)
    while left.any():
        pattern, free, gap = [], left.copy(), capacity
        while (fits := np.flatnonzero(free[:gap + 1])).size:
            pattern.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= pattern[-1]
        if gap and len(pattern) > 1:
            room = gap + pattern[-1]
            # The largest free length up to each size; a length that is its own partner must be there twice.
            largest = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            one = np.flatnonzero(free[:room] > 0)
            two = largest[room - one]
            two = np.where((two == one) & (free[one] < 2), largest[np.maximum(one - 1, 0)], two)
            total = np.where(two > 0, one + two, 0)
            if len(one) and total.max() > pattern[-1]:
                best = int(total.argmax())
                pattern[-1:] = sorted((int(one[best]), int(two[best])), reverse=True)
        used = Counter(pattern)
        times = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * times
        yield pattern, times


def places(spark: SparkSession, counts: dict[int, int], capacity: int = CAPACITY) -> DataFrame:
    """length, runs: for the pieces from rank ``first`` on, their sequence (counting up) and offset.

    It has at most ``capacity`` rows, whatever the number of pieces.
    """
    runs: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    given: Counter[int] = Counter()
    sequence = 0
    for pattern, times in best_two_fit(counts, capacity):
        offset = 0
        for length in pattern:
            runs[length].append((given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    return spark.createDataFrame([(length, runs[length]) for length in runs],
                                 "length bigint, runs array<struct<first: bigint, sequence: bigint, offset: bigint>>")


def pack(docs: DataFrame, path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its place in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (the document's tokens before it),
    length, ids_crc32, sequence_id and offset; ``keep_ids`` adds ids.  Only
    documents above the capacity are cut.  Null and empty texts are the end
    token alone.  Repeated rows are packed each, null doc_ids too; other
    columns are ignored; no rows give no pieces.
    """
    pieces = materialize(token_pieces(docs, path, capacity, keep_ids))
    counted = materialize(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    before = counted.select("task", "length", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    counts = {r.length: r.n for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placed = (pieces.join(before, ["task", "length"])
              .join(F.broadcast(places(docs.sparkSession, counts, capacity)), "length")
              .withColumn("rank", F.col("rank") + F.col("before"))
              .withColumn("run", F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("rank")), -1)))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("run.sequence") + F.col("rank") - F.col("run.first")).alias("sequence_id"),
                         F.col("run.offset").alias("offset"), *["ids"] * keep_ids)


def sequences(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: sequence_id, doc_ids and ids, each in order."""
    parts = pack(docs, path, capacity, keep_ids=True).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id"))).alias("parts"))
    return parts.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))
