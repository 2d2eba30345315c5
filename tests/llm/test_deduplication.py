"""Exact and near duplicates and repeated passages against brute force on small rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from variantframe.llm import exact_dedup, repeated_text, simhash
from variantframe.llm.components import connected_components

ODD = [(1, None), (2, ""), (3, "same text"), (4, "same text"), (4, "same text"), (5, "Same text"), (None, "same text"),
       (6, "é" * 5000), (7, "é" * 5000), (8, "x"), (9, " ")]
DOCS = "doc_id bigint, text string"


def clashing(df):
    """The same rows with columns named like those the operators add."""
    return df.selectExpr("*", "1 AS keep_id", "2 AS recipe", "3 AS kept", "4 AS fingerprint", "5 AS node", "6 AS path")


def test_chunks_give_the_text_back(spark):
    random.seed(1)
    texts = ["".join(random.choices("ab \n.é😀", [9, 9, 3, .1, .1, 1, 1], k=n)) for n in (0, 1, 1023, 1024, 5000, 40000)]
    df = spark.createDataFrame(enumerate(texts), DOCS)
    rows = df.select("text", exact_dedup.chunks(df["text"]).alias("chunks")).collect()
    assert all("".join(r.chunks) == r.text for r in rows)
    assert max(len(c) for r in rows for c in r.chunks) <= exact_dedup.MAX_CHARS


@pytest.mark.parametrize("bits", [64, 3])  # with 3 bits, chunks share identifiers until a salt parts them
def test_exact_duplicates(spark, bits):
    got = exact_dedup.exact_duplicates(clashing(spark.createDataFrame(ODD, DOCS)), bits).collect()
    groups = defaultdict(list)
    for doc_id, text in ODD:
        groups[text or ""].append(doc_id)
    want = [(i, max(j for j in groups[t or ""] if j is not None), len(groups[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t in ODD]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_dropping_duplicates_keeps_columns(spark):
    left = exact_dedup.drop_duplicates(clashing(spark.createDataFrame(ODD, DOCS)))
    assert left.columns[:3] == ["doc_id", "text", "keep_id"]
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 7, 8, 9]


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, simhash.drop_near_duplicates])
def test_one_row_of_each_group_stays(spark, drop):
    texts = [" ".join(f"{word}{n}" for n in range(30)) for word in ("a", "b", "c", "d")]
    rows = [(None, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[3]),
            (7, texts[3]), (7, texts[3])]
    left = drop(clashing(spark.createDataFrame(rows, DOCS).repartition(3))).collect()
    assert sorted((r.text, r.doc_id) for r in left) == [*zip(texts, (1, None, None, 7))]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_pairs(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2 ** 63, 40).astype(np.uint64)
    flipped = [centres ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(6)]
    prints = np.unique(np.concatenate([centres, *flipped]))
    got = {(int(a), int(b)) for i, j in simhash.close_pairs(prints, np.full(len(prints), len(prints)), radius)
           for a, b in zip(i, j)}
    assert got == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                   if int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_near_duplicates(spark, monkeypatch):
    random.seed(2)
    words = ["".join(random.choices("abcdeé", k=4)) for _ in range(300)]
    rows = list(ODD)
    for group in range(12):
        text = random.choices(words, k=400)
        for copy in range(6):
            text = text[:]
            text[random.randrange(400)] = "changed"
            rows.append((100 + 10 * group + copy, " ".join(text)))
    got = simhash.near_duplicates(clashing(spark.createDataFrame(rows, DOCS))).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    parent = {i: i for i in prints if i is not None}
    changed = True
    while changed:
        changed = False
        for a in parent:
            for b in parent:
                if parent[b] < parent[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    parent[a], changed = parent[b], True
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == parent
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in got} == prints
    assert len(set(parent.values())) < len(parent) - 20


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    prints = [(1 << a | 1 << b, 100 * a + b) for a in range(16) for b in range(a)]
    links = simhash.near_links(spark.createDataFrame(prints, "fingerprint bigint, first_id bigint"))
    assert {r.component for r in connected_components(links).collect()} == {100}


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 60), (70, 70), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


@pytest.mark.parametrize("length", [10, 21])
def test_repeated_passages(spark, length):
    random.seed(length)
    words = ["".join(random.choices("abé", k=random.randint(1, 6))) for _ in range(12)]
    rows = [(i, " ".join(random.choices(words, k=random.randint(0, 60))) if i % 7 else None) for i in range(120)]
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            first.setdefault(data[p:p + length], i)
    want = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(data, gone) if not g))
    df = clashing(spark.createDataFrame(rows, DOCS).repartition(5))
    got = repeated_text.remove_repeated(df, length, keep_text=True).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert sum(w[1] for w in want.values()) > 1000


def test_repeats_at_the_start_of_a_block_after_an_empty_text(spark):
    passage = "ten bytes!"
    rows = [(1, ""), (2, passage + "abc"), (3, "xyz" + passage), (4, None), (5, passage)]
    got = repeated_text.remove_repeated(spark.createDataFrame(rows, DOCS).coalesce(1), 10, keep_text=True).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == {1: b"", 2: b"ten bytes!abc", 3: b"xyz", 4: b"", 5: b""}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for job in (exact_dedup.exact_duplicates, simhash.near_duplicates, repeated_text.remove_repeated):
        assert job(none).collect() == []
