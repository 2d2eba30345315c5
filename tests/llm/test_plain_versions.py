"""Corpus jobs against plain versions of themselves, and on empty tables and very long texts; all texts are made up."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from hashlib import sha256

import corpus_pipeline
import numpy as np
import pytest
import regex
import xxhash

from variantframe.llm import (decontamination, licenses, packing, personal_data, quality, queries, repeated_text,
                              url_lists)

DOCS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"
LABELS = "doc_id bigint, quality int"


def test_trees_in_arrays_score_like_a_walk_down_each_tree():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 6)).round(1)
    y = ((x[:, 0] > 0.3) ^ (x[:, 3] > 0)).astype(float)
    forest = quality.grow(x, y, trees=9, depth=3)

    def walk(row):
        total = forest.base
        for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    scores = forest.score(x)
    assert np.allclose(scores, [walk(row) for row in x])
    assert ((scores > 0.5) == (y > 0)).mean() > 0.9


def canonical(text):
    low = text.lower()
    if any(mark in low for mark in licenses.COPYRIGHT_MARKS):
        low = regex.sub(licenses.COPYRIGHT_LINE, " ", low)
    plain = " " + " ".join(regex.findall(r"[\p{L}\p{N}]+", low)) + " "
    for spelling, form in licenses.SPELLINGS.items():
        for end in ("", "s"):
            while f" {spelling}{end} " in plain:
                plain = plain.replace(f" {spelling}{end} ", f" {form}{end} ")
    return plain.strip()


def test_licenses_are_those_of_a_loop_over_all_parts(spark):
    random.seed(3)
    known = [("A", "Licence A: you may organise\nNon-commercial use."), ("B", "Use it, as is."), ("C", "use it AS IS"),
             ("D", "Sub-licences are free."), ("E", "!!")]
    lines = ["use it (as is)", "Copyright 2020 Somebody", "sublicenses are FREE", "", "  ", "License A - you may organise",
             "noncommercial use", "other words", "(c) others"]
    texts = ["\n".join(random.choices(lines, k=random.randint(1, 5))) for _ in range(300)] + ["", None, known[0][1].upper()]
    names = {}
    for name, text in known:
        if canonical(text):
            names.setdefault(canonical(text), name)
    want = {}
    for i, text in enumerate(texts):
        paragraphs = regex.split(r"\n[^\p{L}\p{N}\n]*\n", text or "")
        parts = (text or "").split("\n") + [p for p in paragraphs if "\n" in p.strip("\n")]
        want[i] = names.get(canonical(text or "")), sorted({names[c] for c in map(canonical, parts) if c in names})
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS),
                                   spark.createDataFrame(known, "license_id string, text string"))
    assert {r.doc_id: (r.license_id, r.notices) for r in found.collect()} == want
    assert len({w[0] for w in want.values()}) == 4


def test_url_lists_are_those_of_the_last_entry_before_each_capture(spark):
    random.seed(4)
    hosts, paths = ["a.example", "b.a.example", "ba.example", "example"], ["", "/", "/x", "/x/", "/x/y", "/xy"]
    start = date(2024, 1, 1)
    day = lambda: start + timedelta(random.randrange(20))
    entries = [(random.choice(hosts) + random.choice(paths), random.choice(["ads", "spam"]), day(), random.random() < 0.6)
               for _ in range(60)]
    captures = [(i, f"http://{random.choice(hosts)}{random.choice(paths)}", day()) for i in range(200)]

    def covers(pattern, address):
        host, _, path = address.partition("/")
        listed, slash, start = pattern.partition("/")
        if not slash:
            return host == listed or host.endswith("." + listed)
        start = start.strip("/")
        return host == listed and (not start or (path.strip("/") + "/").startswith(start + "/"))

    want = {}
    for i, url, fetched in captures:
        last = {}
        for pattern, category, when, listed in entries:
            key = (pattern.rstrip("/") + ("/" if pattern.count("/") == 1 and pattern.endswith("/") else ""), category)
            if when <= fetched and covers(pattern, url[7:]):
                last[key] = max(last.get(key, (when, False)), (when, listed))
        want[i] = sorted(key for key, (_, listed) in last.items() if listed)
    seen = spark.createDataFrame([(i, url, datetime(d.year, d.month, d.day, 12)) for i, url, d in captures],
                                 "page_id bigint, url string, fetched_at timestamp")
    found = url_lists.listed_captures(seen, spark.createDataFrame(
        entries, "pattern string, category string, day date, listed boolean"))
    assert {r.page_id: sorted((m.pattern, m.category) for m in r.matches or []) for r in found.collect()} == want


def test_digests_of_the_ready_made_jobs(spark, tmp_path):
    texts = {1: "The cat sat on the mat", 2: "the CAT sat on\tthe mat", 3: "one two", 4: None, 5: "a b c a b c a b c", 7: "one  two"}
    spark.createDataFrame(list(texts.items()), DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, "cat sat"), (9, "TWO"), (3, "dog")], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")

    def fingerprint(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        bits = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), seed=42) >> b & 1)
        return f"{sum(1 << b for b, n in bits.items() if 2 * n > len(shingles)):016x}"

    found = {r.doc_id: r for r in queries.near_duplicates(spark, str(tmp_path)).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: fingerprint(text) for i, text in texts.items()}
    assert {i: r.component_id for i, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 7: 3}

    items = {1: "10", 2: "10", 3: "9", 4: "", 5: "", 7: "9"}
    found = queries.benchmark_contamination(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.items_sha256 for r in found} == {i: sha256(t.encode()).hexdigest() for i, t in items.items()}


def test_jobs_on_empty_tables(spark, tmp_path):
    docs, labels, items = (spark.createDataFrame([], schema) for schema in (DOCS, LABELS, ITEMS))
    captures = spark.createDataFrame([], "page_id bigint, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "pattern string, category string, day date, listed boolean")
    for found in (personal_data.find_personal_data(docs), quality.quality_scores(docs, labels),
                  packing.pack(docs, packing.tokenizer_path()), licenses.scan_licenses(docs, licenses.known_licenses(spark)),
                  decontamination.contaminated(docs, items), url_lists.listed_captures(captures, entries)):
        assert found.collect() == []
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", items)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def long_text():
    """Four million characters of words that hardly repeat."""
    rng = random.Random(9)
    return " ".join(f"{rng.getrandbits(36):09x}" for _ in range(400_000))


def test_very_long_texts(spark, tmp_path, long_text):
    passage = "these ten words stand in the benchmark and nowhere else today"
    middle = len(long_text) // 20 * 10
    whole = f"{long_text[:middle]}{passage} \nUse it, as is.\n{long_text[middle:]}"
    docs = spark.createDataFrame([(1, f"{passage} "), (2, whole), (3, whole), (4, long_text[::-1])], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    found = {r.doc_id: r.n_removed for r in repeated_text.remove_repeated(docs).collect()}
    assert found == {1: 0, 2: len(passage) + 1, 3: len(whole), 4: 0}
    found = {r.doc_id: r.n_hit for r in decontamination.contaminated(docs, spark.createDataFrame([(1, passage)], ITEMS)).collect()}
    assert found == {1: 11, 2: 11, 3: 11, 4: 0}
    found = {r.doc_id: r.component_id for r in queries.near_duplicates(spark, str(tmp_path)).collect()}
    assert found == {1: 1, 2: 2, 3: 2, 4: 4}
    known = spark.createDataFrame([("B", "use it as is")], "license_id string, text string")
    assert {r.doc_id: r.notices for r in licenses.scan_licenses(docs, known).collect()} == {1: [], 2: ["B"], 3: ["B"], 4: []}
    numbers = dict(zip(quality.NAMES, quality.statistics(long_text)))
    assert numbers["word_bytes"] == 9 and numbers["log_bytes"] == pytest.approx(np.log(len(long_text)))
