"""Personal data, quality, packing, licences, decontamination, URL lists, archives and the pipeline."""

import hashlib
import os
import random
import re
import struct
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

import corpus_pipeline
from variantframe.checkpoints import output_folder
from variantframe.llm import archives, decontamination, licenses, packing, personal_data, quality, queries, url_lists

DOCS = "doc_id bigint, text string"
PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def test_plain_personal_data():
    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return (True, max(map(int, re.findall("[0-9]+", text) or [0])) <= 255,
                14 <= len(digits) <= 19 and total % 10 == 0, 10 <= len(digits) <= 15)[kind]

    random.seed(3)
    for _ in range(20000):
        text = "".join(random.choices(random.choice(["ab@.- ", "0123 .-", "+01().- 9", "4 -1+", "1.2"]),
                                      k=random.randint(0, 40)))
        want = sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(PLAIN)
                      for m in re.finditer(pattern, text) if valid(kind, m[0]))
        assert personal_data.plain_spans(text) == want, text


@pytest.mark.parametrize("text, kind, found", [  # all identifiers are made up for the test
    ("write to jo.doe at mail dot example dot com now", "email", "jo.doe at mail dot example dot com"),
    ("ask jo [at] example [dot] org.", "email", "jo [at] example [dot] org"),
    ("mail jо@exаmple.com today", "email", "jо@exаmple.com"),  # with Cyrillic letters
    ("mail jane@ԁomain.com today", "email", "jane@ԁomain.com"),  # with a Cyrillic letter
    ("mail 𝐣𝐚𝐧𝐞@ԁοmαιn.com today", "email", "𝐣𝐚𝐧𝐞@ԁοmαιn.com"),  # mathematical, Cyrillic and Greek letters
    ("call plus one four one five five five five zero one two three.", "phone",
     "plus one four one five five five five zero one two three"),
    ("host one nine two dot one six eight dot one dot one", "ip", "one nine two dot one six eight dot one dot one"),
    ("card ٤٢٤٢٤٢٤٢٤٢٤٢٤٢٤٢ ok", "card", "٤٢٤٢٤٢٤٢٤٢٤٢٤٢٤٢")])
def test_disguises_are_found_in_the_source(text, kind, found):
    assert personal_data.plain_spans(text) == []
    start = text.index(found)
    assert personal_data.disguised_spans(text, []) == [(start, personal_data.KINDS.index(kind), start + len(found))]


@pytest.mark.parametrize("text, plain, found", [  # all identifiers are made up for the test
    ("mail jоhn@example.com today", "hn@example.com", "jоhn@example.com"),  # with a Cyrillic letter
    ("mail john@mail.example dot com today", "john@mail.example", "john@mail.example dot com"),
    ("call +1 415 555 012 three.", "+1 415 555 012", "+1 415 555 012 three")])
def test_partly_disguised_identifiers_are_found_whole(text, plain, found):
    (start, kind, end), = spans = personal_data.plain_spans(text)
    assert text[start:end] == plain
    whole = text.index(found)
    assert personal_data.disguised_spans(text, spans) == [(whole, kind, whole + len(found))]


@pytest.mark.parametrize("text", ["meet me at noon", "one two buckle my shoe", "look at example.com", "polka dot dress",
                                  "", "a@b.example is plain", "one " * 50000, "1" * 200000, "(at " * 50000])
def test_nothing_disguised(text):
    assert personal_data.disguised_spans(text, personal_data.plain_spans(text)) == []


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # All identifiers are made up for the test.
    text = "jo@mail.example, 10.0.0.1, al at mail dot example"
    spark.createDataFrame([(1, text), (2, None), (3, "")], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.find_personal_data(spark, str(tmp_path)).collect()}
    plain, none = "email:0:15,ip:17:25", hashlib.sha256(b"").hexdigest()
    assert rows[1][1:] == (1, 1, 0, 0, hashlib.sha256(plain.encode()).hexdigest(), f"{plain},email:27:49", 1)
    assert rows[2][1:] == rows[3][1:] == (0, 0, 0, 0, none, "", 0)


def test_quality_on_held_out_documents(spark):
    random.seed(4)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 9))) for _ in range(500)]
    good = lambda: " ".join(random.choices(words, k=60)).capitalize() + "."
    bad = lambda: random.choice([" ".join([random.choice(words)] * 60), good().upper().replace(" ", "!! ")])
    rows = [(i, bad() if i % 4 == 0 else good(), int(i % 4 > 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (None, "x")], DOCS)
    got = {r.doc_id: r for r in quality.quality_scores(docs, labels).collect()}
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got.values())
    held = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {i for i, r in got.items() if r.held_out and i is not None and i < 600} == set(held)
    assert sum(got[i].predicted == rows[i][2] for i in held) > 0.95 * len(held)
    constant = quality.quality_scores(docs, labels.where("quality = 1")).collect()
    assert len({r.score for r in constant}) == 1


def test_rows_without_id_are_dropped_one_by_one(spark):
    good, bad = "A plain sentence about the weather, and one more about rain.", "$$$ ### 000 $$$ ### 111 @@@ !!! " * 3
    rows = [(i, f"{good} {i}" if i % 2 else f"{bad} {i}") for i in range(200)]
    rows += [(None, f"{good} 33"), (None, f"{bad} 44"), (1, f"{bad} 44")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, quality int")
    want = sorted((str(i), text) for i, text in rows if text.startswith(good))
    assert sorted((str(r.doc_id), r.text) for r in quality.drop_rejected(docs, labels).collect()) == want
    items = spark.createDataFrame([(1, "000")], "item_id bigint, text string")
    assert sorted((str(r.doc_id), r.text) for r in decontamination.drop_contaminated(docs, items).collect()) == want


def test_words_are_encoded_as_the_whole_text():
    encode = packing.encoder(packing.tokenizer_path())
    random.seed(5)
    parts = [" ", "\n", "\t", " ", "a", "B", "é", "1", ".", "'s", "!", "ñ", " the", "x1", "'", "  ", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 12)))
        assert encode(text) == encode.encode(text), text


@pytest.mark.parametrize("capacity", [10, 50, 2048])
def test_patterns_use_all_pieces_and_little_more_room(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 3000)
    used, sequences = Counter(), 0
    for pattern, times in packing.best_two_fit(Counter(lengths.tolist()), capacity):
        assert sum(pattern) <= capacity
        used.update({n: times * k for n, k in Counter(pattern).items()})
        sequences += times
    assert used == Counter(lengths.tolist()) and sequences <= 1.02 * lengths.sum() / capacity + 1


def test_packing(spark):
    path, rows = packing.tokenizer_path(), [(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "three"),
                                            (4, "word " * 700), (5, "a b  c " * 40)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "7 AS length", "8 AS task").repartition(3)
    got = packing.pack(docs, path, 64, keep_ids=True).collect()
    encode, pieces, places = packing.encoder(path), defaultdict(list), defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(r.ids)}I", *r.ids))
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= 64
    ids = np.frombuffer(encode("word " * 700), "<u4").tolist() + [0]
    assert sum((p[2] for p in sorted(pieces[4])), []) == ids
    assert [len(p[2]) for p in sorted(pieces[4])][1:] == [64] * (len(pieces[4]) - 1)
    assert len(pieces[3]) == 2 and pieces[1] == pieces[2] == [(0, 0, [0])]
    whole = packing.sequences(docs, path, 64).collect()
    assert Counter(i for r in whole for i in r.ids) == Counter(i for r in got for i in r.ids)


def test_license_texts_are_found_despite_their_form(spark):
    known = licenses.known_licenses(spark)
    mit = next(r.text for r in known.collect() if r.license_id == "MIT" and len(r.text) > 100)
    other = "Copyright 2020 Somebody\n" + re.sub(r"\s+", " \n", mit.split("\n", 3)[3]).upper().replace("SUBLICENSE", "sub-licence")
    docs = spark.createDataFrame([(1, "MIT LICENCE\n\n" + other), (2, "A text.\nreleased under the mit licence\nMore."),
                                  (3, None), (4, ""), (5, "!!"), (6, "All rights reserved."), (7, mit + " Not.")], DOCS)
    got = {r.doc_id: (r.license_id, r.notices) for r in licenses.scan_licenses(docs, known).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"])} | {i: (None, []) for i in range(3, 8)}


def test_whole_licenses_and_their_notices_are_found(spark):
    known = licenses.known_licenses(spark)
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    texts = {r.license_id: r.text for r in known.collect() if len(r.text) > 2000}
    notice = ("# Copyright 2020 Somebody\n#\n# This program is free software: you can redistribute it and/or modify\n"
              "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, "
              "either version 3 of the License, or\n# (at your option) any later version.\n#\nimport os\n")
    rows = [(i, re.sub(r"[ \t]+", "  ", texts[name])) for i, name in enumerate(names)] + [(99, notice)]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, DOCS), known).collect()}
    assert [got[i].license_id for i in range(len(names))] == names
    assert (got[99].license_id, got[99].notices) == (None, ["GPL-3.0"])


def test_decontamination(spark):
    random.seed(6)
    vocabulary = ["the", "of", "a1", "é", "x", "und", "y9"]
    word = lambda k: " ".join(random.choices(vocabulary, k=k))
    items = [(1, word(25)), (2, word(12)), (2, word(11)), (3, "x é"), (4, "y9"), (5, None), (6, "--"), (None, word(10)), (10, word(10))]
    docs = [(i, ", ".join([word(random.randint(0, 30)), random.choice(items)[1] or "", word(5)]).upper()
             .replace("É", "é")) for i in range(80)] + [(90, None), (91, ""), (None, items[0][1])]
    tokens = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in items:
        found = tokens(text)
        for k in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[k:k + 10])].add(item)
    want = {}
    for i, text in docs:
        found, hit, named = tokens(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    named |= owners
        want[i] = (len(found), len(hit), sorted(str(o) for o in named if o is not None), bool(hit))
    df = spark.createDataFrame(docs, DOCS).selectExpr("*", "1 AS words", "2 AS hash", "3 AS item_id")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.contaminated(df, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got} == want
    assert all(r.n_hit == 0 for r in decontamination.contaminated(df, benchmark.limit(0)).collect())


def test_url_lists(spark):
    entries = spark.createDataFrame([
        ("bad.example", "spam", date(2024, 1, 10), True), ("bad.example", "spam", date(2024, 2, 1), False),
        ("bad.example", "spam", date(2024, 3, 1), True), ("ok.example/ads", "ads", date(2024, 1, 1), True),
        (None, "spam", date(2024, 1, 1), True)], "pattern string, category string, day date, listed boolean")
    seen = [(1, "http://www.Bad.example:80/x?y=1", 9, 1, False), (2, "https://bad.example/", 10, 1, True),
            (3, "https://u@a.bad.example/#f", 31, 1, True), (4, "http://bad.example", 1, 2, False),
            (5, "http://bad.example", 1, 3, True), (6, "http://notbad.example/", 5, 3, False),
            (7, "http://ok.example/ads/1", 5, 3, True), (8, "http://ok.example/adsense", 5, 3, False), (9, None, 5, 3, False)]
    captures = spark.createDataFrame([(i, url, datetime(2024, month, day, 23)) for i, url, day, month, _ in seen]
                                     + [(10, "http://bad.example", None)], "page_id bigint, url string, fetched_at timestamp")
    got = {r.page_id: r.blocked for r in url_lists.listed_captures(captures, entries).collect()}
    assert got == {i: blocked for i, _, _, _, blocked in seen} | {10: False}


def test_listed_paths_may_end_in_slashes(spark):
    patterns = ["a.example/dir/", "b.example/", "c.example/x/y//"]
    entries = spark.createDataFrame([(p, "spam", date(2024, 1, 1), True) for p in patterns],
                                    "pattern string, category string, day date, listed boolean")
    seen = {"http://a.example/dir/page": True, "http://a.example/dir/": True, "http://a.example/dir?q": True,
            "http://a.example/directory": False, "http://a.example/": False, "http://b.example/any/page": True,
            "http://b.example": True, "http://www.b.example/": False, "http://c.example/x/y/z/": True,
            "http://c.example/x/": False}
    captures = spark.createDataFrame([(i, url, datetime(2024, 5, 1)) for i, url in enumerate(seen)],
                                     "page_id bigint, url string, fetched_at timestamp")
    assert {r.url: r.blocked for r in url_lists.listed_captures(captures, entries).collect()} == seen


def test_archives_round_trip(spark):
    long, other = "<p>é</p>" * 200, "x" * 1000
    rows = [(1, "http://a/ b", long), (5, "http://a/c", long), (3, None, long), (2, "http://d", "short"), (4, "http://e", "short"),
            (6, "http://f\r\ng", None), (7, "http://g", other), (8, "http://h", "a\r\n\r\nb"), (None, "http://i", other)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS sha1").repartition(3)
    packages = archives.write_packages(pages, output_folder(spark, "test"))
    got = {r.page_id: r for r in archives.read_packages(packages).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        data, r = (html or "").encode(), got[page_id]
        original = {long: 5, other: 7}.get(html, page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if original == page_id else ("revisit", original))
        assert r.payload is None if r.refers_to else bytes(r.payload) == data
    assert archives.read_packages(archives.write_packages(pages.limit(0), output_folder(spark, "test"))).collect() == []


def test_directory_with_wide_offsets(tmp_path):
    path = tmp_path / "wide.zip"
    with zipfile.ZipFile(path, "w") as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("b", b"second")
    data = path.read_bytes()
    found = archives.stored_members(lambda at, n: data[at:at + n], len(data))
    assert {name: data[at:at + n] for name, (at, n) in found.items()} == {"a": b"first", "b": b"second"}
    # The same directory with a member's place and the directory's own in ZIP64 records.
    start = data.index(b"PK\x01\x02")
    entry = bytearray(data[start:data.index(b"PK\x01\x02", start + 4)])
    size = len(entry) + 12
    entry[42:46], entry[30:32] = b"\xff" * 4, struct.pack("<H", 12)
    entry += struct.pack("<2HQ", 1, 8, 0)
    end = b"PK\x06\x06" + struct.pack("<Q2H2L4Q", 44, 45, 45, 0, 0, 1, 1, size, start)
    tail = b"PK\x06\x07" + struct.pack("<LQL", 0, start + size, 1) + b"PK\x05\x06" + b"\xff" * 16 + b"\0\0"
    data = data[:start] + bytes(entry) + end + tail
    assert set(archives.stored_members(lambda at, n: data[at:at + n], len(data))) == {"a"}


def test_pipeline(spark, data_root):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "exact_dedup", "near_dedup", "decontamination", "packing"]
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).schema == documents.schema
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()


def test_tokenizer_files_are_named_by_the_environment():
    assert packing.tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
