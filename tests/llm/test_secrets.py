"""Secrets under layers of encoding.  All passwords, tokens and keys here are made up for the test."""

import base64
import gzip
import re
import zlib
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from variantframe.llm import secrets
from variantframe.llm.secrets import find_in_text, find_secrets, unescaped


def b64(text, pack=lambda data: data):
    return base64.b64encode(pack(text.encode())).decode()


def found(text):
    return [(s["kind"], text[s["start"]:s["end"]], s["layers"]) for s in find_in_text(text)[0]]


def plain_by_definition(text):
    """Spans by the plain patterns alone, without quick looks."""
    assign = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                        r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(s, secrets.KINDS[k], e) for s, k, e in sorted(spans)]


PARTS = ["password", "Token", "API_key", "apikey", "ſecret", "secret", "passwd", "=", ": ", " ", "'", '"', "abc", "x1+/_.",
         "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "e", "é", "\n", "%", "\\u"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_plain_secrets_are_those_of_the_patterns(text):
    assert [(s["start"], s["kind"], s["end"]) for s in find_in_text(text)[0] if not s["layers"]] == plain_by_definition(text)


@pytest.mark.parametrize("text, secret, layers", [
    ("see password%3D%22hunter2222%22 there", "password%3D%22hunter2222", "escaped"),
    ("see password%25253Dhunter2222", "password%25253Dhunter2222", "escaped"),
    (r"password: hunt\x65r22", r"password: hunt\x65r22", "escaped"),
    ("&#115;ecret=hunter2", "&#115;ecret=hunter2", "escaped"),
])
def test_escaped_secrets_are_reported_where_they_stand(text, secret, layers):
    assert found(text) == [("assign", secret, layers)]


def test_nested_layers():
    inner = b64("the password=hunter2222 is here")
    for text, layers in ((inner, "base64"), (b64(f"again {inner} end"), "base64/base64"),
                         (b64(f"again {inner} end", gzip.compress), "base64/gzip/base64"),
                         (b64(inner, lambda d: zlib.compress(gzip.compress(d))), "base64/zlib/gzip/base64")):
        (kind, span, path), = found(f"Basic {text} is all")
        assert (kind, path) == ("assign", layers) and span.rstrip("=") in text
        (kind, span, path), = found(f"Basic {quote(text, safe='')} is all")
        assert kind == "assign" and path.endswith(layers)
    start, end = (find_in_text(inner)[0][0][k] for k in ("start", "end"))
    assert start == 5 and base64.b64decode("A" + inner[start:end] + "A" * (-(end - start + 1) % 4))  # within the word


def test_deep_escapes_take_one_pass():
    assert unescaped("%4" + "%3" * 100_000 + "%31") == ("A", [200_005])
    assert unescaped("%" + "25" * 100_000 + "41") == ("A", [200_003])
    assert unescaped("%zz \\ud800 &#9999999; \\")[0] == "%zz \\ud800 &#9999999; \\"


def test_layers_beyond_the_bound_are_counted(monkeypatch):
    monkeypatch.setattr(secrets, "LAYER_BYTES", 1000)
    assert find_in_text(b64("password=hunter2222 " * 400, zlib.compress)) == ([], 1)


def test_tables_of_all_kinds(spark):
    rows = [(1, None), (2, ""), (None, "token=abcdef1"), (3, "token=abcdef1"), (3, "token=abcdef1"), (4, "word " * 300_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    counts = sorted((r.doc_id or 0, len(r.spans), r.unread) for r in find_secrets(docs).collect())
    assert counts == [(0, 1, 0), (1, 0, 0), (2, 0, 0), (3, 1, 0), (3, 1, 0), (4, 0, 0)]
    assert find_secrets(docs.where("false")).count() == 0
