"""Secrets in texts, in plain sight or under layers of encoding, with spans in the source text.

Every text is the first entry of a worklist.  A layer is searched as it
stands; then its escapes are undone and its base64 words decoded and
decompressed, and each result is a layer to search and unwrap in turn, until
nothing new comes up.  A layer seen before at the same place ends the chain,
so data that unpacks to itself does no harm.  Layers know how their characters
map to those of the layer around them, and so to the source.
"""

from __future__ import annotations

import bz2
import lzma
import re
import zlib
from base64 import urlsafe_b64decode
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ["assign", "access", "hex"]
#: Longest output of a compressed layer; what would be longer stays packed and is counted as unread.
LAYER_BYTES = 64 << 20

NAMES = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"]
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\x([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}"
                    r"|\\U([0-9A-Fa-f]{8})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
LONGEST_ESCAPE = 10
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")


def marked(characters: str) -> bytes:
    """A translation table that turns the given characters into x and all other bytes into spaces."""
    return bytes(b"x"[0] if chr(b) in characters else b" "[0] for b in range(256))


HEX_MARKS = marked("0123456789abcdef")
BASE64_MARKS = marked("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")


def plain_secrets(text: str, data: bytes) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of secrets written plainly in a text, of which ``data`` is the UTF-8 form.

    Quick looks at the bytes spare most texts the slower patterns.
    """
    found = []
    low = data.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if b"AKIA" in data:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if b"x" * 24 in data.translate(HEX_MARKS):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


class Layer(NamedTuple):
    """A text, the encodings around it, and how to find a span of it in the source text."""

    text: str
    path: str
    source: Callable[[int, int], tuple[int, int]]


def unescaped(text: str) -> tuple[str, list[int]]:
    """The text without URL, Unicode and character escapes, and where each of its characters ends in ``text``.

    It is read from the right, so that an escape made of escapes is complete
    when its first character comes: any depth takes one pass.
    """
    chars: list[str] = []
    ends: list[int] = []
    for at in range(len(text) - 1, -1, -1):
        char, end = text[at], at + 1
        while char in "%\\&" and (m := ESCAPE.match(char + "".join(chars[:-LONGEST_ESCAPE:-1]))):
            code = int(m[m.lastindex], 10 if m.lastindex == 7 else 16)
            if code > 0x10FFFF or 0xD800 <= code < 0xE000:
                break
            char, end = chr(code), ends[1 - len(m[0])]
            del chars[1 - len(m[0]):], ends[1 - len(m[0]):]
        chars.append(char)
        ends.append(end)
    return "".join(reversed(chars)), ends[::-1]


def decompressed(data: bytes) -> tuple[bytes, str, bool]:
    """``data`` without layers of compression, their names, and whether one is left as it would be too long."""
    seen, path = set(), ""
    while data not in seen:
        seen.add(data)
        if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0:
            name, opened = ("gzip" if data[0] == 0x1F else "zlib"), zlib.decompressobj(wbits=47)
        elif data[:3] == b"BZh":
            name, opened = "bzip2", bz2.BZ2Decompressor()
        elif data[:6] == b"\xfd7zXZ\0":
            name, opened = "xz", lzma.LZMADecompressor()
        else:
            break
        try:
            out = opened.decompress(data, LAYER_BYTES + 1)
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            break
        if len(out) > LAYER_BYTES:
            return data, path, True
        data, path = out, f"{path}/{name}"
    return data, path, False


def opened_words(layer: Layer) -> Iterator[Layer | None]:
    """The base64 words of a layer that hold text, packed or not; None for one that would be too long."""
    for m in BASE64.finditer(layer.text):
        word = m[0].rstrip("=")
        if len(word) % 4 == 1:
            continue
        packed = urlsafe_b64decode(word.replace("+", "-").replace("/", "_") + "=" * (-len(word) % 4))
        data, path, too_long = decompressed(packed)
        if too_long:
            yield None
            continue
        try:
            text = data.decode()
        except UnicodeDecodeError:
            continue
        if not text or not path and not text.translate(SPACES).isprintable():
            continue

        def source(start: int, end: int, m=m, text=text, path=path) -> tuple[int, int]:
            if path:  # a compressed word holds its text as a whole
                return layer.source(m.start(), m.end())
            first, last = len(text[:start].encode()), len(text[:end].encode())
            return layer.source(m.start() + first * 4 // 3, m.start() - last * 4 // -3)

        yield Layer(text, f"{layer.path}/base64{path}", source)


SPACES = str.maketrans("\t\n\r\f\v", "     ")


def find_in_text(text: str) -> tuple[list[dict], int]:
    """Spans of all secrets of a text, and the number of layers that stay unread."""
    found = []
    seen, work, unread = set(), [Layer(text, "", lambda start, end: (start, end))], 0
    while work:
        layer = work.pop()
        key = (layer.source(0, len(layer.text)), layer.text)
        if key in seen:
            continue
        seen.add(key)
        data = layer.text.encode()
        for start, kind, end in plain_secrets(layer.text, data):
            start, end = layer.source(start, end)
            found.append((kind, start, -end, layer.path.lstrip("/")))
        if b"x" * 16 in data.translate(BASE64_MARKS):
            for inner in opened_words(layer):
                if inner is None:
                    unread += 1
                else:
                    work.append(inner)
        if ESCAPE.search(layer.text):
            clear, ends = unescaped(layer.text)

            def source(start: int, end: int, layer=layer, ends=ends) -> tuple[int, int]:
                return layer.source(ends[start - 1] if start else 0, ends[end - 1] if end else 0)

            work.append(Layer(clear, f"{layer.path}/escaped", source))
    kept, last = [], (-1, 0)
    for kind, start, end, path in sorted(found):  # of each kind, spans come before those within them
        if not path or (kind, -end) > last:
            kept.append((start, kind, -end, path))
            last = max(last, (kind, -end))
    return [{"start": s, "kind": KINDS[k], "end": e, "layers": path} for s, k, e, path in sorted(kept)], unread


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, spans and unread for every row of ``docs`` (doc_id, text).

    A span has start and end (characters, end exclusive), kind (assign: a
    value given to a password, token or key; access: an access key id; hex: a
    long hexadecimal number) and layers: the encodings around it from the
    outside in, such as ``escaped/base64/gzip``, empty for a plain secret.
    Spans are sorted by start, then kind in that order.  An encoded one that
    lies within another of its kind is left out.  ``unread`` counts
    compressed layers of more than ``LAYER_BYTES``.  Null and empty texts have
    no secrets.  Repeated rows are searched each; other columns are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("layers", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, unread = zip(*(find_in_text(t.as_py() or "") for t in batch["text"])) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(spans, pa.list_(span)), pa.array(unread, pa.int64())],
                names=["doc_id", "spans", "unread"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {ids}, spans array<struct<start: bigint, kind: string, end: bigint, layers: string>>, "
              "unread bigint")
