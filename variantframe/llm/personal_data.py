"""Personal data in plain and disguised form, with spans in the source text.

A text is searched as it stands, and once more after a transducer has undone
common disguises: look-alike letters and digits, spelled digits, and "at" and
"dot" for their signs.  The transducer records which source characters each
piece of its output stands for, so what is found there is reported where it
stands in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from variantframe.llm.look_alikes import LETTERS

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, number of the kind, end

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Digits are taken from the start of their run only, and runs as a whole: long runs take linear time.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether a number ends in its Luhn check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, leftmost first and not overlapping within a kind."""
    found, free = [], 0
    for m in DOMAIN.finditer(text):
        name = text[free:m.start()]
        free = m.start() + 1
        if size := len(name) - len(name.rstrip(LOCAL)):
            found.append((m.start() - size, 0, m.end()))
            free = m.end()
    for m in ADDRESS.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


#: Letters that look like Latin ones, each with the letter it stands for.
LOOK_ALIKE = {ord(c): letter for letter, others in LETTERS.items() for c in others}
#: Characters that Unicode calls equivalent to one of ASCII, and digits of any script, stand for that.
LOOK_ALIKE |= {c: plain for c in range(0x80, 0x1FBFA)
               if len(plain := unicodedata.normalize("NFKC", chr(c))) == 1 and plain.isascii()}
LOOK_ALIKE |= {c: str(unicodedata.digit(chr(c))) for c in range(0x660, 0x1FBFA) if unicodedata.category(chr(c)) == "Nd"}
#: Characters that take no room on the page; they may stand inside an identifier.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
FOREIGN = frozenset(map(chr, LOOK_ALIKE)) | set(INVISIBLE)

NUMBERS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
NUMBER = rf"(?:{'|'.join(NUMBERS)})"
AT, DOT = (rf"\s{{0,3}}[\[({{<]\s?{word}\s?[\])}}>]\s{{0,3}}" for word in ("at", "dot"))
DISGUISE = re.compile(
    rf"(?P<at>{AT}|(?<=[\w.+-])\s+at\s+(?=[a-z0-9-]+(?:\.[a-z0-9-]+)*+(?:{DOT}|\s+dot\s+)[a-z0-9]))"
    rf"|(?P<dot>{DOT}|(?<=\w)\s+dot\s+(?=\w))"
    rf"|(?P<plus>\bplus\s+(?={NUMBER}\b|[0-9]))"
    rf"|(?P<nothing>[{INVISIBLE}]+)"
    rf"|\b(?P<number>{NUMBER})(?:[\s-]+(?={NUMBER}\b)|\b)", re.IGNORECASE)
SIGNS = {"at": "@", "dot": ".", "plus": "+", "nothing": ""}
BRACKETED = re.compile(r"[\[({<]\s?at\s?[\])}>]")
SPELLED = re.compile(rf"\b{NUMBER}\b")
PLUS = re.compile(r"\bplus\s+[0-9]")


def may_be_disguised(text: str) -> bool:
    """A quick look at whether there is anything to undo."""
    low = text.lower()
    return ("dot" in low or bool(BRACKETED.search(low)) or not text.isascii() and not FOREIGN.isdisjoint(text)
            or "plus" in low and bool(PLUS.search(low)) or bool(SPELLED.search(low)))


def undisguised(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text without disguises, and its pieces: (start in it, start and end in the source, copied)."""
    text = text.translate(LOOK_ALIKE)  # one character for one
    out, pieces, size, done = [], [], 0, 0
    for m in DISGUISE.finditer(text):
        sign = SIGNS[m.lastgroup] if m.lastgroup in SIGNS else str(NUMBERS.index(m["number"].lower()))
        pieces += [(size, done, m.start(), True), (size + m.start() - done, m.start(), m.end(), False)]
        out += [text[done:m.start()], sign]
        size, done = size + m.start() - done + len(sign), m.end()
    return "".join([*out, text[done:]]), [*pieces, (size, done, len(text), True)]


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show once disguises are undone, as spans of the source.

    One that lies within a plain one of its kind is left out; one that goes beyond it is not.
    """
    if not may_be_disguised(text):
        return []
    clear, pieces = undisguised(text)
    found = []
    for start, kind, end in plain_spans(clear):
        at, a, b, copied = pieces[bisect_right(pieces, start, key=lambda p: p[0]) - 1]
        first = a + start - at if copied else a
        at, a, b, copied = pieces[bisect_right(pieces, end - 1, key=lambda p: p[0]) - 1]
        last = a + end - at if copied else b
        while text[last - 1].isspace():
            last -= 1
        if clear[start:end] != text[first:last] and not any(
                k == kind and s <= first and last <= e for s, k, e in plain):
            found.append((first, kind, last))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every row of ``docs`` (doc_id, text).

    A span has start and end (characters, end exclusive), kind (email, ip,
    card or phone) and disguised; spans are sorted by start, then kind in that
    order.  Null and empty texts have none.  Repeated rows are searched each;
    other columns are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def spans(text: str) -> list[dict]:
        plain = plain_spans(text)
        both = sorted([(*s, False) for s in plain] + [(*s, True) for s in disguised_spans(text, plain)])
        return [{"start": s, "kind": KINDS[k], "end": e, "disguised": d} for s, k, e, d in both]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([spans(t.as_py() or "") for t in batch["text"]], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], names=["doc_id", "spans"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {ids}, spans array<struct<start: bigint, kind: string, end: bigint, disguised: boolean>>")
