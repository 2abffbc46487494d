"""Finding and masking personal data, disguised or not, with offsets into the original text.

Plain e-mail addresses, IP addresses, card and phone numbers are found first.
Then a transducer rewrites look-alike letters, foreign digits, spelled digits
and "at" and "dot" disguises, remembering where each piece came from; the same
patterns run over the rewritten text, and what only they show there is mapped
back to characters of the original.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.parts import small_batches

KINDS = ("email", "ip", "card", "phone")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
# A run of digits or blanks is tried from its start alone, so very long runs take no longer than other text.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SPELLED = {w: str(n) for n, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT_WORD = "|".join(_SPELLED)
# Cyrillic and Greek letters that look like Latin ones.
_LOOK_ALIKES = dict(zip("аеорсухіјѕԁһкмтвнАЕОРСУХІЈЅКМТВНοαινρυχτκΟΑΙΝΡΥΧΤΚΕΒΗΜΖ", "aeopcyxijsdhkmtbhAEOPCYXIJSKMTBHoaivpuxtkOAINPYXTKEBHMZ"))
_FOREIGN = re.compile("[" + "".join(_LOOK_ALIKES) + "­​-‍⁠﻿！-～٠-٩۰-۹०-९]")
_BLANKS = r"(?<!\s)\s++"
_OPEN, _CLOSE = rf"(?:{_BLANKS})?[\[({{<]\s*", r"\s*[\])}>]\s*"
_DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}at{_CLOSE}|{_BLANKS}at\s+(?=[a-z0-9-]+(?:{_OPEN}|\s+)dot\b))"
    rf"|(?P<dot>{_OPEN}dot{_CLOSE}|{_BLANKS}dot\s+)"
    rf"|\bplus\s+(?=[0-9]|(?:{_DIGIT_WORD})\b)"
    rf"|\b(?P<digit>{_DIGIT_WORD})\b|(?P<foreign>{_FOREIGN.pattern})",
    re.IGNORECASE,
)
# One of these stands in every disguise other than a foreign character.
_HINT = re.compile(rf"\b(?:dot|plus|{_DIGIT_WORD})\b|[\[({{<]\s*at\b", re.IGNORECASE)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        # A match starts at the first fitting character before the sign that no earlier match holds.
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _EMAIL.match(text, start)):
            yield start, (end := m.end())
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Undisguised personal data, by kind as in ``KINDS`` and then by start; ends are exclusive."""
    found = [("email", a, b) for a, b in _emails(text)]
    ips = (m for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split(".")))
    found += [("ip", *m.span()) for m in ips]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[^0-9]", "", m.group())
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append(("phone", *m.span()))
    return found


def _rewritten(m: re.Match) -> str:
    if m["at"]:
        return "@"
    if m["dot"]:
        return "."
    if m["digit"]:
        return _SPELLED[m["digit"].lower()]
    if c := m["foreign"]:
        digit = unicodedata.digit(c, None)
        return str(digit) if digit is not None else _LOOK_ALIKES.get(c) or (chr(ord(c) - 0xFEE0) if c >= "！" and c != "﻿" else "")
    return "+"


def normalised(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text without disguises, and its pieces ``(place in it, source start, source end, changed)``."""
    out, pieces, at, size = [], [], 0, 0
    for m in _DISGUISE.finditer(text):
        for part, a, b, changed in ((text[at : m.start()], at, m.start(), False), (_rewritten(m), *m.span(), True)):
            if part:
                pieces.append((size, a, b, changed))
                out.append(part)
                size += len(part)
        at = m.end()
    if at < len(text):
        pieces.append((size, at, len(text), False))
    return "".join([*out, text[at:]]), pieces


def personal_spans(text: str) -> list[Span]:
    """Plain spans, and disguised ones that no plain one holds whole; by kind, then by start.

    A plain span can be a fragment of an identifier that is disguised in part;
    then both are there, and the disguised one covers the identifier.
    """
    plain = plain_spans(text)
    spans = [Span(*s, False) for s in plain]
    if _HINT.search(text) or not text.isascii() and _FOREIGN.search(text):
        clear, pieces = normalised(text)
        places = [p[0] for p in pieces]
        for kind, a, b in plain_spans(clear):
            first, last = bisect_right(places, a) - 1, bisect_right(places, b - 1) - 1
            if not any(p[3] for p in pieces[first : last + 1]):
                continue
            at, start, _, changed = pieces[first]
            start += 0 if changed else a - at
            at, piece_start, end, changed = pieces[last]
            end = end if changed else piece_start + b - at
            if not any(s <= start and end <= e for _, s, e in plain):
                spans.append(Span(kind, start, end, True))
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def masked(text: str) -> str:
    """The text with each span replaced by its kind in brackets, such as ``[EMAIL]``."""
    out, at = [], 0
    for s in sorted(personal_spans(text), key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at : s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(doc_id, found)`` for each document, with its spans as structs.

    A span has ``kind``, ``start`` and ``end`` in code points (end exclusive)
    and ``disguised``.  A NULL text counts as empty and has none; the search
    takes time in proportion to a text's length.  Repeated
    rows and NULL ids are kept, other columns are not read, and an empty table
    gives no rows.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            found = [[s._asdict() for s in personal_spans(t or "")] for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.list_(span))], ["doc_id", "found"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, found array<struct<kind string, start long, end long, disguised boolean>>"
    )


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind; a NULL text stays NULL."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            texts = pa.array([t and masked(t) for t in b.column(at).to_pylist()], b.schema.field(at).type)
            yield b.set_column(at, b.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)
