"""Personal identifiers in text, also where they are disguised.

Email addresses, IPv4 addresses, card numbers and phone numbers are found in
the text as it stands.  Then the text passes two transducers: one replaces
look-alike characters one for one, the other rewrites spelled digits, disguised
``@`` and ``.`` and invisible characters.  The second keeps the source span of
everything that it writes, so what is found in the rewritten text maps back to
the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
_LOOK_ALIKE = dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјорсухԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧονі", "ABESIJKMHOPCTYXaesijopcyxdABEZHIKMNOPTYXovi", strict=True))
# Blocks whose characters stand for plain ones: full-width forms, mathematical and enclosed signs, other scripts' digits.
_FORMS = re.compile("[Ͱ-ԯ٠-٩۰-۹०-९⁰-ₜ①-⓿﹐-﹫！-～\U0001d400-\U0001d7ff]")


class _Plain(dict):
    """For ``str.translate``: each character's plain form, worked out when first met."""

    def __missing__(self, code: int) -> int:
        c = chr(code)
        plain = _LOOK_ALIKE.get(c, c)
        if plain == c and _FORMS.match(c):
            digit = unicodedata.digit(c, None)
            form = str(digit) if digit is not None else unicodedata.normalize("NFKC", c)
            plain = form if len(form) == 1 and form.isascii() else c
        self[code] = ord(plain)
        return self[code]


_PLAIN = _Plain()

_DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "|".join(_DIGIT_WORDS)
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,2}", r"\s{0,2}[\])}>]\s{0,3}"
_DOT = rf"{_OPEN}(?:dot|\.){_CLOSE}|\s{{1,3}}dot\s{{1,3}}"
_DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}(?:at|@){_CLOSE}|\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}(?:{_DOT}|\.)[a-z0-9]))"
    rf"|(?P<dot>{_DOT})"
    rf"|(?P<plus>\bplus\s{{1,3}}(?=[0-9]|(?:{_WORD})\b))"
    rf"|\b(?P<digit>{_WORD})\b(?:[ -]{{1,2}}(?=(?:{_WORD})\b))?"
    r"|(?P<none>[­​-‏⁠﻿]+)", re.IGNORECASE)

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str) -> list[Span]:
    """Identifiers of ``text`` as it stands: leftmost, without overlap by kind."""
    found: list[Span] = []
    if "@" in text:
        done = 0
        for m in _HOST.finditer(text):
            start = m.start()
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                done = m.end()
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _rewrite(text: str) -> tuple[str, list[int], list[tuple[int, int, bool]]]:
    """The text without disguises; where each piece of it begins, and the
    source span of the piece and whether it was copied."""
    parts, begins, sources, size, done = [], [], [], 0, 0

    def add(part: str, start: int, end: int, copied: bool) -> None:
        nonlocal size
        if part:
            parts.append(part)
            begins.append(size)
            sources.append((start, end, copied))
            size += len(part)

    for m in _DISGUISE.finditer(text):
        add(text[done : m.start()], done, m.start(), True)
        kind = m.lastgroup
        out = {"at": "@", "dot": ".", "plus": "+", "none": ""}.get(kind)
        add(_DIGIT_WORDS[m["digit"].lower()] if out is None else out, m.start(), m.end("digit") if out is None else m.end(), False)
        done = m.end()
    add(text[done:], done, len(text), True)
    return "".join(parts), begins, sources


def find_disguised(text: str, known: list[Span]) -> list[Span]:
    """Further identifiers, found after rewriting; none lies within a known one."""
    plain = text.translate(_PLAIN) if not text.isascii() and (_FORMS.search(text)) else text
    rewritten, begins, sources = _rewrite(plain)
    if rewritten == text:
        return []

    def source(at: int, end: bool) -> int:
        k = bisect_right(begins, at) - 1
        start, stop, copied = sources[k]
        return start + at - begins[k] + end if copied else stop if end else start

    # By start of the known ones: how far those up to there reach.
    starts, reach = [s for s, _, _ in known], list(accumulate((e for _, _, e in known), max))
    found = []
    for start, kind, end in find_spans(rewritten):
        start, end = source(start, False), source(end - 1, True)
        before = bisect_right(starts, start)
        if not before or reach[before - 1] < end:
            found.append((start, kind, end))
    return found


def find_all(text: str | None) -> list[tuple[int, int, int, bool]]:
    """Identifiers as (start, kind's place in KINDS, end, disguised), sorted."""
    text = text or ""
    known = find_spans(text)
    return sorted([(*s, False) for s in known] + [(*s, True) for s in find_disguised(text, known)])


def mask(text: str | None) -> str | None:
    """``text`` with each identifier replaced by its kind, as in ``[email]``; one
    that begins inside another goes with it."""
    parts, done = [], 0
    for start, kind, end, _ in find_all(text):
        if start >= done:
            parts += text[done:start], f"[{KINDS[kind]}]"
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``identifiers`` after the others: an array of
    (kind, start, end, disguised), by start, then kind.

    Positions count code points; end is exclusive.  A null text has an empty
    array.  Texts are read whole, and rows are neither merged nor dropped.  A
    column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("identifiers")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for s, k, e, d in find_all(text.as_py())]
                     for text in batch.column("document").field("text")]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(found, _SPANS)], ["document", "identifiers"])

    document = rows.schema["document"].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    return rows.mapInArrow(find, f"document {document}, identifiers {spans}").select("document.*", "identifiers")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier in ``text`` replaced by its kind, as in
    ``[email]``; ``n_chars``, if there, is brought in line where the text changed.

    Null and empty texts stay as they are, and so do all other columns.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([mask(text.as_py()) for text in batch.column("document").field("text")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("document"), texts], ["document", "masked"])

    out = rows.mapInArrow(replace, f"document {rows.schema['document'].dataType.simpleString()}, masked string")
    column = lambda c: F.col("document").getField(c)
    new = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        same = F.col("masked").eqNullSafe(column("text"))
        new["n_chars"] = F.when(same, column("n_chars")).otherwise(F.length("masked").cast(docs.schema["n_chars"].dataType))
    return out.select(*[new.get(c, column(c)).alias(c) for c in docs.columns])


def identifier_report(docs: DataFrame) -> DataFrame:
    """doc_id, the number of identifiers of each kind that stand undisguised, a
    SHA-256 digest of their positions, and the positions of all identifiers."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("identifiers", lambda s: ~s["disguised"])
    of_kind = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_identifiers(docs.select("doc_id", "text")).select(
        "doc_id", *map(of_kind, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("identifiers")).alias("spans"))


def identifier_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers in all ``documents``."""
    return identifier_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
