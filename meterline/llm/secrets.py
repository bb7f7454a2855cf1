"""Passwords, access keys and tokens in text.

One pass of an Aho-Corasick automaton looks for the words and prefixes that
secrets come with.  Regular expressions run only where it found something, each
anchored at its hit.  Kinds of key that carry a checksum are reported only if it
is right, so made-up examples and cut keys don't count.

Long hexadecimal runs have no keyword.  The automaton reads a copy of the text in
which every hexadecimal digit is the same character, and there they have one.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Told by their form alone.
PLAIN_KINDS = ("assign", "access", "hex")
# Told by their form and an embedded checksum.
CHECKED_KINDS = ("github", "npm", "bip32", "age")
KINDS = PLAIN_KINDS + CHECKED_KINDS

_LEAST_VALUE, _LEAST_ACCESS, _LEAST_HEX = 6, 20, 24

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

_KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "hex": ["0" * _LEAST_HEX],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
    "bip32": ["xprv"],
    "age": ["age-secret-key-1"],
}
_PATTERNS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""),
    "access": re.compile(r"AKIA[A-Z0-9]++"),
    "hex": re.compile(r"[0-9a-f]++"),
    "github": re.compile(r"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
    "npm": re.compile(r"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
    "bip32": re.compile(rf"xprv[{_BASE58}]{{107}}(?![0-9A-Za-z])"),
    "age": re.compile(rf"AGE-SECRET-KEY-1([{_BECH32.upper()}]{{58}})(?![0-9A-Z])"),
}

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def _crc_fits(body: str) -> bool:
    """Six base-62 digits at the end are the CRC-32 of what stands before them."""
    value = 0
    for c in body[-6:]:
        value = value * 62 + _BASE62.index(c)
    return value == zlib.crc32(body[:-6].encode())


def _base58_fits(key: str) -> bool:
    """The last four bytes begin the double SHA-256 of the others."""
    value = 0
    for c in key:
        value = value * 58 + _BASE58.index(c)
    if value.bit_length() > 82 * 8:
        return False
    data = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def bech32_checksum(prefix: str, values: list[int]) -> int:
    """The Bech32 remainder of a lower-case prefix and 5-bit values; 1 if their checksum is right."""
    generator = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
    rest = 1
    for v in [*(ord(c) >> 5 for c in prefix), 0, *(ord(c) & 31 for c in prefix), *values]:
        top = rest >> 25
        rest = (rest & 0x1FFFFFF) << 5 ^ v
        for i, g in enumerate(generator):
            rest ^= g if top >> i & 1 else 0
    return rest


_FITS = {
    "assign": lambda m: len(m[1]) >= _LEAST_VALUE,
    "access": lambda m: len(m[0]) >= _LEAST_ACCESS,
    "hex": lambda m: len(m[0]) >= _LEAST_HEX,
    "github": lambda m: _crc_fits(m[1]),
    "npm": lambda m: _crc_fits(m[1]),
    "bip32": lambda m: _base58_fits(m[0]),
    "age": lambda m: bech32_checksum("age-secret-key-", [_BECH32.index(c) for c in m[1].lower()]) == 1,
}

# Small letters for capital ones, then 0 for every hexadecimal digit.
_FOLD = bytes(48 if chr(c) in "0123456789abcdef" else c for c in (c + 32 if 65 <= c <= 90 else c for c in range(256)))


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            found.add_word(word.encode().translate(_FOLD).decode("latin-1"), (KINDS.index(kind), len(word)))
    found.make_automaton()
    return found


_AUTOMATON = _automaton()


def find_spans(text: str) -> list[Span]:
    """Secrets of ``text``: leftmost, without overlap by kind, sorted by start and kind.

    A match that is too short or has a wrong checksum is dropped; what it covers
    isn't searched again for the same kind.
    """
    data = text.encode()
    ascii_only = len(data) == len(text)
    found, done = [], [0] * len(KINDS)
    at_byte = at_char = 0
    for last, (kind, size) in _AUTOMATON.iter(data.translate(_FOLD).decode("latin-1")):
        start = last + 1 - size
        if not ascii_only:  # Hits come by their ends, so a start can lie a little before the one before it.
            at_char += len(data[at_byte:start].decode()) if start >= at_byte else -len(data[start:at_byte].decode())
            at_byte, start = start, at_char
        if start < done[kind]:
            continue
        if match := _PATTERNS[KINDS[kind]].match(text, start):
            done[kind] = match.end()
            if _FITS[KINDS[kind]](match):
                found.append((start, kind, match.end()))
    return sorted(found)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets`` after the others: an array of
    (kind, start, end), by start, then kind in the order of ``KINDS``.

    Positions count code points; end is exclusive.  Texts are read whole, and
    rows are neither merged nor dropped.  A null or empty text has an empty
    array.  A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("secrets")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_spans(text.as_py() or "")]
                     for text in batch.column("document").field("text")]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(found, _SPANS)], ["document", "secrets"])

    document = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(find, f"document {document}, secrets array<struct<kind:string,start:int,end:int>>").select("document.*", "secrets")


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id, the number of secrets of each kind that has no checksum, a SHA-256
    digest of their positions, and the positions of all secrets."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("secrets", lambda s: s["kind"].isin(*PLAIN_KINDS))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *map(of_kind, PLAIN_KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def secret_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return secret_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
