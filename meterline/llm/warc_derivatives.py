"""Metadata and plain-text records derived from archived web responses.

For every WARC response record two records are made, as archives publish them
beside the crawl: a ``metadata`` record with what the page says about itself
and where it came from, and a ``conversion`` record with its text.  Both refer
to the response by its identifier and carry its address and date; the metadata
keeps the response's HTTP headers and digests.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements without readable content, comments, and tags.  Each alternative also takes what is never closed, as browsers do.
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(script|style|template|noscript|svg)\b[^>]*+(?:>(?:.*?</\1\s*+>|.*)|\Z)"
    r"""|<(/?)([a-z][a-z0-9]*+)((?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_BREAKING = frozenset("address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul".split())
_LINK = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_LANGUAGE = re.compile(r"""\blang\s*=\s*["']?([A-Za-z-]+)""", re.IGNORECASE)
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")


def read_page(page: str) -> tuple[str, str, str, list[str]]:
    """Text, title, language and links of an HTML page."""
    parts, title, language, links = [], "", "", []
    done, title_from = 0, None
    for m in _MARKUP.finditer(page):
        parts.append(page[done : m.start()])
        done = m.end()
        closing, name, attributes = m[2], (m[3] or "").lower(), m[4]
        if name in _BREAKING:
            parts.append("\n")
        if name == "title" and not title:
            if closing and title_from is not None:
                title = "".join(parts[title_from:])
            title_from = len(parts)
        elif name == "html" and not language and (found := _LANGUAGE.search(attributes)):
            language = found[1]
        elif name == "a" and (found := _LINK.search(attributes)):
            links.append(html.unescape(found[1] or found[2] or found[3] or ""))
    parts.append(page[done:])
    tidy = lambda text: _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text).replace("\r", "\n"))).strip()
    return tidy("".join(parts)), tidy(title).replace("\n", " "), language, links


def digest(content: bytes) -> str:
    """A block digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _derive(block: str, source: dict[str, str]) -> list[dict[str, object]]:
    """The two records of one response, from its block and WARC headers."""
    http, _, page = block.partition("\r\n\r\n")
    if not http.startswith("HTTP/"):
        http, page = "", block
    text, title, language, links = read_page(page)
    refers_to = source.get("WARC-Record-ID", "")
    name = lambda kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    fields = [("title", title), ("language", language), ("conversion", name("conversion"))]
    fields += [(f"source-{key.lower()}", source[key]) for key in ("WARC-Payload-Digest", "WARC-Block-Digest") if key in source]
    fields += [("source-http", line) for line in http.split("\r\n") if line] + [("outlink", link) for link in links]
    about = "".join(f"{key}: {' '.join(value.split())}\r\n" for key, value in fields if value)
    out = []
    for kind, content_type, content in (("metadata", "application/warc-fields", about), ("conversion", "text/plain; charset=utf-8", text)):
        body = content.encode("utf-8", "replace")
        headers = {"WARC-Type": kind, "WARC-Record-ID": name(kind), "WARC-Refers-To": refers_to}
        headers |= {key: source[key] for key in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if key in source}
        headers |= {"WARC-Block-Digest": digest(body), "Content-Type": content_type, "Content-Length": str(len(body))}
        out.append({"warc_type": kind, "record_id": name(kind), "refers_to": refers_to, "headers": list(headers.items()), "content": content})
    return out


_RECORDS = pa.list_(pa.struct([("warc_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("content", pa.string())]))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every row of ``responses`` (headers: map of WARC headers,
    block: HTTP headers, an empty line and the page).

    Returns the other columns of ``responses`` and warc_type, record_id,
    refers_to, headers and content.  A null or empty block gives records with
    empty text; without headers, ``refers_to`` is empty.  Identifiers follow
    from the response's, so a repeated run gives the same records.
    """
    made = ("warc_type", "record_id", "refers_to", "headers", "block", "content")
    kept = [F.col(f"`{c}`") for c in responses.columns if c not in made]
    rows = responses.select(F.struct(F.lit(0).alias("_"), *kept).alias("source"), "headers", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = [_derive(block or "", {k: v for k, v in headers or [] if v is not None})
                         for block, headers in zip(part.column("block").to_pylist(), part.column("headers").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("source"), pa.array(found, _RECORDS)], ["source", "records"])

    record = "array<struct<warc_type:string,record_id:string,refers_to:string,headers:map<string,string>,content:string>>"
    found = rows.mapInArrow(run, f"source {rows.schema['source'].dataType.simpleString()}, records {record}")
    return found.select("source", F.explode("records").alias("record")).select("source.*", "record.*").drop("_")


def serialized(headers: Column, content: Column) -> Column:
    """A record as it stands in a WARC file."""
    lines = F.array_join(F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n"))), "")
    return F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n"), content, F.lit("\r\n\r\n"))
