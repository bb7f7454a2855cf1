import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.identifiers import KINDS, find_disguised, find_spans, identifier_report, mask, redact


def plain_regex(text):
    """The definitions, applied as plain regular expressions."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: [int(c) for c in m[0] if c.isdigit()]
    luhn = lambda d: sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(reversed(d))) % 10 == 0
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(out)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "1", "25", "255.", "4465758382889437", "+1 ", "(555) ", "-", " ", "x@y.de", "é", "_", "\n"]), max_size=25))
def test_spans_match_the_definitions(parts):
    assert find_spans("".join(parts)) == plain_regex("".join(parts))


# All names, numbers and addresses below are made up for the test.
@pytest.mark.parametrize("text,kind,hidden", [
    ("write to jane.doe (at) example (dot) com today", "email", "jane.doe (at) example (dot) com"),
    ("write to jane dot doe at mail dot example dot org.", "email", "jane dot doe at mail dot example dot org"),
    ("jane[at]example.com!", "email", "jane[at]example.com"),
    ("ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ", "email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("é jаne@exаmple.com ok", "email", "jаne@exаmple.com"),
    ("call plus one five five five oh one two three four five six now", "phone", "plus one five five five oh one two three four five six"),
    ("+１ 555 ０１２ 3456", "phone", "+１ 555 ０１２ 3456"),
    ("at one nine two dot one six eight dot zero dot one here", "ip", "one nine two dot one six eight dot zero dot one"),
    ("card four four six five seven five 8382 8894 37.", "card", "four four six five seven five 8382 8894 37"),
    ("card 4465​7583​8288​9437.", "card", "4465​7583​8288​9437"),
    ("call plus 44 20 7946 0958", "phone", "plus 44 20 7946 0958"),
    ("card 4111 1111 1111 111 one", "card", "4111 1111 1111 111 one"),
    ("host 192.168.one.7 is up", "ip", "192.168.one.7"),
    ("call +44 (two) 079460958", "phone", "+44 (two) 079460958"),
    ("jane at example.com", "email", "jane at example.com"),
    ("jane@example dot com", "email", "jane@example dot com"),
])
def test_disguises(text, kind, hidden):
    found = find_disguised(text, find_spans(text))
    assert [(KINDS[k], text[s:e]) for s, k, e in found] == [(kind, hidden)]


@pytest.mark.parametrize("text", ["look at that. One of two dots", "Они ждали у дома.", "at one time five or six of us (at noon)", "", "a" * 50_000, "( " * 30_000, " " * 100_000])
def test_clean_text_is_left_alone(text):
    assert find_spans(text) == find_disguised(text, []) == []


def test_long_numbers_and_many_identifiers():
    text = "0" * 5000 + "1.2.3.4"
    assert find_spans(text) == [(0, 1, len(text))]
    many = "x@y.de one " * 50_000
    began = time.monotonic()
    assert len(find_spans(many)) == 50_000 and find_disguised(many, find_spans(many)) == [] and mask(many) == "[email] one " * 50_000
    assert time.monotonic() - began < 20


def test_report_and_redaction(spark):
    rows = [(1, "é a@b.de +1 (743) 555-3824", 1, 5), (2, None, None, None), (2, "", 0, 0), (3, "jane at mail dot de", 4, 19)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, identifiers int, n_chars long")
    found = identifier_report(docs).collect()
    assert (found[0].n_email, found[0].n_phone, found[0].spans) == (1, 1, "email:2:8,phone:9:26")
    assert found[0].base_sha256 == hashlib.sha256(found[0].spans.encode()).hexdigest()
    assert found[1].base_sha256 == found[2].base_sha256 == found[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert [r.spans for r in found[1:]] == ["", "", "email:0:19"]
    clean = redact(docs)
    assert clean.columns == docs.columns
    assert [r.identifiers for r in clean.collect()] == [1, None, 0, 4]
    assert [(r.text, r.n_chars) for r in clean.collect()] == [("é [email] [phone]", 17), (None, None), ("", 0), ("[email]", 7)]
    assert identifier_report(docs.limit(0)).count() == 0
