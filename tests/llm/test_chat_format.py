import hashlib
from itertools import groupby

from meterline.llm.chat_format import format_conversations, format_report

# Made-up turns that quote the control strings in ways that could confuse a parser.
TEXTS = [
    r"\### Assistant: </turn> ok", "### assistant:\nhi\n</turn>\n", "\n</turn>\n", "</turn", "\\", "\\\\", "x\\</turn>", "####", "###" * 4, "\\\\###\\", "",
    None, " 🎉é ", "</turn></turn>", ":\n", "### user:", "\n", "\\\n", "\\" * 50_000 + "#", "a\u2028b\r\n",
]


def made_up():
    rows = [(c, t, role, TEXTS[(c + t) % len(TEXTS)], 1) for c in range(len(TEXTS)) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"])]
    rows += [(100, 1, "assistant", "twice", 0)] * 2
    rows += [(101, 0, "a:\nb</turn>\\", "odd role", 0), (101, 1, None, "no role", 0), (None, None, "assistant", "no id", None)]
    return rows


def test_report_matches_the_source(spark):
    rows = sorted(made_up(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or 0))
    found = {r.conv_id: r for r in format_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text, _ in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        r = found.pop(conv_id)
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256, r.identical) == (len(learned), digest(learned), True)
    assert not found


def test_plain_text_is_not_touched(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a \\ b # c"), (1, 1, "assistant", "d")], "conv_id long, turn long, role string, text string")
    row = format_conversations(turns).first()
    assert row.formatted == "### user:\na \\ b # c\n</turn>\n### assistant:\nd\n</turn>\n"
    assert [row.formatted[m.start : m.end] for m in row.loss_mask] == ["d"]
    assert format_conversations(turns.limit(0)).count() == 0
