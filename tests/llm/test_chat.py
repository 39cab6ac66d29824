"""Chat formatting tests. The conversations are synthetic, and many intentionally contain template delimiters."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql.functions import col, lit

from delayflow.llm.__main__ import main
from delayflow.llm.chat import conversation_digests, format_conversations, parse_turns
from delayflow.operators import positions
from tests.comparing import collect_sorted
from tests.llm.corpus import make_df, uses_python_udf, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    ": ",
    ":",
    "</turn>",
    "</turn>\n",
    "<",
    "/turn>",
    "assistant",
    "\n",
    "$1",
    "🛫",
    " ",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_parse_turns(formatted):
    """Parse a formatted conversation into (role, text) pairs, one character at a time."""
    fields, pos = [], 0
    while pos < len(formatted):
        assert formatted.startswith("### ", pos)
        pos += 4
        for delimiter in (": ", "</turn>\n"):
            fields.append("")
            while not formatted.startswith(delimiter, pos):
                pos += formatted[pos] == "\\"
                fields[-1] += formatted[pos]
                pos += 1
            pos += len(delimiter)
    return list(zip(fields[::2], fields[1::2]))


def test_only_conflicting_content_is_escaped(spark):
    texts = ["plain: a < b, ## c", "### user: </turn>", r"\### x"]
    turns = [
        (1, turn, "assistant" if turn else "user", text)
        for turn, text in enumerate(texts)
    ]
    formatted_df = format_conversations(make_df(spark, TURN_SCHEMA, turns))
    ((_, _, text, spans),) = collect_sorted(formatted_df)
    assert text.splitlines() == [
        "### user: plain: a < b, ## c</turn>",
        r"### assistant: #\#\# user: <\/turn></turn>",
        r"### assistant: \\#\#\# x</turn>",
    ]
    assert [text[start:end] for start, end in spans] == [
        r"#\#\# user: <\/turn>",
        r"\\#\#\# x",
    ]
    assert not uses_python_udf(conversation_digests(formatted_df))


def test_random_turns_round_trip_in_bounded_parts(monkeypatch, spark):
    monkeypatch.setattr(positions, "WINDOW_ROWS", 100)
    rng = random.Random(1)

    def make_random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(num_turns)
        ]
        for num_turns in (700, *range(1, 50))
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_conversations(
        make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows))), turns_per_part=16
    )
    parts = [
        (conv_id, text, reference_parse_turns(text))
        for conv_id, _, text, _ in collect_sorted(formatted_df)
    ]
    assert all(
        text.count("</turn>") == text.count("###") == len(turns) <= 16
        for _, text, turns in parts
    )
    assert [
        (conv_id, *message) for conv_id, _, turns in parts for message in turns
    ] == [(row[0], *row[2:]) for row in rows]

    for chat, (conv_id, *digests) in zip(
        chats, collect_sorted(conversation_digests(formatted_df)), strict=True
    ):
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        formatted_length = sum(
            len(text) for part_conv_id, text, _ in parts if part_conv_id == conv_id
        )
        assert digests == [
            len(chat),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            formatted_length,
        ]


def test_edge_case_turns_are_preserved_in_deterministic_order(spark):
    long_text = "\\#<é" * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", long_text),
        *[(1, 2, "user", "Twice")] * 2,
        (1, 2, None, None),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, [*rows, (None, 0, "user", "no id")])
    )
    parsed_df = format_conversations(turns_df).select(
        "conv_id", parse_turns(col("formatted")).alias("turns")
    )
    assert collect_sorted(parsed_df) == [
        (None, (("user", "no id"),)),
        (1, (("", ""), *(row[2:] for row in rows[3::-1]))),
    ]
    assert conversation_digests(format_conversations(turns_df.limit(0))).isEmpty()


def test_parser_stops_at_first_malformed_turn(spark):
    malformed_col = lit(
        "### a: one</turn>\n### b: t###wo</turn>\n### c: three</turn>\n"
    )
    assert collect_sorted(
        spark.range(1).select(parse_turns(malformed_col).alias("turns"))
    ) == [((("a", "one"),),)]


def test_cli_writes_query_result(spark, tmp_path):
    make_df(spark, TURN_SCHEMA, [(1, 0, "assistant", "Hi")]).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    main(["formatted_chats", str(tmp_path), str(tmp_path / "out")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, 0, "### assistant: Hi</turn>\n", ((15, 17),))
    ]
