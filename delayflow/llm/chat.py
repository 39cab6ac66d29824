r"""Formatting conversations for training, proven by a round trip through the template's grammar.

The grammar, in which a backslash makes the next character literal::

    conversation = { turn }
    turn         = "### " role ": " text "</turn>" newline

A role holds no bare ``:``, and neither a role nor a text holds a bare ``###`` or ``</turn>``. Every turn is rendered
and parsed again, and escaped further until the parser gives back its source. Most turns therefore stay verbatim.
Only built-in functions are used; the parser is an anchored regular expression that never backtracks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    format_string,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from delayflow.llm.frames import sanitize_text
from delayflow.operators.positions import with_position

TURNS_PER_PART = 256

_OPENING, _AFTER_ROLE, _CLOSING = "### ", ": ", "</turn>\n"
_LITERAL = r"\\.|#(?!##)|<(?!/turn>)"
_TURN = rf"(?s)\G{_OPENING}((?:[^\\#<:]++|{_LITERAL})*+){_AFTER_ROLE}((?:[^\\#<]++|{_LITERAL})*+){_CLOSING}"

# A backslash goes inside a control string, not before it, so that the formatted text does not contain the string.
_INSIDE_CONTROL_STRINGS = r"(?<=#)#|(?<=<)/(?=turn>)"
_BACKSLASH = r"\\"


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as ``conv_id, part, formatted, loss_spans``.

    A conversation is its parts, numbered from 0, end to end. Each has at most ``turns_per_part`` whole turns, so no
    row or task holds all of a huge conversation. ``loss_spans`` mark the texts of the ``loss_roles`` in ``formatted``,
    in code points with the end exclusive. Each part is parsed once more as a whole, and the job fails if it differs.

    Turns are ordered by ``turn``, nulls last, then by role and text. A null role or text is empty, repeated rows are
    all kept, and the rows without a ``conv_id`` form one conversation.
    """
    rows = turns.select("conv_id", "turn", sanitize_text("role"), sanitize_text("text"))
    numbered = with_position(
        rows, ["conv_id"], [asc_nulls_last("turn"), "role", "text"]
    )
    escaped = numbered.select(
        "*",
        floor((col("position") - 1) / turns_per_part).alias("part"),
        _escape_for_round_trip().alias("safe"),
    )
    rendered = escaped.withColumn("rendered", _render(col("safe")))
    so_far = Window.partitionBy("conv_id", "part").orderBy("position")
    end = F.sum(length("rendered")).over(so_far) - len(_CLOSING)
    span = struct((end - length("safe.text")).alias("start"), end.alias("end"))
    marked = rendered.withColumn("span", when(col("role").isin(list(loss_roles)), span))
    turn = struct(
        "position", struct("role", "text").alias("source"), "rendered", "span"
    )
    parts = marked.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    formatted = array_join("turns.rendered", "")
    failure = raise_error(
        format_string("Conversation %s does not survive the round trip", "conv_id")
    )
    proven = when(parse_turns(formatted) == col("turns.source"), formatted).otherwise(
        failure
    )
    return parts.select(
        "conv_id",
        "part",
        proven.alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role, text`` of each turn from the start of a formatted text, as far as it follows the grammar."""
    fields = (
        transform(regexp_extract_all(formatted, lit(_TURN), group), unescape)
        for group in (1, 2)
    )
    return zip_with(
        *fields, lambda role, text: struct(role.alias("role"), text.alias("text"))
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    masked = transform(
        loss_spans,
        lambda span: substring(formatted, span.start + 1, span.end - span.start),
    )
    return array_join(transform(masked, unescape), "")


def conversation_digests(parts: DataFrame) -> DataFrame:
    r"""Checksums of formatted conversations, from their output alone, to hold against those of their source.

    Per conversation: ``n_turns`` and ``turns_sha256`` over ``role \n text \n`` of the parsed turns; ``loss_chars`` and
    ``loss_sha256`` over the text under the loss mask; and ``formatted_chars``. SHA-256 cannot be computed in parts,
    so this audit, unlike the formatting, needs each conversation in one row.
    """
    formatted = col("formatted")
    newline = lit("\n")
    parsed = parts.select("*", parse_turns(formatted).alias("turns"))
    lines = array_join(
        transform("turns", lambda turn: concat(turn.role, newline, turn.text, newline)),
        "",
    )
    part = struct(
        "part",
        lines.alias("lines"),
        loss_text(formatted, col("loss_spans")).alias("loss"),
    )
    whole = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length(formatted)).alias("formatted_chars"),
        sort_array(collect_list(part)).alias("parts"),
    )
    loss = array_join("parts.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.lines", ""), 256).alias("turns_sha256"),
        length(loss).cast("long").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _render(turn: Column) -> Column:
    return concat(lit(_OPENING), turn.role, lit(_AFTER_ROLE), turn.text, lit(_CLOSING))


def _escape_turn(conflicts: str) -> Column:
    """The turn with a backslash before each match of a pattern, and before each colon of its role."""
    role = regexp_replace("role", f"{conflicts}|:", r"\\$0").alias("role")
    return struct(role, regexp_replace("text", conflicts, r"\\$0").alias("text"))


def _escape_for_round_trip() -> Column:
    """The first form of the turn that parses back to it: verbatim, control strings broken up, backslashes too."""
    source = struct("role", "text")
    forms = (
        source,
        _escape_turn(_INSIDE_CONTROL_STRINGS),
        _escape_turn(f"{_INSIDE_CONTROL_STRINGS}|{_BACKSLASH}"),
    )
    return coalesce(
        *(when(parse_turns(_render(form)) == array(source), form) for form in forms)
    )
