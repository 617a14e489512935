"""Chat formatting with a grammar round trip, in DataFrame functions only.

A turn is written as its role, a line break and its text between two markers.
The parser below reads such text back in one way only.  Each turn is first
written as it is and parsed again; where the parser does not return the very
turn, because the text holds markers or looks escaped, the turn is written with
escapes instead.  Whole conversations are parsed once more before they are
returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"

#: Escapes: each character that can belong to a marker, and the backslash itself,
#: becomes a backslash and a letter.  Undone in this order, none can arise anew.
_ESCAPES = [("<", "\\l"), ("#", "\\h"), ("\n", "\\n"), ("\\", "\\b")]


def _escape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE))


def split_turns(formatted: Column) -> Column:
    """The turns of formatted text as written, role line and text, or null if it breaks the grammar."""
    parts = F.split(formatted, f"{OPEN}|{CLOSE}", -1)
    turns = F.filter(parts, lambda _, i: i % 2 == 1)
    between = F.filter(parts, lambda part, i: (i % 2 == 0) & (part != ""))
    return F.when((F.size(between) == 0) & (F.size(parts) % 2 == 1), turns)


def parse(formatted: Column) -> Column:
    """Read formatted text back: an array of (role, text), or null if it breaks the grammar."""
    return F.transform(split_turns(formatted), lambda turn: F.struct(
        unescape(F.substring_index(turn, "\n", 1)).alias("role"),
        unescape(F.substr(turn, F.locate("\n", turn) + 1)).alias("text")))


def format_conversations(conversations: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Format each conversation's turns in order and mark the text to learn from.

    Returns ``conv_id``, ``formatted`` and ``spans``: for each turn its
    ``start`` in the formatted text and the ``learn_start`` and ``learn_end`` of
    the text under the loss mask (equal where nothing is learned), in code
    points from 0.  A null role or text counts as empty; a null turn comes
    first; turns with equal numbers are ordered by role and text, and repeated
    rows stay repeated; a null ``conv_id`` is a conversation of its own.  Further
    columns are left out.  All turns of one conversation become one text, so a
    conversation must fit into a string.
    """
    role, text = F.col("role"), F.col("text")
    plain, escaped = _render(role, text), _render(_escape(role), _escape(text))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    written = turns.withColumn("_written", F.when(parse(plain) == F.array(F.struct(role, text)), plain)
                               .otherwise(escaped))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("_written").cast("bigint")
    placed = written.select(
        "*", F.row_number().over(in_order).alias("_place"),
        F.coalesce(F.sum(size).over(before), F.lit(0)).alias("_start"),
        size.alias("_size"))
    end = F.col("_start") + F.col("_size") - len(CLOSE)
    learn = F.when(role == learn_role, F.col("_start") + F.locate("\n", F.col("_written"))).otherwise(end)
    rows = F.array_sort(F.collect_list(F.struct(
        "_place", "role", "text", "_written", F.struct(
            F.col("_start").alias("start"), learn.alias("learn_start"), end.alias("learn_end")).alias("span"))))
    whole = placed.groupBy("conv_id").agg(rows.alias("_turns")).select(
        "conv_id", "_turns", F.array_join(F.col("_turns._written"), "").alias("formatted"))
    source = F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return whole.select(
        "conv_id",
        F.when(parse(F.col("formatted")) == source, F.col("formatted")).otherwise(F.raise_error(
            F.concat(F.lit("formatted text of conversation "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null")),
                     F.lit(" does not read back")))).alias("formatted"),
        F.col("_turns.span").alias("spans"))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, read from the formatted text turn by turn."""
    written = F.transform(split_turns(formatted), lambda turn: F.concat(F.lit(OPEN), turn))
    return F.array_join(F.zip_with(written, spans, lambda turn, span: unescape(F.substr(
        turn, (span["learn_start"] - span["start"] + 1).cast("int"),
        (span["learn_end"] - span["learn_start"]).cast("int")))), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, taken from the formatted text alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line
    break per turn), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """
    read = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("_turns"),
                            learned_text(F.col("formatted"), F.col("spans")).alias("_learned"))
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report what reads back."""
    return read_back(format_conversations(conversations))
