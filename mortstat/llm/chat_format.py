"""Chat formatting checked by a round trip through its own grammar.

A conversation is written as a sequence of turns::

    <|turn|>role
    text<|end|>

The text is written as it is, parsed back and compared with its source. Where
the parser recovers something else, because the text holds a control string,
the turn is written again with its control strings escaped, which the parser
undoes: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``, and so on. One
escape always suffices, since escaped text holds no ``<|`` at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _role_line(role: Column) -> Column:
    """A role as one line: a line break in it becomes a control string after its own ones are escaped."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _read_role(line: Column) -> Column:
    return unescape(F.replace(line, F.lit("<|n|>"), F.lit("\n")))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), _role_line(role), F.lit("\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text), texts unescaped.

    The grammar is deterministic: a turn ends at the first ``<|end|>``, its role at
    the first line break, and its text at the next ``<|``.
    """
    body = F.split(formatted, r"<\|end\|>")
    turns = F.slice(body, F.lit(1), F.size(body) - 1)

    def read(turn: Column) -> Column:
        rest = F.substring(turn, F.lit(len(TURN) + 1), F.length(turn))
        line = F.substring_index(rest, "\n", 1)
        text = F.substring_index(F.substring(rest, F.length(line) + 2, F.length(rest)), "<|", 1)
        return F.struct(_read_role(line).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, turns (as parsed back).

    ``rows`` has conv_id, turn, role and text. Turns are ordered by their number
    (null last), then as written; repeated rows are turns of their own. A null
    role or text counts as empty. Null conversation ids form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain = rows.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    source = F.array(F.struct("role", "text"))
    checked = F.when(parse(_render(F.col("role"), F.col("text"))) == source, F.col("text")).otherwise(escape(F.col("text")))
    written = plain.select("conv_id", F.struct("turn", _render(F.col("role"), checked).alias("written")).alias("t"))
    joined = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    formatted = joined.select("conv_id", F.array_join("t.written", "").alias("formatted"))
    return formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of what the formatted conversations give back.

    ``loss_*`` cover the texts that a model learns from, the assistant's, each
    once and in order.
    """
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == LEARNED_ROLE), lambda t: t["text"]), "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(all_turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
