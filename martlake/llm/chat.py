"""Chat formatting of conversations that come in different layouts.

The nested field paths of a table are hashed to a fingerprint, which selects
a mapping declared in LAYOUTS.  The mapping turns each record into canonical
turns of role and text.  The turns are then written with control strings
around them; control strings inside a text are escaped, and the escape can be
undone.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"

#: Control strings of common chat templates, without their first character.
_CONTROL = r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?SYS>>|/?INST\])"


@dataclass(frozen=True)
class Layout:
    """How records with certain fields become turns.

    ``turns`` is a SQL expression for an array of (role, text).  Where a row
    is a single turn, ``position`` orders a conversation's rows.
    """

    paths: tuple[str, ...]
    turns: str
    position: str | None = None


def _pair(user: str, assistant: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant}))"


LAYOUTS = (
    Layout(("role", "text", "turn"), "array(named_struct('role', role, 'text', text))", "turn"),
    Layout(("messages[].content", "messages[].role"),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' "
           "WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))"),
    Layout(("prompt", "response"), _pair("prompt", "response")),
    Layout(("completion", "prompt"), _pair("prompt", "completion")),
    Layout(("instruction", "output"), _pair("instruction", "output")),
    Layout(("input", "instruction", "output"),
           _pair("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output")),
)


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    return [prefix]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """A hash of the paths that any layout knows, so other fields do not matter."""
    known = {p for layout in LAYOUTS for p in layout.paths}
    return hashlib.sha256("\n".join(sorted(known & set(paths))).encode()).hexdigest()


def layout_of(schema: T.StructType) -> Layout:
    """The layout whose fields the schema has; an unknown one is an error that names the fields."""
    found = {fingerprint(layout.paths): layout for layout in LAYOUTS}.get(fingerprint(field_paths(schema)))
    if not found:
        raise ValueError(f"no chat layout for the fields {', '.join(field_paths(schema))}")
    return found


def canonical_turns(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, turns`` from records of any known layout; ``turns`` is an array of (role, text).

    Null roles and texts become empty.  Rows that are single turns are
    gathered by key, null included, in order of position, role and text;
    repeated rows stay.  Other records are one conversation each.
    """
    layout = layout_of(records.schema)
    clean = "transform({}, t -> named_struct('role', coalesce(t.role, ''), 'text', coalesce(t.text, '')))"
    turns = F.expr(clean.format(f"coalesce({layout.turns}, array())"))
    if not layout.position:
        return records.select(F.col(key), turns.alias("turns"))
    one = F.struct(F.col(layout.position).alias("position"), turns[0]["role"].alias("role"),
                   turns[0]["text"].alias("text"))
    return records.groupBy(key).agg(F.sort_array(F.collect_list(one)).alias("t")).select(
        key, F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, and one more where some are there."""
    return F.regexp_replace(text, rf"([<\[]\\*){_CONTROL}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_CONTROL}", "$1")


def _role(role: Column) -> Column:
    """A role ends at a line break, so those inside it are written in another way."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _read_role(role: Column) -> Column:
    parts = F.transform(F.split(role, r"\\\\"), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def format_chat(conversations: DataFrame, trained: str = "assistant", key: str = "conv_id") -> DataFrame:
    """``key, formatted, loss_spans`` from conversations with ``turns``.

    ``loss_spans`` lists (start, length) in code points, start from 0, of what
    the model is trained to say: the texts of the ``trained`` role, without
    control strings.
    """
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(_role(t["role"])), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("text"), (t["role"] == trained).alias("loss")))
    tail = END + "\n"
    spans = F.aggregate(
        "written", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + F.length(t["head"]) + F.length(t["text"]) + len(tail)).alias("at"),
            F.when(t["loss"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(t["head"])).alias("start"), F.length(t["text"]).alias("length")))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    text = F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["text"], F.lit(tail))), "")
    return conversations.select(F.col(key), written.alias("written")).select(
        key, text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns that ``format_chat`` wrote, as an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.struct(
        _read_role(unescape(F.substring_index(p, "\n", 1))).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1,
                             F.length(p) - F.instr(p, "\n") - len(END) - 1)).alias("text")))


def chat_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What formatted conversations hold, read back from them: turns, trained text and their checksums."""
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", s["start"] + 1, s["length"]))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(key, "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss")).select(
        key, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
