"""Chat formatting: records of many layouts become one marked-up text.

Chat data comes as prompts with answers, instructions with outputs, or lists
of messages under various names.  Spark reads such a mix into one wide schema
in which each record fills only the fields of its own layout.  The sorted
paths of its filled fields, hashed, are the record's fingerprint; the
fingerprint selects a declared mapping to canonical turns (role, text).

Formatted, a turn is ``<s>role\\ntext</s>``.  Control strings that occur inside
a text get a backslash after their first character, which reading back takes
away again, so texts survive unchanged and can't end a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"

#: Fields that a layout fills, and its turns as (role, field) pairs.
FLAT_LAYOUTS = {
    ("prompt",): [("user", "prompt")],
    ("completion", "prompt"): [("user", "prompt"), ("assistant", "completion")],
    ("completion", "prompt", "system"): [("system", "system"), ("user", "prompt"), ("assistant", "completion")],
    ("instruction", "output"): [("user", "instruction"), ("assistant", "output")],
    ("instruction", "output", "system"): [("system", "system"), ("user", "instruction"), ("assistant", "output")],
}
#: Lists of messages: the list, the fields with role and text, and role names that differ.
LIST_LAYOUTS = {
    ("messages", "role", "content"): {},
    ("conversations", "from", "value"): {"human": "user", "gpt": "assistant"},
}

# <s>, </s>, [INST], [/INST], <|name|>: what chat templates take as control strings.
_OPENING = r"([<\[])"
_REST = r"(/?s>|/?INST\]|\|[a-z_]+\|>)"


def escaped(text: Column) -> Column:
    """``text`` without control strings: each has one more backslash inside."""
    return F.regexp_replace(text, _OPENING + r"(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, _OPENING + r"\\(\\*)" + _REST, "$1$2$3")


def _hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), ","))


def fingerprint(df: DataFrame, but: tuple[str, ...] = ()) -> Column:
    """Hash of the sorted paths of the fields that a record fills.

    A field of a list's elements counts as filled if any element fills it.
    Columns in ``but`` (ids and other extras) don't count.
    """
    found = []

    def visit(kind: T.DataType, path: str, filled) -> None:
        if isinstance(kind, T.StructType):
            for f in kind.fields:
                visit(f.dataType, f"{path}.{f.name}" if path else f.name,
                      lambda holds, name=f.name: filled(lambda x: holds(x[name])))
        elif isinstance(kind, T.ArrayType):
            visit(kind.elementType, path + "[]",
                  lambda holds: filled(lambda x: F.coalesce(F.exists(x, holds), F.lit(False))))
        else:
            found.append(F.when(filled(lambda x: x.isNotNull()), F.lit(path)))

    for field in df.schema.fields:
        if field.name not in but:
            column = F.col(f"`{field.name}`")
            visit(field.dataType, field.name, lambda holds, c=column: holds(c))
    return _hash(F.array_compact(F.array(*found)))


def _message(role: str, text: str, names: dict[str, str]):
    """A function from a list's element to a turn."""

    def turn(x: Column) -> Column:
        own = F.coalesce(x[role], F.lit(""))
        for old, new in names.items():
            own = F.when(x[role] == old, F.lit(new)).otherwise(own)
        return F.struct(own.alias("role"), F.coalesce(x[text], F.lit("")).alias("text"))

    return turn


def canonical_turns(df: DataFrame, but: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``turns``, an array of (role, text), by each record's layout.

    A null role or text inside a message is empty.  A record that fills no
    field has no turns; one of an undeclared layout has null turns.
    """
    known = [(_hash(F.array().cast("array<string>")), F.array().cast(TURNS))]
    for fields, turns in FLAT_LAYOUTS.items():
        if set(fields) <= set(df.columns):
            made = F.array(*[F.struct(F.lit(r).alias("role"), F.col(f).alias("text")) for r, f in turns])
            known.append((_hash(F.array(*map(F.lit, fields))), made.cast(TURNS)))
    for (items, role, text), names in LIST_LAYOUTS.items():
        if items in df.columns:
            made = F.transform(F.col(items), _message(role, text, names)).cast(TURNS)
            for filled in ((role, text), (role,), (text,)):
                known.append((_hash(F.array(*[F.lit(f"{items}[].{f}") for f in filled])), made))
    out = df.withColumn("_layout", fingerprint(df, but))
    turns = F.lit(None).cast(TURNS)
    for key, made in known:
        turns = F.when(F.col("_layout") == key, made).otherwise(turns)
    return out.withColumn("turns", turns).drop("_layout")


def formatted(df: DataFrame) -> DataFrame:
    """``df`` (with ``turns``) with ``segments``: pieces of the formatted text,
    each with ``learn``, true where a model is to learn the text (what an
    assistant says), false for marks and other turns."""

    def pieces(t: Column) -> Column:
        # A role is one line: its backslashes and line ends are escaped as well.
        role = F.replace(F.replace(t["role"], F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
        one = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
        return F.array(
            one(F.concat(F.lit("<s>"), escaped(role), F.lit("\n")), F.lit(False)),
            one(escaped(t["text"]), t["role"] == "assistant"),
            one(F.lit("</s>"), F.lit(False)),
        )

    return df.withColumn("segments", F.flatten(F.transform("turns", pieces)))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text that a model is to learn, in order, as it was before escaping."""
    own = F.filter(segments, lambda s: s["learn"])
    return F.array_join(F.transform(own, lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text."""

    def turn(x: Column) -> Column:
        role = unescaped(F.substring_index(x, "\n", 1))
        # Line ends first: an escaped backslash before an n isn't one.
        role = F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        role = F.replace(role, F.lit("\\\\"), F.lit("\\"))
        body = F.substring(x, F.instr(x, "\n") + 1, F.length(x))
        return F.struct(role.alias("role"), unescaped(body).alias("text"))

    ended = F.filter(F.split(text, "</s>"), lambda x: x != "")
    return F.transform(ended, lambda x: turn(F.substring(x, F.lit(4), F.length(x))))


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record (conv_id, messages) per conversation from rows by turn.

    Turns follow ``turn`` (null first), then role and text; repeated rows stay.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    ordered = F.sort_array(F.collect_list(turn))
    message = lambda x: F.struct(x["role"].alias("role"), x["content"].alias("content"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, message).alias("messages"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format ``records`` (conv_id and the fields of any layout), read the
    result back and sum it up per conversation: n_turns, turns_sha256 (role,
    line end, text, line end per turn), loss_chars and loss_sha256 (the learned
    text), formatted_chars."""
    out = formatted(canonical_turns(records, but=("conv_id",)))
    out = out.select("conv_id", "segments", formatted_text(F.col("segments")).alias("whole"))
    out = out.select(
        "conv_id", "whole", read_turns(F.col("whole")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"),
    )
