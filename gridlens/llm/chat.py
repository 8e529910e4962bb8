"""Chat formatting: tables in different layouts become turns, turns become training text.

A table's layout is known by a fingerprint, the hash of its nested field
paths. The fingerprint selects a declarative mapping to canonical turns (id,
turn, role, text). All work on rows is done by built-in functions.

The template writes a turn as ``<s>[ROLE]role[/ROLE]text</s>``. Where a role
or a text holds a control string itself, a backslash goes behind that string's
first character; taking one away again restores the text exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, ROLE_END, CLOSE = "<s>[ROLE]", "[/ROLE]", "</s>"
_CONTROL = r"(/?(?:s>|ROLE\]|INST\]))"
_TURN = r"(?s)<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>"

# Field paths of each known layout, and its turns as (role, text) expressions in order.
# A layout of one turn a row names the row's own columns instead.
LAYOUTS = {
    "rows": (("turn", "role", "text"), None),
    "prompt": (("prompt", "response"), [("'user'", "prompt"), ("'assistant'", "response")]),
    "instruction": (
        ("instruction", "input", "output"),
        [("'user'", "concat_ws('\n', instruction, nullif(input, ''))"), ("'assistant'", "output")],
    ),
    "messages": (("messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role as role, m.content as text))"),
    "shares": (("conversations[].from", "conversations[].value"), "transform(conversations, m -> struct(m.from as role, m.value as text))"),
}


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields; ``[]`` stands for an array's elements."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if isinstance(schema, T.StructType):
        dot = f"{prefix}." if prefix else ""
        return [p for f in schema.fields for p in field_paths(f.dataType, f"{dot}{f.name}")]
    return [prefix]


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_FINGERPRINTS = {name: fingerprint(paths) for name, (paths, _) in LAYOUTS.items()}


def canonical_turns(table: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turns (id, turn, role, text) of a table in any known layout.

    Columns that the layout does not name are ignored; of several layouts whose fields are all there, the first in ``LAYOUTS`` counts.
    An unknown layout is an error. A null role or text becomes empty; a null or empty list of messages has no turns.
    """
    paths = field_paths(table.schema)
    name = next((n for n, known in _FINGERPRINTS.items() if fingerprint(p for p in paths if p in LAYOUTS[n][0]) == known), None)
    if name is None:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    turns = LAYOUTS[name][1]
    if turns is None:
        rows = table.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    else:
        if isinstance(turns, list):
            turns = "array(" + ", ".join(f"struct({role} as role, {text} as text)" for role, text in turns) + ")"
        rows = table.select(F.col(id_col).alias("id"), F.posexplode(F.expr(turns))).select(
            "id", F.col("pos").cast("long").alias("turn"), "col.role", "col.text"
        )
    return rows.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")})


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def format_turns(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One training text for each conversation.

    Columns: ``id``, ``formatted`` and ``loss_spans``, the places of the texts
    of ``learn_role`` in it as (start from 1, length) in characters. Turns
    stand by number, null first; ties by role, then text. Repeated rows stay.
    """
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(ROLE_END))
    parts = turns.select("id", "turn", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    piece = F.concat("head", "body", F.lit(CLOSE))
    placed = parts.select(
        "id",
        F.row_number().over(order).alias("n"),
        piece.alias("piece"),
        (F.sum(F.length(piece).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE) - F.length("body") + 1)
        .cast("int")
        .alias("start"),
        F.length("body").alias("length"),
        (F.col("role") == learn_role).alias("learn"),
    )
    whole = placed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "piece", "start", "length", "learn"))).alias("p"))
    spans = F.transform(F.filter("p", lambda x: x["learn"]), lambda x: F.struct(x["start"], x["length"]))
    return whole.select("id", F.array_join(F.transform("p", lambda x: x["piece"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    roles = F.regexp_extract_all(formatted, F.lit(_TURN), 1)
    texts = F.regexp_extract_all(formatted, F.lit(_TURN), 2)
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def conversation_digests(*tables: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turn and loss digests of the conversations of some tables, read back from their training texts."""
    turns = canonical_turns(tables[0], id_col)
    for table in tables[1:]:
        turns = turns.unionByName(canonical_turns(table, id_col))
    read = format_turns(turns).withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"]))), "")
    return read.withColumn("loss", loss).select(
        F.col("id").alias(id_col),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
