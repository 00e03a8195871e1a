"""Chat records of any known layout as canonical turns, and turns as training text.

A record's layout is recognised by a fingerprint: a hash of its nested field paths. The
fingerprint selects a declarative mapping, which says where roles and texts stand. Adding a
layout means adding an entry to `LAYOUTS`. All steps are column expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<turn: bigint, role: string, text: string>>"


@dataclass(frozen=True)
class Listed:
    """Turns stand in a list of objects."""

    path: str
    role: str
    text: str

    def turns(self, record: Column) -> Column:
        items = F.variant_get(record, f"$.{self.path}", f"array<struct<{self.role}: string, {self.text}: string>>")
        return F.transform(items, lambda x, i: F.struct(
            i.cast("bigint").alias("turn"), x[self.role].alias("role"), x[self.text].alias("text")))


@dataclass(frozen=True)
class Fixed:
    """Each turn has fields of its own; the texts of several fields are joined by a blank line."""

    parts: tuple[tuple[str, tuple[str, ...]], ...]

    def turns(self, record: Column) -> Column:
        made = []
        for i, (role, fields) in enumerate(self.parts):
            texts = [F.nullif(F.variant_get(record, f"$.{f}", "string"), F.lit("")) for f in fields]
            made.append(F.struct(F.lit(i).cast("bigint").alias("turn"), F.lit(role).alias("role"),
                                 F.concat_ws("\n\n", *texts).alias("text")))
        return F.array(*made)


@dataclass(frozen=True)
class Single:
    """The record is one turn of a conversation."""

    turn: str
    role: str
    text: str

    def turns(self, record: Column) -> Column:
        get = lambda field, kind: F.variant_get(record, f"$.{field}", kind)
        return F.array(F.struct(get(self.turn, "bigint").alias("turn"), get(self.role, "string").alias("role"),
                                get(self.text, "string").alias("text")))


# An example record of each layout (only its field names count) and its mapping.
LAYOUTS = [
    ({"turn": 0, "role": "", "text": ""}, Single("turn", "role", "text")),
    ({"messages": [{"role": "", "content": ""}]}, Listed("messages", "role", "content")),
    ({"conversations": [{"from": "", "value": ""}]}, Listed("conversations", "from", "value")),
    ({"prompt": "", "response": ""}, Fixed((("user", ("prompt",)), ("assistant", ("response",))))),
    ({"prompt": "", "completion": ""}, Fixed((("user", ("prompt",)), ("assistant", ("completion",))))),
    ({"instruction": "", "output": ""}, Fixed((("user", ("instruction",)), ("assistant", ("output",))))),
    ({"instruction": "", "input": "", "output": ""},
     Fixed((("user", ("instruction", "input")), ("assistant", ("output",))))),
    ({"system": "", "instruction": "", "input": "", "output": ""},
     Fixed((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))))),
]

# Other names of the canonical roles, as some layouts have them.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _paths(example) -> str:
    if isinstance(example, dict):
        return "OBJECT<" + ", ".join(f"{k}{_paths(example[k])}" for k in sorted(example)) + ">"
    return f"[{_paths(example[0])}]" if isinstance(example, list) else ""


def layout_of(example: dict) -> str:
    """Fingerprint of a record like the example, as `fingerprint` computes it in Spark."""
    return hashlib.sha256(_paths(example).encode()).hexdigest()


def fingerprint(record: Column) -> Column:
    """Hash of a VARIANT record's nested field paths, whatever the types of its values."""
    shape = F.schema_of_variant(record)
    shape = F.regexp_replace(shape, r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9, ]*\))?(?=[,>])", "")
    shape = F.regexp_replace(F.regexp_replace(shape, r": OBJECT<", "OBJECT<"), r": ARRAY<(OBJECT<[^<>]*>)>", "[$1]")
    return F.sha2(shape, 256)


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """One row for each turn of each record: the input's other columns, `known_layout`, `turn`, `role`, `text`.

    `record` is a VARIANT column; make it of JSON text with `parse_json`, or of typed columns
    with `to_variant_object`. A record whose layout is unknown or that is null gives one row
    without a turn and with a false `known_layout`, so that nothing is lost unseen. A turn of
    a known layout may lack its number.
    """
    mark, value = F.col("__layout"), F.col(f"`{record}`")
    turns = F.lit(None).cast(_TURNS)
    for example, mapping in LAYOUTS:
        turns = F.when(mark == layout_of(example), mapping.turns(value).cast(_TURNS)).otherwise(turns)
    known = mark.isin([layout_of(example) for example, _ in LAYOUTS])
    kept = [F.col(f"`{c}`") for c in records.columns if c not in (record, "known_layout", "turn", "role", "text")]
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return (records.withColumn("__layout", fingerprint(value))
            .select(*kept, F.coalesce(known, F.lit(False)).alias("known_layout"), F.inline_outer(turns))
            .withColumn("role", F.coalesce(names[F.col("role")], "role")))


def escape(text: Column) -> Column:
    """Put a backslash before backslashes and inside `<|` and `|>`, so neither occurs in a text."""
    return F.regexp_replace(text, r"\\|(?<=<)\||(?<=\|)>", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, key: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation: `key`, `formatted` text and `loss_spans`.

    A turn becomes `<|role|>`, a line break, its text, `<|end|>` and a line break. Spans are
    zero-based code points, end exclusive, of the texts of the trained role. Turns are in the
    order of `turn`, and those without a number follow the numbered ones; turns that share a
    number, or have none, are in the order of role (an empty one last), then text. A null text
    or role is empty; rows without number, role and text add nothing. Rows without a key
    make up one conversation.
    """
    body = escape(F.coalesce("text", F.lit("")))
    role = escape(F.coalesce("role", F.lit("")))
    order = "PARTITION BY __key ORDER BY __turn NULLS LAST, __head, __body ROWS UNBOUNDED PRECEDING"
    parts = turns.select(
        F.col(f"`{key}`").alias("__key"), F.col("turn").alias("__turn"),
        F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("__head"), body.alias("__body"),
        (F.col("role") == trained_role).alias("__trained"),
        F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull().alias("__filled"),
    ).withColumn("__tail", F.when(F.col("__filled"), F.lit("<|end|>\n")))
    placed = parts.withColumn(
        "__text", F.when(F.col("__tail").isNotNull(), F.concat("__head", "__body", "__tail")).otherwise(""),
    ).withColumn("__after", F.expr(f"sum(length(__text)) OVER ({order})"))
    placed = placed.withColumn("__n", F.expr(f"row_number() OVER ({order})"))
    end = F.col("__after") - F.length("__tail")
    span = F.when(F.col("__trained"), F.struct((end - F.length("__body")).alias("start"), end.alias("end")))
    return placed.groupBy(F.col("__key").alias(key)).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("__n", "__text"))), lambda x: x["__text"]), "")
        .alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("__tail").isNotNull(), span))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs of role and text."""
    pattern = F.lit(r"(?s)<\|(.*?)\|>\n(.*?)<\|end\|>\n")
    parts = F.arrays_zip(F.regexp_extract_all(formatted, pattern, F.lit(1)).alias("role"),
                         F.regexp_extract_all(formatted, pattern, F.lit(2)).alias("text"))
    return F.transform(parts, lambda x: F.struct(unescape(x["role"]).alias("role"), unescape(x["text"]).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, as it was before escaping."""
    pieces = F.transform(spans, lambda s: unescape(F.substring(
        formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return F.array_join(pieces, "")
