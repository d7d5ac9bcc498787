r"""Chat formatting: records of many layouts to one conversation text with a loss mask.

A record is a JSON object. Its nested field paths, as far as a layout knows
them, are hashed to a fingerprint, and the fingerprint selects a declarative
mapping to canonical turns. The turns are written with a template:

    ### user
    Hello
    </turn>

Inside texts a backslash is put before each control string (``### `` and
``</turn>``), and taken off again when the text is read back, so every text
survives unchanged. The loss mask lists the character spans of the
assistant's texts. Everything is built from column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>"
CONTROL = f"({HEAD}|{END})"
# Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# By default the JSON reader gives up on a record with a text above 20 million characters.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Layout:
    """One record layout and its mapping to turns.

    ``items`` is (list field, role field, text field) for records that list
    their turns. ``fields`` is (role, text field) pairs for records with one
    field per turn.
    """

    items: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.items:
            return sorted(f"{self.items[0]}[].{field}" for field in self.items[1:])
        return sorted(field for _, field in self.fields)

    def turns(self, record: Column) -> Column:
        """Turns read from the typed record; null roles and texts become empty."""
        if self.items:
            name, role, text = self.items
            return F.transform(F.coalesce(record[name], F.array()), lambda t: _turn(t[role], t[text]))
        return F.array(*(_turn(F.lit(role), record[field]) for role, field in self.fields))


LAYOUTS = (
    Layout(items=("messages", "role", "content")),
    Layout(items=("conversations", "from", "value")),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "question"), ("assistant", "answer"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def _turn(role: Column, text: Column) -> Column:
    named = F.coalesce(role, F.lit(""))
    for other, name in ROLE_NAMES.items():
        named = F.when(role == other, name).otherwise(named)
    return F.struct(named.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _prefixed(names: Column, prefix: str) -> Column:
    return F.transform(names, lambda name: F.concat(F.lit(prefix), name))


def field_paths(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The nested field paths of a JSON record that some layout knows. A list's paths are those of all its items."""
    plain = sorted({field for x in layouts for _, field in x.fields})
    found = [F.array_intersect(F.json_object_keys(record), F.lit(plain))]
    lists = [x.items for x in layouts if x.items]
    items = F.from_json(record, "struct<" + ",".join(f"`{name}`:array<map<string,string>>" for name, _, _ in lists) + ">", ANY_LENGTH)
    for name, role, text in lists:
        fields = F.flatten(F.filter(F.transform(items[name], F.map_keys), F.isnotnull))
        inner = F.array_intersect(fields, F.lit([role, text]))
        found.append(_prefixed(inner, f"{name}[]."))
    return F.concat(*(F.coalesce(x, F.lit([]).cast("array<string>")) for x in found))


def fingerprint(paths: Column, layout: Layout) -> Column:
    """Hash of the paths that the layout knows; fields of other layouts don't count."""
    return F.xxhash64(F.array_join(F.array_sort(F.array_intersect(paths, F.lit(layout.paths()))), "\n"))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``turns``, the record's turns as (role, text); null if the record is null, not JSON or of no known layout.

    Where several layouts match, the one with most fields counts, then the first.
    """
    kinds = {x.items[0]: f"array<struct<`{x.items[1]}`:string,`{x.items[2]}`:string>>" for x in layouts if x.items}
    kinds |= {field: "string" for x in layouts for _, field in x.fields}
    typed = F.from_json(record, "struct<" + ",".join(f"`{name}`:{kind}" for name, kind in kinds.items()) + ">", ANY_LENGTH)
    turns = F.lit(None)
    for layout in sorted(reversed(layouts), key=lambda x: len(x.paths())):
        known = F.xxhash64(F.lit("\n".join(layout.paths())))
        turns = F.when(fingerprint(F.col("_paths"), layout) == known, layout.turns(F.col("_typed"))).otherwise(turns)
    return records.withColumns({"_paths": field_paths(F.col(record), layouts), "_typed": typed}).withColumn(
        "turns", turns).drop("_paths", "_typed")


def format_turns(records: DataFrame) -> DataFrame:
    """Add ``formatted``, the conversation as one text, and ``loss_spans``, the assistant's texts in it.

    A span is (start, length) in characters, from 0. No turns give an empty text and no spans.
    """
    role = lambda t: F.replace(F.replace(t["role"], F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(HEAD), role(t), F.lit("\n")).alias("head"),
        F.regexp_replace(t["text"], CONTROL, "\\\\$1").alias("body"), (t["role"] == "assistant").alias("trained")))
    whole = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(f"\n{END}\n"))), "")
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        head, body = F.length(part["head"]), F.length(part["body"])
        span = F.array(F.struct((done["at"] + head).alias("start"), body.alias("length")))
        return F.struct((done["at"] + head + body + len(END) + 2).alias("at"),
                        F.when(part["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return records.withColumn("_parts", parts).withColumns(
        {"formatted": whole, "loss_spans": F.aggregate("_parts", start, add, lambda done: done["spans"])}).drop("_parts")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, with their original roles and texts."""
    parts = F.split(formatted, f"\n{END}\n")
    role = lambda p: F.substr(F.substring_index(p, "\n", 1), F.lit(len(HEAD) + 1))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        F.replace(F.replace(role(p), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\")).alias("role"),
        _unescape(F.substr(p, F.length(F.substring_index(p, "\n", 1)) + 2)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The original text under the loss mask, without anything between the spans."""
    return F.array_join(F.transform(spans, lambda s: _unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_records(turns: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS[:1]) -> DataFrame:
    """One JSON record per conversation, from rows of conv_id, turn, role and text.

    A hash of conv_id deals the conversations to ``layouts``. One whose roles a
    layout with a field per turn cannot hold is written in the first layout,
    which must list its turns. Rows are ordered by turn, then role and text;
    repeated rows are repeated turns.
    """
    rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    said = lambda value: F.coalesce(value, F.lit(""))

    def written(layout: Layout) -> Column:
        if layout.items:
            name, role, text = layout.items
            return F.to_json(F.struct(F.transform("_rows", lambda r: F.struct(said(r["role"]).alias(role), said(r["text"]).alias(text))).alias(name)))
        return F.to_json(F.struct(*(said(F.get("_rows", F.lit(i))["text"]).alias(field) for i, (_, field) in enumerate(layout.fields))))

    record = written(layouts[0])
    for number, layout in enumerate(layouts[1:], 1):
        fits = F.lit(True) if layout.items else F.col("_rows.role") == F.lit([role for role, _ in layout.fields])
        dealt = F.pmod(F.xxhash64("conv_id"), F.lit(len(layouts))) == number
        record = F.when(dealt & fits, written(layout)).otherwise(record)
    return turns.groupBy("conv_id").agg(rows.alias("_rows")).select("conv_id", record.alias("record"))


def formatted_digests(records: DataFrame) -> DataFrame:
    """Format each conversation and return counts and digests of what reads back from the formatted text.

    ``turns_sha256`` covers every turn's role and text, each followed by a line
    feed; ``loss_sha256`` covers the text under the loss mask.
    """
    formatted = format_turns(canonical_turns(records))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = read_loss_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select("conv_id", "formatted", turns.alias("read"), loss.alias("loss")).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(F.array_join("read", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
