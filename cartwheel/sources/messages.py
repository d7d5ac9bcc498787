"""Event messages: keyed JSON encoding, decoding, and rejects of undecodable values.

A message value is accepted when it is valid UTF-8 text of a JSON object.
Each of the nine field keys gives its string value, a number or boolean its
JSON text, and an absent key or JSON null gives NULL; other keys are ignored.
Anything else (NULL, empty, not JSON, truncated, an array or a scalar) is a
reject, routed aside so ingestion continues past it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schema import RAW_FIELDS

_EVENT = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS])
# Everything up to the next number outside a string, and that number.
_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_NESTED = r'\A[\x20\t\r\n]*+\{[^\[{]*+[\[{]'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_events(raw: DataFrame) -> DataFrame:
    """msg_key (user_id bytes, NULL for NULL) and msg_value (JSON of all nine fields, NULL as null)."""
    value = F.to_json(F.struct(*RAW_FIELDS), {"ignoreNullFields": "false"})
    return raw.select(
        F.col("user_id").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def is_accepted(value: Column) -> Column:
    """True when the value is UTF-8 text of exactly one JSON object.

    The JSON reader stops after the first value it finds. So the text is read as
    the first of two elements of an array; the second is its digest, which
    the text cannot hold itself, and is found only if the text ends where its value does.
    """
    text = value.cast("string")
    mark = F.md5(value)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", _STRICT)
    whole = (F.size(pair) == 2) & (F.get(pair, F.lit(1)) == mark)
    return value.isNotNull() & F.is_valid_utf8(text) & F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & F.coalesce(whole, F.lit(False))


def decode_messages(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """The nine raw fields of every accepted message, values unchanged."""
    text = F.col(value).cast("string")
    # As strings, numbers are not rewritten: 12.50 stays 12.50. Within a list or an object they stay numbers.
    plain = F.from_json(F.regexp_replace(text, _NUMBER, '$1"$2"'), _EVENT, _STRICT)
    nested = F.from_json(F.when(text.rlike(_NESTED), text), _EVENT, _STRICT)
    both = messages.filter(is_accepted(F.col(value))).select(plain.alias("_m"), nested.alias("_n"))
    return both.select(*[F.when(F.col(f"_n.{c}").rlike(r"\A[\[{]"), F.col(f"_n.{c}")).otherwise(F.col(f"_m.{c}")).alias(c) for c in RAW_FIELDS])


def message_rejects(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """topic_partition, msg_offset and raw_value text of every rejected message."""
    rejected = messages.filter(~F.coalesce(is_accepted(F.col(value)), F.lit(False)))
    return rejected.select("topic_partition", "msg_offset", F.col(value).cast("string").alias("raw_value"))
