"""JSON expressions for landed payloads and saved response pages.

All parsing is done by ``from_json`` inside the JVM. Bare ``NaN`` / ``Infinity`` tokens are
accepted (Spark's ``allowNonNumericNumbers`` default). Where the raw JSON *type* of a field
matters, the field is parsed as ``variant`` and typed with ``schema_of_variant``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Single quotes are no JSON.
STRICT = {"allowSingleQuotes": "false"}

# One observation record as silver reads it. Every field is read as a type that accepts any
# JSON value (text or variant): a field of an unexpected type must leave that field NULL,
# never mark the whole record unreadable. ``value`` and ``decimal`` stay variants so that a
# JSON string "12.5" can be told apart from the number 12.5; ``date`` is read as text so that
# the number 2020.0 keeps its own spelling and fails the digits rule.
RECORD_DDL = (
    "indicator variant, country variant, "
    "countryiso3code string, date string, value variant, "
    "unit string, obs_status string, decimal variant"
)

# The raw JSON types of the fields the record rules judge.
RAW_TYPES_DDL = "countryiso3code variant, date variant, value variant"

# Only what the object test and the payload's indicator id need.
INDICATOR_ONLY_DDL = "indicator variant"


# Ends a text while it is parsed. Made up anew in each process, so no stored text can hold it.
END = uuid.uuid4().hex


def one_json_value(text: Column, kind: str) -> Column:
    """The text as a value of type ``kind``, or NULL when it is not exactly one such JSON value.

    Spark's parser stops after the first value. So the text is read as the first of two elements of
    an array that closes with an end mark: if anything follows the text's first value, the array does
    not have two elements, or the second is not the mark. A struct gets a last field ``_end``, NULL.
    """
    if kind.startswith("struct<"):
        kind, mark = f"{kind[:-1]}, _end: string>", f'{{"_end":"{END}"}}'
        ended = lambda last: last["_end"] == END
    elif kind.startswith("map<"):
        mark, ended = f'{{"{END}":null}}', lambda last: F.map_contains_key(last, END)
    elif kind.startswith("array<"):
        mark, ended = f'["{END}"]', lambda last: F.get(last, F.lit(0)) == END
    else:
        mark, ended = f'"{END}"', lambda last: F.try_variant_get(last, "$", "string") == END
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f",{mark}]")), f"array<{kind}>", STRICT)
    # A filter over a single item names the parsed array once, so that it is not parsed again.
    whole = F.filter(F.array(items), lambda x: (F.size(x) == 2) & ended(F.get(x, F.lit(1))))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def parse_json_record(payload: Column, ddl: str = RECORD_DDL) -> Column:
    """Parse a payload against ``ddl``; NULL when the text is not one JSON object."""
    fields = ", ".join(re.sub(r"^(\w+) ", r"\1: ", f) for f in ddl.split(", "))
    return one_json_value(payload, f"struct<{fields}>")


def is_json_object(parsed: Column) -> Column:
    """True when the parsed payload was a JSON object (NaN tokens allowed), else False."""
    return parsed.isNotNull()


def json_type(v: Column) -> Column:
    """Type name of a variant: BIGINT, DOUBLE, DECIMAL(p,s), STRING, BOOLEAN, VOID (JSON null),
    ARRAY<..>, OBJECT<..>; SQL NULL when the key is absent."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    """True when the variant holds a JSON number (NaN and Infinity tokens included)."""
    t = json_type(v)
    return F.coalesce(
        t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL"),
        F.lit(False),
    )


def json_number(v: Column) -> Column:
    """The variant as a double when it holds a JSON number, else NULL."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def value_type_ok(v: Column) -> Column:
    """Value rule on the raw JSON type: absent, null, a number or a boolean pass; a string,
    an array or an object fails."""
    t = json_type(v)
    return t.isNull() | (t == "VOID") | (t == "BOOLEAN") | is_json_number(v)


def json_field_text(v: Column, field: str) -> Column:
    """Text of ``field`` of a variant object: a string's content, other JSON as JSON text;
    NULL when the variant is not an object or lacks the field."""
    return F.try_variant_get(v, f"$.{field}", "string")


def json_int(v: Column) -> Column:
    """The variant as an int when it holds a JSON integer that fits 32 bits, else NULL."""
    return F.when(json_type(v) == "BIGINT", F.try_variant_get(v, "$", "int"))


def json_array_items(text: Column) -> Column:
    """Items of a JSON array as JSON text (a JSON null item gives SQL NULL); NULL when the
    text is not a JSON array."""
    return one_json_value(text, "array<string>")


# A JSON number token (NaN and Infinity tokens included) right after a "value" key.
VALUE_NUMBER_TOKEN = r'"value"\s*:\s*(-?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|Infinity))'


def json_value_text(payload: Column, v: Column) -> Column:
    """The ``value`` key of a payload as text: a string's content, a number's own JSON
    spelling, ``true``/``false``, the JSON text of an array or object, NULL when null or absent.

    A number's spelling is taken from the payload text (the parsed double would re-spell
    ``1e3`` as ``1000.0``): the first number token following a ``"value"`` key that reads back as
    the parsed number; otherwise the variant's own rendering.
    """
    t = json_type(v)
    tokens = F.regexp_extract_all(payload, F.lit(VALUE_NUMBER_TOKEN), 1)
    parsed = F.try_variant_get(v, "$", "double")
    same = F.filter(tokens, lambda x: x.try_cast("double").eqNullSafe(parsed))
    number_text = F.coalesce(F.get(same, F.lit(0)), F.try_variant_get(v, "$", "string"))
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(is_json_number(v), number_text)
        .when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "string"))
        .otherwise(one_json_value(payload, "struct<value: string>")["value"])
    )
