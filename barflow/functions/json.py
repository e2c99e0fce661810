"""JSON expressions over text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.metrics import integral_bigint


# Single quotes, NaN and Infinity are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_object(text: Column, kind: str) -> Column:
    """The one JSON object that ``text`` holds, read as type ``kind``, or null if it is anything else.

    Text behind the object or a second object makes it null: the text is read as the only
    element of an array.  The text is parsed once, however often the result is looked at.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", STRICT)
    closed = text.endswith("}") | F.rtrim(F.translate(text, "\r\n\t", "   ")).endswith("}")
    single = F.filter(F.array(F.when(closed, alone)), lambda found: F.size(found) == 1)
    return F.get(F.flatten(single), 0)


def _last_of_repeated(found: Column) -> Column:
    keys = F.map_keys(found)
    last = F.filter(
        F.map_entries(found),
        lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]),
    )
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(found)


def object_map(text: Column) -> Column:
    """Top-level keys of a JSON object as a string map, or null if ``text`` is not one.

    String values come back as their text, nested values as compact JSON text and
    JSON null as null, so omitted keys and explicit nulls stay distinguishable.  The last
    of repeated keys counts.
    """
    return F.get(F.transform(F.array(one_object(text, "map<string,string>")), _last_of_repeated), 0)


def is_object(text: Column) -> Column:
    """True when ``text`` holds one JSON object, false otherwise (null text included)."""
    return one_object(text, "struct<_: string>").isNotNull()


def whole_number(v: Column) -> Column:
    """A VARIANT as BIGINT if it is a number without a fraction that fits, else null.

    ``12.0`` gives 12; ``12.5``, ``"12"`` and numbers beyond 64 bits give null.
    """
    kind = F.schema_of_variant(v)
    exact = (kind == "BIGINT") | (kind.startswith("DECIMAL") & kind.endswith(",0)"))
    rounded = F.when(kind == "DOUBLE", F.try_variant_get(v, "$", "double"))
    return F.when(exact, F.try_variant_get(v, "$", "bigint")).otherwise(integral_bigint(rounded))


def variant(text: Column) -> Column:
    """``text`` parsed into a VARIANT, null when it is not valid JSON."""
    return F.try_parse_json(text)


def json_type(v: Column, path: str) -> Column:
    """The JSON type found at ``path`` of a VARIANT: BIGINT, STRING, DECIMAL(..), VOID, ..."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def canonical(text: Column) -> Column:
    """Compact JSON text of the same value with keys sorted at every level, nulls kept."""
    return F.to_json(F.try_parse_json(text))
