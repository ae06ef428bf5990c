"""Strict, typed JSON parsing that distinguishes 18 from "18".

``from_json`` is fast, but coerces any value to a string if the schema asks for one and returns
partial results for malformed input. Variants preserve each value's JSON type, but are several times
as expensive. :func:`with_json_object` therefore uses the ``from_json`` result where it is
unambiguous, and falls back to variant parsing for the other rows.

Both parsers ignore trailing content after the first value. To detect it, the input is wrapped in an
envelope object that must parse to exactly its own two keys. The keys are random, so the input
cannot forge the envelope's end marker or overwrite its payload.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.sql import identifier, literal, struct, with_columns_no_pushdown
from holdfast.functions.text import finite_or_null
from holdfast.session import JSON_SETTINGS, apply_default_settings

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'error')"""
# Matches an array, object, boolean or number that ``from_json`` has coerced to a string.
_NON_STRING_JSON_PATTERN = r"(?m)^(?:[\[{]|(?:true|false|-?[0-9][0-9.eE+-]*+)$)"
_VALUE_KEY, _END_KEY = (f"k{secrets.token_hex(8)}" for _ in range(2))


class JsonType(NamedTuple):
    """A Spark type and how to ``read`` it from a variant. Mismatched JSON values read as null.

    ``witness`` builds an expression that validates a ``from_json`` value. Its result matches
    ``_NON_STRING_JSON_PATTERN`` when the value is unreliable and must be reparsed as a variant.
    """

    dtype: str
    read: Callable[[str], str]
    witness: Callable[[str], str] = lambda value: "NULL"


def _read_string(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def _read_number(value: str) -> str:
    number = finite_or_null(f"try_cast({value} AS double)")
    return f"if(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, {number})"


def _read_whole_number(value: str) -> str:
    as_int = f"try_cast({value} AS int)"
    return f"if({_read_number(value)} = {as_int}, {as_int}, NULL)"


def _read_integer(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS int), NULL)"


STRING = JsonType("string", _read_string, lambda value: value)
NUMBER = JsonType(
    "double", _read_number, lambda value: f"if(abs({value}) = 'inf', '0', NULL)"
)
# Both are 32-bit. WHOLE_NUMBER accepts 18 and 18.0, while INTEGER accepts only 18.
WHOLE_NUMBER = JsonType("int", _read_whole_number)
INTEGER = JsonType("int", _read_integer)


def object_type(fields: Mapping[str, JsonType]) -> JsonType:
    """Define a JSON object read as a struct. Keys are case-sensitive and extra keys are ignored."""
    variant_ddl = ", ".join(f"{identifier(key)}: variant" for key in fields)
    typed = struct(
        {key: field.read(f"it.{identifier(key)}") for key, field in fields.items()}
    )

    def read(value: str) -> str:
        return _let(
            f"try_cast({value} AS struct<{variant_ddl}>)",
            f"if(it IS NULL, NULL, {typed})",
        )

    def build_check(value: str) -> str:
        checks = (
            field.witness(f"{value}.{identifier(key)}") for key, field in fields.items()
        )
        return f"concat_ws('\\n', {', '.join(checks)})"

    fields_ddl = ", ".join(
        f"{identifier(key)}: {field.dtype}" for key, field in fields.items()
    )
    return JsonType(f"struct<{fields_ddl}>", read, build_check)


def array_type(item_type: JsonType) -> JsonType:
    """Define a JSON array whose elements are read as ``item_type``."""
    return JsonType(
        f"array<{item_type.dtype}>",
        lambda value: f"transform(try_cast({value} AS array<variant>), e -> {item_type.read('e')})",
        lambda value: f"concat_ws('\\n', transform({value}, e -> {item_type.witness('e')}))",
    )


def with_json_object(
    df: DataFrame, json_col: str, json_type: JsonType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, or null if it is not a JSON object."""
    apply_default_settings(df.sparkSession, JSON_SETTINGS)
    schema = f"{_VALUE_KEY} map<string, array<{json_type.dtype}>>, error string"
    document = f"""concat('{{"{_VALUE_KEY}": ', {_wrap_in_envelope(json_col)}, '}}')"""
    parsed_df = with_columns_no_pushdown(
        df, {"_fast": f"from_json({document}, '{schema}', {_STRICT_JSON_OPTIONS})"}
    )
    is_valid, payload = _unwrap_envelope(f"_fast.{_VALUE_KEY}")
    use_fast_path = f"""_fast.error IS NULL AND {is_valid}
        AND {json_type.witness(payload)} NOT RLIKE {literal(_NON_STRING_JSON_PATTERN)}"""
    value = (
        f"if({use_fast_path}, {payload}, {json_type.read(_parse_variant(json_col))})"
    )
    return with_columns_no_pushdown(parsed_df, {output_col: value}).drop("_fast")


def with_json_string(
    df: DataFrame, json_col: str, key_path: str, output_col: str
) -> DataFrame:
    """Add the JSON string at the dot-separated ``key_path`` as ``output_col``, or null if none."""
    apply_default_settings(df.sparkSession, JSON_SETTINGS)
    get_child = (
        "(node, part) -> try_element_at(try_cast(node AS map<string, variant>), part)"
    )
    extracted = (
        f"aggregate(split({key_path}, '[.]'), {_parse_variant(json_col)}, {get_child})"
    )
    return with_columns_no_pushdown(
        df, {output_col: _let(extracted, STRING.read("it"))}
    )


def _wrap_in_envelope(json_col: str) -> str:
    return f"""concat('{{"{_VALUE_KEY}": [', {json_col}, '], "{_END_KEY}": []}}')"""


def _unwrap_envelope(envelope: str) -> tuple[str, str]:
    """Return expressions for whether an envelope map holds exactly one value, and for the value."""
    values = f"try_element_at({envelope}, '{_VALUE_KEY}')"
    has_expected_keys = (
        f"size({envelope}) = 2 AND map_contains_key({envelope}, '{_END_KEY}')"
    )
    return f"{has_expected_keys} AND size({values}) = 1", f"get({values}, 0)"


def _parse_variant(json_col: str) -> str:
    parsed = f"try_cast(try_parse_json({_wrap_in_envelope(json_col)}) AS map<string, array<variant>>)"
    is_valid, payload = _unwrap_envelope("it")
    return _let(parsed, f"if({is_valid}, {payload}, NULL)")


def _let(value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``it`` in ``body``."""
    return f"transform(array({value}), it -> {body})[0]"
