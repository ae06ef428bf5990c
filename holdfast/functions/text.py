"""Parsing of raw string values: whitespace, missing-value tokens, numbers and field constraints."""

from __future__ import annotations

from collections.abc import Iterable

from holdfast.functions.sql import literal, literal_list
from holdfast.schema import Field

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Tokens that represent a missing value in source files.
MISSING_TOKENS = ("", " ", "NA", "N/A", "null", "NULL")

# Spark's casts also accept NaN, Infinity, 1d and hexadecimal floats, so validate the format first.
_NUMBER_PATTERNS = {
    "int": r"\A[+-]?[0-9]{1,9}\z",
    "double": r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}
_SPECIAL_CHARACTERS = r"[^\p{L}\p{M}\p{N}]+"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def null_if_missing(text: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    """Replace missing-value tokens with null."""
    return f"if({text} IN ({literal_list(tokens)}), NULL, {text})"


def lower(text: str) -> str:
    """Convert to lowercase using the default Unicode case mapping, regardless of locale."""
    return f"lower({text})"


def replace_special(text: str) -> str:
    """Replace each run of characters other than letters, marks and numbers with an underscore."""
    return f"regexp_replace({text}, {literal(_SPECIAL_CHARACTERS)}, '_')"


def finite_or_null(number: str) -> str:
    """Replace infinite and NaN doubles with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def parse(text: str, dtype: str) -> str:
    """Parse trimmed text as ``string``, ``int`` or ``double``. Invalid values become null."""
    if dtype == "string":
        return text
    number = f"try_cast({text} AS {dtype})"
    value = finite_or_null(number) if dtype == "double" else number
    return f"if({text} RLIKE {literal(_NUMBER_PATTERNS[dtype])}, {value}, NULL)"


def violates_constraints(value: str, field: Field) -> str:
    """Check whether a typed value violates its field's bounds or allowed values. Nulls never do."""
    if field.bounds:
        low, high = field.bounds
        return f"(({value} < {low} OR {value} > {high}) IS TRUE)"
    if field.allowed:
        return f"(({value} IN ({literal_list(field.allowed)})) IS FALSE)"
    return "false"


def row_digest(columns: Iterable[str]) -> str:
    """Return a row's SHA-256 hex digest.

    Column boundaries affect the hash, and null hashes differently from any string.
    """
    string_exprs = ", ".join(f"string({column})" for column in columns)
    return f"sha2(to_json(array({string_exprs})), 256)"
