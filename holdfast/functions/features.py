"""SQL expressions for feature engineering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from holdfast.functions.sql import case_when, literal, map_lookup
from holdfast.schema import ADDONS, MISSING_SEGMENT, TARGET

# Inner bin edges (in months) and labels for the tenure groups.
TENURE_EDGES = (12, 24, 48, 60)
TENURE_LABELS = ("0-12", "13-24", "25-48", "49-60", "61+")


def safe_ratio(numerator: str, denominator: str, on_zero: float = 0.0) -> str:
    """Return the quotient, or ``on_zero`` when the denominator is 0."""
    return (
        f"if(({denominator}) = 0, {literal(on_zero)}, ({numerator}) / ({denominator}))"
    )


def bin_label(
    value: str, edges: Sequence[float], labels: Sequence[str], right: bool = False
) -> str:
    """Return the label of a value's bin. Bins are left-closed, or right-closed if ``right``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("There must be one label more than there are inner edges")
    op = "<=" if right else "<"
    conditions = [f"{value} {op} {literal(edge)}" for edge in edges] + [
        f"{value} IS NOT NULL"
    ]
    return case_when(zip(conditions, map(literal, labels)))


def tenure_group(tenure: str = "tenure") -> str:
    """Return the tenure group. Bins are left-closed, so a tenure of 12 falls in ``13-24``."""
    return bin_label(tenure, TENURE_EDGES, TENURE_LABELS)


def indicator(column: str, value: str, invert: bool = False) -> str:
    """Return 1 if the column equals ``value`` (differs, if ``invert``), else 0. Null stays null."""
    return f"int({column} {'!=' if invert else '='} {literal(value)})"


def count_matches(columns: Iterable[str], value: str) -> str:
    """Count the columns that equal ``value``."""
    return (
        "("
        + " + ".join(f"int({column} <=> {literal(value)})" for column in columns)
        + ")"
    )


def clip(value: str, low: float | None, high: float | None) -> str:
    """Clip a number to ``[low, high]``. Null stays null, and a bound of None is ignored."""
    bounds = (("<", literal(low)), (">", literal(high)))
    return case_when(
        ((f"{value} {op} {bound}", bound) for op, bound in bounds), f"double({value})"
    )


def encode_target(
    target: str = TARGET, positive: str = "Yes", negative: str = "No"
) -> str:
    """Encode the positive label as 1, the negative label as 0 and anything else as null."""
    return map_lookup(target, {positive: 1, negative: 0})


def segment_name(value: str) -> str:
    """Cast a value to its segment name, mapping nulls to ``MISSING_SEGMENT``."""
    return f"coalesce(string({value}), {literal(MISSING_SEGMENT)})"


# Impute a missing total by assuming the customer paid the current monthly charge every month.
IMPUTED_TOTAL_CHARGES = "coalesce(totalcharges, tenure * monthlycharges, 0D)"

# The seven engineered features, in the order they are appended after the stored features.
DERIVED_FORMULAS = {
    "avg_monthly_charge": safe_ratio("totalcharges", "tenure"),
    "tenure_group": tenure_group(),
    "has_internet": indicator("internetservice", "No", invert=True),
    "has_phone": indicator("phoneservice", "Yes"),
    "num_addons": count_matches(ADDONS, "Yes"),
    "is_month_to_month": indicator("contract", "Month-to-month"),
    "is_electronic_check": indicator("paymentmethod", "Electronic check"),
}
