"""Data quality for customer records: field-level rules, delivery-level checks and versioning."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.functions.features import encode_target
from holdfast.functions.text import violates_constraints, row_digest
from holdfast.operators.cleaning import normalize_text, parse_raw_records, text_column
from holdfast.runtime import materialize
from holdfast.schema import FIELD_NAMES, FIELDS, KEY, LABEL, Field


class DataQualityError(ValueError):
    """Raised when the data fails a blocking quality check."""


@dataclass(frozen=True)
class QualityLimits:
    """Data quality thresholds for a delivery. All bounds are inclusive."""

    duplicate_share: float = 0.01
    missing_share_per_column: float = 0.10
    missing_share_overall: float = 0.05
    churn_share: tuple[float, float] = (0.15, 0.50)
    total_charges_tolerance: float = 1.0
    total_charges_relative_tolerance: float = 0.0
    expected_rows: int | None = None


class ValidationRule(NamedTuple):
    """A field-level rule. ``broken`` is a SQL predicate matching parsed records that violate it."""

    field: str
    rule: str
    broken: str


KEY_RULE = ValidationRule(KEY, "missing", f"{KEY} IS NULL")


def build_field_rules(fields: Sequence[Field] = FIELDS) -> list[ValidationRule]:
    """Build the type, range and domain rules for rows from :func:`parse_raw_records`."""
    rules = []
    for field in fields:
        if field.dtype != "string":
            cast_failed = f"({text_column(field)} IS NOT NULL AND {field.name} IS NULL)"
            rules.append(ValidationRule(field.name, "type", cast_failed))
        if field.bounds or field.allowed:
            rule_name = "range" if field.bounds else "domain"
            rules.append(
                ValidationRule(
                    field.name, rule_name, violates_constraints(field.name, field)
                )
            )
    return rules


def build_consistency_rule(limits: QualityLimits = QualityLimits()) -> ValidationRule:
    """Build the rule that total charges are within tolerance of tenure times the monthly charge.

    The difference is rounded to the cent before comparison.
    """
    abs_diff = "round(abs(totalcharges - tenure * monthlycharges), 2)"
    relative_tolerance = (
        f"{sql.literal(limits.total_charges_relative_tolerance)} * abs(totalcharges)"
    )
    tolerance = (
        f"greatest({sql.literal(limits.total_charges_tolerance)}, {relative_tolerance})"
    )
    return ValidationRule(
        "totalcharges", "consistency", f"(({abs_diff} > {tolerance}) IS TRUE)"
    )


def require_columns(
    columns: Sequence[str],
    expected: Sequence[str],
    allow_extra: bool = False,
    check_order: bool = False,
) -> None:
    """Raise :class:`DataQualityError` unless ``columns`` match ``expected`` (case-sensitive)."""
    missing = [name for name in expected if name not in columns]
    extra = [] if allow_extra else list(Counter(columns) - Counter(expected))
    if missing or extra:
        raise DataQualityError(
            f"Missing columns: {missing}; unexpected columns: {extra}"
        )
    if check_order and [name for name in columns if name in expected] != list(expected):
        raise DataQualityError(f"The columns are not in the order {list(expected)}")


def quality_report(
    raw_df: DataFrame,
    group_cols: Sequence[str] = (),
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Run all quality checks on the raw records of each delivery, identified by ``group_cols``.

    Returns one row per delivery and check, with ``observed``, ``passed``, the failure ``reason``
    and the delivery's ``row_count``. The consistency check is non-blocking because prices change
    during a customer's tenure; ``delivery_passed`` requires all other checks to pass.
    """
    checks = _build_checks(limits)
    pass_exprs = {
        name: f"({name} BETWEEN {sql.literal(low)} AND {sql.literal(high)}) IS TRUE"
        for name, (_, low, high) in checks.items()
    }
    check_rows = [
        {
            "check_name": sql.literal(name),
            "observed": name,
            "passed": pass_exprs[name],
            "reason": f"if({pass_exprs[name]}, NULL, printf('%s is outside {low}..{high}', {name}))",
        }
        for name, (_, low, high) in checks.items()
    ]
    blocking_passed = " AND ".join(
        expr for name, expr in pass_exprs.items() if name != "consistency"
    )
    observed_exprs = {name: f"double({expr})" for name, (expr, _, _) in checks.items()}
    return (
        _compute_quality_counts(parse_raw_records(raw_df), group_cols, limits)
        .selectExpr(*group_cols, "row_count", *sql.alias_expressions(observed_exprs))
        .selectExpr(
            *group_cols,
            sql.inline_records(check_rows),
            f"{blocking_passed} AS delivery_passed",
            "row_count",
        )
    )


def build_snapshot_report(
    customers: DataFrame, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Run :func:`quality_report` on a typed customer table, treated as a single delivery."""
    string_df = customers.selectExpr(
        *(f"string({name}) AS {name}" for name in FIELD_NAMES)
    )
    return quality_report(string_df, limits=limits)


def enforce_quality(report: DataFrame, max_reported: int = 10) -> None:
    """Raise if any delivery in a :func:`quality_report` failed, listing the first few failures."""
    check_label = F.concat_ws(" ", *report.columns[: report.columns.index("observed")])
    failed_df = report.filter("NOT delivery_passed AND NOT passed")
    if failures := failed_df.select(check_label.alias("check"), "reason").take(
        max_reported
    ):
        details = "; ".join(f"{row.check}: {row.reason}" for row in failures)
        raise DataQualityError(f"Deliveries failed validation: {details}")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its ``null_count`` and the total ``row_count``."""
    null_count_exprs = {name: f"count_if({name} IS NULL)" for name in columns}
    rows = ({"column_name": sql.literal(name), "null_count": name} for name in columns)
    counts = df.selectExpr(
        "count(*) AS row_count", *sql.alias_expressions(null_count_exprs)
    )
    return counts.selectExpr(sql.inline_records(rows), "row_count")


def split_valid_invalid(
    raw_df: DataFrame, rules: Sequence[ValidationRule]
) -> tuple[DataFrame, DataFrame]:
    """Split raw records into a typed DataFrame of valid rows and a DataFrame of invalid rows.

    Invalid rows keep their raw values and get a ``reason`` listing every violated rule. The input
    is parsed only once for both outputs.
    """
    reason_exprs = ", ".join(
        f"if({rule.broken}, '{rule.field}: {rule.rule}', NULL)" for rule in rules
    )
    extra_cols = [name for name in raw_df.columns if name not in FIELD_NAMES]
    validated = parse_raw_records(raw_df).withColumn(
        "reason", F.expr(f"concat_ws('; ', {reason_exprs})")
    )
    validated = materialize(
        validated.selectExpr(
            *extra_cols, *FIELD_NAMES, "reason", "if(reason != '', raw, NULL) AS raw"
        )
    )
    return (
        validated.filter("reason = ''").select(*extra_cols, *FIELD_NAMES),
        validated.filter("reason != ''").select(*extra_cols, "raw.*", "reason"),
    )


def find_rule_violations(
    parsed_df: DataFrame, rules: Sequence[ValidationRule], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per rule violation, with ``field_name``, ``rule_name`` and ``raw_value``."""
    violation_exprs = (
        f"if({rule.broken}, array('{rule.field}', '{rule.rule}', raw.{rule.field}), NULL)"
        for rule in rules
    )
    exploded = parsed_df.selectExpr(
        *keep_cols, f"explode(array({', '.join(violation_exprs)})) AS cell"
    )
    return exploded.filter(F.isnotnull("cell")).selectExpr(
        *keep_cols,
        "cell[0] AS field_name",
        "cell[1] AS rule_name",
        "cell[2] AS raw_value",
    )


def find_duplicate_keys(raw_df: DataFrame, group_col: str) -> DataFrame:
    """Find duplicate customer ids within each delivery and flag those whose rows conflict."""
    keyed_df = normalize_text(raw_df, FIELD_NAMES).filter(F.isnotnull(KEY))
    distinct_rows = keyed_df.groupBy(
        group_col, KEY, F.expr(f"unhex({row_digest(FIELD_NAMES)})")
    ).agg(F.count("*").alias("copies"), F.min("record_id").alias("first_record_id"))
    return (
        distinct_rows.groupBy(group_col, KEY)
        .agg(
            F.sum("copies").alias("records"),
            F.count("*").alias("variants"),
            (F.count("*") > 1).alias("conflicting"),
            F.min("first_record_id").alias("first_record_id"),
        )
        .filter("records > 1")
    )


def compute_fingerprints(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``row_count`` and an order-independent content ``fingerprint`` for each group.

    The fingerprint sums chunks of the row digests. Unlike a hash over sorted rows, sums can be
    merged in any order, and unlike with XOR, pairs of duplicate rows do not cancel out.
    """
    chunk_sums = [
        F.expr(
            f"sum(cast(conv(substr(digest, {start}, 15), 16, 10) AS decimal(28, 0)))"
        )
        for start in (1, 16, 31)
    ]
    digests = df.selectExpr(*group_cols, f"{row_digest(columns)} AS digest")
    return digests.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.sha2(F.concat_ws(":", F.count("*"), *chunk_sums), 256).alias("fingerprint"),
    )


def dataset_version(customers: DataFrame) -> str:
    """Return a version id that changes exactly when the customer table's content changes."""
    return compute_fingerprints(customers, FIELD_NAMES).first().fingerprint[:32]


def _build_checks(limits: QualityLimits) -> dict[str, tuple[str, float, float]]:
    """Map each check name to a SQL expression over a delivery's counts, and its min and max."""
    missing_count_cols = [f"missing_{name}" for name in FIELD_NAMES]
    checks = {
        "types": ("broken_type", 0, 0),
        "ranges": ("broken_range", 0, 0),
        "domains": ("broken_domain", 0, 0),
        "unique_id": (f"row_count - missing_{KEY} - distinct_ids", 0, 0),
        "duplicate_rows": (
            "(row_count - distinct_rows) / row_count",
            0,
            limits.duplicate_share,
        ),
        "missing_column": (
            f"greatest({', '.join(missing_count_cols)}) / row_count",
            0,
            limits.missing_share_per_column,
        ),
        "missing_total": (
            f"({' + '.join(missing_count_cols)}) / (row_count * {len(missing_count_cols)})",
            0,
            limits.missing_share_overall,
        ),
        "class_balance": ("churn_share", *limits.churn_share),
        "consistency": ("broken_consistency", 0, 0),
    }
    if limits.expected_rows is not None:
        checks["expected_rows"] = (
            "row_count",
            limits.expected_rows,
            limits.expected_rows,
        )
    return checks


def _compute_quality_counts(
    parsed_df: DataFrame, group_cols: Sequence[str], limits: QualityLimits
) -> DataFrame:
    """Compute all counts needed by the quality checks in a single scan.

    Only each record's id, digest and a few small integers are shuffled. Duplicates are combined
    map-side, and grouping by digest avoids skew from a large delivery or a heavily repeated id.
    """
    rules = [*build_field_rules(), build_consistency_rule(limits)]
    violation_counts = {
        f"broken_{rule_name}": " + ".join(
            f"int({rule.broken})" for rule in rules if rule.rule == rule_name
        )
        for rule_name in dict.fromkeys(rule.rule for rule in rules)
    }
    null_bits = (
        f"if({text_column(f)} IS NULL, {1 << bit}, 0)" for bit, f in enumerate(FIELDS)
    )
    row_exprs = {
        "digest": f"unhex({row_digest(map(text_column, FIELDS))})",
        "gaps": " + ".join(null_bits),
        LABEL: encode_target(),
        **violation_counts,
    }
    distinct_rows = (
        parsed_df.selectExpr(*group_cols, KEY, *sql.alias_expressions(row_exprs))
        .groupBy(*group_cols, KEY, *row_exprs)
        .count()
    )
    agg_exprs = {
        "row_count": "sum(count)",
        "distinct_rows": "count(*)",
        "distinct_ids": f"count(DISTINCT {KEY})",
        "churn_share": f"sum(count * {LABEL}) / sum(if({LABEL} IS NULL, NULL, count))",
        **{name: f"sum(count * {name})" for name in violation_counts},
        **{
            f"missing_{f}": f"sum(count * getbit(gaps, {bit}))"
            for bit, f in enumerate(FIELD_NAMES)
        },
    }
    return distinct_rows.groupBy(*group_cols).agg(
        *map(F.expr, sql.alias_expressions(agg_exprs))
    )
