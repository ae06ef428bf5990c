"""Group and counterfactual fairness metrics across protected customer attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import sql
from holdfast.functions.features import segment_name
from holdfast.models.bundle import ModelBundle
from holdfast.schema import FEATURE_FIELDS, KEY, LABEL

PROTECTED_ATTRIBUTES = ("gender", "seniorcitizen")


def audit_fairness(
    bundle: ModelBundle,
    customers: DataFrame,
    attributes: Sequence[str] = PROTECTED_ATTRIBUTES,
) -> DataFrame:
    """Compute flagged rate, TPR, FPR, precision and flip rate per attribute and observed value.

    ``flagged_ratio`` is a segment's flagged rate divided by the highest rate among the attribute's
    non-null segments. A customer counts as a flip if the prediction differs across the attribute's
    allowed values, with all other features held constant.
    """
    allowed_values = {field.name: field.allowed for field in FEATURE_FIELDS}
    baseline = {"changed": "''", **{name: f"stored.{name}" for name in attributes}}
    counterfactuals = [
        baseline | {"changed": sql.literal(name), name: sql.literal(value)}
        for name in attributes
        for value in allowed_values[name]
    ]
    nested_df = customers.withColumn("stored", F.struct(*attributes)).drop(*attributes)
    predictions = bundle.predict(
        nested_df.selectExpr("*", sql.inline_records([baseline, *counterfactuals]))
    )
    prediction_exprs = {
        name: f"if(changed = '{name}', churn_prediction, NULL)" for name in attributes
    }
    per_customer = predictions.groupBy(
        KEY, LABEL, *(f"stored.{name}" for name in attributes)
    ).agg(
        F.expr("int(any(changed = '' AND churn_prediction)) AS flagged"),
        *(
            F.expr(f"int(any({expr}) != every({expr})) AS {name}_flips")
            for name, expr in prediction_exprs.items()
        ),
    )
    unpivot_expr = sql.inline_records(
        {
            "attribute": sql.literal(name),
            "value": f"string({name})",
            "flips": f"{name}_flips",
        }
        for name in attributes
    )
    metrics = {
        "customers": "count(*)",
        "flagged_rate": "avg(flagged)",
        "tpr": f"avg(flagged) FILTER (WHERE {LABEL} = 1)",
        "fpr": f"avg(flagged) FILTER (WHERE {LABEL} = 0)",
        "precision": f"avg({LABEL}) FILTER (WHERE flagged = 1)",
        "flip_rate": "avg(flips)",
        "rate_with_value": "avg(flagged) FILTER (WHERE value IS NOT NULL)",
    }
    segments = (
        per_customer.selectExpr(LABEL, "flagged", unpivot_expr)
        .groupBy("attribute", F.expr(segment_name("value")).alias("segment"))
        .agg(*map(F.expr, sql.alias_expressions(metrics)))
    )
    max_rate = F.max("rate_with_value").over(Window.partitionBy("attribute"))
    ratio = F.try_divide("flagged_rate", max_rate).alias("flagged_ratio")
    return segments.select(
        *segments.columns[:4], ratio, "tpr", "fpr", "precision", "flip_rate"
    )
