"""Tests comparing model explanations with brute-force Shapley values."""

import numpy as np
import pytest

from holdfast.plans import scoring
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.inputs import model, small_registry

PRODUCTION_MODEL = small_registry()[0]


@pytest.fixture(scope="module")
def shapley(customers):
    return {
        row["customerid"]: brute_force.shapley_values(PRODUCTION_MODEL, row)
        for row in customers
    }


def expected_explanation(registered_model, row):
    features = brute_force.prepare_features(row, registered_model["inputs"])
    return {
        "customerid": row["customerid"],
        "base_value": brute_force.expected_tree_margin(
            registered_model, features, known=()
        ),
        "margin": brute_force.expected_tree_margin(registered_model, features),
        **brute_force.shapley_values(registered_model, row),
    }


def test_outreach_list(spark, customer_dir, customers, shapley):
    expected = []
    active_customers = [row for row in customers if row["churn"] != "Yes"]
    for contract in {row["contract"] for row in active_customers}:
        segment_rows = (row for row in active_customers if row["contract"] == contract)
        ranked = sorted(
            (-brute_force.predict_tree_margin(PRODUCTION_MODEL, r), r["customerid"])
            for r in segment_rows
        )
        for rank, (negated_margin, customer_id) in enumerate(ranked[:100], start=1):
            rank_fields = {
                "segment": contract or "(missing)",
                "place": rank,
                "customerid": customer_id,
            }
            score_fields = {
                "churn_probability": float(brute_force.sigmoid(-negated_margin))
            }
            expected.append(
                rank_fields
                | score_fields
                | brute_force.top_feature_columns(shapley[customer_id])
            )
    assert_same_rows(collect_rows(scoring.outreach_list(spark, customer_dir)), expected)
