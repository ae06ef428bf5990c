"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import numpy as np

from holdfast.schema import (
    ADDONS,
    CATEGORICALS,
    FLAG_FEATURES,
    NUMERICS,
    PREPARED_FEATURES,
    PREPARED_CATEGORICALS,
    PREPARED_NUMERICS,
)
from tests.support.inputs import true_log_odds


def label(customer: dict) -> int | None:
    return {"Yes": 1, "No": 0}.get(customer["churn"])


def filter_labelled(customers: Sequence[dict]) -> list[dict]:
    return [customer for customer in customers if label(customer) is not None]


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the AUC by comparing every churner with every non-churner."""
    labels = np.array(labels)
    scores = np.array(scores)
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def compute_auc(rows: Sequence[dict], **filters: object) -> float:
    """Compute the AUC of the scored rows that match the given column values."""
    matched_rows = [row for row in rows if filters.items() <= row.items()]
    return auc(
        [row["churned"] for row in matched_rows],
        [row["probability"] for row in matched_rows],
    )


def compute_auc_gap(scored_rows: Sequence[dict], customers: Sequence[dict]) -> float:
    """Return the AUC of the true log-odds minus the AUC of the scores, both on held-out rows."""
    log_odds_by_id = {row["customerid"]: true_log_odds(row) for row in customers}
    held_out_rows = [row for row in scored_rows if row["data_split"] != "train"]
    oracle_rows = [
        {**row, "probability": log_odds_by_id[row["customerid"]]}
        for row in held_out_rows
    ]
    return compute_auc(oracle_rows) - compute_auc(held_out_rows)


def _total(customer: dict) -> float:
    if customer["totalcharges"] is not None:
        return customer["totalcharges"]
    return (customer["tenure"] or 0) * (customer["monthlycharges"] or 0.0)


def fit_preprocessing(train_rows: Sequence[dict]) -> list[tuple]:
    """Compute imputation values and clipping bounds in the model registry's format."""
    preprocessing = []
    for name in NUMERICS:
        values = [
            _total(row) if name == "totalcharges" else row[name] for row in train_rows
        ]
        median = float(np.median([value for value in values if value is not None]))
        q1, q3 = np.quantile(
            [median if v is None else v for v in values], [0.25, 0.75]
        ).tolist()
        preprocessing.append(
            (name, median, None, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        )
    for name in CATEGORICALS:
        counts = Counter(str(row[name]) for row in train_rows if row[name] is not None)
        preprocessing.append(
            (name, None, max(sorted(counts), key=counts.get), None, None)
        )
    return preprocessing


def prepare_features(customer: dict, preprocessing: Sequence[tuple]) -> dict:
    """Return one customer's imputed, clipped and derived features, with categories as strings."""
    raw = {**customer, "totalcharges": _total(customer)}
    row = {}
    for name, fill_number, fill_text, low, high in preprocessing:
        if name in NUMERICS:
            row[name] = float(
                min(max(fill_number if raw[name] is None else raw[name], low), high)
            )
        else:
            row[name] = fill_text if raw[name] is None else str(raw[name])
    tenure_groups = ["0-12", "13-24", "25-48", "49-60", "61+"]
    return row | {
        "avg_monthly_charge": (
            row["totalcharges"] / row["tenure"] if row["tenure"] else 0.0
        ),
        "tenure_group": tenure_groups[
            sum(row["tenure"] >= edge for edge in (12, 24, 48, 60))
        ],
        "has_internet": int(row["internetservice"] != "No"),
        "has_phone": int(row["phoneservice"] == "Yes"),
        "num_addons": sum(row[addon] == "Yes" for addon in ADDONS),
        "is_month_to_month": int(row["contract"] == "Month-to-month"),
        "is_electronic_check": int(row["paymentmethod"] == "Electronic check"),
    }


def build_design_matrix(
    train_rows: Sequence[dict], customers: Sequence[dict]
) -> dict[str, np.ndarray]:
    """Build design matrix columns for ``customers``, fitting the transforms on ``train_rows``."""
    preprocessing = fit_preprocessing(train_rows)
    columns = {}
    prepared_train, rows = (
        [prepare_features(row, preprocessing) for row in data]
        for data in (train_rows, customers)
    )
    for name in (*PREPARED_NUMERICS, *FLAG_FEATURES):
        train_values, values = (
            np.array([row[name] for row in data], float)
            for data in (prepared_train, rows)
        )
        columns[name] = (
            values
            if name in FLAG_FEATURES
            else (values - train_values.mean()) / (train_values.std() or 1)
        )
    for name in PREPARED_CATEGORICALS:
        for value in sorted({row[name] for row in prepared_train})[1:]:
            columns[f"{name}={value}"] = np.array(
                [row[name] == value for row in rows], float
            )
    return columns


def fit_logistic_regression(
    columns: Sequence[np.ndarray],
    labels: Sequence[int],
    c: float = 1.0,
    balanced: bool = True,
) -> np.ndarray:
    """Return the intercept and weights that minimise L2-regularised log loss, by Newton's method."""
    y = np.array(labels)
    x = np.column_stack([np.ones(len(y)), *columns])
    sample_weight = c * (
        len(y) / (2 * np.bincount(y))[y] if balanced else np.ones(len(y))
    )
    penalty = np.diag([0.0] + [1.0] * len(columns))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ beta)
        hessian = (x.T * sample_weight * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(
            hessian, x.T @ (sample_weight * (p - y)) + penalty @ beta
        )
    return beta


def predict_logistic_probabilities(
    train_rows: Sequence[dict], customers: Sequence[dict], **fit_params
) -> dict:
    """Fit an exact logistic regression on ``train_rows`` and return probabilities by customer ID."""
    train_columns = list(build_design_matrix(train_rows, train_rows).values())
    beta = fit_logistic_regression(
        train_columns, list(map(label, train_rows)), **fit_params
    )
    margins = beta[0] + beta[1:] @ np.array(
        list(build_design_matrix(train_rows, customers).values())
    )
    return dict(zip((row["customerid"] for row in customers), sigmoid(margins)))


def expected_tree_margin(
    model: dict, features: dict, known: Sequence[str] = PREPARED_FEATURES
) -> float:
    """Return a boosted model's margin given the ``known`` features, averaging other splits by cover."""
    nodes = {(node["tree_no"], node["node_no"]): node for node in model["nodes"]}

    def evaluate_node(node: dict) -> float:
        if node["feature"] is None:
            return node["leaf_value"]
        left, right = (
            nodes[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        )
        if node["feature"] not in known:
            weighted_sum = (
                evaluate_node(left) * left["cover"]
                + evaluate_node(right) * right["cover"]
            )
            return weighted_sum / (left["cover"] + right["cover"])
        value = features[node["feature"]]
        threshold = node.get("cut")
        goes_left = (
            value in node["categories"] if threshold is None else value <= threshold
        )
        return evaluate_node(left if goes_left else right)

    return model["intercept"] + sum(
        evaluate_node(node) for key, node in nodes.items() if key[1] == 0
    )


def predict_tree_margin(model: dict, customer: dict) -> float:
    return expected_tree_margin(model, prepare_features(customer, model["inputs"]))


def shapley_values(model: dict, customer: dict) -> dict[str, float]:
    """Compute exact Shapley values by enumerating all feature subsets of each tree."""
    features = prepare_features(customer, model["inputs"])
    contributions = dict.fromkeys(PREPARED_FEATURES, 0.0)
    for tree_no in {node["tree_no"] for node in model["nodes"]}:
        tree = {
            "intercept": 0,
            "nodes": [n for n in model["nodes"] if n["tree_no"] == tree_no],
        }
        tree_features = {node["feature"] for node in tree["nodes"]} - {None}
        subsets = (
            s
            for size in range(len(tree_features) + 1)
            for s in combinations(tree_features, size)
        )
        margins = {
            frozenset(subset): expected_tree_margin(tree, features, subset)
            for subset in subsets
        }
        for subset, subset_margin in margins.items():
            for feature in tree_features - subset:
                inverse_weight = len(tree_features) * math.comb(
                    len(tree_features) - 1, len(subset)
                )
                contributions[feature] += (
                    margins[subset | {feature}] - subset_margin
                ) / inverse_weight
    return contributions


def top_feature_columns(contributions: dict[str, float]) -> dict[str, object]:
    """Return the top three features by absolute contribution as result columns."""
    names = sorted(
        contributions, key=lambda name: (-round(abs(contributions[name]), 9), name)
    )
    columns = {}
    for rank, name in enumerate(names[:3], start=1):
        columns |= {
            f"feature_{rank}": name,
            f"contribution_{rank}": contributions[name],
        }
    return columns


def nearest_ids(
    point: np.ndarray, candidates: dict[str, np.ndarray], k: int
) -> list[str]:
    """Return the IDs of the ``k`` nearest neighbours, breaking ties (to 12 decimals) by ID."""
    distances = (
        ((np.array(list(candidates.values())) - point) ** 2).sum(axis=1).round(12)
    )
    return [
        candidate_id
        for _, candidate_id in sorted(zip(distances.tolist(), candidates))[:k]
    ]
