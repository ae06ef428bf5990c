"""Tests for feature engineering options and for fitting preprocessing on training rows only."""

import pytest

from holdfast.functions import sql
from holdfast.functions.features import TENURE_EDGES, TENURE_LABELS, bin_label
from holdfast.operators import cleaning, encoding
from holdfast.operators.preparation import Preprocessor
from holdfast.plans import features
from holdfast.runtime import create_small_df
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.inputs import customer


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "\\u0041\\",
        "${spark.app.name}",
        "\0\n😀",
        -1e-300,
        0.1 + 0.2,
        -(2**63),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values


def test_bins_can_be_left_or_right_closed(spark):
    label_exprs = (
        bin_label("id", TENURE_EDGES, TENURE_LABELS, right) for right in (False, True)
    )
    rows = (
        spark.range(0, 61, 12, 1)
        .filter("id IN (0, 12, 60)")
        .selectExpr(*label_exprs)
        .collect()
    )
    assert rows == [("0-12", "0-12"), ("13-24", "0-12"), ("61+", "49-60")]


@pytest.mark.parametrize(
    "action, expected",
    [
        ("clip", {1: 0.0, 2: 5.0, 3: None}),
        ("remove", {2: 5.0, 3: None}),
        ("none", {1: -4.0, 2: 5.0, 3: None}),
    ],
)
def test_outlier_actions_with_z_score_bounds(spark, action, expected):
    train_df = create_small_df(spark, [(3.0,), (7.0,)], "x double")
    df = create_small_df(spark, [(1, -4.0), (2, 5.0), (3, None)], "id int, x double")
    bounds = cleaning.fit_z_score_bounds(train_df, ["x"], limit=2.5)
    assert (
        collect_by_key(cleaning.treat_outliers(df, ["x"], bounds, action), "id", "x")
        == expected
    )


def test_all_null_and_zero_variance_training_columns(spark, inputs):
    rows = [
        customer(customer_id, tenure=None, monthlycharges=0.1) for customer_id in "abc"
    ]
    rows.append(customer("new", churn=None, tenure=5, monthlycharges=2.1))
    data_dir = inputs.add(subscribers=rows)
    scaled_df = (
        features.scale_numerics(spark, data_dir)
        .filter("customerid = 'new'")
        .drop("customerid")
    )
    expected = {
        "tenure": (None,) * 3,
        "monthlycharges": (2.0,) * 3,
        "totalcharges": (0.0,) * 3,
    }
    assert collect_by_key(scaled_df, *scaled_df.columns) == expected
    z_scores_df = features.outliers_zscore(spark, data_dir)
    assert collect_by_key(z_scores_df, *z_scores_df.columns)["new"] == (None, 0.0, 0.0)
    clipped_df = features.outliers_iqr(spark, data_dir)
    assert collect_by_key(clipped_df, *clipped_df.columns)["new"] == (
        5.0,
        0.1,
        500.0,
        True,
    )


def test_constant_column_has_zero_variance_across_partitions(spark, inputs):
    for size in (3, 7, 11, 49):
        rows = [
            customer(f"{size}-{n}", tenure=n, monthlycharges=0.1) for n in range(size)
        ]
        data_dir = inputs.add(subscribers=rows)
    z_scores = collect_by_key(
        features.outliers_zscore(spark, data_dir), "customerid", "monthlycharges_z"
    )
    assert list(z_scores.values()) == [0.0] * 70
    pairs_df = features.correlation_filter(spark, data_dir).filter(
        "feature_a = 'monthlycharges'"
    )
    assert set(collect_by_key(pairs_df, "feature_b", "correlation").values()) == {None}


def test_large_vocabularies_are_joined_instead_of_inlined(
    spark, inputs, out, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_SORTED_IN_MEMORY", 50)
    rows = [
        customer(f"c{n}", paymentmethod=f"method {min(n, 199):03}") for n in range(600)
    ]
    data_dir = inputs.add(subscribers=[*rows, customer("new", churn=None)])
    matrix_df = features.tree_feature_matrix(spark, data_dir, out.root)
    codes = collect_by_key(matrix_df, "customerid", "paymentmethod")
    assert codes == {"new": -1, **{f"c{n}": min(n, 199) for n in range(600)}}
    matrix_df = features.linear_feature_matrix(spark, data_dir, out.root)
    one_hot = collect_by_key(matrix_df, "customerid", "one_hot")
    assert one_hot["c7"] == [int(code == 7) for code in range(1, 200)]
    assert (
        collect_by_key(out.read("slots"), "slot_no", "slot_name")[15]
        == "paymentmethod=method 007"
    )
    assert collect_by_key(
        out.read("vocabulary").filter("feature = 'paymentmethod'"), "value", "code"
    ) == {f"method {code:03}": code for code in range(200)}


def test_one_hot_encodes_high_cardinality_feature(spark, inputs):
    rows = [customer(str(n), paymentmethod=f"method {n:03}") for n in range(100)]
    data_dir = inputs.add(subscribers=[*rows, customer("-1", churn=None)])
    one_hot = collect_by_key(
        features.linear_feature_matrix(spark, data_dir), "customerid", "one_hot"
    )
    assert one_hot == {
        str(n): [int(n == slot) for slot in range(1, 100)] for n in range(-1, 100)
    }


def test_preprocessing_is_fitted_on_the_training_split(
    spark, customer_dir, customers, out
):
    result = collect_by_key(
        features.build_training_sets(spark, customer_dir, out.root), "customerid"
    )
    labelled_rows = brute_force.filter_labelled(customers)
    train_rows = [
        row
        for row in labelled_rows
        if result[row["customerid"]]["data_split"] == "train"
    ]
    fitted_params = brute_force.fit_preprocessing(train_rows)
    expected = []
    for row in labelled_rows:
        prepared = brute_force.prepare_features(row, fitted_params)
        int_fields = {
            "seniorcitizen": int(prepared["seniorcitizen"]),
            "churned": brute_force.label(row),
        }
        expected.append({**result[row["customerid"]], **prepared, **int_fields})
    assert_same_rows(list(result.values()), expected)
    assert_same_rows(collect_rows(out.read("training_sets")), expected)

    preprocessor = Preprocessor.from_rows(out.read("preparation").collect())
    stored_df = out.read("features")
    recomputed_df = preprocessor.apply(
        spark.read.parquet(f"{customer_dir}/subscribers.parquet")
    )
    assert stored_df.exceptAll(recomputed_df.select(stored_df.columns)).isEmpty()
    assert out.read("dataset_version").first().row_count == out.read("target").count()


def test_split_ratios_must_sum_to_one(spark, customer_dir):
    with pytest.raises(ValueError, match="sum to 1"):
        features.build_training_sets(
            spark, customer_dir, ratios={"train": 0.7, "test": 0.45}
        )
