"""Tests for dataset splits, nearest-neighbour search and synthetic oversampling."""

from collections import Counter

import numpy as np
import pytest

from holdfast.operators.neighbours import find_nearest_neighbours
from holdfast.plans import sampling
from holdfast.runtime import create_small_df
from holdfast.schema import CATEGORICALS, NUMERICS
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.inputs import customer, random_customers


def assert_stratified_proportions(rows, strata_cols, split_col, fractions):
    stratum_sizes = Counter(tuple(row[name] for name in strata_cols) for row in rows)
    split_sizes = Counter(
        (tuple(row[name] for name in strata_cols), row[split_col]) for row in rows
    )
    for stratum, size in stratum_sizes.items():
        assert all(
            abs(split_sizes[stratum, split] - fraction * size) < 1
            for split, fraction in fractions.items()
        )


def scale_features(customers):
    complete_rows = [row for row in customers if None not in map(row.get, NUMERICS)]
    values = np.array(
        [[row[name] for name in NUMERICS] for row in complete_rows], float
    )
    return dict(
        zip((row["customerid"] for row in complete_rows), values / values.std(axis=0))
    )


def test_split_is_exact_randomized_and_independent_of_file_layout(
    spark, customer_dir, customers, inputs
):
    rows = collect_rows(sampling.stratified_split(spark, customer_dir))
    assert len(rows) == len(brute_force.filter_labelled(customers))
    assert_stratified_proportions(
        rows,
        ["churned"],
        "data_split",
        {"train": 0.7, "validation": 0.15, "test": 0.15},
    )
    holdout_ids = [
        int(row["customerid"][1:]) for row in rows if row["data_split"] != "train"
    ]
    assert np.mean(holdout_ids) == pytest.approx(len(customers) / 2, rel=0.1)
    for start in range(3):
        data_dir = inputs.add(subscribers=customers[::-1][start::3])
    assert_same_rows(collect_rows(sampling.stratified_split(spark, data_dir)), rows)


def test_fold_sizes_are_balanced(spark, customer_dir):
    rows = collect_rows(sampling.kfold(spark, customer_dir))
    fold_fractions = dict.fromkeys(range(1, 6), 0.2)
    assert_stratified_proportions(rows, ["churned"], "stratified_fold", fold_fractions)
    assert_stratified_proportions(rows, [], "plain_fold", fold_fractions)


def test_holdouts_are_exact_and_independent(spark, customer_dir):
    rows = collect_rows(sampling.shuffle_splits(spark, customer_dir))
    assert_stratified_proportions(
        rows, ["repeat_no", "churned"], "held_out", {True: 0.15, False: 0.85}
    )
    holdout_ids = {row["customerid"] for row in rows if row["held_out"]}
    assert len(holdout_ids) / (len(rows) / 5) == pytest.approx(1 - 0.85**5, abs=0.04)


def test_exact_neighbours_with_duplicates_ties_and_outliers(spark):
    rng = np.random.default_rng(0)
    gaussian_points = rng.normal(size=(1_200, 3))
    grid_points = rng.integers(0, 7, (600, 3)) / 3
    points = np.vstack(
        [gaussian_points, grid_points, np.ones((900, 3)), [[1e4, 0, 0], [-50, 80, 3]]]
    )
    points_by_id = {
        f"{i:04}": point for i, point in zip(rng.permutation(len(points)), points)
    }
    rows = [(point_id, point.tolist()) for point_id, point in points_by_id.items()]
    points_df = create_small_df(spark, rows, "id string, point array<double>")
    candidates = {
        point_id: point
        for point_id, point in points_by_id.items()
        if not point_id.endswith("0")
    }
    neighbours_df = find_nearest_neighbours(
        points_df, points_df.filter("id NOT LIKE '%0'"), 5
    )
    for point_id, neighbours in collect_by_key(
        neighbours_df, "id", "neighbours"
    ).items():
        expected = [
            n
            for n in brute_force.nearest_ids(points_by_id.pop(point_id), candidates, 6)
            if n != point_id
        ]
        assert [neighbour["id"] for neighbour in neighbours] == expected[:5]
    assert not points_by_id


@pytest.mark.parametrize("job", [sampling.smote, sampling.adasyn])
def test_oversampling_interpolates_between_minority_neighbours(
    spark, customer_dir, customers, out, job
):
    rows = collect_rows(job(spark, customer_dir, out.root))
    customers_by_id = {row["customerid"]: row for row in customers}
    points = scale_features(brute_force.filter_labelled(customers))
    minority = {
        cid: point
        for cid, point in points.items()
        if customers_by_id[cid]["churn"] == "Yes"
    }

    def find_neighbour_ids(cid, candidates):
        return [
            n for n in brute_force.nearest_ids(points[cid], candidates, 6) if n != cid
        ][:5]

    for row in rows:
        base, neighbour = (
            customers_by_id[row["base_id"]],
            customers_by_id[row["neighbour_id"]],
        )
        assert row["neighbour_id"] in find_neighbour_ids(row["base_id"], minority)
        interpolated = [
            base[n] + row["gap"] * (neighbour[n] - base[n]) for n in NUMERICS
        ]
        assert [row[name] for name in NUMERICS] == pytest.approx(interpolated)
    gap_quantiles = np.quantile([row["gap"] for row in rows], [0, 0.5, 1])
    assert gap_quantiles == pytest.approx([0, 0.5, 1], abs=0.06)

    sample_counts = Counter(row["base_id"] for row in rows)
    num_needed = len(points) - 2 * len(minority)
    expected_keys = {
        (cid, i + 1) for cid, count in sample_counts.items() for i in range(count)
    }
    assert {(row["base_id"], row["copy_no"]) for row in rows} == expected_keys
    if job is sampling.smote:
        assert (
            len(rows) == num_needed
            and np.ptp([sample_counts[cid] for cid in minority]) <= 1
        )
    else:
        majority_counts = {
            cid: sum(n not in minority for n in find_neighbour_ids(cid, points))
            for cid in minority
        }
        total = sum(majority_counts.values())
        assert sample_counts == Counter(
            {n: int(num_needed * m / total + 0.5) for n, m in majority_counts.items()}
        )

    training_rows = collect_rows(out.read("training_rows"))
    assert len(training_rows) == len(points) + len(rows)
    assert all(
        row["contract"] == customers_by_id[row["customerid"]]["contract"]
        for row in training_rows
    )


@pytest.mark.parametrize(
    "job, stayers, expected",
    [
        (sampling.smote, 0, 0),
        (sampling.smote, 1, 0),
        (sampling.smote, 2, 7),
        (sampling.adasyn, 9, 0),
    ],
)
def test_oversampling_with_tiny_minority_or_balanced_classes(
    spark, inputs, job, stayers, expected
):
    rows = [
        customer(str(n), churn="No" if n < stayers else "Yes")
        for n in range(9 + stayers)
    ]
    result_df = job(spark, inputs.add(subscribers=rows))
    assert [row.churned for row in result_df.collect()] == [0] * expected


def test_approximate_neighbours_have_high_recall(spark, inputs):
    churners = [{**row, "churn": "Yes"} for row in random_customers(6_000)]
    churners += [customer(f"twin-{i}") for i in range(1_500)]
    neighbour_rows = collect_rows(
        sampling.minority_neighbours_approx(spark, inputs.add(subscribers=churners))
    )
    points = scale_features(churners)
    index_by_id = {cid: i for i, cid in enumerate(points)}
    categories = [
        [str(row[c]) for c in CATEGORICALS]
        for row in churners
        if row["customerid"] in index_by_id
    ]
    codes = np.unique(categories, return_inverse=True)[1]
    matrix = np.array(list(points.values()))
    assert len(
        {(row["customerid"], row["neighbour_id"]) for row in neighbour_rows}
    ) == 5 * len(points)
    hits = []
    for row in neighbour_rows:
        if row["customerid"].startswith("C") and row["customerid"].endswith("0"):
            query_idx = index_by_id[row["customerid"]]
            sq_distances = (codes != codes[query_idx]).sum(axis=1) + (
                (matrix - matrix[query_idx]) ** 2
            ).sum(axis=1)
            assert row["neighbour_id"] != row["customerid"]
            assert row["distance"] ** 2 == pytest.approx(
                sq_distances[index_by_id[row["neighbour_id"]]]
            )
            hits.append(row["distance"] ** 2 <= np.partition(sq_distances, 5)[5] + 1e-9)
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("count", [1, 3])
def test_approximate_neighbours_with_fewer_than_k_rows(spark, inputs, count):
    data_dir = inputs.add(
        subscribers=[customer(str(n), tenure=n) for n in range(count)]
    )
    assert sampling.minority_neighbours_approx(spark, data_dir).count() == count * (
        count - 1
    )
