"""Ranks, quantiles and joins must stay exact and evenly partitioned on skewed data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast import runtime
from holdfast.operators import ordering
from holdfast.operators.evaluation import exact_auc, compute_roc_curve
from holdfast.operators.skew import salted_join
from holdfast.operators.statistics import column_quartiles, exact_quantiles
from holdfast.runtime import materialize, create_small_df
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows

QUANTILE_LEVELS = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
_rng = random.Random(1)
VALUES_BY_GROUP = {
    "spread": [_rng.lognormvariate(0, 4) * _rng.choice([-1, 1]) for _ in range(900)],
    "heaped": [7.0] * 400 + [0.0, -0.0, 5e-324, 1e300] + [None] * 300,
    "narrow": [1e9 + offset for offset in range(100)] + [None] * 151,
    "single": [3.0, None],
    "pair": [1.0, 2.0, None, None, None],
    None: [4.0, 5.0, 9.0],
    "empty": [None],
}
ROWS = list(
    enumerate(
        (group, value) for group, values in VALUES_BY_GROUP.items() for value in values
    )
)


@pytest.fixture
def numbers(spark):
    rows = [(row_id, *fields) for row_id, fields in ROWS]
    return create_small_df(spark, rows, "id int, grp string, x double").repartition(5)


@pytest.mark.parametrize(
    "fill, broadcast_rows", [(False, 1_000), (True, 1_000), (True, 0)]
)
def test_quantiles_match_numpy(numbers, monkeypatch, fill, broadcast_rows):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected = []
    for group, values in VALUES_BY_GROUP.items():
        if non_null := [value for value in values if value is not None]:
            non_null += [np.median(non_null)] * (values.count(None) if fill else 0)
            quantiles = np.quantile(non_null, list(QUANTILE_LEVELS.values())).tolist()
            expected.append({"grp": group, **dict(zip(QUANTILE_LEVELS, quantiles))})
    assert_same_rows(
        collect_rows(exact_quantiles(numbers, ["grp"], "x", QUANTILE_LEVELS, fill)),
        expected,
    )


def test_global_rank_assigns_consecutive_ranks(numbers):
    ranked_df = ordering.global_rank(numbers, [F.desc("x"), "id"], "place")
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[1][1] is None, -(row[1][1] or 0), row[0])
    )
    expected = {
        row_id: (rank, len(ROWS))
        for rank, (row_id, _) in enumerate(sorted_rows, start=1)
    }
    assert collect_by_key(ranked_df, "id", "place", "place_total") == expected
    assert ordering.global_rank(numbers.filter("false"), ["id"], "place").count() == 0


def test_range_buckets_split_duplicate_values(numbers):
    bucketed_df = ordering.with_range_bucket(
        numbers.withColumn("x", F.lit(1)), ["x", "id"], "band"
    )
    assert (
        max(Counter(collect_by_key(bucketed_df, "id", "band").values()).values())
        < len(ROWS) / 4
    )


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_k_per_group_for_small_and_large_k(spark, k):
    df = spark.range(3_000).selectExpr("id", "if(id % 2 = 0, 'even', NULL) AS grp")
    top_k_df = ordering.top_k_per_group(df, ["grp"], [F.desc("id")], k, "place")
    assert collect_by_key(top_k_df, "id", "place") == {
        2_999 - n: n // 2 + 1 for n in range(2 * k)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    fact_df = spark.range(6_000).selectExpr("id", key_expr)
    lookup_df = spark.range(3_000).selectExpr("id AS key", "id * 2 AS value")
    salted_df = salted_join(fact_df, lookup_df, ["key"], how)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(fact_df.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = session.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = salted_join(fact_df, session.range(30_000).toDF("key"), ["key"])
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 10_000


def test_narrow_score_range_gives_balanced_partitions_and_exact_metrics(spark):
    rng = np.random.default_rng(0)
    num_rows = 1_000_000
    scores = 0.5 + 1e-4 * (1 + rng.permutation(num_rows)) / num_rows
    labels = np.int32(rng.random(num_rows) < (scores - 0.5) * 1e4)
    table = pa.table({"churned": labels, "probability": scores})
    scored_df = materialize(spark.createDataFrame(table))

    partitioned_df = ordering.partition_by_range(scored_df, ["probability"], "band")
    bucket_sizes = collect_by_key(
        partitioned_df.groupBy("band").count(), "band", "count"
    ).values()
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 1.5 * num_rows / 8
    sorted_labels = labels[np.argsort(scores)]
    concordant_pairs = np.cumsum(1 - sorted_labels, dtype=np.int64) @ sorted_labels
    expected_auc = concordant_pairs / labels.sum() / (num_rows - labels.sum())
    assert exact_auc(scored_df, []).first().auc == pytest.approx(
        expected_auc, abs=1e-12
    )
    curve = (
        compute_roc_curve(scored_df)
        .select("point_no", "tp")
        .toArrow()
        .sort_by("point_no")
    )
    assert np.array_equal(curve["tp"], np.cumsum(sorted_labels[::-1]))
    median = column_quartiles(scored_df, ["probability"])["probability"].median
    assert median == pytest.approx(np.median(scores), abs=1e-15)
