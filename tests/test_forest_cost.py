"""Tests that the random forest avoids repeated or unnecessary computation."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData

from holdfast.models import forest
from holdfast.models.forest import RandomForest
from holdfast.models.training_set import TrainingSet
from holdfast.sources.tables import read_labelled


@pytest.fixture(scope="module")
def training(spark, customer_dir):
    return TrainingSet.fit(read_labelled(spark, customer_dir))


def test_each_tree_is_assembled_once_and_written_to_one_file(
    spark, training, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    original_apply = GroupedData.applyInArrow

    def counting_apply(grouped_data, func, schema):
        return original_apply(
            grouped_data, lambda table: call_count.add(1) or func(table), schema
        )

    monkeypatch.setattr(GroupedData, "applyInArrow", counting_apply)
    monkeypatch.setattr(forest, "NODES_PER_GROUP", 60)
    files = (
        RandomForest(trees=8, max_depth=4)
        .fit(training)
        .folder.read("nodes")
        .inputFiles()
    )
    groups = [pq.read_table(file).to_pydict() for file in files]
    assert call_count.value == 8 and len(groups) > 1
    assert sorted(tree for group in groups for tree in set(group["tree_no"])) == [
        *range(1, 9)
    ]
    for group in groups:
        node_keys = list(zip(group["tree_no"], group["node_no"]))
        assert node_keys == sorted(node_keys)


def test_explain_builds_trees_once_per_task_across_batches(
    spark, training, monkeypatch
):
    build_count = spark.sparkContext.accumulator(0)
    original_kernel_of = forest.kernel_of
    monkeypatch.setattr(
        forest,
        "kernel_of",
        lambda *args: build_count.add(1) or original_kernel_of(*args),
    )
    model = RandomForest(trees=2, max_depth=3).fit(training)
    replicated_df = training.rows.selectExpr(
        "*", "explode(sequence(1, 30)) AS copy"
    ).coalesce(1)
    error_expr = "abs(aggregate(contributions, base_value, (total, part) -> total + part) - margin)"
    explained_df = model.explain(model.score(replicated_df), replicated_df)
    row_count, max_error = explained_df.selectExpr(
        "count(*)", f"max({error_expr})"
    ).collect()[0]
    assert row_count > 30_000 and max_error < 1e-12 and build_count.value == 1
