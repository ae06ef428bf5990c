"""Tests for physical plan properties that affect performance on large tables."""

import contextlib
import io
import re

import pytest

from holdfast.catalog import discover_jobs
from holdfast.sources.tables import read_table, spread
from tests.support.inputs import InputTables
from tests.support.odd_tables import edge_case_tables

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def many_files_dir(spark, tmp_path_factory):
    """Simulate large tables by writing enough files to use every core."""
    inputs = InputTables(tmp_path_factory.mktemp("files"))
    num_files = spark.sparkContext.defaultParallelism
    tables = edge_case_tables()
    for file_index in range(num_files):
        data_dir = inputs.add(
            **{name: rows[file_index::num_files] for name, rows in tables.items()}
        )
    return data_dir


@pytest.fixture
def plan(spark, many_files_dir):
    def explain(job_name):
        with contextlib.redirect_stdout(io.StringIO()) as stdout:
            JOBS[job_name](spark, many_files_dir).explain("formatted")
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython", stdout.getvalue()
        )
        return stdout.getvalue()

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_only_low_parallelism_inputs_are_repartitioned(
    spark, many_files_dir, customer_dir
):
    large_df, small_df = (
        read_table(spark, d, "subscribers") for d in (many_files_dir, customer_dir)
    )
    assert spread(large_df) is large_df
    assert (
        spread(small_df).rdd.getNumPartitions()
        >= spark.sparkContext.defaultParallelism / 2
    )


@pytest.mark.parametrize(
    "name",
    ["stratified_split", "outliers_iqr", "zip_integrity"],
)
def test_plan_has_no_shuffles(plan, name):
    assert count_shuffles(plan(name)) == 0


@pytest.mark.parametrize(
    "name", ["roc_curve", "latency_buckets", "file_checksums", "verify_checksums"]
)
def test_plan_has_no_python_udfs(plan, name):
    assert not re.search("Arrow|Python", plan(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(data_split,validation)" in plan("model_leaderboard")
    assert "ReadSchema: struct<customerid:string,churn:string>" in plan("class_weights")


def test_top_k_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 100, Partial", plan("outreach_list"))


def test_json_is_parsed_once_despite_filters(plan):
    assert plan("latency_targets_approx").count("from_json(") == 1


def test_files_are_filtered_before_hashing(plan):
    plan_text = plan("verify_checksums")
    assert plan_text.index("Join type: LeftSemi") < plan_text.index("sha2(")
    assert not re.search(r"\) Exchange\nInput.*file_bytes", plan_text)
