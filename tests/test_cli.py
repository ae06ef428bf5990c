"""Tests for the CLI and shared directory resolution."""

from types import SimpleNamespace

import pytest

from holdfast.catalog import discover_jobs
from holdfast.cli import main
from holdfast.runtime import get_shared_dir


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("job", ["engineer_features", "score_customers"])
def test_run_writes_the_result(spark, customer_dir, customers, out, job):
    main(["run", job, "--data", customer_dir, "--out", out.root])
    assert out.read("result").count() == len(customers)


def test_run_passes_arguments_to_the_job(spark, customer_dir, out):
    groups_arg = 'groups=["demographic"]'
    main(
        [
            "run",
            "select_features",
            "--data",
            customer_dir,
            "--out",
            out.root,
            "--set",
            groups_arg,
        ]
    )
    assert out.read("result").columns[1:-1] == [
        "gender",
        "seniorcitizen",
        "partner",
        "dependents",
    ]


def test_shared_dir_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
