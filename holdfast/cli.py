"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from holdfast.catalog import Job, discover_jobs, get_job_summary
from holdfast.session import build_session
from holdfast.sources.store import Workspace


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    jobs = jobs or discover_jobs()
    args = _build_parser(list(jobs)).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{get_job_summary(job)}")
        return
    job = jobs[args.job]
    if args.command == "describe":
        print(inspect.getdoc(job))
        for param in list(inspect.signature(job).parameters.values())[2:]:
            print(f"  {param.name} = {param.default!r}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    job_kwargs = {name: _value(text) for name, text in args.set}
    if "out_dir" in inspect.signature(job).parameters:
        job_kwargs["out_dir"] = args.out
    result_df = job(spark, args.data, **job_kwargs)
    if args.out:
        result_df = Workspace(spark, args.out).publish("result", result_df)
    result_df.show(args.rows, truncate=40)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Subscriber-retention jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="say what a job does and writes"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--out", help="the folder for the job's outputs and its result"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    kv_options = {
        "action": "append",
        "default": [],
        "type": _parse_setting,
        "metavar": "KEY=VALUE",
    }
    run_parser.add_argument("--conf", help="a Spark setting", **kv_options)
    run_parser.add_argument(
        "--set", help="an argument of the job, as JSON or plain text", **kv_options
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
