"""CLI entry point for the corpus reports, e.g. ``python -m holdfast.llm list``."""

from holdfast.catalog import get_module_jobs
from holdfast.cli import main
from holdfast.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
