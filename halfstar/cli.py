"""Command-line interface: ``halfstar list`` and ``halfstar run JOB INPUT``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame

from halfstar import plans
from halfstar.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in `halfstar.plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and [*inspect.signature(member).parameters][
        :1
    ] == ["spark"]


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Run data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and say what each does")
    run_parser = subparsers.add_parser(
        "run", help="run a job, and show or save its result"
    )
    run_parser.add_argument("job", choices=sorted(jobs), metavar="JOB")
    run_parser.add_argument(
        "input", metavar="INPUT", help="the folder that the job reads"
    )
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its stored tables and models"
    )
    run_parser.add_argument("--model-dir", help="a published model to score with")
    run_parser.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="the UTC time to retrain up to"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print otherwise"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the requested command."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    optional_args = {
        name: getattr(args, name) for name in ("output_dir", "model_dir", "cutoff")
    }
    job_kwargs = {name: value for name, value in optional_args.items() if value}
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.input, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=80)
