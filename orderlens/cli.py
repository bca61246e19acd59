"""Command-line interface that exposes every report and job in ``orderlens.plans`` as a subcommand."""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from orderlens import plans
from orderlens.session import build_session
from orderlens.sources.tables import resolve_output_folder, replace_table

logger = logging.getLogger(__name__)

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def _is_job(function: object) -> bool:
    if not inspect.isfunction(function) or function.__name__.startswith("_"):
        return False
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def discover_jobs(module: ModuleType) -> JobRegistry:
    """Find the public functions defined in ``module`` that take ``(spark, source, ...)`` and return a DataFrame."""
    return {
        name: job
        for name, job in inspect.getmembers(module, _is_job)
        if job.__module__ == module.__name__
    }


def discover_all_jobs() -> JobRegistry:
    """Collect the jobs from all plan modules, skipping the ``*_sql`` modules."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.name.endswith("_sql"):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if isinstance(parameter.default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(parameter.default, tuple):
        parser.add_argument(
            flag, nargs="*", default=parameter.default, help="default: %(default)s"
        )
    elif parameter.annotation == datetime.date | None:
        parser.add_argument(
            flag, type=datetime.date.fromisoformat, metavar="YYYY-MM-DD"
        )
    elif parameter.default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag,
            type=type(parameter.default),
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser(
    jobs: JobRegistry | None = None, program: str = "orderlens"
) -> argparse.ArgumentParser:
    """Build a parser with help text from the jobs' docstrings and options from their keyword-only parameters."""
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or discover_all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            required=True,
            help="a folder of tables, catalog:<database>, or files",
        )
        subparser.add_argument("--output", help="the folder to write to")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: JobRegistry | None = None,
    program: str = "orderlens",
) -> int:
    """Run one of ``jobs`` (default: ``discover_all_jobs()``) and show its first rows. Return exit code 1 on failure."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = options.pop("job")
    source = options.pop("input")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    spark = build_session()
    try:
        if "output" in inspect.signature(job).parameters:
            result = job(spark, source, output, **options)
        else:
            result = job(spark, source, **options)
            if output:
                result = replace_table(
                    result, resolve_output_folder(spark, source, output), job.__name__
                )
        result.show(truncate=40)
    except Exception:
        logger.exception("%s failed", job.__name__)
        return 1
    return 0
