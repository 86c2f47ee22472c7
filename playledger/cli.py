"""Command-line interface: ``python -m playledger <job> ...``.

Every public function of a ``jobs`` module is a subcommand. Its required parameters are positional
arguments, and those with a default are options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from playledger.analytics import jobs as analytics
from playledger.extracts import jobs as extracts
from playledger.incremental import jobs as incremental
from playledger.models import jobs as models
from playledger.plans import jobs as plans
from playledger.quality import jobs as quality
from playledger.session import build_session
from playledger.streaming import jobs as streaming
from playledger.streaming.core import Inbox, StreamJob

JOB_MODULES = (plans, extracts, quality, analytics, incremental, streaming, models)

_CONVERTERS = {date: date.fromisoformat, Inbox: str}


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run the requested job from ``modules``. Return exit status 1 if it is an audit and a test failed."""
    jobs = {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, output_path, num_rows, trigger_interval = (
        options.pop(name, None) for name in ("job", "save", "show", "every")
    )
    if "inbox" in options:
        options["inbox"] = Inbox(
            options["inbox"], options.pop("format"), options.pop("files_per_batch")
        )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    result = jobs[job_name](build_session(f"playledger {job_name}"), **options)
    if isinstance(result, StreamJob):
        if trigger_interval:
            result.start(trigger_interval).awaitTermination()
            return 0
        result = result.catch_up()
    if output_path:
        result.write.parquet(output_path)
    else:
        result.orderBy(*result.columns).show(num_rows, truncate=False)
    return int(_has_failed_test(result))


def _has_failed_test(result: DataFrame) -> bool:
    return "passed" in result.columns and not result.filter(~result["passed"]).isEmpty()


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playledger", description="Run a job and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _spark, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        if job.__module__ == streaming.__name__:
            subparser.add_argument(
                "--format", choices=("csv", "parquet"), default=Inbox.file_format
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=Inbox.files_per_batch
            )
            subparser.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=25,
            metavar="ROWS",
            help="rows to print otherwise",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    value_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    converter = _CONVERTERS.get(value_type, value_type)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
        return
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=converter,
        default=parameter.default,
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        help=(
            "without it, nothing is kept"
            if parameter.name == "out_dir"
            else "default: %(default)s"
        ),
    )
