"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import signal
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wickline.plans import (
    candles,
    dashboard,
    features,
    feed,
    forecasts,
    live,
    replays,
    runs,
    trades,
    training,
)
from wickline.runtime import build_session
from wickline.sources.sinks import publish

Job = Callable[..., DataFrame | None]

_JOB_MODULES = (
    feed,
    trades,
    candles,
    features,
    forecasts,
    training,
    runs,
    dashboard,
    replays,
    live,
)
_PREVIEW_ROWS = 20


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_argument_options(annotation: type) -> dict[str, object]:
    """Return argparse options for a type. Sequences are comma-separated, with items trimmed and blanks dropped."""
    value_type = (typing.get_args(annotation) or (annotation,))[0]
    if typing.get_origin(annotation) is Sequence:
        return {
            "type": lambda text: [
                value_type(item.strip()) for item in text.split(",") if item.strip()
            ]
        }
    return (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value_type}
    )


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES, program: str = "wickline"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=job)
        signature = inspect.signature(job)
        for parameter in list(signature.parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
                **_get_argument_options(parameter.annotation),
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--result-dir",
                help=f"store the result here as {name} instead of showing it",
            )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job and publish or preview its result."""
    job_kwargs = vars(options).copy()
    name = job_kwargs.pop("job")
    result_dir = job_kwargs.pop("result_dir", None)
    result = job_kwargs.pop("function")(spark, **job_kwargs)
    if result_dir:
        publish(result, result_dir, name)
    elif result is not None:
        result.show(_PREVIEW_ROWS, truncate=False)


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    program: str = "wickline",
) -> None:
    """Run the CLI. Long-running services shut down gracefully on SIGINT or SIGTERM."""
    options = build_parser(modules, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    spark = build_session(f"{program} {options.job}")
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    run(spark, options)
    spark.stop()
