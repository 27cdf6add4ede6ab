"""Run a job: `python -m saleday JOB --data FOLDER`. A job's options are its keyword parameters."""

import argparse
import inspect
import typing
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from types import NoneType

from pyspark.sql import DataFrame, SparkSession

from saleday.jobs import STREAM_JOBS, discover_batch_jobs
from saleday.plans.report.params import ReportParams
from saleday.session import build_session
from saleday.sources.files import read_landing_stream, write_csv, write_json
from saleday.sources.tables import Tables

_OPTION_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": write_csv,
    "json": write_json,
}

# Always required, because the defaults would return data for the wrong user or date.
_REQUIRED_OPTIONS = ("user_email", "now")


def _get_option_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        p for p in parameters if p.default is not p.empty or p.kind == p.KEYWORD_ONLY
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_option_parameters(target):
        name = f"--{parameter.name.replace('_', '-')}"
        annotation = parameter.annotation
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if parameter.default is parameter.empty or parameter.name in _REQUIRED_OPTIONS:
            kwargs = {"required": True}
        if NoneType in typing.get_args(annotation):
            annotation = typing.get_args(annotation)[0]
        if annotation is ReportParams:
            _add_options(parser, ReportParams)
        elif annotation is bool:
            parser.add_argument(name, action="store_true")
        elif typing.get_origin(annotation) in (Collection, Sequence):
            parser.add_argument(
                name,
                nargs="*",
                type=_OPTION_PARSERS[typing.get_args(annotation)[0]],
                **kwargs,
            )
        else:
            parser.add_argument(name, type=_OPTION_PARSERS[annotation], **kwargs)


def _get_option_values(args: argparse.Namespace, target: Callable) -> dict:
    def get_value(parameter: inspect.Parameter):
        if parameter.annotation is ReportParams:
            return ReportParams(**_get_option_values(args, ReportParams))
        return getattr(args, parameter.name)

    return {
        parameter.name: get_value(parameter)
        for parameter in _get_option_parameters(target)
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="saleday", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in (discover_batch_jobs() | STREAM_JOBS).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help="folder of the input tables")
        source_group.add_argument(
            "--tables", nargs="+", metavar="INPUT=NAME", help="catalog tables"
        )
        command.add_argument(
            "--save", help="new folder for the result; without it, show 20 rows"
        )
        command.add_argument("--format", choices=_WRITERS, default="parquet")
        if name in STREAM_JOBS:
            command.add_argument(
                "--landing", required=True, help="folder in which files arrive"
            )
            command.add_argument(
                "--out-dir", required=True, help="folder of tables and checkpoint"
            )
            command.add_argument(
                "--every", help="keep running at an interval, such as '1 minute'"
            )
        _add_options(command, job)
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = _get_option_values(args, args.job)
    source = args.data or dict(pair.split("=", 1) for pair in args.tables)
    if args.name not in STREAM_JOBS:
        return args.job(spark, source, **options)
    job = args.job(Tables(spark, source), args.out_dir, **options)
    stream = read_landing_stream(
        spark, job.source_table, args.landing, job.source_format
    )
    job.start(stream, args.every).awaitTermination()
    return job.result()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = _run(SparkSession.getActiveSession() or build_session(), args)
    if args.save:
        _WRITERS[args.format](result, args.save)
    else:
        result.show()
