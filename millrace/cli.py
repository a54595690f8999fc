"""Run Millrace's queries and streaming jobs from the command line."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from millrace.plans import index
from millrace.session import build_session
from millrace.sources.broker import Broker
from millrace.sources.store import Store
from millrace.streaming.monitoring import LateDataMonitor
from millrace.streaming.run import StreamRun


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show all queries and streams").set_defaults(
        command=_list
    )

    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit chooses it"
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as grace_ms=1000",
    )

    query_parser = subparsers.add_parser(
        "query", parents=[job_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=index.queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--output", help="the folder to write to; without it, rows are shown"
    )
    query_parser.set_defaults(command=_query)

    stream_parser = subparsers.add_parser(
        "stream", parents=[job_parser], help="run a streaming job"
    )
    stream_parser.add_argument("name", choices=index.streams(), metavar="NAME")
    source_group = stream_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="the log or folder to read")
    source_group.add_argument(
        "--broker",
        dest="source",
        type=_load_broker,
        metavar="FILE",
        help="a JSON file with the settings of a broker to read instead",
    )
    stream_parser.add_argument("--output", required=True, help="the folder to write to")
    stream_parser.add_argument(
        "--to-broker",
        type=_load_broker,
        metavar="FILE",
        help="a JSON file with the settings of a broker that also gets all published records",
    )
    stream_parser.add_argument(
        "--state", required=True, help="the folder for the job's progress"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every so often: '5 seconds'"
    )
    stream_parser.add_argument(
        "--batch-limit", type=int, help="the most files or records in one batch"
    )
    stream_parser.set_defaults(command=_run_stream)
    return parser


def _list(_options: argparse.Namespace) -> None:
    for job_type, jobs in {"query": index.queries(), "stream": index.streams()}.items():
        for name, job in jobs.items():
            print(f"{job_type} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    query = index.queries()[options.name]
    spark = build_session(options.name, options.master)
    kwargs = dict(options.set)
    if not options.output:
        query(spark, options.data, **kwargs).show(truncate=False)
    elif "output" in inspect.signature(query).parameters:
        query(spark, options.data, output=options.output, **kwargs)
    else:
        Store(spark, options.output).replace(query(spark, options.data, **kwargs))


def _run_stream(options: argparse.Namespace) -> None:
    start_stream = index.streams()[options.name]
    spark = build_session(options.name, options.master)
    locations = options.source, options.output, options.state
    run = StreamRun(
        spark, *locations, options.every, options.batch_limit, broker=options.to_broker
    )
    start_stream(run, **_build_job_kwargs(start_stream, dict(options.set))).finish(
        LateDataMonitor()
    )


def _load_broker(file: str) -> Broker:
    return Broker(**json.loads(Path(file).read_text(encoding="utf-8")))


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_job_kwargs(job: Callable, values: dict[str, object]) -> dict[str, object]:
    """Build the job's keyword arguments, moving any ``settings`` fields into that dataclass."""
    settings_param = inspect.signature(job).parameters.get("settings")
    if settings_param is None:
        return values
    overrides = {
        name: values.pop(name)
        for name in vars(settings_param.default)
        if name in values
    }
    return {
        **values,
        "settings": dataclasses.replace(settings_param.default, **overrides),
    }
