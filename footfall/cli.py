"""Command-line interface. Options are generated from the signature of each query or job."""

import argparse
import inspect
import logging
import pkgutil
import re
import signal
import threading
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall import catalog
from footfall.operators.decode import union_feeds
from footfall.session import build_session
from footfall.sinks.folder import CommitDirectory
from footfall.sinks.published import CellPublisher, is_published, read_published
from footfall.sources.streams import names_files, open_stream
from footfall.streaming.job import PREVIEW_ROWS, run_until

# Parsers for types that cannot be constructed directly from a string. A DataFrame is passed as a
# Parquet path and a function as `module:name`.
ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    DataFrame: str,
    Callable: pkgutil.resolve_name,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then save or show its result."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session(
        f"footfall {arguments.name}", {"spark.sql.session.timeZone": "UTC"}
    )
    result_df = arguments.run(spark, arguments)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    elif arguments.rows:
        result_df.show(arguments.rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for every query and job in the catalog."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Web-traffic analytics on Spark."
    )
    command_parsers = parser.add_subparsers(required=True, metavar="command")
    stream_jobs = {
        re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower(): job
        for name, job in catalog.get_stream_jobs().items()
    }
    command_specs = (
        (
            "query",
            "run a ready-made query on a folder of input tables",
            catalog.get_queries(),
            _call_target,
        ),
        ("job", "run a batch job", catalog.get_batch_jobs(), _call_target),
        ("stream", "run a streaming job", stream_jobs, _stream),
        (
            "result",
            "read what a streaming job has written",
            stream_jobs,
            _get_job_result,
        ),
        (
            "compact",
            "merge the small files of a stopped streaming job",
            stream_jobs,
            _run_compaction,
        ),
    )
    for command, help_text, targets, handler in command_specs:
        target_parsers = command_parsers.add_parser(
            command, help=help_text
        ).add_subparsers(required=True, dest="name", metavar="name")
        for name, target in sorted(targets.items()):
            docstring = inspect.getdoc(target)
            target_parser = target_parsers.add_parser(
                name,
                help=docstring.splitlines()[0].replace("%", "%%"),
                description=docstring,
            )
            target_parser.set_defaults(run=handler, target=target)
            _add_parameters(target_parser, target)
            if handler is _stream:
                _add_stream_options(target_parser)
            target_parser.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the result to this new Parquet folder",
            )
            target_parser.add_argument(
                "--rows",
                type=int,
                default=20,
                help="rows of the result to show otherwise",
            )
    return parser


def _get_parameters(target: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return (parameter, type) pairs, excluding the SparkSession and unwrapping `| None`."""
    parameters = []
    for parameter in inspect.signature(target).parameters.values():
        param_type = (
            typing.get_args(parameter.annotation)[0]
            if parameter.default is None
            else parameter.annotation
        )
        if param_type is not SparkSession:
            parameters.append((parameter, typing.get_origin(param_type) or param_type))
    return parameters


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter, param_type in _get_parameters(target):
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=ARGUMENT_PARSERS.get(param_type, param_type),
            required=required,
            default=None if required else parameter.default,
            metavar="PARQUET" if param_type is DataFrame else None,
            help=None if required else "default: %(default)s",
        )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source",
        help="kafka://brokers/topics, socket://host:port, text:folder or a Parquet path",
    )
    source_group.add_argument(
        "--feed",
        nargs=2,
        action="append",
        metavar=("NAME", "SOURCE"),
        help="one of several sources",
    )
    parser.add_argument(
        "--progress",
        required=True,
        help="folder that records how far the stream has been read",
    )
    parser.add_argument("--topics", nargs="+", help="process only these topics")
    parser.add_argument(
        "--preview-rows",
        type=int,
        default=PREVIEW_ROWS,
        help="rows to show of each batch",
    )
    writer_group = parser.add_mutually_exclusive_group()
    writer_group.add_argument(
        "--writer",
        type=pkgutil.resolve_name,
        help="module:function that gets each batch's changes",
    )
    writer_group.add_argument(
        "--publish",
        dest="writer",
        type=CellPublisher,
        help="folder for the cells as plain Parquet",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger", help="time between batches, such as '5 seconds'"
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="process what is there and stop"
    )


def _call_target(spark: SparkSession, arguments: argparse.Namespace):
    kwargs = (
        {"spark": spark}
        if "spark" in inspect.signature(arguments.target).parameters
        else {}
    )
    for parameter, param_type in _get_parameters(arguments.target):
        value = getattr(arguments, parameter.name)
        kwargs[parameter.name] = (
            _read_table(spark, value)
            if param_type is DataFrame and value is not None
            else value
        )
    return arguments.target(**kwargs)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    if CommitDirectory(spark, path).committed():
        raise SystemExit(
            f"{path} holds several versions. Name a table of a release, or one from `--publish`."
        )
    return (
        read_published(spark, path)
        if is_published(spark, path)
        else spark.read.parquet(path)
    )


def _get_job_result(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return _call_target(spark, arguments).result()


def _run_compaction(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return _call_target(spark, arguments).compact().result()


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a streaming job once over its backlog, or until SIGTERM, which lets the current micro-batch finish."""
    job = _call_target(spark, arguments)
    source_uris = dict(arguments.feed or [(None, arguments.source)])
    feeds = {
        name: open_stream(spark, uri, job.source_schema, backlog=arguments.once)
        for name, uri in source_uris.items()
    }
    source = union_feeds(feeds) if arguments.feed else feeds[None]
    stream_options = {
        "topics": arguments.topics,
        "preview_rows": arguments.preview_rows,
        "writer": arguments.writer,
    }
    if arguments.once:
        return job.catch_up(source, arguments.progress, **stream_options).result()

    stop_event = threading.Event()
    signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    if all(map(names_files, source_uris.values())):
        job.catch_up(
            source, arguments.progress, should_stop=stop_event.is_set, **stream_options
        )
    if stop_event.is_set():
        return job.result()
    query = job.start(
        source, arguments.progress, trigger_interval=arguments.trigger, **stream_options
    )
    run_until(query, stop_event.is_set)
    return job.result()
