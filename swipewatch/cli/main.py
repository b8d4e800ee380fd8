"""Parse CLI arguments, run the selected command, and show or save its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from swipewatch import __doc__ as summary
from swipewatch.catalog import JOBS
from swipewatch.cli import maintenance, services
from swipewatch.cli.options import add_options, build_kwargs
from swipewatch.session import build_session
from swipewatch.sinks.swap import replace_table
from swipewatch.storage import releasing_tables
from swipewatch.streaming.service import StreamFailure

log = logging.getLogger(__name__)

COMMANDS = {
    "detect": services.detect,
    "detect-avro": services.detect_avro,
    "detect-windows": services.detect_windows,
    "detect-velocity": services.detect_velocity,
    "dedup": services.dedup,
    "score": services.score,
    "label": services.label,
    "count-frauds": services.count_frauds,
    "to-avro": services.to_avro,
    "count-alerts": maintenance.count_alerts,
    "sample-alerts": maintenance.sample_alerts,
    "replay-alerts": maintenance.replay_alerts,
    "inventory": maintenance.inventory,
    "scan": maintenance.scan,
    "compact": maintenance.compact,
    "compact-folder": maintenance.compact_folder,
    "reprocess": maintenance.reprocess,
    "merge": maintenance.merge,
    "publish": maintenance.publish,
}


def _add_subcommand(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, handler: Callable
) -> None:
    description = inspect.getdoc(handler)
    first_line = description.splitlines()[0].replace("%", "%%")
    parser = add_parser(name, help=first_line, description=description)
    add_options(parser, handler)
    parser.add_argument("--save", help="write the whole result as a Parquet table")
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser.set_defaults(run=handler)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="swipewatch", description=summary)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    command_parsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        _add_subcommand(command_parsers.add_parser, name, command)
    run_parser = command_parsers.add_parser(
        "run", help="Run a ready-made job over a folder of tables."
    )
    job_parsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_subcommand(job_parsers.add_parser, name, job)
    return parser


@releasing_tables()
def execute(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the parsed command, clean up its intermediate tables, and return the exit code."""
    try:
        result_df = options.run(spark, **build_kwargs(options.run, options))
    except StreamFailure as exc:
        log.error("%s", exc)
        return 1
    if result_df is not None:
        output_df = (
            replace_table(result_df, options.save) if options.save else result_df
        )
        output_df.show(options.show, truncate=False)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swipewatch").setLevel(logging.INFO)
    spark_conf = {"spark.ui.enabled": str(options.spark_ui).lower()}
    with build_session(f"swipewatch {options.run.__name__}", spark_conf) as spark:
        return execute(spark, options)
