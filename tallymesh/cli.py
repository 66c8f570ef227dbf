"""Command-line interface: ``python -m tallymesh COMMAND ...``."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymesh.functions.hashing import DEFAULT_SEED
from tallymesh.plans.scratch import CHECKPOINT_DIR
from tallymesh.queries.catalog import standard_queries
from tallymesh.reports.sketch import (
    DEFAULT_THRESHOLD,
    FILES_PER_TRIGGER,
    SOURCE_FORMATS,
    stream_sketch_report,
)
from tallymesh.reports.triangles import (
    METHODS,
    compare_triangle_estimators,
    subgraph_budget_report,
    triangle_report,
)


def positive_integer(text: str) -> int:
    """Parse a positive integer for argparse, rejecting invalid values before Spark starts."""
    value = int(text)
    if value < 1:
        raise argparse.ArgumentTypeError(f"must be positive, got {value}")
    return value


def _report_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output", required=True, help="a new folder for the report")
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="fixes all random choices"
    )
    parser.add_argument(
        "--on-error",
        choices=("fail", "quarantine"),
        default="fail",
        help="what a malformed line leads to (default: %(default)s)",
    )
    return parser


def _triangle_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_report_options()])
    parser.add_argument(
        "colors", type=positive_integer, help="more are faster but less accurate"
    )
    parser.add_argument(
        "runs", type=positive_integer, help="colourings to take the median of"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Report argument names match the report function's parameters."""
    parser = argparse.ArgumentParser(
        "tallymesh", description="Triangles and sketches on Spark."
    )
    parser.add_argument(
        "--checkpoint-dir", help=f"needed unless {CHECKPOINT_DIR} is set"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    path_help = "a file, folder or glob of u,v lines"

    compare_parser = subparsers.add_parser(
        "compare",
        parents=[_triangle_options()],
        help="compare the two triangle estimators",
    )
    compare_parser.add_argument("path", help=path_help)
    compare_parser.set_defaults(report=compare_triangle_estimators)

    triangles_parser = subparsers.add_parser(
        "triangles", parents=[_triangle_options()], help="estimate or count triangles"
    )
    triangles_parser.add_argument(
        "mode", type=int, choices=METHODS, help="0 estimates, 1 counts exactly"
    )
    triangles_parser.add_argument("path", help=path_help)
    triangles_parser.add_argument(
        "--by-subgraph",
        action="store_true",
        help="count each colour triple's subgraph alone",
    )
    triangles_parser.set_defaults(report=triangle_report)

    subgraphs_parser = subparsers.add_parser(
        "subgraphs",
        parents=[_report_options()],
        help="count triangles in bounded subgraphs",
    )
    subgraphs_parser.add_argument("path", help=path_help)
    size_group = subgraphs_parser.add_mutually_exclusive_group(required=True)
    size_group.add_argument(
        "--budget", type=positive_integer, help="the most edges in a subgraph"
    )
    size_group.add_argument(
        "--colors", type=positive_integer, help="a fixed number of colours"
    )
    subgraphs_parser.set_defaults(report=subgraph_budget_report)

    sketch_parser = subparsers.add_parser(
        "sketch",
        parents=[_report_options()],
        help="sketch a stream and report the accuracy",
    )
    sketch_parser.add_argument(
        "depth", type=positive_integer, help="rows of the sketch"
    )
    sketch_parser.add_argument("width", type=positive_integer, help="buckets per row")
    sketch_parser.add_argument("left", type=int, help="the lowest item of interest")
    sketch_parser.add_argument("right", type=int, help="the highest item of interest")
    sketch_parser.add_argument(
        "k", type=positive_integer, help="how many top items to assess"
    )
    sketch_parser.add_argument("source", help="socket://host:port or a path")
    sketch_parser.add_argument(
        "--source-format",
        choices=SOURCE_FORMATS,
        default="text",
        help="default: %(default)s",
    )
    sketch_parser.add_argument(
        "--threshold",
        type=positive_integer,
        default=DEFAULT_THRESHOLD,
        help="items to read",
    )
    sketch_parser.add_argument(
        "--follow", action="store_true", help="keep watching for new text files"
    )
    sketch_parser.add_argument(
        "--files-per-trigger",
        type=positive_integer,
        default=FILES_PER_TRIGGER,
        help="read at once",
    )
    sketch_parser.add_argument(
        "--timeout", type=float, help="seconds after which to report anyway"
    )
    sketch_parser.set_defaults(report=stream_sketch_report)

    query_parser = subparsers.add_parser(
        "query", help="run a standard query, or list them all"
    )
    query_parser.add_argument(
        "name", nargs="?", choices=standard_queries(), metavar="name"
    )
    query_parser.add_argument(
        "data_dir", nargs="?", default=".", help="the folder of standard tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; shown if left out"
    )
    return parser


def _get_spark_session() -> SparkSession:
    """Return the active session or create one. Master and resources come from the Spark config."""
    builder = SparkSession.builder.appName("tallymesh").config(
        "spark.ui.enabled", "false"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _print_report(report_df: DataFrame) -> None:
    for row in report_df.toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), indent=2))


def _run_query(name: str | None, data_dir: str, output: str | None) -> None:
    queries = standard_queries()
    if name is None:
        for query_name, query in queries.items():
            print(f"{query_name}: {query.__doc__}")
    elif output is None:
        queries[name](_get_spark_session(), data_dir).show()
    else:
        queries[name](_get_spark_session(), data_dir).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid arguments or missing input print an error and exit with status 2."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    if checkpoint_dir := args.pop("checkpoint_dir"):
        _get_spark_session().sparkContext.setCheckpointDir(checkpoint_dir)
    try:
        if report_fn := args.pop("report", None):
            _print_report(report_fn(_get_spark_session(), **args))
        else:
            _run_query(**args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.error(str(error))
