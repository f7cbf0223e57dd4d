"""Command-line interface for running batch jobs, streams and named queries."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewmill.ml.tuning import DRAWS
from reviewmill.plans import bronze, steps
from reviewmill.plans.enrich import ModelSources
from reviewmill.plans.gold import audit_gold, gold_snapshots
from reviewmill.plans.training import ModelRuns
from reviewmill.schema import SENTIMENT_CLASSES
from reviewmill.session import get_session
from reviewmill.sources.deliveries import LINES_SCHEMA
from reviewmill.sources.dimensions import read_dimensions
from reviewmill.sources.snapshots import apply_retention
from reviewmill.streaming.activity import INPUT_SCHEMA, ProductActivity
from reviewmill.streaming.bronze import start_bronze_stream
from reviewmill.streaming.runtime import read_arrivals
from reviewmill.streaming.scoring import LivePredictions
from reviewmill.streaming.silver import LiveSilver

QUERY_PACKAGES = (
    "plans sources cleaning enrichment features ml evaluation reports streaming"
).split()
STREAMS = ("bronze", "silver", "activity", "scoring")
MODEL_OPTIONS = ("sentiment_model", "sentiment_classes", "encoder_model")
REPORT_LINES = 10_000


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success or 1 if a step failed; invalid arguments exit with 2."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reviewmill").setLevel(logging.INFO)
    return options.command(options)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"reviewmill.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _etl(options: argparse.Namespace) -> int:
    """Ingest CSV files from the landing folder into bronze and clean them into silver."""
    landing_path = _resolve_input_path(options, "landing")
    dimensions_path = _resolve_input_path(options, "dimensions")
    jobs = steps.etl_steps(get_session(), landing_path, dimensions_path, options.lake)
    return steps.run_steps(jobs, options.step).exit_code


def _learn(options: argparse.Namespace) -> int:
    """Enrich silver, build the gold features, train a model and write predictions."""
    sources = ModelSources(
        _resolve_input_path(options, "annotated"),
        **_get_provided_options(options, MODEL_OPTIONS),
    )
    num_trials = options.draws or DRAWS
    jobs = steps.learning_steps(
        get_session(), sources, options.lake, num_trials, options.streamed
    )
    return steps.run_steps(jobs, options.step).exit_code


def _audit(options: argparse.Namespace) -> int:
    """Audit the lake's latest model-ready snapshot, then save and print the report."""
    audit_gold(get_session(), options.lake).orderBy("check_name", "item").show(
        REPORT_LINES, False
    )
    return 0


def _retention(options: argparse.Namespace) -> int:
    """List the lake's gold snapshots, including the paths of superseded ones."""
    apply_retention(get_session(), f"{options.lake}/gold").show(REPORT_LINES, False)
    return 0


def _stream(options: argparse.Namespace) -> int:
    """Incrementally update a lake table from Parquet files as they arrive in a folder."""
    _start_stream(get_session(), options).awaitTermination()
    return 0


def _query(options: argparse.Namespace) -> int:
    """Run a named query on a folder of tables."""
    query = discover_queries()[options.name]
    query_kwargs = _get_provided_options(options, (*MODEL_OPTIONS, "draws"))
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.name} does not take {', '.join(sorted(unsupported))}"
        )
    result = query(get_session(), options.tables, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def _list(_: argparse.Namespace) -> int:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _start_stream(spark: SparkSession, options: argparse.Namespace) -> StreamingQuery:
    lake = options.lake
    trigger_interval = options.every
    if options.table == "bronze":
        lines = read_arrivals(spark, options.arrivals, LINES_SCHEMA)
        return start_bronze_stream(lines, bronze.Bronze(spark, lake), trigger_interval)
    if options.table == "silver":
        bronze_df = read_arrivals(spark, options.arrivals, bronze.SCHEMA)
        dimensions = read_dimensions(spark, _resolve_input_path(options, "dimensions"))
        return LiveSilver(spark, lake).start(bronze_df, dimensions, trigger_interval)
    if options.table == "activity":
        reviews = read_arrivals(spark, options.arrivals, INPUT_SCHEMA)
        return ProductActivity(spark, lake).start(reviews, trigger_interval)
    schema = gold_snapshots(spark, lake).read_latest().schema
    features = read_arrivals(spark, options.arrivals, schema)
    return LivePredictions(spark, lake).start(
        features, ModelRuns(spark, lake).scorer_path(), trigger_interval
    )


def _resolve_input_path(options: argparse.Namespace, name: str) -> str:
    return getattr(options, name) or f"{options.lake}/{name}"


def _get_provided_options(
    options: argparse.Namespace, names: Sequence[str]
) -> dict[str, object]:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewmill", description="Review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    etl = add_command("etl", _etl)
    learn = add_command("learn", _learn)
    stream = add_command("stream", _stream)
    for command_parser in (
        etl,
        learn,
        stream,
        add_command("audit", _audit),
        add_command("retention", _retention),
    ):
        command_parser.add_argument(
            "--lake", required=True, help="the folder that holds all outputs"
        )
    for command_parser, step_names in (
        (etl, steps.ETL_STEPS),
        (learn, steps.LEARNING_STEPS),
    ):
        command_parser.add_argument(
            "step", nargs="?", choices=[*step_names, steps.ALL], default=steps.ALL
        )
    for command_parser in (etl, stream):
        command_parser.add_argument(
            "--dimensions", help="the JSON lookups (default: LAKE/dimensions)"
        )
    etl.add_argument("--landing", help="the delivered files (default: LAKE/landing)")

    learn.add_argument(
        "--annotated", help="annotated example reviews (default: LAKE/annotated)"
    )
    learn.add_argument(
        "--streamed", action="store_true", help="start from the silver stream"
    )

    stream.add_argument("table", choices=STREAMS)
    stream.add_argument("--arrivals", required=True, help="the folder to watch")
    stream.add_argument(
        "--every", help='such as "1 minute"; without it, catch up and stop'
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="a folder of tables, or LAKE/gold"
    )
    query.add_argument(
        "--output", help="a new folder for the result; without it, show a preview"
    )
    for command_parser in (learn, query):
        command_parser.add_argument(
            "--encoder-model", help="a pretrained ONNX sentence encoder"
        )
        command_parser.add_argument(
            "--sentiment-model", help="a pretrained ONNX sentiment model"
        )
        command_parser.add_argument(
            "--sentiment-classes",
            nargs=3,
            choices=SENTIMENT_CLASSES,
            help="its outputs, in order",
        )
        command_parser.add_argument(
            "--draws", type=int, help=f"settings to search (default: {DRAWS})"
        )
    add_command("list", _list)
    return parser
