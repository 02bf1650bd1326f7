"""The command line: run a job, a query or a stream, or ask a question in SQL.

A command exits with status 1 if a step or a ``--require`` fails, so that any scheduler can alert on it.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from martwright.operators.reconcile import ReconciliationError
from martwright.plans.deals.enrichment import create_enriched_deals_view
from martwright.plans.deals.job import DealJob
from martwright.plans.products.ingest import NothingLoadedError
from martwright.plans.products.job import ProductJob
from martwright.plans.products.staging import stg_products
from martwright.plans.steps import Outcome
from martwright.queries import QUERIES_BY_SUBJECT, QUERIES
from martwright.session import build_session
from martwright.sources.documents import DocumentSource, read_documents
from martwright.sources.payloads import PRODUCT_SCHEMAS
from martwright.sources.raw import list_raw_tables, read_raw
from martwright.sources.tables import Table, list_published_tables, read_table
from martwright.streaming.deals import (
    DealHistoryStream,
    LatestDealsStream,
    MonthlyMartStream,
)
from martwright.streaming.late_extracts import DailyChangesStream
from martwright.streaming.monitoring import ExtractVolumeStream, RunAlertsStream
from martwright.streaming.products import CatalogMartStream, ProductIngestStream
from martwright.workspace import materialize

STREAMS = {
    "latest_deals": LatestDealsStream,
    "monthly_mart": MonthlyMartStream,
    "deal_history": DealHistoryStream,
    "daily_changes": DailyChangesStream,
    "extract_volume": ExtractVolumeStream,
    "product_ingest": ProductIngestStream,
    "catalog_mart": CatalogMartStream,
    "run_alerts": RunAlertsStream,
}
RETRY_DELAY = timedelta(minutes=2)


def instant(text: str) -> datetime:
    """An ISO date or time, in UTC unless it has an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """A duration given in seconds."""
    return timedelta(seconds=float(text))


def flag(text: str) -> bool:
    """Either 'true' or 'false'."""
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text == "true"


def document_source(text: str) -> DocumentSource:
    """A payload shape and a folder, as ``shape=folder``."""
    shape, _, folder = text.partition("=")
    if shape not in PRODUCT_SCHEMAS or not folder:
        raise argparse.ArgumentTypeError("expected list=FOLDER or object=FOLDER")
    return DocumentSource(shape, folder)


def parse_query_arguments(
    query: Callable, settings: Sequence[str]
) -> dict[str, object]:
    """Read ``name=value`` texts as arguments of a query, each in the type of the parameter's default."""
    readers = {
        datetime: instant,
        date: date.fromisoformat,
        timedelta: seconds,
        int: int,
        float: float,
        bool: flag,
    }

    def read(text: str, default: object) -> object:
        if isinstance(default, tuple):
            return tuple(read(part, default[0]) for part in text.split(","))
        return readers.get(type(default), str)(text)

    parameters = inspect.signature(query).parameters.values()
    defaults = {
        each.name: each.default for each in parameters if each.default is not each.empty
    }
    arguments = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}; it takes: {', '.join(defaults) or 'none'}"
            )
        arguments[name] = read(text, defaults[name])
    return arguments


def _list_queries(options: argparse.Namespace) -> int:
    for subject, queries in QUERIES_BY_SUBJECT.items():
        print(subject)
        for query in queries:
            print(f"  {query.__name__:29}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _run_products(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    if options.source:
        responses = read_documents(spark, options.source)
    else:
        responses = read_raw(spark, options.data, "product_responses")
    return _report_outcomes(
        ProductJob(responses, options.output, options.run_at, options.retry_delay).run()
    )


def _run_deals(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    raw = (
        read_table(spark, options.current)
        if options.current
        else read_raw(spark, options.data, "raw_deals")
    )
    return _report_outcomes(
        DealJob(
            raw,
            options.output,
            options.run_at,
            options.retry_delay,
            options.incremental,
        ).run()
    )


def _run_query(options: argparse.Namespace) -> int:
    query = QUERIES[options.name]
    # From the command line a query runs as of now, and a load that finds nothing usable is a failure.
    usual = {"run_at": datetime.now(UTC), "strict": True}
    arguments = {
        name: value
        for name, value in usual.items()
        if name in inspect.signature(query).parameters
    }
    try:
        arguments |= parse_query_arguments(query, options.set)
    except ValueError as error:
        raise SystemExit(f"martwright query: {error}") from error
    try:
        return _output_results(
            query(build_session(options.master), options.data, **arguments), options
        )
    except (NothingLoadedError, ReconciliationError) as error:
        print(f"{options.name} failed: {error}")
        return 1


def _run_sql(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    raw_tables = list_raw_tables(spark, options.data) if options.data else []
    for name in raw_tables:
        read_raw(spark, options.data, name).createOrReplaceTempView(name)
    if "raw_deals" in raw_tables:
        create_enriched_deals_view(spark, options.data, datetime.now(UTC))
    if "raw_products" in raw_tables:
        stg_products(spark, options.data)
    for name in list_published_tables(spark, options.output) if options.output else []:
        read_table(spark, f"{options.output}/{name}").createOrReplaceTempView(name)
    return _output_results(spark.sql(options.statement), options)


def _list_unused(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    for name in list_published_tables(spark, options.output):
        for folder in Table(spark, f"{options.output}/{name}").unused_folders():
            print(folder)
    return 0


def _run_stream(options: argparse.Namespace) -> int:
    job = STREAMS[options.name](build_session(options.master), options.output)
    trigger = (
        {"processingTime": f"{options.every} seconds"}
        if options.every
        else {"availableNow": True}
    )
    job.follow(options.landing, options.files_per_batch).trigger(
        **trigger
    ).start().awaitTermination()
    return 0


def _report_outcomes(outcomes: dict[str, Outcome]) -> int:
    for step, outcome in outcomes.items():
        rows = [] if outcome.row_count is None else [f"{outcome.row_count} rows"]
        print(
            f"{step:14}{outcome.status:9}{'; '.join([*rows, *outcome.problems])}".rstrip()
        )
    return 0 if all(outcome.succeeded for outcome in outcomes.values()) else 1


def _output_results(rows: DataFrame, options: argparse.Namespace) -> int:
    violations = 0
    if options.require:
        rows = materialize(rows)
        violations = rows.where(f"({options.require}) is not true").count()
        print(f"Rows that fail the requirement: {violations}")
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.show(options.show, truncate=40)
    return 1 if violations else 0


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )

    job = argparse.ArgumentParser(add_help=False, parents=[session])
    job.add_argument("--output", required=True, help="the folder of published tables")
    job.add_argument(
        "--run-at",
        type=instant,
        default=datetime.now(UTC),
        help="the run's time; repeat it to resume (default: now)",
    )
    job.add_argument(
        "--retry-delay",
        type=seconds,
        default=RETRY_DELAY,
        help="seconds before a step is retried",
    )

    result = argparse.ArgumentParser(add_help=False, parents=[session])
    result.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all result rows to this new folder as Parquet",
    )
    result.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print otherwise (default: 20)",
    )
    result.add_argument(
        "--require",
        metavar="CONDITION",
        help="fail unless every row meets this SQL condition",
    )

    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        name: str, run: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=list(parents), help=summary, description=summary
        )
        subparser.set_defaults(run=run)
        return subparser

    command("list", _list_queries, "list the ready-made queries")

    products = command(
        "products",
        _run_products,
        "ingest products, then build, test and reconcile the catalog",
        job,
    )
    responses = products.add_mutually_exclusive_group(required=True)
    responses.add_argument("--data", help="the folder of raw tables")
    responses.add_argument(
        "--source",
        action="append",
        type=document_source,
        metavar="SHAPE=FOLDER",
        help="a folder of saved JSON answers; repeat it in order of preference",
    )

    deals = command(
        "deals",
        _run_deals,
        "build, test and reconcile the sales marts and take the snapshot",
        job,
    )
    extracts = deals.add_mutually_exclusive_group(required=True)
    extracts.add_argument("--data", help="the folder of raw tables")
    extracts.add_argument(
        "--current",
        metavar="TABLE",
        help="the current_deals of the latest_deals stream",
    )
    deals.add_argument(
        "--incremental",
        action="store_true",
        help="refresh only the newest months of the monthly mart",
    )

    query = command("query", _run_query, "run a ready-made query", result)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="a name from 'martwright list'"
    )
    query.add_argument("--data", required=True, help="the folder of raw tables")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )

    sql = command(
        "sql",
        _run_sql,
        "run SQL over raw tables, staging views and published tables",
        result,
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--data",
        help="a folder of raw tables; adds the views stg_deals, enriched_deals, stg_products",
    )
    sql.add_argument(
        "--output",
        help="a folder of published tables; they take precedence over others of their name",
    )

    unused = command(
        "unused",
        _list_unused,
        "list the folders that no published table needs any more",
        session,
    )
    unused.add_argument(
        "--output", required=True, help="the folder of published tables"
    )

    stream = command(
        "stream", _run_stream, "keep tables current from landing Parquet files", session
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="the folder in which raw files land"
    )
    stream.add_argument(
        "--output",
        required=True,
        help="this stream's own folder for tables and progress",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take at once"
    )
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, instead of catching up once",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    return options.run(options)
