"""CLI with one subcommand per job, for use by a scheduler. Jobs print their output paths as JSON."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfwatch.catalog.books import publish_book_versions
from shelfwatch.catalog.refresh import refresh_catalog
from shelfwatch.operators.extract import CARD_LAYOUT, Layout
from shelfwatch.operators.gates import MissingRunsError, RejectedInputError, select_runs
from shelfwatch.plans import daily, imports, layers
from shelfwatch.plans.inventory import snapshot_inventory
from shelfwatch.plans.repair import run_repair
from shelfwatch.plans.requests import process_requests, read_stage_inputs
from shelfwatch.plans.rework import rework_requests, rework_runs
from shelfwatch.quality.staleness import gold_staleness
from shelfwatch.queries import all_queries
from shelfwatch.reports.chart_fact import publish_chart_fact
from shelfwatch.runtime import build_session
from shelfwatch.schemas import (
    BOOK_MASTER,
    BRONZE,
    PAGE_SNAPSHOTS,
    RANKING_LISTS,
    RUN_REQUESTS,
    SILVER,
)
from shelfwatch.sources.lake import Lake
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming.arrivals import read_file_stream
from shelfwatch.streaming.fetches import FailureWindows, RequestFetchJoin
from shelfwatch.streaming.layers import stream_bronze_cards, stream_pages
from shelfwatch.streaming.serving import CurrentCharts, PriceRecords


def _load_layout(path: str) -> Layout:
    """Load selector overrides from a JSON file like {"record": "div.tile", "fields": {"titulo": "h2"}}."""
    overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    return Layout(
        overrides.get("record", CARD_LAYOUT.record),
        {**CARD_LAYOUT.fields, **overrides.get("fields", {})},
    )


_ARGUMENTS = {
    "pages": dict(help="Parquet file or folder of saved fetches"),
    "bronze": dict(help="Parquet file or folder of Bronze cards"),
    "silver": dict(help="Parquet file or folder of Silver cards"),
    "lists": dict(help="Parquet file or folder of the register of lists"),
    "requests": dict(help="folder of run requests"),
    "files": dict(help="folder to import; it is only read"),
    "tables": dict(help="folder of input tables"),
    "lake": dict(help="root folder of the lake"),
    "target": dict(help="folder of the job's own tables"),
    "name": dict(
        choices=all_queries(), metavar="name", help="see the command 'queries'"
    ),
    "--runs": dict(nargs="+", metavar="RUN_ID", help="only these runs (default: all)"),
    "--shards": dict(type=int, help="number of shard folders; fixed on first use"),
    "--layout": dict(
        type=_load_layout,
        default=CARD_LAYOUT,
        help="JSON file of selectors that differ from the usual",
    ),
    "--strict": dict(
        action="store_true", help="end with an error if anything was refused"
    ),
    "--stop-after": dict(
        choices=daily.STEPS, default=daily.STEPS[-1], help="last step to do"
    ),
    "--retry-delay": dict(
        type=float,
        default=daily.RETRY_DELAY_SECONDS,
        help="seconds before a step's retry",
    ),
    "--attempt": dict(
        type=int, default=1, help="attempt that the files count as (default: 1)"
    ),
    "--list-id": dict(
        type=int, default=1, help="list of files without that column (default: 1)"
    ),
    "--folders": dict(
        nargs="+", help="only these, like year=2026/month=12 (default: all)"
    ),
    "--master": dict(help="hand-kept catalogue to start from"),
    "--dates": dict(
        nargs="+", type=date.fromisoformat, help="only these dates (default: all)"
    ),
    "--every": dict(
        help="go on at an interval such as '10 minutes' (default: end when caught up)"
    ),
    "--files-per-batch": dict(type=int, help="largest number of files in one batch"),
    "--output": dict(
        help="new folder for the whole result (default: show its first rows)"
    ),
}
_STREAM_OPTIONS = ("--every", "--files-per-batch")

_PARSER = ArgumentParser(
    prog="shelfwatch", description="Build and query a lake of bestseller rankings."
)
_COMMANDS = _PARSER.add_subparsers(required=True, metavar="COMMAND")


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfwatch").setLevel(logging.INFO)
    options = _PARSER.parse_args(arguments)
    try:
        result = options.run(options)
    except (MissingRunsError, RejectedInputError) as error:
        raise SystemExit(str(error)) from error

    if getattr(options, "output", None):
        result.write.parquet(options.output, compression="zstd")
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(json.dumps(_to_serializable(result), indent=2))


def _command(name: str, *arguments: str) -> Callable:
    def register(handler: Callable) -> Callable:
        parser = _COMMANDS.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        for argument in arguments:
            parser.add_argument(argument, **_ARGUMENTS[argument])
        return handler

    return register


@_command(
    "daily",
    "pages",
    "lake",
    "--runs",
    "--shards",
    "--layout",
    "--strict",
    "--stop-after",
    "--retry-delay",
)
def _cmd_daily(given: Namespace) -> dict:
    """Process pages through Bronze, Silver and Gold, or resume an incomplete job."""
    pages = select_runs(_read_parquet(given.pages, PAGE_SNAPSHOTS), given.runs)
    lake = _open_lake(given)
    paths = daily.run_daily(
        pages,
        lake,
        layout=given.layout,
        stop_after=given.stop_after,
        retry_delay=given.retry_delay,
    )
    if given.strict and (
        n_incomplete := snapshot_inventory(pages, lake)
        .filter("outcome <> 'done'")
        .count()
    ):
        raise SystemExit(
            f"Snapshots that did not reach Gold: {n_incomplete}. The reasons are in {given.lake}/rejected."
        )
    return paths


@_command("bronze", "pages", "lake", "--runs", "--shards", "--layout", "--strict")
def _cmd_bronze(given: Namespace) -> layers.WriteResult:
    """Validate pages and write their raw cards to Bronze."""
    pages = select_runs(_read_parquet(given.pages, PAGE_SNAPSHOTS), given.runs)
    lake = _open_lake(given)
    write_result = layers.run_bronze(pages, lake, layout=given.layout)
    if given.strict:
        layers.require_stored(pages, lake.bronze, lake)
    return write_result


@_command("silver", "bronze", "lake", "--runs", "--shards", "--strict")
def _cmd_silver(given: Namespace) -> layers.WriteResult:
    """Parse Bronze cards into typed records and write them to Silver."""
    bronze = select_runs(_read_parquet(given.bronze, BRONZE), given.runs)
    lake = _open_lake(given)
    write_result = layers.run_silver(bronze, lake)
    if given.strict:
        layers.require_stored(bronze, lake.silver, lake)
    return write_result


@_command("gold", "silver", "lake", "--runs", "--shards", "--strict")
def _cmd_gold(given: Namespace) -> dict:
    """Build and write the Gold star schema for each Silver snapshot."""
    silver = select_runs(_read_parquet(given.silver, SILVER), given.runs)
    lake = _open_lake(given)
    write_results = layers.run_gold(silver, lake)
    if given.strict:
        layers.require_stored(silver, lake.gold["fact_ranking"], lake)
    return write_results


@_command("rework", "requests", "lake", "--strict")
def _cmd_rework(given: Namespace) -> dict:
    """Reprocess the stored Bronze runs named in Silver requests, using each request's time as the run time."""
    return rework_runs(
        rework_requests(_read_parquet(given.requests, RUN_REQUESTS)),
        _open_lake(given),
        given.strict,
    )


@_command("audit-gold", "lake", "--output")
def _cmd_audit_gold(given: Namespace) -> DataFrame:
    """Report whether each snapshot is current, stale or missing in each Gold table."""
    return gold_staleness(_open_lake(given))


@_command("reload", "silver", "lake", "--shards")
def _cmd_reload(given: Namespace) -> dict:
    """Load reprocessed Silver snapshots and rebuild them in Gold."""
    silver = _read_parquet(given.silver, SILVER)
    lake = _open_lake(given)
    return {"silver": layers.load_silver(silver, lake)} | layers.run_gold(silver, lake)


@_command("requests", "tables", "lake", "--shards", "--output")
def _cmd_requests(given: Namespace) -> DataFrame:
    """Process single-stage run requests and report the outcome of each."""
    lake = _open_lake(given)
    requests = read_table(lake.spark, given.tables, "run_requests")
    return process_requests(requests, read_stage_inputs(lake.spark, given.tables), lake)


@_command("repair", "pages", "lake", "--runs", "--layout", "--output")
def _cmd_repair(given: Namespace) -> DataFrame:
    """Recover snapshots after a shop's redesign and report the inferred selectors."""
    pages = select_runs(_read_parquet(given.pages, PAGE_SNAPSHOTS), given.runs)
    return run_repair(pages, _open_lake(given), given.layout).selectors


@_command("import-html", "files", "lake", "--shards", "--attempt", "--layout")
def _cmd_import_html(given: Namespace) -> layers.WriteResult:
    """Load saved <list_id>_<run_id>.html files into Bronze."""
    return imports.import_html_files(
        given.files, _open_lake(given), given.attempt, given.layout
    )


@_command("import-bronze", "files", "lake", "--shards", "--list-id")
def _cmd_import_bronze(given: Namespace) -> layers.WriteResult:
    """Import legacy Bronze files named data_<run_id>.parquet into Bronze, and build Silver and Gold from them."""
    return imports.import_bronze_files(given.files, _open_lake(given), given.list_id)


@_command("import-silver", "files", "lake", "--shards", "--list-id")
def _cmd_import_silver(given: Namespace) -> layers.WriteResult:
    """Compact legacy Silver files named data_<run_id>.parquet into Silver."""
    return imports.import_silver_files(given.files, _open_lake(given), given.list_id)


@_command("compact", "lake", "--folders")
def _cmd_compact(given: Namespace) -> None:
    """Compact the small files that streaming jobs and frequent small loads write to the lake."""
    lake = _open_lake(given)
    for table in (
        lake.bronze,
        lake.silver,
        *lake.gold.values(),
        *lake.rejected.values(),
    ):
        table.compact(given.folders)


@_command("catalog", "silver", "target", "--runs", "--master")
def _cmd_catalog(given: Namespace) -> dict:
    """Upsert Silver cards into the book catalogue and the conformed name dimensions."""
    master = _read_parquet(given.master, BOOK_MASTER) if given.master else None
    return refresh_catalog(
        select_runs(_read_parquet(given.silver, SILVER), given.runs),
        given.target,
        master,
    )


@_command("book-versions", "silver", "target")
def _cmd_book_versions(given: Namespace) -> str:
    """Rebuild the history of each book's title, author and publisher."""
    return publish_book_versions(
        _read_parquet(given.silver, SILVER), given.target
    ).current_path()


@_command("chart-fact", "silver", "lists", "target", "--dates")
def _cmd_chart_fact(given: Namespace) -> str:
    """Publish one ranking per list and day, with prices and formats."""
    publish_chart_fact(
        _read_parquet(given.silver, SILVER),
        _read_parquet(given.lists, RANKING_LISTS),
        given.target,
        given.dates,
    )
    return given.target


@_command("stream-pages", "pages", "lake", "--shards", "--layout", *_STREAM_OPTIONS)
def _cmd_stream_pages(given: Namespace) -> None:
    """Stream incoming pages through all layers."""
    pages = _read_stream(given.pages, PAGE_SNAPSHOTS, given)
    stream_pages(
        pages,
        _open_lake(given),
        f"{given.lake}/_progress/pages",
        given.every,
        given.layout,
    ).awaitTermination()


@_command("stream-bronze", "bronze", "lake", "--shards", *_STREAM_OPTIONS)
def _cmd_stream_bronze(given: Namespace) -> None:
    """Parse a stream of Bronze cards into Silver."""
    bronze = _read_stream(given.bronze, BRONZE, given)
    stream_bronze_cards(
        bronze, _open_lake(given), f"{given.lake}/_progress/bronze", given.every
    ).awaitTermination()


@_command("stream-charts", "silver", "target", "--shards", *_STREAM_OPTIONS)
def _cmd_stream_charts(given: Namespace) -> None:
    """Maintain each list's latest ranking from a Silver stream."""
    job = CurrentCharts(build_session(), given.target, given.shards)
    job.follow(
        _read_stream(given.silver, SILVER, given), given.every
    ).awaitTermination()


@_command("stream-prices", "silver", "target", "--shards", *_STREAM_OPTIONS)
def _cmd_stream_prices(given: Namespace) -> None:
    """Maintain each book's lowest and latest price from a Silver stream."""
    job = PriceRecords(build_session(), given.target, given.shards)
    job.follow(
        _read_stream(given.silver, SILVER, given), given.every
    ).awaitTermination()


@_command("stream-failures", "pages", "lists", "target", *_STREAM_OPTIONS)
def _cmd_stream_failures(given: Namespace) -> None:
    """Count failed fetches per shop over one-hour sliding windows."""
    job = FailureWindows(
        build_session(), given.target, _read_parquet(given.lists, RANKING_LISTS)
    )
    job.follow(
        _read_stream(given.pages, PAGE_SNAPSHOTS, given), given.every
    ).awaitTermination()


@_command("stream-answers", "requests", "pages", "target", *_STREAM_OPTIONS)
def _cmd_stream_answers(given: Namespace) -> None:
    """Join the stream of Bronze requests with the stream of fetches."""
    streams = _read_stream(given.requests, RUN_REQUESTS, given), _read_stream(
        given.pages, PAGE_SNAPSHOTS, given
    )
    RequestFetchJoin(build_session(), given.target).follow(
        *streams, given.every
    ).awaitTermination()


@_command("query", "name", "tables", "--output")
def _cmd_query(given: Namespace) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    return all_queries()[given.name](build_session(), given.tables)


@_command("queries")
def _cmd_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:28} {query.__doc__}")


def _open_lake(given: Namespace) -> Lake:
    return Lake(build_session(), given.lake, getattr(given, "shards", None))


def _read_parquet(path: str, schema: StructType) -> DataFrame:
    return build_session().read.schema(schema).parquet(path)


def _read_stream(folder: str, schema: StructType, given: Namespace) -> DataFrame:
    return read_file_stream(build_session(), folder, schema, given.files_per_batch)


def _to_serializable(result: object) -> object:
    if isinstance(result, dict):
        return {name: _to_serializable(value) for name, value in result.items()}
    return result._asdict() if isinstance(result, layers.WriteResult) else result
