"""One job per layer. Each takes any number of snapshots and overwrites only those in the lake.

Each job validates its input before writing, records rejections under `rejected/<stage>`, and returns
the output paths.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfwatch.operators import gates
from shelfwatch.operators.cards import (
    bronze_cards,
    silver_cards,
    get_latest_passing_fetches,
)
from shelfwatch.operators.extract import CARD_LAYOUT, Layout
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.operators.star import build_star
from shelfwatch.runtime import cached, run_in_parallel, repartition_if_small
from shelfwatch.schemas import FETCH_KEY, SNAPSHOT_KEY
from shelfwatch.sources.lake import Lake, Scope, in_run_order
from shelfwatch.sources.partitioned import PartitionedTable


class WriteResult(NamedTuple):
    """A table's path and the partition directories that contain a job's snapshots."""

    path: str
    folders: list[str]


def run_bronze(
    pages: DataFrame,
    lake: Lake,
    runs: Iterable[str] | None = None,
    layout: Layout = CARD_LAYOUT,
) -> WriteResult:
    """Write the raw cards from each snapshot's latest attempt that passes page validation."""
    pages = gates.select_runs(pages, runs)
    with lake.scope_of(pages, FETCH_KEY) as fetch_scope:
        return write_bronze(pages, lake, fetch_scope, layout)


def load_bronze(bronze: DataFrame, lake: Lake) -> WriteResult:
    """Deduplicate already extracted cards, such as imports, and write them to Bronze otherwise unchanged."""
    with lake.scope_of(bronze) as scope:
        invalid_runs = gates.invalid_runs(scope.keys).withColumn("stage", lit("bronze"))
        writes = {
            "cards": partial(_store_deduplicated, lake.bronze, bronze, scope),
            "rejected": partial(
                lake.rejected["bronze"].insert, invalid_runs, [*SNAPSHOT_KEY, "reason"]
            ),
        }
        return run_in_parallel(lake.spark, writes)["cards"]


def run_silver(
    bronze: DataFrame, lake: Lake, runs: Iterable[str] | None = None
) -> WriteResult:
    """Parse Bronze cards into Silver. An unparseable price, date or run id rejects the whole snapshot."""
    bronze = gates.select_runs(bronze, runs)
    with lake.scope_of(bronze) as scope:
        return write_silver(bronze, lake, scope)


def load_silver(silver: DataFrame, lake: Lake) -> WriteResult:
    """Deduplicate already parsed cards, such as reruns or imports, and write them to Silver."""
    with lake.scope_of(silver) as scope:
        writes = {
            "cards": partial(_store_deduplicated, lake.silver, silver, scope),
            "rejected": partial(
                _record_rejections,
                lake,
                "silver",
                gates.invalid_runs(scope.keys),
                scope,
            ),
        }
        return run_in_parallel(lake.spark, writes)["cards"]


def run_gold(
    silver: DataFrame, lake: Lake, runs: Iterable[str] | None = None
) -> dict[str, WriteResult]:
    """Build and write each snapshot's star schema, replacing all of its existing dimension and fact rows."""
    silver = gates.select_runs(silver, runs)
    with lake.scope_of(silver) as scope:
        star = build_star(scope.dated(silver), in_run_order)
        writes = {
            name: partial(store, lake.gold[name], rows, scope, arranged=True)
            for name, rows in star.items()
        }
        writes["rejected"] = partial(
            _record_rejections, lake, "gold", gates.invalid_runs(scope.keys), scope
        )
        write_results = run_in_parallel(lake.spark, writes)
    return {name: write_results[name] for name in star}


def write_bronze(
    pages: DataFrame, lake: Lake, fetch_scope: Scope, layout: Layout
) -> WriteResult:
    """Write Bronze cards and validation failures, parsing each page only once.

    A stored snapshot is overwritten only by a valid fetch with an equal or higher attempt number, so
    the result does not depend on load order.
    """
    with cached(gates.validate_fetches(pages, layout)) as validated_fetches:
        # Materialize the cache so that the two parallel writes below do not race to read the same pages.
        validated_fetches.count()
        lake.bronze.recover()
        stored_attempts = (
            lake.bronze.read(fetch_scope.folders)
            .groupBy(SNAPSHOT_KEY)
            .agg(F.max("attempt").alias("stored"))
        )
        latest_fetches = (
            get_latest_passing_fetches(validated_fetches)
            .join(stored_attempts, SNAPSHOT_KEY, "left")
            .filter(col("stored").isNull() | (col("attempt") >= col("stored")))
        )
        overwrite_scope = Scope(
            latest_fetches.select(SNAPSHOT_KEY), fetch_scope.folders
        )
        violations = gates.fetch_violations(validated_fetches).withColumnRenamed(
            "gate", "reason"
        )
        writes = {
            "cards": partial(
                store, lake.bronze, bronze_cards(latest_fetches), overwrite_scope
            ),
            "rejected": partial(
                _record_rejections, lake, "bronze", violations, fetch_scope
            ),
        }
        return run_in_parallel(lake.spark, writes)["cards"]


def write_silver(bronze: DataFrame, lake: Lake, scope: Scope) -> WriteResult:
    """Write the snapshots that parse successfully, and delete earlier versions of those that fail."""
    with cached(gates.parse_violations(bronze)) as violations:
        # Materialize the cache so that Spark knows whether the violations are small enough to broadcast.
        violations.count()
        rejected_keys = prepare_for_skew_join(
            violations.select(SNAPSHOT_KEY).distinct()
        )
        valid_cards = repartition_if_small(bronze).join(
            rejected_keys, SNAPSHOT_KEY, "left_anti"
        )
        writes = {
            "cards": partial(store, lake.silver, silver_cards(valid_cards), scope),
            "rejected": partial(_record_rejections, lake, "silver", violations, scope),
        }
        return run_in_parallel(lake.spark, writes)["cards"]


def require_stored(input_rows: DataFrame, table: PartitionedTable, lake: Lake) -> None:
    """Raise if any input snapshot is missing from `table`, for callers that must fail on a rejection."""
    input_keys = input_rows.select(SNAPSHOT_KEY).distinct()
    stored_keys = (
        table.read(lake.folders_of(input_keys)).select(SNAPSHOT_KEY).distinct()
    )
    if rejected_count := input_keys.join(
        stored_keys, SNAPSHOT_KEY, "left_anti"
    ).count():
        raise gates.RejectedInputError(
            f"Refused snapshots: {rejected_count}. The reasons are in {lake.folder.path}/rejected."
        )


def store(
    table: PartitionedTable, rows: DataFrame, scope: Scope, arranged: bool = False
) -> WriteResult:
    """Overwrite the table's data for the keys in `scope` with `rows`."""
    return WriteResult(
        table.path, table.replace(rows, scope.keys, scope.folders, arranged)
    )


def _store_deduplicated(
    table: PartitionedTable, cards: DataFrame, scope: Scope
) -> WriteResult:
    return store(
        table,
        in_run_order(scope.dated(cards), "ranking").distinct(),
        scope,
        arranged=True,
    )


def _record_rejections(
    lake: Lake, stage: str, violations: DataFrame, scope: Scope
) -> WriteResult:
    return store(
        lake.rejected[stage], violations.withColumn("stage", lit(stage)), scope
    )
