"""Run the lake's jobs on a directory of input tables and return their output.

Each query writes a new lake on shared storage. To update an existing lake, call the jobs directly.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.star import join_star
from shelfwatch.plans.inventory import snapshot_inventory
from shelfwatch.plans.layers import (
    load_bronze,
    load_silver,
    run_bronze,
    run_gold,
    run_silver,
)
from shelfwatch.plans.requests import (
    reconcile_requests,
    process_requests,
    read_stage_inputs,
)
from shelfwatch.plans.rework import rework_requests, rework_runs
from shelfwatch.schemas import BRONZE, SILVER, SNAPSHOT_KEY
from shelfwatch.sources.lake import new_lake
from shelfwatch.sources.tables import read_table, read_tables


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the Bronze layer from the saved pages."""
    lake = new_lake(spark)
    run_bronze(read_table(spark, data_dir, "page_snapshots"), lake)
    return lake.bronze.read().select(BRONZE.names)


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the Silver layer from the Bronze cards."""
    lake = new_lake(spark)
    run_silver(read_table(spark, data_dir, "bronze_cards"), lake)
    return lake.silver.read().select(SILVER.names)


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold star schema from the Silver cards and return the denormalized rankings."""
    lake = new_lake(spark)
    run_gold(read_table(spark, data_dir, "silver_cards"), lake)
    return join_star(lake.star())


def silver_rerun_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver, overwrite the reprocessed snapshots, and return the layer with its partition columns."""
    lake = new_lake(spark)
    for batch in read_tables(spark, data_dir, "silver_cards", "silver_reloads"):
        load_silver(batch, lake)
    return lake.silver.read().select(*SILVER.names, "year", "month", "day")


def gold_rerun_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, rebuild the reprocessed snapshots, and return the denormalized rankings."""
    lake = new_lake(spark)
    for batch in read_tables(spark, data_dir, "silver_cards", "silver_reloads"):
        run_gold(batch, lake)
    return join_star(lake.star())


def requested_stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stage run requests and return each one's outcome and partition path."""
    requests = read_table(spark, data_dir, "run_requests")
    return process_requests(
        requests, read_stage_inputs(spark, data_dir), new_lake(spark)
    )


def stored_run_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess each Silver request's stored run under the request timestamp and return the denormalized rankings."""
    lake, (bronze, requests) = new_lake(spark), read_tables(
        spark, data_dir, "bronze_cards", "run_requests"
    )
    load_bronze(bronze, lake)
    rework_runs(rework_requests(requests), lake)
    source_runs = (
        lake.reworks.read()
        .filter("outcome = 'done'")
        .select(*SNAPSHOT_KEY, "source_run_id")
    )
    return join_star(lake.star(), source_runs)


def upstream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage requests with missing input, and stored input with no matching request."""
    return reconcile_requests(
        read_table(spark, data_dir, "run_requests"), read_stage_inputs(spark, data_dir)
    )
