"""Process requests to run one stage for one snapshot, as in a backfill.

`inputs` maps each stage to its input: pages for 'bronze', Bronze cards for 'silver' and Silver
cards for 'gold'. All requests for a stage are batched into a single job.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, format_string, lit, when

from shelfwatch.functions.times import day_parts
from shelfwatch.operators.cards import count_cards
from shelfwatch.operators.sieve import KeyFilter
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.plans.layers import run_bronze, run_gold, run_silver
from shelfwatch.runtime import run_in_parallel
from shelfwatch.schemas import FETCH_KEY, SNAPSHOT_KEY
from shelfwatch.sources.lake import STAGES, Lake
from shelfwatch.sources.tables import read_tables

_STAGE_KEY = ["stage", *SNAPSHOT_KEY]


def read_stage_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each stage's input from a directory of input tables."""
    return dict(
        zip(
            STAGES,
            read_tables(
                spark, data_dir, "page_snapshots", "bronze_cards", "silver_cards"
            ),
        )
    )


def filter_requested_input(
    requests: DataFrame, stage: str, available: DataFrame
) -> DataFrame:
    """Filter a stage's input to the snapshots requested for that stage.

    A job reads these rows once per output table, and a plain join would shuffle them each time.
    """
    requested_keys = (
        requests.filter(col("stage") == stage).select(SNAPSHOT_KEY).dropna().distinct()
    )
    return KeyFilter(
        available, prepare_for_skew_join(requested_keys), reused=True
    ).listed(available)


def reconcile_requests(
    requests: DataFrame, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Find requests with no input and input with no request, without running any stage."""

    def count_input_rows(stage: str) -> DataFrame:
        if stage == "bronze":
            return (
                inputs[stage].select(FETCH_KEY).distinct().groupBy(SNAPSHOT_KEY).count()
            )
        return count_cards(inputs[stage], SNAPSHOT_KEY)

    input_counts = reduce(
        DataFrame.union,
        (count_input_rows(stage).select(lit(stage), "*") for stage in STAGES),
    )
    request_counts = (
        requests.filter(col("stage").isin(*STAGES) & col("run_id").isNotNull())
        .groupBy(_STAGE_KEY)
        .count()
    )
    counts = (
        request_counts.toDF(*_STAGE_KEY, "requests")
        .join(input_counts.toDF(*_STAGE_KEY, "input_rows"), _STAGE_KEY, "full")
        .fillna(0)
    )
    finding = when(col("input_rows") == 0, "missing_input").when(
        col("requests") == 0, "never_requested"
    )
    return counts.select(
        *_STAGE_KEY, finding.alias("finding"), "requests", "input_rows"
    ).dropna(subset="finding")


def process_requests(
    requests: DataFrame, inputs: Mapping[str, DataFrame], lake: Lake
) -> DataFrame:
    """Run each stage once and return the outcome, row count and partition path for each request."""
    stage_jobs = {
        stage: partial(_process_stage, stage, requests, inputs[stage], lake)
        for stage in STAGES
    }
    stage_results = reduce(
        DataFrame.unionByName, run_in_parallel(lake.spark, stage_jobs).values()
    )

    is_accepted = col("accepted")
    outcome = (
        when(~col("stage").isin(*STAGES), "unknown_stage")
        .when(is_accepted.isNull(), "no_input")
        .when(is_accepted, "done")
        .otherwise("failed")
    )
    partition_path = format_string(
        "%s/year=%s/month=%s/day=%s", "stage", *day_parts(col("run_id")).values()
    )
    return requests.join(stage_results, _STAGE_KEY, "left").select(
        "request_id",
        outcome.alias("outcome"),
        when(is_accepted, col("rows")).otherwise(0).alias("rows_written"),
        when(is_accepted, partition_path).alias("folder"),
    )


def _process_stage(
    stage: str, requests: DataFrame, available: DataFrame, lake: Lake
) -> DataFrame:
    """Run a stage and return the `accepted` flag and `rows` count for each requested snapshot that has input."""
    run_stage, output_table, validation_key = {
        "bronze": (run_bronze, lake.bronze, FETCH_KEY),
        "silver": (run_silver, lake.silver, SNAPSHOT_KEY),
        "gold": (run_gold, lake.gold["fact_ranking"], SNAPSHOT_KEY),
    }[stage]
    requested_input = filter_requested_input(requests, stage, available)
    run_stage(requested_input, lake)

    partitions = lake.folders_of(requested_input)
    rejected_keys = (
        lake.rejected[stage]
        .read(partitions)
        .select(*validation_key, lit(True).alias("refused"))
        .distinct()
    )
    statuses = (
        requested_input.select(validation_key)
        .distinct()
        .join(rejected_keys, validation_key, "left")
        .groupBy(SNAPSHOT_KEY)
        .agg(bool_or(col("refused").isNull()).alias("accepted"))
    )
    row_counts = (
        output_table.read(partitions)
        .groupBy(SNAPSHOT_KEY)
        .agg(count("*").alias("rows"))
    )
    return statuses.join(row_counts, SNAPSHOT_KEY, "left").withColumn(
        "stage", lit(stage)
    )
