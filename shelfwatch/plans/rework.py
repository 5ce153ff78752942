"""Reprocess stored Bronze snapshots into Silver and Gold under a new logical time, as in a manual run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from shelfwatch.functions.times import is_valid_run, format_run_id
from shelfwatch.operators.gates import RejectedInputError, parse_violations
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.plans.layers import WriteResult, run_gold, store, write_silver
from shelfwatch.runtime import materialize_to_parquet
from shelfwatch.schemas import BRONZE, REWORKS, SNAPSHOT_KEY
from shelfwatch.sources.lake import Lake

_SOURCE_KEY = ["list_id", "source_run_id"]


def rework_requests(run_requests: DataFrame) -> DataFrame:
    """Convert Silver run requests to reprocessing requests, deriving the new run id from the request timestamp."""
    run_id_columns = {
        "source_run_id": col("run_id"),
        "run_id": format_run_id(col("requested_at")),
    }
    return (
        run_requests.filter("stage = 'silver'")
        .withColumns(run_id_columns)
        .select("request_id", *SNAPSHOT_KEY, "source_run_id")
    )


def rework_runs(
    requests: DataFrame, lake: Lake, strict: bool = False
) -> dict[str, WriteResult]:
    """Process `requests` (`request_id`, `list_id`, `source_run_id` and the new `run_id`) and return the output paths.

    Only the source runs' daily Bronze partitions are read, and Bronze is not modified. Cards keep their original dates.
    Each request's `outcome` is written to `lake.reworks`: 'refused', with a `reason`, if its source is missing or
    fails Silver validation; 'superseded' if a higher request id targets the same new snapshot; otherwise 'done'.
    With `strict`, a rejection raises `RejectedInputError` after the other requests have been processed.
    """
    with lake.scope_of(
        requests.select(_SOURCE_KEY).toDF(*SNAPSHOT_KEY)
    ) as source_scope:
        bronze = source_scope.rows_in(lake.bronze).select(BRONZE.names)
        request_outcomes = materialize_to_parquet(_validate_requests(requests, bronze))
    accepted_requests = request_outcomes.filter("outcome = 'done'").select(
        *_SOURCE_KEY, "run_id"
    )

    with lake.scope_of(accepted_requests) as target_scope:
        rekeyed_cards = bronze.withColumnRenamed("run_id", "source_run_id").join(
            accepted_requests, _SOURCE_KEY
        )
        write_results = {"silver": write_silver(rekeyed_cards, lake, target_scope)}
        write_results |= run_gold(target_scope.rows_in(lake.silver), lake)
    with lake.scope_of(
        request_outcomes, ["request_id", *SNAPSHOT_KEY]
    ) as request_scope:
        write_results["reworks"] = store(lake.reworks, request_outcomes, request_scope)
    if strict and (
        rejected_count := request_outcomes.filter("outcome = 'refused'").count()
    ):
        raise RejectedInputError(
            f"Refused requests: {rejected_count}. The reasons are in {lake.reworks.path}."
        )
    return write_results


def _validate_requests(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    parse_errors = parse_violations(bronze).groupBy(SNAPSHOT_KEY).agg(F.min("reason"))
    source_snapshots = (
        bronze.groupBy(SNAPSHOT_KEY)
        .count()
        .join(parse_errors, SNAPSHOT_KEY, "left")
        .toDF(*_SOURCE_KEY, "cards", "fault")
    )
    reason = (
        when(isnull("cards"), "source_not_stored")
        .when(~is_valid_run(col("run_id")), "bad_time")
        .otherwise(col("fault"))
    )
    validated_requests = requests.join(
        prepare_for_skew_join(source_snapshots), _SOURCE_KEY, "left"
    ).withColumn("reason", reason)
    max_request_ids = (
        validated_requests.filter(isnull("reason"))
        .groupBy(SNAPSHOT_KEY)
        .agg(F.max("request_id").alias("winner"))
    )
    outcome = (
        when(isnotnull("reason"), "refused")
        .when(col("request_id") == col("winner"), "done")
        .otherwise("superseded")
    )
    return (
        validated_requests.join(
            prepare_for_skew_join(max_request_ids), SNAPSHOT_KEY, "left"
        )
        .withColumn("outcome", outcome)
        .select(REWORKS.names)
    )
