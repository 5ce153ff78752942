"""Data quality checks that a snapshot must pass before it is written to a layer.

A snapshot is stored in full or not at all, since a ranking with gaps would be misleading. The checks
return violations as rows, so one invalid snapshot never blocks the others.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    lit,
    lpad,
    size,
    struct,
    transform,
    when,
)

from shelfwatch.functions import fields
from shelfwatch.functions.text import digits
from shelfwatch.functions.times import is_valid_run, strict_date
from shelfwatch.operators.extract import (
    CARD_LAYOUT,
    Layout,
    prepare_for_parsing,
    parse_records,
)
from shelfwatch.schemas import CARD_KEY, FETCH_KEY, SNAPSHOT_KEY

REQUIRED_FIELDS = ("id_producto", "titulo", "autor", "metadatos", "precio_final")
WHOLE_PAGE = 0


class MissingRunsError(LookupError):
    """Raised when requested runs are missing from a job's input."""


class RejectedInputError(ValueError):
    """Raised when a strict job rejects part of its input, after writing the valid part."""


def is_success(status: Column) -> Column:
    """Return whether an HTTP status is 2xx. A null status (no response) counts as a failure."""
    return status.isNotNull() & status.between(200, 299)


def _build_violation(
    condition: Column, check_name: str, ranking: Column, field: str
) -> Column:
    return when(
        condition,
        struct(
            lit(check_name).alias("gate"),
            ranking.alias("ranking"),
            lit(field).alias("field"),
        ),
    )


def page_violations(cards: Column) -> Column:
    """Return an array of the violations (`gate`, `ranking`, `field`) that exclude a fetch from Bronze."""
    succeeded = is_success(col("status"))
    page_ranking = lit(WHOLE_PAGE).cast("long")
    page_level_violations = array(
        _build_violation(col("list_id").isNull(), "list_id", page_ranking, "list_id"),
        _build_violation(
            ~is_valid_run(col("run_id")), "run_id", page_ranking, "run_id"
        ),
        _build_violation(~succeeded, "http_status", page_ranking, "status"),
        _build_violation(
            succeeded & (size(cards) == 0), "empty_page", page_ranking, "html"
        ),
    )

    def is_incomplete(card: Column) -> Column:
        return reduce(or_, (card[name].isNull() for name in REQUIRED_FIELDS))

    def check_required_fields(card: Column) -> Column:
        return array(
            *(
                _build_violation(
                    card[name].isNull(), "required_field", card.ranking, name
                )
                for name in REQUIRED_FIELDS
            )
        )

    card_level_violations = flatten(
        transform(F.filter(cards, is_incomplete), check_required_fields)
    )
    return array_compact(concat(page_level_violations, card_level_violations))


def validate_fetches(pages: DataFrame, layout: Layout = CARD_LAYOUT) -> DataFrame:
    """Replace each page with its parsed `cards` and its `violations`. A fetch passes if it has no violations.

    The body of an unsuccessful fetch is not parsed.
    """
    body = when(is_success(col("status")), col("html")).alias("html")
    fetches = prepare_for_parsing(pages.select(*FETCH_KEY, "url", "status", body))
    return fetches.withColumn("cards", parse_records(col("html"), layout)).select(
        *FETCH_KEY, "url", "cards", page_violations(col("cards")).alias("violations")
    )


def fetch_violations(validated_fetches: DataFrame) -> DataFrame:
    """Return one row per distinct violation in the validated fetches, with its `gate`, `ranking` and `field`."""
    return validated_fetches.select(*FETCH_KEY, "url", inline("violations")).distinct()


def price_error_reason(price: Column) -> Column:
    """Return the reason a sale price cannot be parsed, or null if it is valid."""
    return (
        when(fields.sale_price(price).isNotNull(), lit(None))
        .when(digits(price) == "", "no_digits")
        .when(digits(price).rlike("[^0-9]"), "non_ascii_digit")
        .otherwise("too_large")
    )


def parse_violations(bronze: DataFrame) -> DataFrame:
    """Return one row per card value that Silver requires but cannot parse, with the `reason`."""
    reasons = {
        "precio_final": price_error_reason(col("precio_final")),
        "fecha_ingesta": when(strict_date(col("fecha_ingesta")).isNull(), "bad_date"),
        "run_id": when(~is_valid_run(col("run_id")), "bad_time"),
    }
    violations = (
        struct(
            lit(name).alias("field"),
            col(name).alias("raw_value"),
            reason.alias("reason"),
        )
        for name, reason in reasons.items()
    )
    invalid_cards = bronze.filter(coalesce(*reasons.values()).isNotNull())
    return (
        invalid_cards.select(*CARD_KEY, inline(array(*violations)))
        .dropna(subset="reason")
        .distinct()
    )


def invalid_runs(df: DataFrame) -> DataFrame:
    """Return the snapshots whose run id is not a valid timestamp, and which therefore have no date partition."""
    snapshots = df.select(SNAPSHOT_KEY).filter(~is_valid_run(col("run_id"))).distinct()
    return snapshots.withColumns(
        {"field": lit("run_id"), "raw_value": col("run_id"), "reason": lit("bad_time")}
    )


def select_runs(df: DataFrame, runs: Iterable[str] | None) -> DataFrame:
    """Filter to `runs`, or keep all rows if it is None. Raise `MissingRunsError` if a requested run has no rows."""
    if runs is None:
        return df
    requested_runs = sorted(set(runs))
    if {"year", "month", "day"} <= set(df.columns):
        # Prune a stored layer to the runs' date partitions, whether their values were read as strings or numbers.
        partition_date = concat(
            lpad("year", 4, "0"), lpad("month", 2, "0"), lpad("day", 2, "0")
        )
        df = df.filter(partition_date.isin([run[:8] for run in requested_runs]))
    df = df.filter(col("run_id").isin(requested_runs))
    available_runs = {row.run_id for row in df.select("run_id").distinct().collect()}
    if missing_runs := [run for run in requested_runs if run not in available_runs]:
        raise MissingRunsError(
            f"The input holds no rows of these runs: {', '.join(missing_runs)}"
        )
    return df
