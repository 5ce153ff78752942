"""Predict next-day chart exits and rankings.

The last seven days are held out. Features come from a row's own chart and the book's earlier rows on
that list, so no data leaks from the target date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    log,
    log1p,
    max_by,
    row_number,
    tanh,
    when,
)

from shelfwatch.models.fitting import fit_linear, fit_logistic, is_recent
from shelfwatch.operators.charts import window_by_date, chart_rows
from shelfwatch.runtime import checkpoint_to_storage
from shelfwatch.schemas import CHART_KEY

HELD_OUT_DAYS = 7


def predict_exit_probabilities(silver: DataFrame) -> DataFrame:
    """For each held-out chart row, predict the probability that its book is absent from the next day's chart."""
    examples = (
        _build_examples(silver)
        .filter("has_next_chart")
        .withColumn("exited", col("actual_ranking").isNull())
    )
    probability = fit_logistic(
        examples.filter("NOT is_held_out"), _build_features(), col("exited")
    )
    return examples.filter("is_held_out").select(
        "list_id",
        "id_producto",
        "target_date",
        "exited",
        probability.alias("exit_probability"),
    )


def forecast_rankings(silver: DataFrame) -> DataFrame:
    """Forecast the next-day ranking for each held-out chart row, assuming its book stays listed."""
    examples = _build_examples(silver)
    chart_length = col("length")
    train_df = examples.filter("NOT is_held_out AND actual_ranking IS NOT NULL")
    # Rank changes are larger on longer charts, so scale every feature by the chart length.
    features = [
        chart_length,
        *(chart_length * feature.cast("double") for feature in _build_features()),
    ]
    rank_change = fit_linear(train_df, features, col("actual_ranking") - col("place"))
    forecast = greatest(col("place") + coalesce(rank_change, lit(0.0)), lit(1.0))
    return examples.filter("is_held_out").select(
        "list_id",
        "id_producto",
        "target_date",
        "ranking",
        "actual_ranking",
        forecast.alias("predicted_ranking"),
    )


def _build_examples(silver: DataFrame) -> DataFrame:
    """Return each chart row with the book's recent history on the list and its next-day outcome."""
    chart_date = col("fecha_ingesta")
    discount = col("porcentaje_descuento").cast("double")
    target_date = date_add(chart_date, 1)
    listing_window = window_by_date("list_id", "id_producto")
    rank = greatest("ranking", lit(1)).cast("double")

    runs = silver.groupBy(*CHART_KEY, "run_id").agg(F.max(rank).alias("length"))
    charts = (
        runs.groupBy(CHART_KEY)
        .agg(
            F.max("run_id").alias("run_id"), max_by("length", "run_id").alias("length")
        )
        .withColumn(
            "has_next_chart",
            lead(chart_date).over(window_by_date("list_id")).eqNullSafe(target_date),
        )
    )
    return checkpoint_to_storage(
        chart_rows(silver, "porcentaje_descuento", of=charts).select(
            "list_id",
            "id_producto",
            "ranking",
            "length",
            "has_next_chart",
            target_date.alias("target_date"),
            is_recent(target_date, silver, "fecha_ingesta", HELD_OUT_DAYS).alias(
                "is_held_out"
            ),
            when(
                lead(chart_date).over(listing_window) == target_date,
                lead("ranking").over(listing_window),
            ).alias("actual_ranking"),
            rank.alias("place"),
            avg(rank).over(listing_window.rowsBetween(-3, 0)).alias("recent_place"),
            row_number().over(listing_window).alias("sightings"),
            datediff(chart_date, lag(chart_date).over(listing_window))
            .eqNullSafe(1)
            .alias("was_listed"),
            discount.alias("discount"),
            coalesce(discount - lag(discount).over(listing_window), lit(0.0)).alias(
                "discount_step"
            ),
        )
    )


def _build_features() -> list[Column]:
    rank = col("place")
    chart_length = col("length")
    return [
        rank / chart_length,
        (rank / chart_length) ** 2,
        log1p(chart_length - rank),
        log(chart_length),
        (col("recent_place") - rank) / chart_length,
        col("was_listed"),
        col("sightings") == 1,
        log("sightings"),
        tanh(col("discount") / 100),
        tanh(col("discount_step") / 100),
    ]
