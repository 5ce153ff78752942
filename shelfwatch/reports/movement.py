"""Daily rank movement, streaks, lifetime statistics and cohort retention for charted books."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    try_element_at,
    unix_date,
    when,
)

from shelfwatch.functions.text import trimmed
from shelfwatch.functions.times import week_start
from shelfwatch.operators.charts import window_by_date, chart_rows, charts
from shelfwatch.runtime import checkpoint_to_storage


def rank_movement(silver: DataFrame) -> DataFrame:
    """Classify each book's movement since the list's previous chart as up, down, same, new, reentry or exit."""
    chart_date = col("fecha_ingesta")
    ranking = col("ranking")
    list_window = window_by_date("list_id")
    book_window = window_by_date("list_id", "id_producto")
    adjacent_dates = {
        "chart_before": lag(chart_date).over(list_window),
        "chart_after": lead(chart_date).over(list_window),
    }
    rows = chart_rows(
        silver, of=charts(silver).withColumns(adjacent_dates)
    ).withColumns(
        {
            "seen_before": lag(chart_date).over(book_window),
            "ranked_before": lag(ranking).over(book_window),
            "seen_after": lead(chart_date).over(book_window),
        }
    )

    def build_event(
        date: Column,
        previous_date: Column,
        current_ranking: Column,
        previous_ranking: Column,
        movement: Column,
    ) -> Column:
        return struct(
            date.alias("fecha_ingesta"),
            "id_producto",
            previous_date.alias("previous_date"),
            current_ranking.alias("ranking"),
            previous_ranking.alias("previous_ranking"),
            (previous_ranking - current_ranking).alias("places_gained"),
            movement.alias("movement"),
        )

    previous_chart_ranking = when(
        col("seen_before") == col("chart_before"), col("ranked_before")
    )
    movement = (
        when(col("seen_before").isNull(), "new")
        .when(previous_chart_ranking.isNull(), "reentry")
        .when(previous_chart_ranking > ranking, "up")
        .when(previous_chart_ranking < ranking, "down")
        .otherwise("same")
    )
    current_event = build_event(
        chart_date, col("chart_before"), ranking, previous_chart_ranking, movement
    )
    # The last row of a streak also emits the book's exit from the next chart, which avoids an outer join.
    exit_event = build_event(
        col("chart_after"), chart_date, lit(None).cast("long"), ranking, lit("exit")
    )
    remains_listed = col("seen_after").eqNullSafe(col("chart_after"))
    return rows.select(
        "list_id",
        inline(
            when(remains_listed, array(current_event)).otherwise(
                array(current_event, exit_event)
            )
        ),
    )


def streaks(silver: DataFrame) -> DataFrame:
    """Find each book's streaks of consecutive charts per list. Days without a chart do not break a streak."""
    list_window = window_by_date("list_id")
    numbered_charts = charts(silver).withColumns(
        {
            "number": row_number().over(list_window),
            "is_last": lead("fecha_ingesta").over(list_window).isNull(),
        }
    )
    charts_missed = col("number") - row_number().over(
        window_by_date("list_id", "id_producto")
    )
    return (
        chart_rows(silver, of=numbered_charts)
        .withColumn("charts_missed", charts_missed)
        .groupBy("list_id", "id_producto", "charts_missed")
        .agg(
            F.min("fecha_ingesta").alias("start_date"),
            F.max("fecha_ingesta").alias("end_date"),
            count("*").alias("charts"),
            F.min("ranking").alias("best_ranking"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("charts_missed")
    )


def chart_lifetimes(silver: DataFrame) -> DataFrame:
    """Aggregate each book's chart history across all lists, using its latest title."""
    ranking = col("ranking")
    epoch_day = unix_date("fecha_ingesta")
    # Books stay on a list for days, so this pre-aggregate is small. Each 64-day period is stored as a bitmap.
    period_stats = checkpoint_to_storage(
        chart_rows(silver, "titulo")
        .groupBy("id_producto", "list_id", shiftright(epoch_day, 6).alias("period"))
        .agg(
            bit_or(expr("shiftleft(1L, unix_date(fecha_ingesta) & 63)")).alias("days"),
            F.min("fecha_ingesta").alias("first_date"),
            F.max(struct("fecha_ingesta", bitwise_not("list_id"), "titulo")).alias(
                "last"
            ),
            F.min(struct(ranking, "fecha_ingesta")).alias("peak"),
            F.sum(ranking.cast("double")).alias("ranking_sum"),
            count("*").alias("rows"),
            count_if(ranking == 1).alias("number_ones"),
        )
    )
    days_per_period = period_stats.groupBy("id_producto", "period").agg(
        bit_count(bit_or("days")).alias("days")
    )
    day_counts = days_per_period.groupBy("id_producto").agg(
        F.sum("days").alias("days_listed")
    )
    list_counts = period_stats.groupBy("id_producto").agg(
        count_distinct("list_id").alias("lists")
    )
    book_stats = period_stats.groupBy("id_producto").agg(
        F.min("first_date").alias("first_date"),
        F.max("last").alias("last"),
        F.min("peak").alias("peak"),
        (F.sum("ranking_sum") / F.sum("rows")).alias("mean_ranking"),
        F.sum("number_ones").alias("number_ones"),
    )
    return (
        book_stats.join(day_counts, "id_producto")
        .join(list_counts, "id_producto")
        .select(
            "id_producto",
            trimmed("last.titulo").alias("titulo"),
            "first_date",
            col("last.fecha_ingesta").alias("last_date"),
            "days_listed",
            "lists",
            col("peak.ranking").alias("best_ranking"),
            col("peak.fecha_ingesta").alias("peak_date"),
            "mean_ranking",
            "number_ones",
        )
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention on any list for cohorts of books grouped by the week they first charted."""
    book_weeks = (
        chart_rows(silver)
        .select("id_producto", week_start("fecha_ingesta").alias("week"))
        .distinct()
    )
    weekly_counts = (
        book_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("id_producto"))
        )
        .groupBy("cohort_week", "week")
        .count()
    )
    cohorts = weekly_counts.groupBy("cohort_week").agg(
        map_from_entries(collect_list(struct("week", "count"))).alias("by_week")
    )
    week_sequence = sequence("cohort_week", "last_day", expr("INTERVAL 7 DAYS"))
    cohort_size = try_element_at("by_week", "cohort_week")
    active_count = coalesce(try_element_at("by_week", "week"), lit(0))
    return (
        cohorts.withColumn("last_day", silver.agg(F.max("fecha_ingesta")).scalar())
        .select("*", posexplode(week_sequence).alias("weeks_since", "week"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            active_count.alias("active"),
            (active_count / cohort_size).alias("retention"),
        )
    )
