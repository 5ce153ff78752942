"""Book, author and publisher leaderboards across all stores' charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    lag,
    lit,
    shiftright,
    struct,
    trunc,
    when,
)

from shelfwatch.functions.text import normalize_text
from shelfwatch.functions.times import week_start
from shelfwatch.operators.charts import (
    chart_rows,
    charts,
    with_chart_labels,
    points,
    ranking_block,
)
from shelfwatch.operators.ordered import (
    top_per_group,
    with_previous,
    with_running_total,
)
from shelfwatch.operators.pagerank import pagerank
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import checkpoint_to_storage
from shelfwatch.schemas import CHART_KEY


def weekly_top(silver: DataFrame, lists: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` books by points for each category and week."""
    weekly_totals = (
        chart_rows(silver, of=with_chart_labels(charts(silver), lists, "category"))
        .groupBy(
            "category", week_start("fecha_ingesta").alias("week_start"), "id_producto"
        )
        .agg(
            F.sum(points()).alias("points"),
            count("*").alias("charts"),
            F.min("ranking").alias("best_ranking"),
        )
    )
    order_by = [desc("points"), "best_ranking", "id_producto"]
    return top_per_group(
        weekly_totals, ["category", "week_start"], order_by, top_n
    ).select(
        "category",
        "week_start",
        "place",
        "id_producto",
        "points",
        "charts",
        "best_ranking",
    )


def trending(silver: DataFrame, top_n: int = 20, window_days: int = 7) -> DataFrame:
    """Return each day's `top_n` books by increase in points over the last `window_days` days versus the prior window."""
    daily_points = (
        chart_rows(silver)
        .groupBy("id_producto", "fecha_ingesta")
        .agg(F.sum(points()).alias("points"))
    )
    # Each day's points contribute for two window lengths. Explode after repartitioning to keep the shuffle small.
    exploded_points = daily_points.repartition("id_producto").withColumn(
        "age", explode(lit(list(range(2 * window_days))))
    )
    is_recent = col("age") < window_days
    gains = (
        exploded_points.groupBy(
            "id_producto", date_add("fecha_ingesta", "age").alias("fecha_ingesta")
        )
        .agg(
            F.sum(when(is_recent, col("points")).otherwise(0)).alias("recent_points"),
            F.sum(when(~is_recent, col("points")).otherwise(0)).alias("earlier_points"),
        )
        .withColumn("gain", col("recent_points") - col("earlier_points"))
        .filter("gain > 0")
    )
    return (
        top_per_group(gains, ["fecha_ingesta"], [desc("gain"), "id_producto"], top_n)
        .join(silver.select("fecha_ingesta").distinct(), "fecha_ingesta")
        .select(
            "fecha_ingesta",
            "place",
            "id_producto",
            "recent_points",
            "earlier_points",
            "gain",
        )
    )


def publisher_shares(silver: DataFrame, lists: DataFrame) -> DataFrame:
    """Compute publisher shares of chart positions and the Herfindahl-Hirschman index per category and month."""
    market_key = ["category", "month_start"]
    publisher_counts = checkpoint_to_storage(
        chart_rows(
            silver, "editorial", of=with_chart_labels(charts(silver), lists, "category")
        )
        .groupBy(
            "category",
            trunc("fecha_ingesta", "month").alias("month_start"),
            coalesce(normalize_text("editorial"), lit("")).alias("publisher"),
        )
        .agg(count("*").alias("slots"), count_distinct("id_producto").alias("books"))
    )
    market_totals = publisher_counts.groupBy(market_key).agg(
        F.sum("slots").alias("all_slots"),
        (F.sum(F.pow("slots", 2)) / F.sum("slots") ** 2).alias("concentration"),
    )
    publisher_window = Window.partitionBy("category", "publisher").orderBy(
        "month_start"
    )
    share = col("slots") / col("all_slots")
    is_consecutive_month = lag("month_start").over(publisher_window) == add_months(
        "month_start", -1
    )
    return publisher_counts.join(
        prepare_for_skew_join(market_totals), market_key
    ).select(
        *market_key,
        "publisher",
        "slots",
        "books",
        share.alias("share"),
        when(is_consecutive_month, lag(share).over(publisher_window)).alias(
            "previous_share"
        ),
        "concentration",
    )


def author_ranking(silver: DataFrame) -> DataFrame:
    """Rank all authors by their books' total points. Tied authors share a rank."""
    rows = chart_rows(silver, "autor").withColumns(
        {"author": normalize_text("autor"), "points": points()}
    )
    dimensions = ["id_producto", "list_id", "fecha_ingesta"]
    points_by_dimension = rows.groupingSets(
        [["author", dimension] for dimension in dimensions], "author", *dimensions
    ).agg(F.sum("points").alias("points"))
    is_book_group = col("id_producto").isNotNull()
    author_totals = checkpoint_to_storage(
        points_by_dimension.filter("author <> ''")
        .groupBy("author")
        .agg(
            F.sum(when(is_book_group, col("points"))).alias("points"),
            count("id_producto").alias("books"),
            count("list_id").alias("lists"),
            count("fecha_ingesta").alias("days_listed"),
            F.min(
                when(is_book_group, struct(-col("points"), "id_producto"))
            ).id_producto.alias("top_product"),
        )
    )
    negated_points = -col("points")
    score_counts = author_totals.groupBy("points").count()
    cumulative_counts = with_running_total(
        score_counts, [], negated_points, shiftright(negated_points, 16), col("count")
    )
    return author_totals.join(
        prepare_for_skew_join(cumulative_counts), "points"
    ).select(
        "author",
        (col("before") + 1).alias("place"),
        "points",
        "books",
        "lists",
        "days_listed",
        "top_product",
    )


def book_strength(silver: DataFrame) -> DataFrame:
    """Score books by weighted PageRank, with an edge from each book to the one directly above it in each chart.

    This makes books comparable across lists that only partially overlap. Scores have a mean of 1.
    """
    pair_counts = checkpoint_to_storage(
        with_previous(
            chart_rows(silver),
            CHART_KEY,
            struct("ranking", "id_producto"),
            ranking_block(),
        )
        .select(
            col("id_producto").alias("source"),
            col("previous.id_producto").alias("target"),
        )
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    edges = pair_counts.dropna(subset="target")
    scores = pagerank(pair_counts.select(col("source").alias("node")).distinct(), edges)
    incoming_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("votes")
    )
    return scores.join(incoming_weights, "node", "left").select(
        col("node").alias("id_producto"),
        coalesce("votes", lit(0)).alias("votes_received"),
        "score",
    )
