"""Price and discount reports for charted books. Non-positive prices are treated as unknown."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    grouping_id,
    lag,
    lit,
    log,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from shelfwatch.functions.fields import NOT_AVAILABLE
from shelfwatch.operators.charts import (
    window_by_date,
    chart_rows,
    charts,
    with_chart_labels,
)
from shelfwatch.operators.ordered import compute_medians
from shelfwatch.runtime import checkpoint_to_storage

ALL = "*"
# A day-over-day price change beyond this factor is treated as a parsing error.
PLAUSIBLE_FACTOR = 10


def price_changes(silver: DataFrame) -> DataFrame:
    """Return price changes per book and list, flagging prices below the minimum of the previous 30 days."""
    book_window = Window.partitionBy("list_id", "id_producto").orderBy("day")
    old_price = col("old_price")
    new_price = col("new_price")
    return (
        chart_rows(silver, "precio_final")
        .filter("precio_final > 0")
        .withColumns(
            {"day": unix_date("fecha_ingesta"), "new_price": col("precio_final")}
        )
        .withColumns(
            {
                "previous_date": lag("fecha_ingesta").over(book_window),
                "old_price": lag(new_price).over(book_window),
                "low_30d": F.min(new_price).over(book_window.rangeBetween(-30, -1)),
            }
        )
        .filter(old_price != new_price)
        .select(
            "list_id",
            "id_producto",
            "fecha_ingesta",
            "previous_date",
            old_price,
            new_price,
            _percent_change(old_price, new_price).alias("change_pct"),
            "low_30d",
            coalesce(new_price < col("low_30d"), lit(False)).alias("is_new_low"),
        )
    )


def price_summary(silver: DataFrame, lists: DataFrame) -> DataFrame:
    """Build a cube of price statistics by store, binding and condition, with exact medians.

    Rolled-up dimensions hold '*'. `level` is the grouping ID: store adds 4, binding 2 and condition 1.
    """
    dimensions = ["store", "tipo_libro", "estado"]
    store_charts = with_chart_labels(charts(silver), lists, "store")
    rows = chart_rows(
        silver,
        "tipo_libro",
        "estado",
        "precio_final",
        "porcentaje_descuento",
        of=store_charts,
    )
    # Pre-aggregate to counts per price, because the cube expands each input row eightfold.
    price_counts = (
        rows.filter("precio_final > 0")
        .fillna(NOT_AVAILABLE, "estado")
        .groupBy(*dimensions, "precio_final")
        .agg(
            count("*").alias("cards"), F.sum("porcentaje_descuento").alias("discounts")
        )
    )
    grouping_sets = [
        [dimension for dimension, bit in zip(dimensions, (4, 2, 1)) if not level & bit]
        for level in range(8)
    ]
    histogram = checkpoint_to_storage(
        price_counts.groupingSets(
            [["precio_final", *group_cols] for group_cols in grouping_sets],
            "precio_final",
            *dimensions,
        )
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("cards").alias("cards"),
            F.sum("discounts").alias("discounts"),
        )
        .fillna(ALL, dimensions)
    )
    cube_key = ["level", *dimensions]
    totals = histogram.groupBy(cube_key).agg(
        F.sum("cards").alias("cards"),
        F.min("precio_final").alias("min_price"),
        F.max("precio_final").alias("max_price"),
        (
            F.sum(col("precio_final").cast("double") * col("cards")) / F.sum("cards")
        ).alias("mean_price"),
        (F.sum("discounts") / F.sum("cards")).alias("mean_discount"),
    )
    return totals.join(
        compute_medians(histogram, cube_key, "precio_final", "cards"), cube_key
    ).select(
        *cube_key,
        "cards",
        "min_price",
        "max_price",
        "mean_price",
        col("median").alias("median_price"),
        "mean_discount",
    )


def discount_effect(silver: DataFrame, lists: DataFrame) -> DataFrame:
    """Summarise day-over-day rank gains by category and discount change band."""

    def diff_from_previous(col_name: str) -> Column:
        return col(col_name).cast("long") - lag(col_name).over(
            window_by_date("list_id", "id_producto")
        )

    daily_changes = (
        chart_rows(
            silver,
            "porcentaje_descuento",
            of=with_chart_labels(charts(silver), lists, "category"),
        )
        .withColumn("day", unix_date("fecha_ingesta"))
        .withColumns(
            {
                "days": diff_from_previous("day"),
                "step": diff_from_previous("porcentaje_descuento"),
                "gain": -diff_from_previous("ranking"),
            }
        )
        .filter("days = 1")
    )
    discount_change = col("step")
    band = (
        when(discount_change >= 20, "much_deeper")
        .when(discount_change > 0, "deeper")
        .when(discount_change == 0, "unchanged")
        .when(discount_change > -20, "smaller")
        .otherwise("much_smaller")
    )
    return daily_changes.groupBy("category", band.alias("band")).agg(
        count("*").alias("moves"),
        count_if(col("gain") > 0).alias("climbed"),
        avg("gain").alias("mean_gain"),
        stddev_samp("gain").alias("gain_stddev"),
    )


def price_gaps(silver: DataFrame, lists: DataFrame) -> DataFrame:
    """Compare registered stores' lowest prices per book and day, and identify the cheapest store."""
    registered_charts = with_chart_labels(
        charts(silver).join(lists, "list_id", "left_semi"), lists, "store"
    )
    store_prices = (
        chart_rows(silver, "precio_final", of=registered_charts)
        .filter("precio_final > 0")
        .groupBy("id_producto", "fecha_ingesta", "store")
        .agg(F.min("precio_final").alias("price"))
    )
    return (
        store_prices.groupBy("id_producto", "fecha_ingesta")
        .agg(
            count("*").alias("stores"),
            F.min(struct("price", "store")).store.alias("cheapest_store"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .filter("stores > 1")
        .withColumn("gap_pct", _percent_change(col("low_price"), col("high_price")))
    )


def price_index(silver: DataFrame, lists: DataFrame) -> DataFrame:
    """Compute a daily chained price index per store, starting at 100.

    The daily factor is the geometric mean of price ratios for books also priced on the store's previous observed
    date, so changes in product mix do not affect the index. Implausible ratios are counted but excluded from it.
    """
    price = col("price")
    old_price = col("old_price")
    store_day_key = ["store", "fecha_ingesta"]
    is_plausible = (price <= PLAUSIBLE_FACTOR * old_price) & (
        old_price <= PLAUSIBLE_FACTOR * price
    )
    book_window = window_by_date("store", "id_producto")
    store_window = window_by_date("store")
    daily_stats = (
        chart_rows(
            silver, "precio_final", of=with_chart_labels(charts(silver), lists, "store")
        )
        .filter("precio_final > 0")
        .groupBy(*store_day_key, "id_producto")
        .agg(F.min("precio_final").cast("long").alias("price"))
        .withColumns(
            {
                "since": lag("fecha_ingesta").over(book_window),
                "old_price": lag(price).over(book_window),
            }
        )
        .groupBy(*store_day_key, "since")
        .agg(
            count("*").alias("books"),
            count_if(is_plausible).alias("matched"),
            F.sum(when(is_plausible, log(price / old_price))).alias("log_ratios"),
        )
        .groupBy(store_day_key)
        .agg(
            F.sum("books").alias("products"),
            F.max(struct("since", "books", "matched", "log_ratios")).alias("last"),
        )
    )
    # Use the most recently priced books only if their prior price is from the store's previous observed date.
    comparable_stats = when(
        col("last.since") == lag("fecha_ingesta").over(store_window), col("last")
    )
    log_factor = coalesce(try_divide("last.log_ratios", "last.matched"), lit(0.0))
    return daily_stats.withColumn("last", comparable_stats).select(
        *store_day_key,
        "products",
        coalesce("last.matched", lit(0)).alias("matched"),
        coalesce(col("last.books") - col("last.matched"), lit(0)).alias("implausible"),
        exp(log_factor).alias("day_factor"),
        (100 * exp(F.sum(log_factor).over(store_window))).alias("price_index"),
    )


def _percent_change(old: Column, new: Column) -> Column:
    return 100 * (new.cast("long") - old) / old
