"""Detect price outliers and inconsistent discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfwatch.operators.cards import deduplicate_cards
from shelfwatch.operators.ordered import compute_medians
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import checkpoint_to_storage


def discount_mismatches(silver: DataFrame) -> DataFrame:
    """Return cards whose stated discount is more than one percentage point from the discount their prices imply."""
    stated_pct = col("porcentaje_descuento")
    previous_price = col("precio_antes").cast("long")
    scaled_savings = 100 * (previous_price - col("precio_final"))
    mismatch_reason = (
        when(previous_price <= 0, when(stated_pct != 0, "no_previous_price"))
        .when(scaled_savings <= 0, "price_not_lower")
        .when(stated_pct == 0, "discount_missing")
        .when(
            F.abs(scaled_savings - stated_pct * previous_price) > previous_price,
            "discount_differs",
        )
    )
    return deduplicate_cards(
        silver.filter(mismatch_reason.isNotNull()),
        "id_producto",
        "precio_final",
        "precio_antes",
        "porcentaje_descuento",
        when(previous_price > 0, scaled_savings / previous_price).alias("implied_pct"),
        mismatch_reason.alias("problem"),
    )


def find_price_outliers(silver: DataFrame, factor: int = 5) -> DataFrame:
    """Return cards whose price is not positive, or at least `factor` times above or below the product's exact median."""
    price_key = ["id_producto", "precio_final"]
    price = col("precio_final").cast("long")
    histogram = checkpoint_to_storage(
        deduplicate_cards(silver, *price_key).groupBy(price_key).count()
    )
    median_prices = prepare_for_skew_join(
        compute_medians(
            histogram.filter(price > 0), ["id_producto"], "precio_final", "count"
        )
    )
    outlier_type = (
        when(price <= 0, "not_positive")
        .when(price >= factor * col("median"), "too_high")
        .when(factor * price <= col("median"), "too_low")
    )
    outliers = (
        histogram.join(median_prices, "id_producto", "left")
        .withColumn("kind", outlier_type)
        .dropna(subset="kind")
    )
    return deduplicate_cards(
        silver.join(outliers, price_key),
        *price_key,
        col("median").alias("median_price"),
        "kind"
    )
