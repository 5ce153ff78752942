"""Predict a product's price and binding from the other fields of its latest card.

A product is new if it was first listed in the last 14 days. New products are excluded from training.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    max_by,
    percentile_approx,
    struct,
    try_element_at,
    when,
)

from shelfwatch.functions.fields import BINDINGS, CONDITIONS, NOT_AVAILABLE
from shelfwatch.functions.text import folded
from shelfwatch.models.fitting import fit_linear, is_recent
from shelfwatch.operators.cards import recency_key
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import checkpoint_to_storage

NEW_PRODUCT_DAYS = 14
# Smoothing pseudo-count: each publisher is treated as having this many additional typical books.
PRIOR_BOOKS = 1.0
# Huber loss thresholds, tighter on each pass. They cap a log price's influence on the format effect.
HUBER_LIMITS = (1.0, 0.25)


class PriceModel(NamedTuple):
    """A model of log price as a format effect plus a per-publisher intercept (`level`).

    The number of publishers grows with the data, so their intercepts are kept in a DataFrame and joined.
    """

    format_effect: Column
    publisher_levels: DataFrame
    usual_level: Column

    def with_expected(self, products: DataFrame) -> DataFrame:
        """Add an `expected` column with each product's predicted log price."""
        with_intercepts = products.join(self.publisher_levels, "publisher", "left")
        return with_intercepts.withColumn(
            "expected", self.format_effect + coalesce("level", self.usual_level)
        ).drop("level")


def build_product_features(silver: DataFrame) -> DataFrame:
    """Return each product's latest offer with its normalized `publisher`, `log_price` and `is_new` flag."""
    offer = struct(
        "editorial",
        "anio",
        "edicion",
        "estado",
        "tipo_libro",
        "precio_final",
        "porcentaje_descuento",
    )
    latest_offers = silver.groupBy("id_producto").agg(
        max_by(offer, recency_key()).alias("offer"),
        is_recent(
            F.min("fecha_ingesta"), silver, "fecha_ingesta", NEW_PRODUCT_DAYS
        ).alias("is_new"),
    )
    return checkpoint_to_storage(
        latest_offers.select(
            "id_producto",
            "is_new",
            "offer.*",
            coalesce(folded("offer.editorial"), lit("")).alias("publisher"),
            log("offer.precio_final").alias("log_price"),
        )
    )


def fit_price_model(products: DataFrame) -> PriceModel:
    """Fit the price model on the `build_product_features` rows that have a price.

    The format effect and publisher intercepts are fitted alternately, using clipped residuals and medians
    respectively. Both resist outliers such as misplaced decimal points, yet expensive publishers are still captured.
    """
    log_price = col("log_price")
    examples = products.filter(log_price.isNotNull())
    has_year = col("anio").between(1900, 2100)
    features = [
        log1p(-least(greatest("porcentaje_descuento", lit(0)), lit(95)) / 100),
        has_year,
        when(has_year, col("anio") - 2020).otherwise(0),
        col("edicion") != NOT_AVAILABLE,
        *(col("estado").eqNullSafe(condition) for condition in CONDITIONS),
        *(col("tipo_libro") == binding for binding in BINDINGS),
    ]
    format_effect = lit(0.0)
    for limit in HUBER_LIMITS:
        clipped_residual = greatest(
            least(log_price - format_effect - col("median"), lit(limit)), lit(-limit)
        )
        with_medians = examples.join(
            _median_residuals(examples, format_effect), "publisher"
        )
        format_effect = fit_linear(
            with_medians, features, format_effect + clipped_residual
        )

    global_median = lit(
        examples.agg(percentile_approx(log_price - format_effect, 0.5)).first()[0]
    ).cast("double")
    intercept = (col("books") * col("median") + PRIOR_BOOKS * global_median) / (
        col("books") + PRIOR_BOOKS
    )
    return PriceModel(
        format_effect,
        _median_residuals(examples, format_effect).select(
            "publisher", intercept.alias("level")
        ),
        global_median,
    )


def _median_residuals(examples: DataFrame, format_effect: Column) -> DataFrame:
    median = percentile_approx(col("log_price") - format_effect, 0.5)
    return prepare_for_skew_join(
        examples.groupBy("publisher").agg(
            median.alias("median"), F.count("*").alias("books")
        )
    )


def predict_new_product_prices(silver: DataFrame) -> DataFrame:
    """Return the actual and predicted price of each new product."""
    products = build_product_features(silver).filter("precio_final > 0")
    predictions = fit_price_model(products.filter("NOT is_new")).with_expected(
        products.filter("is_new")
    )
    return predictions.select(
        "id_producto",
        col("precio_final").alias("actual_price"),
        exp("expected").alias("predicted_price"),
    )


def impute_bindings(silver: DataFrame) -> DataFrame:
    """Predict the binding of products where it is missing, and of new products for validation.

    Each candidate binding is scored by how often the publisher uses it and how well its predicted
    price matches the actual price. Candidates are all of the publisher's bindings plus, for every
    product, the most common binding overall and those that have a price effect.
    """
    products = build_product_features(silver)
    needs_prediction = col("is_new") | (col("tipo_libro") == NOT_AVAILABLE)
    train_df = products.filter(~needs_prediction)
    inference_df = products.filter(needs_prediction)
    binding = col("tipo_libro")
    count = col("count")
    total_count, most_common, price_model_bindings = (
        train_df.groupBy(binding)
        .count()
        .select(struct(count, binding).alias("counted"), count, binding)
        .agg(
            F.sum(count),
            F.max("counted"),
            collect_list(when(binding.isin(*BINDINGS), col("counted"))),
        )
        .first()
    )
    if not total_count:
        return inference_df.select(
            "id_producto",
            "tipo_libro",
            lit(None).cast("string").alias("predicted_binding"),
        )

    price_model = fit_price_model(train_df)
    residual = col("log_price") - col("expected")
    median_abs_error = (
        price_model.with_expected(train_df)
        .agg(percentile_approx(F.abs(residual), 0.5))
        .first()[0]
    )
    # Use a heavy-tailed likelihood so that an outlier price cannot outweigh the publisher's binding frequencies.
    log_likelihood = coalesce(
        -2 * log1p((residual / (3 * max(median_abs_error or 0, 0.01))) ** 2), lit(0.0)
    )

    pseudo_counts = {
        name: PRIOR_BOOKS * frequency / total_count
        for frequency, name in [most_common, *price_model_bindings]
    }
    priors = map_from_arrays(
        lit(list(pseudo_counts)), lit(list(pseudo_counts.values()))
    )
    smoothed_counts = train_df.groupBy("publisher", binding).agg(
        (F.count("*") + coalesce(try_element_at(priors, binding), lit(0.0))).alias(
            "uses"
        )
    )
    inference_df = inference_df.withColumnRenamed("tipo_libro", "own")
    log_prior = log("uses")
    fallbacks = inference_df.select("*", explode(priors).alias("tipo_libro", "uses"))
    return (
        price_model.with_expected(
            inference_df.join(
                prepare_for_skew_join(smoothed_counts), "publisher"
            ).unionByName(fallbacks)
        )
        .groupBy("id_producto", "own")
        .agg(
            F.max(struct(log_prior + log_likelihood, "tipo_libro")).tipo_libro.alias(
                "predicted_binding"
            )
        )
        .withColumnRenamed("own", "tipo_libro")
    )
