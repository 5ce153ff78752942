"""Model tests: holdout accuracy, data leakage and valid predictions for edge-case rows."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lower, upper, when

from shelfwatch.models import authors, careers, products, queries, tomorrow
from shelfwatch.schemas import SILVER
from shelfwatch.sources.tables import read_table
from tests.builders import make_dataframe, silver_card
from tests.compare import assert_same_rows, rows, sql_rows

PRODUCTS_SQL = """
    SELECT
        id_producto, precio_final, tipo_libro,
        min(fecha_ingesta) OVER (PARTITION BY id_producto) > max(fecha_ingesta) OVER () - 14 AS is_new
    FROM silver_cards
    QUALIFY row_number() OVER (PARTITION BY id_producto ORDER BY run_id DESC, list_id, ranking) = 1
"""
NEXT_DAYS_SQL = """
    WITH listed AS {{chart_rows}}
    SELECT
        a.list_id, a.id_producto, a.fecha_ingesta + 1 AS target_date, a.ranking, b.ranking AS actual,
        EXISTS (FROM listed AS c WHERE c.list_id = a.list_id AND c.fecha_ingesta = a.fecha_ingesta + 1) AS has_chart,
        target_date > (SELECT max(fecha_ingesta) FROM listed) - 7 AS is_held_out
    FROM listed AS a
    LEFT JOIN listed AS b
        ON b.list_id = a.list_id AND b.id_producto = a.id_producto AND b.fecha_ingesta = a.fecha_ingesta + 1
"""
CHART_LIFETIMES_SQL = "SELECT id_producto, days_listed, lists, best_ranking, mean_ranking FROM ({{reports/book_chart_lifetime}})"

# Per model: a query for the rows it must score, and a predicate that validates each prediction.
MODEL_EXPECTATIONS = {
    "price_model": (
        f"SELECT id_producto, precio_final FROM ({PRODUCTS_SQL}) WHERE is_new AND precio_final > 0",
        lambda price: 0 < price < math.inf,
    ),
    "binding_imputation": (
        f"SELECT id_producto, tipo_libro FROM ({PRODUCTS_SQL}) WHERE is_new OR tipo_libro = 'n/a'",
        lambda binding: binding not in (None, "n/a"),
    ),
    "chart_exit_model": (
        f"SELECT list_id, id_producto, target_date, actual IS NULL FROM ({NEXT_DAYS_SQL}) WHERE is_held_out AND has_chart",
        lambda probability: 0 <= probability <= 1,
    ),
    "next_day_rank_forecast": (
        f"SELECT list_id, id_producto, target_date, ranking, actual FROM ({NEXT_DAYS_SQL}) WHERE is_held_out",
        math.isfinite,
    ),
    "author_match_model": (
        "SELECT pair_id, same_person FROM author_pairs QUALIFY queued_on > max(queued_on) OVER () - 14",
        lambda probability: 0 <= probability <= 1,
    ),
    "chart_career_clusters": (CHART_LIFETIMES_SQL, lambda cluster: cluster in range(5)),
}


def run_model_query(spark, data_dir, name):
    expected_sql, is_valid_prediction = MODEL_EXPECTATIONS[name]
    results = rows(getattr(queries, name)(spark, data_dir))
    assert_same_rows((row[:-1] for row in results), sql_rows(data_dir, expected_sql))
    assert results and all(is_valid_prediction(row[-1]) for row in results)
    return results


def area_under_curve(labels, scores):
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2


def last_columns(results, count):
    return np.array([row[-count:] for row in results if None not in row], float).T


@pytest.mark.parametrize("name", MODEL_EXPECTATIONS)
def test_edge_case_rows_get_valid_predictions(spark, odd_dir, name):
    run_model_query(spark, odd_dir, name)


def test_price_model_beats_median_baseline_without_target_leakage(spark, medium_dir):
    results = run_model_query(spark, medium_dir, "price_model")
    actual, predicted = last_columns(results, 2)
    baseline = np.median(
        [
            price
            for _, price, _, is_new in sql_rows(medium_dir, PRODUCTS_SQL)
            if price > 0 and not is_new
        ]
    )
    assert np.median(np.abs(np.log(predicted / actual))) <= 0.7 * np.median(
        np.abs(np.log(baseline / actual))
    )

    is_new = col("id_producto").isin([row[0] for row in results])
    silver = read_table(spark, medium_dir, "silver_cards")
    repriced_df = silver.withColumn(
        "precio_final", when(is_new, 5000).otherwise(col("precio_final"))
    )
    assert [
        row[-1] for row in rows(products.predict_new_product_prices(repriced_df))
    ] == pytest.approx(predicted)


def test_binding_imputation_beats_majority_baseline_without_target_leakage(
    spark, medium_dir
):
    results = run_model_query(spark, medium_dir, "binding_imputation")
    label_counts = Counter(
        label
        for _, _, label, is_new in sql_rows(medium_dir, PRODUCTS_SQL)
        if label != "n/a" and not is_new
    )
    holdout_rows = [row for row in results if row[1] != "n/a"]
    baseline = np.mean(
        [label == label_counts.most_common(1)[0][0] for _, label, _ in holdout_rows]
    )
    assert (
        np.mean([label == predicted for _, label, predicted in holdout_rows])
        >= baseline + 0.1
    )

    is_holdout = col("id_producto").isin([row[0] for row in holdout_rows])
    silver = read_table(spark, medium_dir, "silver_cards")
    masked_df = silver.withColumn(
        "tipo_libro", when(is_holdout, "Tapa Dura").otherwise(col("tipo_libro"))
    )
    assert [row[-1] for row in rows(products.impute_bindings(masked_df))] == [
        row[-1] for row in results
    ]


def catalogue(spark, make_fields):
    """Build a Silver DataFrame of 600 existing and 120 new products, numbered from 0."""
    days = [date(2026, 1, 1)] * 600 + [date(2026, 3, 7)] * 120
    cards = [
        silver_card(n, f"P{n}", fecha_ingesta=day, **make_fields(n))
        for n, day in enumerate(days)
    ]
    return make_dataframe(spark, SILVER, cards)


def test_price_model_learns_expensive_publisher_and_ignores_outliers(spark):
    def make_fields(n):
        price = (300_000 if n % 4 == 0 else 10_000) + 10 * (n % 7)
        return {
            "editorial": f"House {n % 4}",
            "precio_final": price * (1000 if n < 30 else 1),
        }

    actual, predicted = last_columns(
        rows(products.predict_new_product_prices(catalogue(spark, make_fields))), 2
    )
    assert len(actual) == 120 and predicted == pytest.approx(actual, rel=0.05)


def test_binding_imputation_handles_high_cardinality_labels(spark):
    silver = catalogue(
        spark,
        lambda n: {"editorial": f"House {n % 40}", "tipo_libro": f"Binding {n % 40}"},
    )
    results = rows(products.impute_bindings(silver))
    assert len(results) == 120 and all(
        label == predicted for _, label, predicted in results
    )


def test_exit_model_has_no_lookahead_leakage(spark, medium_dir):
    silver = read_table(spark, medium_dir, "silver_cards")
    results = rows(tomorrow.predict_exit_probabilities(silver))
    cutoff = min(row[2] for row in results) + timedelta(days=1)
    is_future = col("fecha_ingesta") >= cutoff
    filtered_df = silver.filter(~is_future | (col("ranking") % 3 != 0))
    perturbed_df = filtered_df.withColumn(
        "ranking", when(is_future, 500 - col("ranking")).otherwise(col("ranking"))
    )
    before, after = (
        [r for r in output if r[2] <= cutoff]
        for output in (results, rows(tomorrow.predict_exit_probabilities(perturbed_df)))
    )
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], abs=1e-6
    )
    assert [row[-2] for row in after] != [row[-2] for row in before]


def test_exit_model_meets_auc_threshold_and_beats_base_rate(spark, medium_dir):
    exited, probability = last_columns(
        run_model_query(spark, medium_dir, "chart_exit_model"), 2
    )
    base_rate_sql = f"SELECT avg((actual IS NULL)::INT) FROM ({NEXT_DAYS_SQL}) WHERE has_chart AND NOT is_held_out"
    [(base_rate,)] = sql_rows(medium_dir, base_rate_sql)
    assert area_under_curve(exited, probability) >= 0.77
    assert np.mean((probability - exited) ** 2) < np.mean((base_rate - exited) ** 2)


def test_rank_forecast_beats_naive_baseline_without_lookahead_leakage(
    spark, medium_dir
):
    results = run_model_query(spark, medium_dir, "next_day_rank_forecast")
    ranking, actual, predicted = last_columns(results, 3)
    assert np.linalg.norm(predicted - actual) <= 0.98 * np.linalg.norm(ranking - actual)

    cutoff = min(row[2] for row in results) + timedelta(days=1)
    perturbed_ranking = when(
        col("fecha_ingesta") >= cutoff, 500 - col("ranking")
    ).otherwise(col("ranking"))
    silver = read_table(spark, medium_dir, "silver_cards")
    perturbed_results = rows(
        tomorrow.forecast_rankings(silver.withColumn("ranking", perturbed_ranking))
    )
    assert [row[-1] for row in perturbed_results if row[2] <= cutoff] == pytest.approx(
        [row[-1] for row in results if row[2] <= cutoff]
    )


def test_author_matching_is_accurate_and_invariant_to_order_case_and_holdout_labels(
    spark, medium_dir
):
    results = run_model_query(spark, medium_dir, "author_match_model")
    same_person, probability = last_columns(results, 2)
    assert area_under_curve(same_person, probability) >= 0.92
    assert np.mean((probability >= 0.5) == same_person) >= 0.88

    masked_label = when(col("pair_id").isin([row[0] for row in results]), 0).otherwise(
        col("same_person")
    )
    overrides = {
        "autor_a": upper("autor_b"),
        "autor_b": lower("autor_a"),
        "same_person": masked_label,
    }
    perturbed_results = rows(
        authors.predict_match_probabilities(
            read_table(spark, medium_dir, "author_pairs").withColumns(overrides)
        )
    )
    assert [row[-1] for row in perturbed_results] == pytest.approx(
        [row[-1] for row in results]
    )


def test_chart_history_clusters_have_low_inertia(spark, medium_dir):
    days, lists, best_ranking, mean_ranking, clusters = last_columns(
        run_model_query(spark, medium_dir, "chart_career_clusters"), 5
    )
    points = np.column_stack([np.log(days), np.log(lists), best_ranking, mean_ranking])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.choose(clusters.astype(int), distances.T).sum() <= 0.4 * (points**2).sum()
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.9


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_five_distinct_chart_histories_get_separate_clusters(spark, distinct):
    rankings = [1] * 50 + list(range(1, distinct + 1))
    cards = [
        silver_card(ranking, f"P{i}", list_id=i) for i, ranking in enumerate(rankings)
    ]
    actual = set(
        rows(
            careers.cluster_chart_histories(make_dataframe(spark, SILVER, cards)),
            "best_ranking",
            "cluster",
        )
    )
    assert actual == {(ranking, ranking - 1) for ranking in rankings}


def test_single_book_forms_one_cluster(spark):
    assert rows(
        careers.cluster_chart_histories(make_dataframe(spark, SILVER, [silver_card()])),
        "cluster",
    ) == [(0,)]


def test_empty_clusters_are_reseeded_from_farthest_points(spark):
    points = spark.createDataFrame(
        [([value],) for value in (0.0, 0.1, 5.0, 9.0)], "point array<double>"
    )
    assert careers.fill_empty_clusters(points, [[0.0], [-50.0], [-60.0]], kinds=3) == [
        [0.0],
        [5.0],
        [9.0],
    ]
