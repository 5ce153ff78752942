"""Tests comparing the approximate reports with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from shelfwatch.reports.queries import approx_distinct_books, approx_price_quantiles
from tests.compare import rows, sql_rows

EXACT_COUNTS_SQL = """
    SELECT
        coalesce(store, 'unknown'), period,
        count(DISTINCT id_producto), count(DISTINCT lower(trim(autor, {{white_space}})))
    FROM (SELECT *, unnest([fecha_ingesta::TEXT, strftime(fecha_ingesta, '%Y-%m'), 'all']) AS period FROM silver_cards)
    LEFT JOIN ranking_lists USING (list_id)
    GROUP BY ALL ORDER BY ALL
"""
SORTED_PRICES_SQL = """
    SELECT coalesce(lower(trim(editorial, {{white_space}})), ''), list(precio_final ORDER BY precio_final)
    FROM (SELECT DISTINCT * FROM silver_cards WHERE precio_final > 0)
    GROUP BY ALL ORDER BY 1
"""


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    estimates = rows(approx_distinct_books(spark, data_dir))
    for estimate, exact in zip(
        estimates, sql_rows(data_dir, EXACT_COUNTS_SQL), strict=True
    ):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.03
        )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    estimates = rows(approx_price_quantiles(spark, data_dir))
    exact = sql_rows(data_dir, SORTED_PRICES_SQL)
    for (publisher, card_count, *quantiles), (expected_publisher, prices) in zip(
        estimates, exact, strict=True
    ):
        assert (publisher, card_count) == (expected_publisher, len(prices))
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            assert price in prices
            assert bisect_left(prices, price) <= (probability + 0.01) * card_count + 1
            assert bisect_right(prices, price) >= (probability - 0.01) * card_count - 1
