"""Tests for tables stored alongside the lake: catalogue, name dimensions, chart fact and sketches."""

from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from shelfwatch.catalog.books import CATALOGUE_SCHEMA, upsert_catalogue
from shelfwatch.catalog.names import NameDimensions
from shelfwatch.reports.chart_fact import publish_chart_fact
from shelfwatch.reports.summaries import DistinctCountSketches
from shelfwatch.schemas import RANKING_LISTS, SILVER
from shelfwatch.sources.versioned import VersionedTable
from tests.builders import (
    parquet_file_mtimes,
    make_dataframe,
    read_records,
    silver_card,
)
from tests.compare import assert_matches_sql, rows

DAYS = [date(2026, 3, 30), date(2026, 3, 31), date(2026, 4, 1)]


def on(day, product="P1"):
    return silver_card(1, product, run_id=f"{day:%Y%m%d}_000000", fecha_ingesta=day)


def test_name_dimensions_are_independent_of_batch_boundaries(spark, odd_dir, tmp_path):
    cards = read_records(odd_dir, "silver_cards")
    dimensions = NameDimensions(spark, str(tmp_path))
    for batch in (cards[1::2], cards[::2], cards[1::2]):
        dimensions.merge(make_dataframe(spark, SILVER, batch))
    assert_matches_sql(
        dimensions.read(), odd_dir, "{{catalog/conformed_name_dimensions}}"
    )


def test_failed_upsert_leaves_catalogue_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), CATALOGUE_SCHEMA)
    silver_df = make_dataframe(spark, SILVER, [on(DAYS[1])])
    upsert_catalogue(table, silver_df)
    [inserted_row] = rows(table.read())

    with pytest.raises(Exception, match="stopped midway"):
        upsert_catalogue(
            table,
            silver_df.withColumn(
                "titulo", raise_error("stopped midway").cast("string")
            ),
        )
    assert rows(table.read()) == [inserted_row]

    upsert_catalogue(table, silver_df)
    assert (inserted_row[-1], rows(table.read())) == (
        "inserted",
        [(*inserted_row[:-1], "kept")],
    )


def test_chart_fact_rebuild_overwrites_only_requested_partitions(spark, tmp_path):
    lists_df = make_dataframe(spark, RANKING_LISTS, [])
    path = str(tmp_path / "fact")
    publish_chart_fact(make_dataframe(spark, SILVER, map(on, DAYS)), lists_df, path)
    mtimes_before = parquet_file_mtimes(f"{path}/fecha_ingesta={DAYS[0]}")

    fact_df = publish_chart_fact(
        make_dataframe(spark, SILVER, [on(day, "new") for day in DAYS[:2]]),
        lists_df,
        path,
        DAYS[1:],
    )

    assert (
        mtimes_before
        and parquet_file_mtimes(f"{path}/fecha_ingesta={DAYS[0]}") == mtimes_before
    )
    assert rows(fact_df, "fecha_ingesta", "id_producto") == [
        (DAYS[0], "P1"),
        (DAYS[1], "new"),
    ]


def test_sketches_merge_across_batches_without_double_counting_reloaded_days(
    spark, tmp_path
):
    sketches = DistinctCountSketches(spark, str(tmp_path / "sketches"))
    lists_df = make_dataframe(spark, RANKING_LISTS, [])
    sketches.store_days(
        make_dataframe(spark, SILVER, [on(DAYS[0], ""), on(DAYS[1], "dropped")]),
        lists_df,
    )
    sketches.store_days(
        make_dataframe(spark, SILVER, [on(DAYS[1], "B"), on(DAYS[2], "B")]), lists_df
    )
    book_counts = dict(rows(sketches.estimates(), "period", "books"))
    assert book_counts == {"2026-03": 2, "2026-04": 1, "all": 2} | {
        str(day): 1 for day in DAYS
    }
