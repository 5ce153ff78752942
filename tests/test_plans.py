"""Check the physical plan properties that determine performance on a cluster."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from shelfwatch.operators.cards import silver_cards
from shelfwatch.operators.gates import validate_fetches
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.queries import all_queries
from shelfwatch.sources.tables import read_table
from tests.builders import page

QUERIES = all_queries()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "html_card_extract",
        "page_gate_violations",
        "layout_drift_daily",
        "markup_class_census",
        "records_to_table",
    ],
)
def test_each_page_is_parsed_once(spark, small_dir, name):
    assert (
        get_executed_plan(QUERIES[name](spark, small_dir)).count("ArrowEvalPython") == 1
    )


def test_only_small_inputs_are_repartitioned_before_parsing(spark):
    def make_pages(count):
        return spark.range(count).select(
            *(lit(value).alias(name) for name, value in page("A").items())
        )

    assert "Exchange" in get_executed_plan(validate_fetches(make_pages(10)))
    assert "Exchange" not in get_executed_plan(validate_fetches(make_pages(10**9)))


def test_silver_parsing_uses_whole_stage_codegen(spark, small_dir):
    plan = get_executed_plan(silver_cards(read_table(spark, small_dir, "bronze_cards")))
    assert (
        plan.startswith("*(1) Project")
        and "Python" not in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "name", ["fetch_health_daily", "upstream_reconciliation", "chart_streaks"]
)
def test_unused_large_text_columns_are_pruned(spark, small_dir, name):
    assert not re.search(
        r"\b(html|titulo|metadatos)#",
        get_executed_plan(QUERIES[name](spark, small_dir)),
    )


@pytest.mark.parametrize("name", ["weekly_bestsellers", "trending_books"])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, small_dir)),
    )


def test_skew_join_splits_hot_key_only_when_aggregate_is_prepared(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(0, 100_000, numPartitions=8).withColumn(
        "key", expr("if(id % 2 = 0, 0, id)")
    )
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        joined_df.toArrow()
        return "skew=true" in get_executed_plan(joined_df)

    assert uses_skew_join(skewed_df.join(prepare_for_skew_join(counts_df), "key"))
    assert not uses_skew_join(skewed_df.join(counts_df, "key"))


def test_books_without_padding_skip_lookup_joins(spark, small_dir):
    books = QUERIES["gold_dim_libro"](spark, small_dir)
    books.collect()
    final_plan = get_executed_plan(books).partition("== Initial Plan ==")[0]
    unpadded_branch = final_plan[
        final_plan.index("Union") : final_plan.index("FileScan")
    ]
    assert (
        "NOT" in unpadded_branch
        and "Join" not in unpadded_branch
        and unpadded_branch.count("Exchange") == 1
    )
    assert final_plan.count("FileScan") == 2 and "SortMergeJoin" not in final_plan
