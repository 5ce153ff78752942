"""Queries that run individual pipeline steps on a directory of input tables, keyed by input row."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, substring, when

from shelfwatch.functions import fields, text, times
from shelfwatch.operators import gates, star
from shelfwatch.operators.cards import (
    keep_best_ranked,
    bronze_cards,
    get_latest_passing_fetches,
)
from shelfwatch.operators.extract import CARD_LAYOUT, Layout, extract_records
from shelfwatch.plans.layers import load_bronze, run_bronze, run_gold, run_silver
from shelfwatch.plans.requests import reconcile_requests, read_stage_inputs
from shelfwatch.schemas import BRONZE, CARD_KEY, FETCH_KEY, SNAPSHOT_KEY
from shelfwatch.sources.lake import new_lake
from shelfwatch.sources.partitioned import PartitionedTable, partition_path
from shelfwatch.sources.tables import read_table


def page_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP status and body of every stored fetch."""
    return read_table(spark, data_dir, "page_snapshots")


def parquet_run_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest day's runs from Bronze by run ID, pruning the other date partitions."""
    lake = new_lake(spark)
    load_bronze(read_table(spark, data_dir, "bronze_cards"), lake)
    bronze = lake.bronze.read()
    day = substring("run_id", 1, 8)
    latest_runs = (
        bronze.filter(day == bronze.agg(F.max(day)).first()[0])
        .select("run_id")
        .distinct()
    )
    return gates.select_runs(
        bronze, [row.run_id for row in latest_runs.collect()]
    ).select(BRONZE.names)


def date_partition_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date partition path of each fetched snapshot, or null if its run ID is invalid."""
    return _derive_run_column(
        spark,
        data_dir,
        "folder",
        lambda run_id: partition_path(times.day_parts(run_id)),
    )


def bronze_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bronze job and return the row count of each partition written."""
    lake = new_lake(spark)
    run_bronze(read_table(spark, data_dir, "page_snapshots"), lake)
    return _count_rows_by_partition(lake.bronze)


def silver_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job and return the row count of each partition written."""
    lake = new_lake(spark)
    run_silver(read_table(spark, data_dir, "bronze_cards"), lake)
    return _count_rows_by_partition(lake.silver)


def gold_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold job and return row counts by table and partition."""
    lake = new_lake(spark)
    run_gold(read_table(spark, data_dir, "silver_cards"), lake)
    counts = (
        _count_rows_by_partition(table).withColumn("gold_table", lit(name))
        for name, table in lake.gold.items()
    )
    return reduce(DataFrame.union, counts)


def idempotent_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job twice on the same input and return row counts by partition."""
    lake = new_lake(spark)
    bronze = read_table(spark, data_dir, "bronze_cards")
    run_silver(bronze, lake)
    run_silver(bronze, lake)
    return _count_rows_by_partition(lake.silver)


def html_explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every HTML element that matches the card selector, with its CSS classes."""
    return _extract_card_fields(spark, data_dir, {"classes": "@class"})


def position_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product at each position on each page."""
    return _extract_card_fields(spark, data_dir, _default_selectors("id_producto"))


def html_required_attr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the card fields stored in HTML attributes."""
    return _extract_card_fields(
        spark, data_dir, _default_selectors("id_producto", "precio_final")
    )


def html_required_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the required text fields of each card."""
    return _extract_card_fields(
        spark, data_dir, _default_selectors("titulo", "autor", "metadatos")
    )


def html_optional_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the optional text fields, which only discounted cards have."""
    return _extract_card_fields(
        spark, data_dir, _default_selectors("porcentaje_descuento", "precio_antes")
    )


def ingest_date_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion date assigned to each fetched snapshot's cards."""
    return _derive_run_column(spark, data_dir, "fecha_ingesta", times.run_date_text)


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the Bronze job would write."""
    validated = gates.validate_fetches(read_table(spark, data_dir, "page_snapshots"))
    return bronze_cards(get_latest_passing_fetches(validated)).select(BRONZE.names)


def gate_http_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetches with no response or a non-2xx status."""
    pages = read_table(spark, data_dir, "page_snapshots")
    return (
        pages.filter(~gates.is_success(col("status")))
        .select(*FETCH_KEY, "status")
        .distinct()
    )


def gate_empty_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful fetches that contain no cards."""
    return _page_gate_violations(spark, data_dir, "empty_page").select(FETCH_KEY)


def gate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required fields missing from each card."""
    return _page_gate_violations(spark, data_dir, "required_field").select(
        *FETCH_KEY, "ranking", "field"
    )


def gate_strict_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots that Silver rejects, with their counts of unparseable values."""
    violations = gates.parse_violations(read_table(spark, data_dir, "bronze_cards"))
    return violations.groupBy(SNAPSHOT_KEY).agg(count("*").alias("violations"))


def gate_upstream_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested stages whose upstream input is missing."""
    findings = reconcile_requests(
        read_table(spark, data_dir, "run_requests"), read_stage_inputs(spark, data_dir)
    )
    return findings.filter("finding = 'missing_input'").select("stage", *SNAPSHOT_KEY)


def regex_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year token from each card's metadata."""
    return _parse_card_field(spark, data_dir, "metadatos", fields.year_text)


def regex_keep_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-digit characters from each previous price."""
    return _parse_card_field(spark, data_dir, "precio_antes", text.digits)


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each title."""
    return _parse_card_field(spark, data_dir, "titulo", text.trimmed)


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each author name for case-insensitive matching."""
    return _parse_card_field(spark, data_dir, "autor", lower)


def cast_int_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each sale price to a 32-bit integer, or report why Silver rejects its snapshot."""
    prices = _parse_card_field(spark, data_dir, "precio_final", fields.sale_price)
    return prices.withColumn("reason", gates.price_error_reason(col("raw")))


def cast_int_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each previous price to an integer without applying its default; unparseable values become null."""
    return _parse_card_field(spark, data_dir, "precio_antes", fields.sale_price)


def fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values alongside Silver's defaults: 0 for a missing discount and 'n/a' for a missing binding."""
    discount = col("porcentaje_descuento")
    metadata = col("metadatos")
    filled = fields.discount(discount).alias("discount"), fields.binding(
        metadata
    ).alias("binding")
    return read_table(spark, data_dir, "bronze_cards").select(
        *CARD_KEY, discount, metadata, *filled
    )


def text_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in Bronze with its parsed date."""
    raw_dates = (
        read_table(spark, data_dir, "bronze_cards")
        .select(col("fecha_ingesta").alias("raw"))
        .distinct()
    )
    return raw_dates.withColumn("parsed", times.strict_date(col("raw")))


def parse_run_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched snapshot's logical timestamp from its run ID."""
    return _derive_run_column(spark, data_dir, "run_time", times.run_time)


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fetch timestamp as a manual run ID."""
    fetches = read_table(spark, data_dir, "page_snapshots")
    return fetches.select(
        *FETCH_KEY, times.format_run_id(col("fetched_at")).alias("manual_run_id")
    ).distinct()


def hash_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key of each card's author."""
    return read_table(spark, data_dir, "silver_cards").select(
        *CARD_KEY, "autor", star.shown_key("autor").alias("id_autor")
    )


def parse_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the publisher from each metadata string."""
    return _parse_card_field(spark, data_dir, "metadatos", fields.publisher)


def parse_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year from each metadata string."""
    return _parse_card_field(spark, data_dir, "metadatos", fields.year)


def parse_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the edition from each metadata string."""
    return _parse_card_field(spark, data_dir, "metadatos", fields.edition)


def parse_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the condition from each metadata string."""
    return _parse_card_field(spark, data_dir, "metadatos", fields.condition)


def parse_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the binding from each metadata string."""
    return _parse_card_field(spark, data_dir, "metadatos", fields.binding)


def parse_final_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale price, in pesos."""
    return _parse_card_field(spark, data_dir, "precio_final", fields.sale_price)


def parse_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each discount percentage."""
    return _parse_card_field(spark, data_dir, "porcentaje_descuento", fields.discount)


def parse_previous_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each previous price, in pesos."""
    return _parse_card_field(spark, data_dir, "precio_antes", fields.previous_price)


def parse_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's ingestion date."""
    return _parse_card_field(spark, data_dir, "fecha_ingesta", times.strict_date)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the Bronze columns that pass through to Silver unchanged."""
    return read_table(spark, data_dir, "bronze_cards").select(
        *CARD_KEY, "id_producto", "titulo", "autor"
    )


def derive_and_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each Silver card's ID and title to their Gold columns."""
    return read_table(spark, data_dir, "silver_cards").select(
        *CARD_KEY, *star.book_columns()
    )


def distinct_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate authors per snapshot, ignoring case, and return the card with the canonical spelling."""
    return star.build_name_members(
        read_table(spark, data_dir, "silver_cards"), "autor"
    ).drop("key")


def distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cards by snapshot and product, keeping the best-ranked one."""
    silver = read_table(spark, data_dir, "silver_cards")
    return keep_best_ranked(
        silver, [*SNAPSHOT_KEY, "id_producto"], ["titulo", "autor", "editorial"]
    )


def distinct_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best ranking per snapshot, product and ingestion date."""
    return keep_best_ranked(
        read_table(spark, data_dir, "silver_cards"),
        [*SNAPSHOT_KEY, "id_producto", "fecha_ingesta"],
    )


def lookup_author_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's original author name and its resolved dimension key."""
    return _lookup_dimension_key(read_table(spark, data_dir, "silver_cards"), "autor")


def lookup_publisher_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's original publisher name and its resolved dimension key."""
    return _lookup_dimension_key(
        read_table(spark, data_dir, "silver_cards"), "editorial"
    )


def _parse_card_field(
    spark: SparkSession,
    data_dir: str,
    source_col: str,
    parse: Callable[[Column], Column],
) -> DataFrame:
    raw = col(source_col)
    return read_table(spark, data_dir, "bronze_cards").select(
        *CARD_KEY, raw.alias("raw"), parse(raw).alias("parsed")
    )


def _derive_run_column(
    spark: SparkSession, data_dir: str, name: str, derive: Callable[[Column], Column]
) -> DataFrame:
    run_id = col("run_id")
    snapshots = (
        read_table(spark, data_dir, "page_snapshots").select(SNAPSHOT_KEY).distinct()
    )
    return snapshots.withColumn(name, when(times.is_valid_run(run_id), derive(run_id)))


def _default_selectors(*names: str) -> dict[str, str]:
    return {name: CARD_LAYOUT.fields[name] for name in names}


def _extract_card_fields(
    spark: SparkSession, data_dir: str, selectors: dict[str, str]
) -> DataFrame:
    pages = read_table(spark, data_dir, "page_snapshots")
    return extract_records(
        pages, FETCH_KEY, Layout(CARD_LAYOUT.record, selectors)
    ).distinct()


def _page_gate_violations(spark: SparkSession, data_dir: str, gate: str) -> DataFrame:
    validated = gates.validate_fetches(read_table(spark, data_dir, "page_snapshots"))
    return gates.fetch_violations(validated).filter(col("gate") == gate)


def _lookup_dimension_key(silver: DataFrame, dimension: str) -> DataFrame:
    return star.resolve_dimension_keys(star.books(silver, dimension), silver).select(
        *SNAPSHOT_KEY, "id_producto", dimension, f"id_{dimension}"
    )


def _count_rows_by_partition(table: PartitionedTable) -> DataFrame:
    partition = partition_path({name: col(name) for name in ("year", "month", "day")})
    return (
        table.read()
        .groupBy(partition.alias("folder"))
        .agg(count("*").alias("stored_rows"))
    )
