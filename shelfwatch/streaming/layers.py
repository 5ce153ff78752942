"""Incrementally update the lake's layers from streams of pages or Bronze cards."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.operators.cards import silver_cards
from shelfwatch.operators.extract import CARD_LAYOUT, Layout
from shelfwatch.operators.gates import parse_violations
from shelfwatch.plans.daily import carry_to_gold
from shelfwatch.runtime import cached, materialize_to_parquet
from shelfwatch.schemas import CARD_KEY, FETCH_KEY, SNAPSHOT_KEY
from shelfwatch.sources.lake import Lake, run_day_partitions_with_fallback
from shelfwatch.sources.partitioned import PartitionedTable, exclude_keys
from shelfwatch.streaming.arrivals import start


def stream_pages(
    pages: DataFrame,
    lake: Lake,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    layout: Layout = CARD_LAYOUT,
) -> StreamingQuery:
    """Stream pages through all layers. The result matches a single daily job over the same pages.

    A fetch is marked as processed once its batch has reached Gold. Later duplicates of it modify no table,
    while an interrupted batch is reprocessed in full.
    """
    processed = PartitionedTable(
        lake.spark,
        f"{checkpoint_dir}/finished",
        pages.select(FETCH_KEY).schema,
        run_day_partitions_with_fallback(),
    )

    def process_batch(batch_df: DataFrame) -> None:
        fetch_keys = batch_df.select(FETCH_KEY).distinct()
        if not processed.is_unwritten():
            duplicate_keys = materialize_to_parquet(
                processed.read(processed.folders_of(fetch_keys))
                .select(FETCH_KEY)
                .intersect(fetch_keys)
            )
            batch_df = exclude_keys(batch_df, duplicate_keys)
        carry_to_gold(batch_df, lake, layout)
        processed.insert(fetch_keys, FETCH_KEY)

    return start(pages, process_batch, checkpoint_dir, trigger_interval)


def stream_bronze_cards(
    bronze: DataFrame,
    lake: Lake,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Parse a stream of Bronze cards into Silver. A snapshot may span multiple batches."""
    return start(
        bronze, partial(add_bronze_cards, lake=lake), checkpoint_dir, trigger_interval
    )


def add_bronze_cards(bronze: DataFrame, lake: Lake) -> None:
    """Insert new cards into Silver and remove every snapshot known to contain an invalid card.

    The rejections table holds state across batches, so valid cards arriving after the invalid one are also excluded.
    """
    rejections = lake.rejected["silver"]
    partitions = lake.folders_of(bronze)
    rejections.insert(
        parse_violations(bronze).withColumn("stage", lit("silver")),
        [*CARD_KEY, "field"],
        partitions,
    )
    with cached(
        rejections.read(partitions).select(SNAPSHOT_KEY).distinct()
    ) as rejected_snapshots:
        lake.silver.withdraw(rejected_snapshots, partitions)
        lake.silver.insert(
            silver_cards(
                bronze.distinct().join(rejected_snapshots, SNAPSHOT_KEY, "left_anti")
            ),
            CARD_KEY,
            partitions,
        )
