"""Backfill snapshots that were rejected because a shop changed its page layout."""

from pyspark.sql import DataFrame

from shelfwatch.models.selectors import RepairResult, repair_snapshots
from shelfwatch.operators.extract import CARD_LAYOUT, Layout
from shelfwatch.plans.daily import refine
from shelfwatch.plans.layers import store
from shelfwatch.schemas import SNAPSHOT_KEY
from shelfwatch.sources.lake import Lake


def run_repair(
    pages: DataFrame, lake: Lake, layout: Layout = CARD_LAYOUT
) -> RepairResult:
    """Infer new selectors from books already in the lake, and process the recovered snapshots through to Gold.

    Snapshots already in Bronze are skipped. Rejection records are kept, since those fetches
    still fail with `layout`; use the returned selectors to update it.
    """
    lake.bronze.recover()
    bronze = lake.bronze.read()
    missing_pages = pages.join(
        bronze.select(SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_anti"
    )
    selectors, cards = repair_snapshots(missing_pages, bronze, layout)
    with lake.scope_of(cards) as recovered_scope:
        store(lake.bronze, cards, recovered_scope)
        refine(lake, recovered_scope)
    return RepairResult(selectors, cards)
