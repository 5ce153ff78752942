"""Recover snapshots that failed after a shop redesign by learning the shop's new selectors.

A redesigned page still lists many books that are already in Bronze. An element with a known product id in an
attribute identifies the card selector, and a value in that card matching the product's known title, author,
etc. identifies a field selector. Matches are aggregated per shop, so pages with no known books can also be
recovered. Each card design gets one selector per field, and a second only if the shop has replaced the
first, so an optional field that is missing from a page stays null. Recovered pages must still pass the
standard validation: truncated pages and pages missing a required field remain rejected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    first,
    inline,
    lit,
    max_by,
    row_number,
    size,
    sqrt,
    struct,
    substring_index,
    try_parse_url,
    when,
    zip_with,
)

from shelfwatch.functions.markup import Page
from shelfwatch.functions.text import digits
from shelfwatch.functions.times import is_valid_run
from shelfwatch.operators import gates
from shelfwatch.operators.cards import bronze_cards
from shelfwatch.operators.extract import (
    CARD_LAYOUT,
    Layout,
    Selector,
    extract_field_values,
    prepare_for_parsing,
    make_page_udf,
    parse_records,
    parse_records_with_row_selectors,
)
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import checkpoint_to_storage, repartition_evenly
from shelfwatch.schemas import BRONZE, FETCH_KEY, SNAPSHOT_KEY, TEXT, schema

# A selector is accepted if it extracts the known value for at least this many products, and for at least
# this fraction of the known products it covers. The fraction is low because prices change.
MIN_PRODUCTS = 2
MIN_AGREEMENT = 0.2

# A card design is identified by its `anchor`, the selector for its product id.
_DESIGN_KEY = ["shop", "anchor"]


class RepairResult(NamedTuple):
    """The selectors learned for each shop's card designs, and the Bronze cards recovered with them."""

    selectors: DataFrame
    cards: DataFrame


def repair_snapshots(
    pages: DataFrame, bronze: DataFrame, layout: Layout = CARD_LAYOUT
) -> RepairResult:
    """Learn selectors from snapshots where no attempt passed validation, then re-parse those snapshots."""
    fields = [name for name in layout.fields if name != "id_producto"]
    failed_fetches = checkpoint_to_storage(
        repartition_evenly(_get_failed_fetches(pages, layout))
    )

    id_candidates = checkpoint_to_storage(
        failed_fetches.select(
            *FETCH_KEY, "shop", inline(_extract_attribute_values(col("html")))
        )
    )
    id_rules = checkpoint_to_storage(_learn_id_rules(id_candidates, bronze))
    anchor_candidates = (
        id_candidates.select(*FETCH_KEY, "shop", "selector")
        .distinct()
        .join(id_rules, ["shop", "selector"])
    )
    anchors = anchor_candidates.groupBy(FETCH_KEY).agg(
        max_by("selector", _selector_priority(layout)).alias("anchor")
    )
    # Pages compress so well that Spark underestimates their size. The hint prevents them from being broadcast.
    anchored_pages = checkpoint_to_storage(
        repartition_evenly(failed_fetches.join(anchors.hint("shuffle_hash"), FETCH_KEY))
    )

    card_values = checkpoint_to_storage(
        anchored_pages.select(
            *FETCH_KEY,
            *_DESIGN_KEY,
            inline(_extract_card_values(col("html"), col("anchor"))),
        )
    )
    field_rules = checkpoint_to_storage(_learn_field_rules(card_values, bronze, fields))
    best_selectors = checkpoint_to_storage(
        _choose_best_selectors(
            card_values,
            _drop_sale_price_selectors(field_rules, card_values, layout),
            layout,
        )
    )
    selectors_by_fetch = (
        best_selectors.groupBy(FETCH_KEY).pivot("field", fields).agg(first("selector"))
    )

    selectors = {name: coalesce(name, lit(layout.fields[name])) for name in fields}
    selectors["id_producto"] = concat(lit("@"), substring_index("anchor", "@", -1))
    pages_with_selectors = anchored_pages.join(
        selectors_by_fetch, FETCH_KEY, "left"
    ).withColumns(
        {
            "card_selector": substring_index("anchor", "@", 1),
            "field_selectors": array(*(selectors[name] for name in layout.fields)),
        }
    )
    id_rules = id_rules.withColumn("anchor", col("selector")).join(
        anchored_pages, _DESIGN_KEY, "left_semi"
    )
    field_rules = field_rules.join(
        best_selectors, [*_DESIGN_KEY, "field", "selector"], "left_semi"
    )
    return RepairResult(
        field_rules.unionByName(id_rules),
        _reextract_cards(pages_with_selectors, list(layout.fields)),
    )


def _get_failed_fetches(pages: DataFrame, layout: Layout) -> DataFrame:
    """Return successfully fetched pages whose snapshot has no valid attempt. `shop` is the URL host."""
    fetched_pages = pages.filter(
        gates.is_success(col("status"))
        & is_valid_run(col("run_id"))
        & (col("html") != "")
    )
    shop = coalesce(try_parse_url("url", lit("HOST")), "url").alias("shop")
    has_violations = size(gates.page_violations(col("cards"))) > 0
    # After the scan, keep the HTML only for pages that fail validation.
    checked_pages = checkpoint_to_storage(
        prepare_for_parsing(fetched_pages)
        .withColumn("cards", parse_records(col("html"), layout))
        .select(
            *FETCH_KEY, shop, "status", when(has_violations, col("html")).alias("html")
        )
        .distinct()
    )
    return checked_pages.filter("html IS NOT NULL").join(
        checked_pages.filter("html IS NULL").select(SNAPSHOT_KEY),
        SNAPSHOT_KEY,
        "left_anti",
    )


def _element_selectors(page: Page, tag: str, element: int) -> list[str]:
    """Return an element's selectors: one per class, or the bare tag if that tag never has a class on the page."""
    return (
        [f"{tag}.{token}" for token in page.classes(element) if "@" not in token]
        if page.by_class(tag)
        else [tag]
    )


def _extract_attribute_values(html: Column) -> Column:
    """Extract the distinct (selector, value) pairs for a page's attributes, excluding `class`."""

    def extract(page: Page) -> list[tuple]:
        return sorted(
            {
                (f"{selector}@{name}", value)
                for tag, elements in page.by_tag.items()
                for element in elements
                for name, value in page.attributes(element).items()
                if name != "class"
                for selector in _element_selectors(page, tag, element)
            }
        )

    return make_page_udf(extract, schema(selector=TEXT, value=TEXT))(html)


def _extract_card_values(html: Column, anchor: Column) -> Column:
    """Extract the value of every candidate selector from each card. `anchor` selects the cards' product ids."""

    def extract(page: Page, anchor_text: str) -> list[tuple]:
        card_selector = Selector.of(anchor_text)
        cards = page.find(card_selector.tag, card_selector.class_token)
        product_ids = [
            page.attributes(element).get(card_selector.attribute) for element in cards
        ]
        candidates = {
            f"@{name}" for element in cards for name in page.attributes(element)
        } | {
            selector + suffix
            for tag, elements in page.by_tag.items()
            for element in elements
            for selector in _element_selectors(page, tag, element)
            for suffix in ("", *(f"@{name}" for name in page.attributes(element)))
        }
        return [
            (product_id, selector, value)
            for selector in sorted(candidates)
            if not selector.endswith("@class")
            for product_id, value in zip(
                product_ids, extract_field_values(page, cards, Selector.of(selector))
            )
            if value
        ]

    return make_page_udf(extract, schema(id_producto=TEXT, selector=TEXT, value=TEXT))(
        html, anchor
    )


def _learn_id_rules(id_candidates: DataFrame, bronze: DataFrame) -> DataFrame:
    candidates = id_candidates.select(
        "shop", "selector", col("value").alias("id_producto")
    ).distinct()
    matches = candidates.join(bronze.select("id_producto").distinct(), "id_producto")
    return _filter_by_agreement(
        candidates, matches.withColumn("field", lit("id_producto")), ["shop"]
    )


def _learn_field_rules(
    card_values: DataFrame, bronze: DataFrame, fields: list[str]
) -> DataFrame:
    extracted_values = card_values.select(
        *_DESIGN_KEY, "selector", "id_producto", "value"
    ).distinct()
    known_cards = (
        bronze.select("id_producto", *fields)
        .distinct()
        .join(extracted_values.select("id_producto").distinct(), "id_producto")
    )
    known_values = checkpoint_to_storage(
        known_cards.unpivot("id_producto", fields, "field", "value").distinct()
    )
    candidates = extracted_values.join(
        known_values.select("id_producto").distinct(), "id_producto"
    )
    return _filter_by_agreement(
        candidates,
        extracted_values.join(known_values, ["id_producto", "value"]),
        _DESIGN_KEY,
    )


def _filter_by_agreement(
    candidates: DataFrame, matches: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Keep the selectors whose matches meet the `MIN_PRODUCTS` and `MIN_AGREEMENT` thresholds."""
    product_count = count_distinct("id_producto")
    return (
        matches.groupBy(*group_cols, "field", "selector")
        .agg(product_count.alias("products"))
        .join(
            candidates.groupBy(*group_cols, "selector").agg(
                product_count.alias("tried")
            ),
            [*group_cols, "selector"],
        )
        .select(
            *group_cols,
            "field",
            "selector",
            "products",
            (col("products") / col("tried")).alias("agreement"),
        )
        .filter((col("products") >= MIN_PRODUCTS) & (col("agreement") >= MIN_AGREEMENT))
    )


def _drop_sale_price_selectors(
    rules: DataFrame, card_values: DataFrame, layout: Layout
) -> DataFrame:
    """Drop previous-price selectors that mostly extract the same card's sale price.

    When a discount ends, the displayed price equals the previous price in Bronze, causing a false match.
    """
    sale_price_selectors = (
        rules.filter("field = 'precio_final'")
        .groupBy(_DESIGN_KEY)
        .agg(max_by("selector", _selector_priority(layout)))
    )
    amounts = card_values.select(
        *_DESIGN_KEY,
        "selector",
        *FETCH_KEY,
        "id_producto",
        digits("value").alias("amount"),
    )
    sale_prices = amounts.join(
        sale_price_selectors.toDF(*_DESIGN_KEY, "selector"),
        [*_DESIGN_KEY, "selector"],
        "left_semi",
    )
    false_match_flags = (
        amounts.join(rules.filter("field = 'precio_antes'"), [*_DESIGN_KEY, "selector"])
        .join(
            sale_prices.groupBy(*FETCH_KEY, "id_producto", "amount").count(),
            [*FETCH_KEY, "id_producto", "amount"],
            "left",
        )
        .groupBy(*_DESIGN_KEY, "field", "selector")
        .agg((2 * count("count") > count("*")).alias("is_echo"))
    )
    return rules.join(
        false_match_flags.filter("is_echo"),
        [*_DESIGN_KEY, "field", "selector"],
        "left_anti",
    )


def _choose_best_selectors(
    card_values: DataFrame, rules: DataFrame, layout: Layout
) -> DataFrame:
    """Return the highest-priority `selector` for each fetch and field.

    A selector outranked on any page of the same design extracts something else, so it is never used for an
    optional field. One that is never outranked is treated as a rename, as happens in an incremental redesign.
    """
    rule_key = [*_DESIGN_KEY, "field", "selector"]
    rank = row_number().over(
        Window.partitionBy(*FETCH_KEY, "field").orderBy(
            _selector_priority(layout).desc()
        )
    )
    candidates = (
        card_values.select(*FETCH_KEY, *_DESIGN_KEY, "selector")
        .distinct()
        .join(rules, [*_DESIGN_KEY, "selector"])
    )
    ranked = checkpoint_to_storage(
        candidates.select(*FETCH_KEY, *rule_key, rank.alias("place"))
    )
    outranked_rules = (
        ranked.filter((col("place") > 1) & ~col("field").isin(*gates.REQUIRED_FIELDS))
        .select(rule_key)
        .distinct()
    )
    return ranked.filter("place = 1").join(
        prepare_for_skew_join(outranked_rules), rule_key, "left_anti"
    )


def _selector_priority(layout: Layout) -> Column:
    """Return a sort key that ranks a field's default selector highest, then the others by reliability."""
    default_selectors = {
        **layout.fields,
        "id_producto": layout.record + layout.fields["id_producto"],
    }
    is_default = concat_ws("=", "field", "selector").isin(
        [f"{name}={s}" for name, s in default_selectors.items()]
    )
    # Prefer class selectors, since a bare tag may only wrap the field. Penalize selectors with few matches.
    return struct(
        is_default,
        col("selector").contains("."),
        col("agreement") - 1 / sqrt("products"),
        "selector",
    )


def _reextract_cards(pages_with_selectors: DataFrame, fields: list[str]) -> DataFrame:
    """Extract cards with each page's own selectors, keeping the latest valid attempt per snapshot."""
    cards = parse_records_with_row_selectors(
        col("html"), col("card_selector"), col("field_selectors"), fields
    )
    parsed_pages = checkpoint_to_storage(
        pages_with_selectors.select(
            *FETCH_KEY,
            "status",
            "card_selector",
            "field_selectors",
            cards.alias("cards"),
        )
    )
    named_selectors = zip_with(
        lit(fields),
        "field_selectors",
        lambda name, selector: concat_ws("=", name, selector),
    )
    page = struct(
        "attempt",
        "cards",
        "card_selector",
        array_join(named_selectors, " ").alias("field_selectors"),
    )
    latest_valid_attempts = (
        parsed_pages.filter(size(gates.page_violations(col("cards"))) == 0)
        .groupBy(SNAPSHOT_KEY)
        .agg(max_by(page, "attempt").alias("page"))
        .select(*SNAPSHOT_KEY, "page.*")
    )
    return bronze_cards(latest_valid_attempts).select(
        *BRONZE.names, "attempt", "card_selector", "field_selectors"
    )
