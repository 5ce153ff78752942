"""Tests comparing the HTML extraction queries with the reference implementation."""

from collections import defaultdict
from fractions import Fraction

import pytest

from shelfwatch.queries import all_queries
from tests import plain_pages as plain
from tests.builders import read_records
from tests.compare import assert_same_rows

QUERIES = all_queries()


def successful_fetches_by_store(data_dir):
    store_by_list = {
        row["list_id"]: row["store"] for row in read_records(data_dir, "ranking_lists")
    }
    fetches = filter(plain.is_answered, plain.distinct_fetches(data_dir))
    return [
        (
            store_by_list.get(fetch["list_id"], "unknown"),
            fetch["fetched_at"].date(),
            fetch["html"],
        )
        for fetch in fetches
    ]


@pytest.fixture(params=["medium", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.mark.parametrize(
    ("name", "fields"),
    [
        ("html_card_extract", plain.CARD_FIELDS),
        ("html_explode_cards", ["classes"]),
        ("position_rank", ["id_producto"]),
        ("html_required_attr", ["id_producto", "precio_final"]),
        ("html_required_text", ["titulo", "autor", "metadatos"]),
        ("html_optional_text", ["porcentaje_descuento", "precio_antes"]),
    ],
)
def test_card_extraction(spark, data_dir, name, fields):
    expected = [
        (*plain.key_of(fetch), card["ranking"], *(card[field] for field in fields))
        for fetch in plain.distinct_fetches(data_dir)
        for card in plain.reference_cards(fetch["html"])
    ]
    assert_same_rows(QUERIES[name](spark, data_dir).collect(), expected)


def test_list_item_extraction(spark, data_dir):
    expected = []
    for page in read_records(data_dir, "pages"):
        for ranking, item in enumerate(
            plain.parse_html_tree(page["html"]).find_all("li"), 1
        ):
            href = next(
                (link.attributes.get("href") for link in item.find_all("a")), None
            )
            expected.append(
                (page["page_id"], ranking, item.text(), item.text_of("a"), href)
            )
    assert_same_rows(
        QUERIES["html_list_item_extract"](spark, data_dir).collect(), expected
    )


def test_page_violations(spark, data_dir):
    violations = [
        (*plain.key_of(f), *v)
        for f in plain.distinct_fetches(data_dir)
        for v in plain.reference_violations(f)
    ]
    assert {violation[3] for violation in violations} == {
        "run_id",
        "http_status",
        "empty_page",
        "required_field",
    }
    expected = {
        "page_gate_violations": violations,
        "gate_empty_page": [v[:3] for v in violations if v[3] == "empty_page"],
        "gate_required_fields": [
            v[:3] + v[4:] for v in violations if v[3] == "required_field"
        ],
    }
    for name, rows in expected.items():
        assert_same_rows(QUERIES[name](spark, data_dir).collect(), rows)


@pytest.mark.parametrize("name", ["bronze_job", "records_to_table"])
def test_bronze_rows(spark, data_dir, name):
    expected = plain.as_bronze_rows(
        plain.reference_bronze(plain.distinct_fetches(data_dir))
    )
    assert_same_rows(QUERIES[name](spark, data_dir).collect(), expected)


def test_bronze_partition_row_counts(spark, odd_dir):
    row_counts = defaultdict(int)
    for card in plain.reference_bronze(plain.distinct_fetches(odd_dir)):
        row_counts[
            "year={}/month={}/day={}".format(*card["fecha_ingesta"].split("-"))
        ] += 1
    assert_same_rows(
        QUERIES["bronze_sink"](spark, odd_dir).collect(), row_counts.items()
    )


def test_layout_drift(spark, data_dir):
    cards_by_store_day = defaultdict(list)
    for store, day, html in successful_fetches_by_store(data_dir):
        cards_by_store_day[store, day] += plain.reference_cards(html)
    expected, previous_rates = [], {}
    for (store, day), cards in sorted(
        item for item in cards_by_store_day.items() if item[1]
    ):
        for field in plain.CARD_FIELDS:
            null_count = sum(card[field] is None for card in cards)
            null_rate = Fraction(null_count, len(cards))
            previous_rate = previous_rates.get((store, field))
            drift = (
                (None, False)
                if previous_rate is None
                else (float(previous_rate), null_rate - previous_rate >= Fraction(1, 4))
            )
            expected.append(
                (store, day, field, len(cards), null_count, float(null_rate), *drift)
            )
            previous_rates[store, field] = null_rate
    assert any(row[-1] for row in expected)
    assert_same_rows(QUERIES["layout_drift_daily"](spark, data_dir).collect(), expected)


def test_css_class_counts(spark, data_dir):
    occurrences = defaultdict(list)
    for fetch_index, (store, day, html) in enumerate(
        successful_fetches_by_store(data_dir)
    ):
        for element in plain.parse_html_tree(html).find_all():
            for css_class in element.classes:
                occurrences[store, element.tag, css_class].append((day, fetch_index))
    expected = [
        (*key, len(group), len(set(group)), min(group)[0], max(group)[0])
        for key, group in occurrences.items()
    ]
    assert_same_rows(
        QUERIES["markup_class_census"](spark, data_dir).collect(), expected
    )
