"""Check snapshot recovery after a site redesign. The shop and its new markup are synthetic."""

import pytest

from shelfwatch.models.queries import selector_repair
from shelfwatch.models.selectors import repair_snapshots
from shelfwatch.operators.star import join_star
from shelfwatch.plans.repair import run_repair
from shelfwatch.schemas import BRONZE, PAGE_SNAPSHOTS
from tests import plain_pages as plain
from tests.builders import bronze_card, make_dataframe, page
from tests.compare import rows


def book(number):
    discount_fields = (
        {"porcentaje_descuento": f"{number}0%", "precio_antes": f"$ 2.00{number}"}
        if number % 2
        else {}
    )
    text_fields = {
        "titulo": f"Tomo {number}",
        "autor": f"Autora {number}",
        "metadatos": f"Sur, 200{number}",
    }
    return bronze_card(
        1, f"P{number}", precio_final=f"100{number}", **text_fields, **discount_fields
    )


def make_redesigned_page(*numbers):
    def render_card(card):
        discount_html = (
            "<b class='off'>{porcentaje_descuento}</b><s>{precio_antes}</s>"
            if card["precio_antes"]
            else ""
        )
        return (
            "<article class='tile' data-sku='{id_producto}'><h2>{titulo}</h2><p class='by'>{autor}</p>"
            "<p class='facts'>{metadatos}</p><meta content='{precio_final}'>"
            + discount_html
            + "</article>"
        ).format(**card)

    return "<h2>Los más vendidos</h2>" + "".join(
        render_card(book(number)) for number in numbers
    )


def test_learns_selectors_after_full_redesign_and_still_rejects_invalid_pages(spark):
    pages = [
        page(list_id=1, html=make_redesigned_page(1, 2, 3, 4)),
        page(list_id=2, html=make_redesigned_page(1)),
        page(list_id=2, attempt=2, html=make_redesigned_page(8, 9)),
        page(
            list_id=3,
            html=make_redesigned_page(1, 2).replace("<p class='by'>Autora 2</p>", ""),
        ),
        page(list_id=4, html=make_redesigned_page(1), status=500),
        page("P1", list_id=5),
        page(list_id=5, attempt=2, html=make_redesigned_page(1)),
        page(
            list_id=6, html=make_redesigned_page(8, 9), url="https://other.example/top"
        ),
        page(list_id=7, html=None),
    ]
    repair = repair_snapshots(
        make_dataframe(spark, PAGE_SNAPSHOTS, pages * 2),
        make_dataframe(spark, BRONZE, map(book, range(1, 5))),
    )

    assert dict(rows(repair.selectors, "field", "selector")) == {
        "id_producto": "article.tile@data-sku",
        "titulo": "h2",
        "autor": "p.by",
        "metadatos": "p.facts",
        "porcentaje_descuento": "b.off",
        "precio_final": "meta@content",
        "precio_antes": "s",
    }
    expected = [
        book(number) | {"list_id": list_id, "ranking": ranking}
        for list_id, numbers in [(1, (1, 2, 3, 4)), (2, (8, 9))]
        for ranking, number in enumerate(numbers, 1)
    ]
    assert rows(repair.cards, *BRONZE.names) == plain.as_bronze_rows(expected)


def test_recovered_sample_pages_match_extraction_with_original_css_classes(
    spark, medium_dir
):
    new_to_old_markup = {
        '<h2 class="titulo-libro"': '<h3 class="nombre"',
        "</h2></a>": "</h3></a>",
        "descuento-v3": "descuento-v2",
        "tarjeta-libro": "box-producto",
    }
    fetches = plain.distinct_fetches(medium_dir)
    stored_snapshot_keys = {
        row[:2] for row in plain.as_bronze_rows(plain.reference_bronze(fetches))
    }
    for fetch in fetches:
        for new, old in new_to_old_markup.items():
            fetch["html"] = fetch["html"] and fetch["html"].replace(new, old)
    expected = {
        row
        for row in plain.as_bronze_rows(plain.reference_bronze(fetches))
        if row[:2] not in stored_snapshot_keys
    }

    assert (
        expected
        and set(rows(selector_repair(spark, medium_dir), *BRONZE.names)) == expected
    )


def test_repair_loads_recovered_snapshots_to_gold_and_preserves_existing_bronze(
    spark, lake
):
    lake.bronze.overwrite(
        make_dataframe(
            spark,
            BRONZE,
            [book(number) | {"ranking": number} for number in range(1, 5)],
        )
    )
    pages = [
        page(html=make_redesigned_page(9)),
        page(list_id=2, html=make_redesigned_page(3, 1, 8)),
    ]

    repair = run_repair(make_dataframe(spark, PAGE_SNAPSHOTS, pages), lake)

    assert (repair.cards.count(), lake.bronze.read().count()) == (3, 7)
    assert rows(join_star(lake.star()), "list_id", "ranking", "nombre_autor") == [
        (2, 1, "Autora 3"),
        (2, 2, "Autora 1"),
        (2, 3, "Autora 8"),
    ]


@pytest.mark.parametrize("still_on_offer", [(), (5, 7)])
def test_current_price_is_not_mapped_to_previous_price_after_discount_ends(
    spark, still_on_offer
):
    def render_card(number):
        card = book(number)
        discount_ended = card["precio_antes"] and number not in still_on_offer
        price = f"{2 if discount_ended else 1}00{number}"
        discount_html = "<del>{precio_antes}</del>" if number in still_on_offer else ""
        return (
            "<article class='tile' data-sku='{id_producto}' data-price='{price}'><h2>{titulo}</h2><i>{autor}</i>"
            "<p>{metadatos}</p><strong>$ {price[0]}.00{price[3]}</strong>"
            + discount_html
            + "</article>"
        ).format(**card, price=price)

    pages = [
        page(list_id=start, html="".join(map(render_card, range(start, start + 4))))
        for start in (1, 5)
    ]
    repair = repair_snapshots(
        make_dataframe(spark, PAGE_SNAPSHOTS, pages),
        make_dataframe(spark, BRONZE, map(book, range(1, 9))),
    )

    expected_prices = [
        book(number)["precio_antes"] if number in still_on_offer else None
        for number in range(1, 9)
    ]
    assert [
        value for _, value in rows(repair.cards, "id_producto", "precio_antes")
    ] == expected_prices
    assert ("precio_antes", "strong") not in rows(repair.selectors, "field", "selector")
