"""Slow, simple reference implementation of page extraction and validation, using a tree built with html.parser."""

import re
from collections.abc import Iterator
from datetime import datetime
from html.parser import HTMLParser

from shelfwatch.schemas import BRONZE, FETCH_KEY
from tests.builders import read_records

CARD_FIELDS = [
    "id_producto",
    "titulo",
    "autor",
    "metadatos",
    "porcentaje_descuento",
    "precio_final",
    "precio_antes",
]
REQUIRED_FIELDS = ["id_producto", "titulo", "autor", "metadatos", "precio_final"]


class Element:
    def __init__(self, tag: str, attributes: list[tuple]):
        self.tag, self.children = tag, []
        self.attributes = {name: value or "" for name, value in attributes}
        self.classes = set(self.attributes.get("class", "").split())

    def descendants(self) -> Iterator["Element | str"]:
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.descendants()

    def find_all(
        self, tag: str | None = None, css_class: str | None = None
    ) -> list["Element"]:
        elements = (node for node in self.descendants() if isinstance(node, Element))
        return [
            e
            for e in elements
            if tag in (None, e.tag) and css_class in (None, *e.classes)
        ]

    def text(self) -> str:
        return "".join(
            node for node in self.descendants() if isinstance(node, str)
        ).strip()

    def text_of(self, tag: str, css_class: str | None = None) -> str | None:
        return next((element.text() for element in self.find_all(tag, css_class)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open, self.pending = [Element("", [])], ""

    def handle_data(self, data):
        self.pending += data

    def end_text(self, *_):
        text, self.pending = self.pending, ""
        if re.fullmatch(r"[ \t\n\f\r]+", text):
            text = "\n" if "\n" in text else " "
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(text)

    handle_comment = handle_decl = handle_pi = end_text

    def handle_startendtag(self, tag, attrs):
        self.end_text()
        self.open[-1].children.append(Element(tag, attrs))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in ("br", "hr", "img", "input", "link", "meta", "wbr"):
            self.open.append(self.open[-1].children[-1])

    def handle_endtag(self, tag):
        self.end_text()
        if depths := [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]:
            del self.open[depths[-1] :]


def parse_html_tree(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.end_text()
    return builder.open[0]


def reference_cards(html: str | None) -> list[dict]:
    return [
        {
            "ranking": ranking,
            "id_producto": card.attributes.get("data-id_producto"),
            "titulo": card.text_of("h3", "nombre"),
            "autor": card.text_of("div", "autor"),
            "metadatos": card.text_of("div", "metas"),
            "porcentaje_descuento": card.text_of("div", "descuento-v2"),
            "precio_final": card.attributes.get("data-precio"),
            "precio_antes": card.text_of("del"),
            "classes": card.attributes["class"],
        }
        for ranking, card in enumerate(
            parse_html_tree(html).find_all("div", "box-producto"), 1
        )
    ]


def key_of(fetch: dict) -> tuple:
    return tuple(fetch[name] for name in FETCH_KEY)


def distinct_fetches(data_dir: str) -> list[dict]:
    return sorted(
        {
            key_of(fetch): fetch for fetch in read_records(data_dir, "page_snapshots")
        }.values(),
        key=key_of,
    )


def is_answered(fetch: dict) -> bool:
    return fetch["status"] in range(200, 300)


def run_date(run_id: str) -> str | None:
    match = re.fullmatch(r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)", run_id, re.ASCII)
    try:
        return match and datetime(*map(int, match.groups())).date().isoformat()
    except ValueError:
        return None


def reference_violations(fetch: dict) -> list[tuple]:
    violations = [] if run_date(fetch["run_id"]) else [("run_id", 0, "run_id")]
    if not is_answered(fetch):
        return [*violations, ("http_status", 0, "status")]
    if not (cards := reference_cards(fetch["html"])):
        return [*violations, ("empty_page", 0, "html")]
    return violations + [
        ("required_field", c["ranking"], name)
        for c in cards
        for name in REQUIRED_FIELDS
        if c[name] is None
    ]


def reference_bronze(fetches: list[dict]) -> list[dict]:
    """Return the cards from each snapshot's highest-numbered valid attempt. Fetches must be sorted by key."""
    latest_valid = {
        (fetch["list_id"], fetch["run_id"]): fetch
        for fetch in fetches
        if not reference_violations(fetch)
    }
    return [
        fetch | card | {"fecha_ingesta": run_date(fetch["run_id"])}
        for fetch in latest_valid.values()
        for card in reference_cards(fetch["html"])
    ]


def as_bronze_rows(cards: list[dict]) -> list[tuple]:
    return [tuple(card[name] for name in BRONZE.names) for card in cards]


# SQL for the joined star schema derived from the bronze_cards table.
STAR_FROM_BRONZE = "WITH silver_cards AS ({{plans/silver_job}}) {{plans/gold_job}}"
