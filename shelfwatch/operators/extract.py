"""Extract ranked records from an HTML column using caller-supplied selectors.

Pages are parsed in the tasks that scan them, so their bodies need no shuffle. Only the much smaller
records are passed downstream.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from shelfwatch.functions.markup import Page
from shelfwatch.runtime import limit_arrow_batch_size, repartition_if_small
from shelfwatch.schemas import LONG, TEXT, schema

CHARACTERS_PER_CHUNK = 2**20


class Selector(NamedTuple):
    """The location of a value, written as `tag.class@attribute`. Each part is optional.

    Selects the record's first matching descendant, or the record element itself if there is no tag.
    Without an attribute, the value is the element's text.
    """

    tag: str
    class_token: str
    attribute: str

    @classmethod
    def of(cls, expression: str) -> "Selector":
        """Parse a selector expression. Only the class token is case-sensitive."""
        element, _, attribute = expression.partition("@")
        tag, _, class_token = element.partition(".")
        return cls(tag.lower(), class_token, attribute.lower())


class Layout(NamedTuple):
    """The selector for a page's records, and one selector for each of their fields."""

    record: str
    fields: Mapping[str, str]


# The markup of a product card on the stores' bestseller pages.
CARD_LAYOUT = Layout(
    record="div.box-producto",
    fields={
        "id_producto": "@data-id_producto",
        "titulo": "h3.nombre",
        "autor": "div.autor",
        "metadatos": "div.metas",
        "porcentaje_descuento": "div.descuento-v2",
        "precio_final": "@data-precio",
        "precio_antes": "del",
    },
)

LIST_ITEM_LAYOUT = Layout(
    record="li", fields={"item_text": "", "link_text": "a", "href": "a@href"}
)


def make_page_udf(
    parse_page: Callable[..., list[tuple]], item_schema: StructType
) -> Callable[..., Column]:
    """Wrap `parse_page(page, *args)` in an Arrow UDF that takes the HTML column and those arguments.

    The UDF returns an array of `item_schema` structs, empty for null HTML. Only one chunk of a batch is held as
    Python objects at a time, and duplicate rows within a chunk are parsed once.
    """
    result_type = ArrayType(item_schema)
    arrow_type = to_arrow_type(result_type)

    def parse_chunk(rows: list[tuple]) -> pa.Array:
        row_to_index: dict[tuple, int] = {}
        indices = [row_to_index.setdefault(row, len(row_to_index)) for row in rows]
        results = [
            parse_page(Page(html), *args) if html else []
            for html, *args in row_to_index
        ]
        return pa.array(results, arrow_type).take(pa.array(indices, pa.int32()))

    def read_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([parse_chunk(rows) for rows in _iter_chunks(columns)])

    # The UDF is deterministic. The flag only stops Spark from duplicating the expensive call in pushed-down filters.
    return arrow_udf(read_batch, result_type).asNondeterministic()


def _iter_chunks(columns: Sequence[pa.Array]) -> Iterator[list[tuple]]:
    """Split a batch into chunks of rows by the size of the HTML in its first column. The last chunk may be empty."""
    rows, num_chars = [], 0
    for values in zip(*columns):
        rows.append(tuple(value.as_py() for value in values))
        num_chars += len(rows[-1][0] or "")
        if num_chars >= CHARACTERS_PER_CHUNK:
            yield rows
            rows, num_chars = [], 0
    yield rows


def prepare_for_parsing(pages: DataFrame) -> DataFrame:
    """Prepare pages for a page UDF: limit the Arrow batch size and repartition small inputs to use every core."""
    return repartition_if_small(limit_arrow_batch_size(pages))


def extract_field_values(
    page: Page, records: Sequence[int], selector: Selector
) -> list[str | None]:
    """Extract one field from each record: None if it is missing, '' if it is empty."""
    elements = records
    if selector.tag:
        matches = [*page.find(selector.tag, selector.class_token), len(page.ends)]
        next_matches = (matches[bisect_right(matches, record)] for record in records)
        elements = [
            e if e < page.ends[record] else None
            for e, record in zip(next_matches, records)
        ]
    if selector.attribute:
        return [
            None if e is None else page.attributes(e).get(selector.attribute)
            for e in elements
        ]
    return [None if e is None else page.text(e) for e in elements]


def read_records(page: Page, record: str, fields: Iterable[str]) -> list[tuple]:
    """Read a page's records, including nested ones, numbered from 1 in document order."""
    tag, class_token, _ = Selector.of(record)
    records = page.find(tag, class_token)
    return list(
        zip(
            range(1, len(records) + 1),
            *(extract_field_values(page, records, Selector.of(f)) for f in fields)
        )
    )


def parse_records(html: Column, layout: Layout) -> Column:
    """Return a page's records as an array of structs with `ranking` and the layout's fields."""
    parse_page = partial(
        read_records, record=layout.record, fields=list(layout.fields.values())
    )
    return make_page_udf(parse_page, _record_type(layout.fields))(html)


def parse_records_with_row_selectors(
    html: Column, record: Column, fields: Column, names: Iterable[str]
) -> Column:
    """Like `parse_records`, but take the record selector and the array of field selectors from each row."""

    def parse_page(
        page: Page, record_selector: str, field_selectors: str
    ) -> list[tuple]:
        return read_records(page, record_selector, field_selectors.split(" "))

    return make_page_udf(parse_page, _record_type(names))(
        html, record, array_join(fields, " ")
    )


def _record_type(names: Iterable[str]) -> StructType:
    return schema(ranking=LONG, **dict.fromkeys(names, TEXT))


def count_classes(html: Column) -> Column:
    """Count a page's elements by tag and class token."""

    def count_elements(page: Page) -> list[tuple]:
        return [
            (tag, token, len(elements))
            for tag in page.by_tag
            for token, elements in page.by_class(tag).items()
        ]

    return make_page_udf(
        count_elements, schema(tag=TEXT, class_token=TEXT, elements=LONG)
    )(html)


def extract_records(pages: DataFrame, key: Sequence[str], layout: Layout) -> DataFrame:
    """Return one row per record in the `html` column, with the page's key, `ranking` and the layout's fields."""
    return prepare_for_parsing(pages.select(*key, "html")).select(
        *key, inline(parse_records(col("html"), layout))
    )
