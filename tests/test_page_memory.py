"""Check that Python memory use during parsing does not grow with the page count, using synthetic pages."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, inline, lit, repeat

from shelfwatch.functions import markup
from shelfwatch.operators import extract
from shelfwatch.schemas import LONG, schema

MEGABYTE = 2**20


def make_large_pages(spark, count):
    html = concat(col("id").cast("string"), repeat(lit("x"), MEGABYTE // 4))
    return spark.range(count, numPartitions=1).select(html.alias("html"))


def test_pages_are_sent_to_python_in_small_arrow_batches(spark):
    def get_batch_bytes(html: pa.Array) -> pa.Array:
        return pa.array([html.nbytes] * len(html))

    pages = extract.prepare_for_parsing(
        make_large_pages(spark.newSession(), 100)
    ).repartition(1)
    assert (
        pages.agg(F.max(arrow_udf(get_batch_bytes, LONG)("html"))).first()[0]
        < 5 * MEGABYTE
    )


def test_page_udf_limits_live_objects_for_large_batch(spark):
    class TrackedInt(int):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    def parse_page(page):
        TrackedInt.alive += 1
        return [(TrackedInt(TrackedInt.alive),)]

    live_counts = extract.make_page_udf(parse_page, schema(alive=LONG))(col("html"))
    counts = [
        row.alive
        for row in make_large_pages(spark.newSession(), 100)
        .select(inline(live_counts))
        .collect()
    ]
    assert len(counts) == 100 and max(counts) <= 5


def test_tag_cache_stays_bounded_with_long_scripts():
    for i in range(40):
        page = markup.Page(f"<script>{i}{'x' * MEGABYTE}</script><p>text</p>")
        assert [page.text(element) for element in page.find("p")] == ["text"]
    assert sum(map(len, markup._TAG_CACHE)) < 6 * MEGABYTE
