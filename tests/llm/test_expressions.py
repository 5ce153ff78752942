"""Test the column expressions for long texts and arrays against Python slicing and dict lookups."""

import random

from pyspark.sql.functions import col, lit, transform

from shelfwatch.llm.expressions import lookup_sorted, with_excerpts


def test_excerpts_match_slices_across_chunk_boundaries(spark):
    rng = random.Random(0)
    boundaries = [0, 1, 255, 256, 257, 511, 512, 900, 5000]
    texts = ["".join(rng.choices("a é\n\r\x00\u2028😀", k=size)) for size in boundaries]
    ranges = [
        [start, end] for start in boundaries for end in boundaries if start <= end
    ]
    excerpts = with_excerpts(
        col("text"),
        lambda excerpt: transform("ranges", lambda span: excerpt(span[0], span[1])),
    )
    df = spark.createDataFrame(
        [(text, ranges) for text in texts], "text string, ranges array<array<int>>"
    )
    expected = {text: [text[start:end] for start, end in ranges] for text in texts}
    assert dict(df.select("text", excerpts).collect()) == expected


def test_binary_search_finds_exactly_the_existing_keys(spark):
    keys = [f"{n:02}" for n in range(40)]
    mappings = [
        {key: f"of {key}" for key in keys[1 : 2 * size : 2]} for size in range(20)
    ]
    records = [(list(entries.items()),) for entries in mappings] + [(None,)]
    df = spark.createDataFrame(
        records, "entries array<struct<key: string, value: string>>"
    )
    actual = df.select(
        transform(lit(keys), lambda key: lookup_sorted(col("entries"), key))
    ).collect()
    assert [row[0] for row in actual] == [
        [entries.get(key) for key in keys] for entries in [*mappings, {}]
    ]
