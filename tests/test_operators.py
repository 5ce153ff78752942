"""Compare generic operators with brute-force results on hard inputs: hot keys, long chains and large groups."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, permutations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod, shiftright

from shelfwatch.matching.queries import near_duplicate_titles
from shelfwatch.operators import similarity
from shelfwatch.operators.components import with_component
from shelfwatch.operators.cooccurrence import find_top_cooccurrences
from shelfwatch.operators.ordered import (
    compute_medians,
    with_previous,
    with_running_min,
    with_running_total,
)
from shelfwatch.operators.pagerank import pagerank
from shelfwatch.reports.queries import book_strength_scores
from tests.builders import read_records
from tests.compare import assert_same_rows, rows, sql_rows
from tests.costs import count_shuffled_rows


def exact_pagerank(nodes, edges):
    index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[index[target], index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return dict(zip(nodes, scores))


def similar_pairs(sets, threshold):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return {
        (a, b): (overlap, overlap / union_size)
        for a, b, overlap in overlaps
        if Fraction(overlap, union_size := len(sets[a]) + len(sets[b]) - overlap)
        >= threshold
    }


def assert_finds_similar_texts(actual, texts):
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    expected = {
        (*pair, score)
        for pair, (_, score) in similar_pairs(trigrams, Fraction(4, 5)).items()
    }
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


def test_running_aggregates_and_lag_cross_block_boundaries(spark):
    values = sorted(random.Random(1).sample(range(-200, 200), 60))
    df = spark.createDataFrame(
        [(group, value) for group in "ab" for value in values],
        "group string, value long",
    )
    value = col("value")
    block = shiftright(value, 4)

    totals_df = with_running_total(df, ["group"], value, block, F.abs(value)).filter(
        "group = 'a'"
    )
    prefix_sums = list(accumulate(map(abs, values), initial=0))
    assert rows(totals_df, "value", "before", "total") == [
        (v, before, prefix_sums[-1]) for v, before in zip(values, prefix_sums)
    ]
    lagged_df = with_previous(df, ["group"], value, block).filter("group = 'b'")
    assert rows(lagged_df, "value", "previous") == list(zip(values, [None, *values]))
    scored_df = df.withColumn("score", pmod(value * 37, lit(101)))
    running_min_df = with_running_min(
        scored_df, ["group"], value, block, "score"
    ).filter("group = 'a'")
    assert rows(running_min_df, "value", "lowest") == list(
        zip(values, accumulate((v * 37 % 101 for v in values), min))
    )


def test_medians_are_exact(spark):
    rng = random.Random(2)
    choices = [-(2**31), -1, 0, 1, 65_535, 65_536, 10**6, 2**31 - 2, 2**31 - 1]
    groups = {group: rng.choices(choices, k=rng.randint(1, 8)) for group in range(200)}
    counts = [
        (group, *value_count)
        for group, values in groups.items()
        for value_count in Counter(values).items()
    ]
    medians_df = compute_medians(
        spark.createDataFrame(counts, "group int, value int, n long"),
        ["group"],
        "value",
        "n",
    )
    assert dict(medians_df.collect()) == {
        group: median(values) for group, values in groups.items()
    }


def test_connected_components_handle_long_chain_and_hot_key(spark):
    chain = random.Random(3).sample(range(20_000), 20_000)
    hot_key_nodes = range(30_000, 40_000)
    links = [
        (node, f"link {n}") for n in range(len(chain)) for node in chain[n : n + 2]
    ]
    links += [(node, "hot") for node in hot_key_nodes]
    nodes_df = spark.createDataFrame(
        [(node,) for node in [*chain, -1, *hot_key_nodes]], "node int"
    )
    components_df = with_component(
        nodes_df, spark.createDataFrame(links, "node int, tie string"), "node", "tie"
    )
    assert dict(components_df.collect()) == dict.fromkeys(chain, 0) | {
        -1: -1
    } | dict.fromkeys(hot_key_nodes, 30_000)


def test_pagerank_is_within_tolerance_with_hub_and_chain_ending_in_cycle(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfwatch.operators.pagerank.HUB_EDGES", 10)
    edges = (
        [(n, n + 1, 1) for n in range(40)]
        + [(40, 39, 1)]
        + [(n, 99, n) for n in range(41, 98)]
    )
    edges += [(41, n, 1) for n in range(50, 70)]
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    scores = pagerank(spark.range(100).toDF("node"), edges_df)
    assert dict(scores.collect()) == pytest.approx(
        exact_pagerank(range(100), edges), rel=1e-3
    )


def test_book_strength_matches_exact_pagerank(spark, data_dir):
    previous_book_sql = (
        "lag(id_producto) OVER (PARTITION BY list_id, fecha_ingesta ORDER BY ranking)"
    )
    chart_rows = sql_rows(
        data_dir, f"SELECT id_producto, {previous_book_sql}, 1 FROM " + "{{chart_rows}}"
    )
    edges = [edge for edge in chart_rows if edge[1] is not None]
    expected = exact_pagerank(sorted({row[0] for row in chart_rows}), edges)
    in_degrees = Counter(edge[1] for edge in edges)

    actual = book_strength_scores(spark, data_dir).collect()
    assert {row.id_producto: row.score for row in actual} == pytest.approx(
        expected, rel=1e-3
    )
    assert_same_rows(
        (row[:2] for row in actual), ((book, in_degrees[book]) for book in expected)
    )
    assert np.mean([row.score for row in actual]) == pytest.approx(1)


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(1)], ids=str)
def test_similar_sets_are_exact_with_hot_tokens_and_tiles(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "SETS_PER_TILE", 7)
    rng = random.Random(4)
    sets = {
        set_id: {0, *(int(rng.paretovariate(0.6)) for _ in range(rng.randint(0, 12)))}
        for set_id in range(150)
    }
    tokens_df = spark.createDataFrame(
        [(set_id, token) for set_id in sets for token in sets[set_id]],
        "owner int, token long",
    )
    expected = [
        (*pair, *scores) for pair, scores in similar_pairs(sets, threshold).items()
    ]
    assert_same_rows(similarity.similar_sets(tokens_df, threshold).collect(), expected)


def test_finds_similar_texts_with_long_common_prefix(spark):
    rng = random.Random(5)
    suffixes = [
        "".join(rng.choices("abcdefghijklmnñ\U0001f4da", k=14)) for _ in range(120)
    ]
    texts = [
        f"gran colección ilustrada de clásicos: {suffix}{punctuation}"
        for suffix in suffixes
        for punctuation in ("", "!")
    ]
    texts += ["", "ab", "aaa", "aaaa"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert_finds_similar_texts(
        rows(similarity.find_similar_texts(df, Fraction(4, 5))), texts
    )


def test_rejects_threshold_too_low_for_lsh_bands(spark):
    with pytest.raises(ValueError, match="below 4/5"):
        similarity.find_similar_texts(
            spark.createDataFrame([], "text string"), Fraction(1, 2)
        )


def test_near_duplicate_titles(spark, medium_dir):
    titles = {
        card["titulo"].strip().lower()
        for card in read_records(medium_dir, "silver_cards")
    }
    assert_finds_similar_texts(rows(near_duplicate_titles(spark, medium_dir)), titles)


def test_cooccurrences_are_exact_with_hot_item_large_basket_and_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfwatch.operators.cooccurrence.MEETINGS_PER_TILE", 100)
    rng = random.Random(6)
    baskets = [
        {"hot", *(f"i{rng.randrange(60)}" for _ in range(4))} for _ in range(150)
    ]
    baskets += [{f"i{item_id}" for item_id in range(300)}, {"alone"}]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in item_counts:
        top_items = sorted(
            (-pair_counts[item, other], other)
            for other in item_counts
            if pair_counts[item, other]
        )[:3]
        for rank, (_, other) in enumerate(top_items, 1):
            overlap = pair_counts[item, other]
            expected.append(
                (
                    item,
                    rank,
                    other,
                    overlap,
                    overlap / (item_counts[item] + item_counts[other] - overlap),
                )
            )

    entries = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(entries, "basket int, item string")
    assert_same_rows(find_top_cooccurrences(df, ["basket"], 3).collect(), expected)


def test_basket_too_large_for_pair_expansion_is_counted_by_equivalence_class(spark):
    df = spark.range(300_000).select(
        lit(1).alias("basket"), format_string("%06d", "id").alias("item")
    )
    counts_df = (
        find_top_cooccurrences(df, ["basket"], 2).groupBy("place", "companion").count()
    )
    assert rows(counts_df) == [
        (1, "000000", 299_999),
        (1, "000001", 1),
        (2, "000001", 299_998),
        (2, "000002", 2),
    ]


def test_more_tiles_do_not_multiply_shuffled_rows_for_small_baskets(spark, monkeypatch):
    rng = random.Random(8)
    entries = [
        (basket_id, f"i{item}")
        for basket_id in range(200)
        for item in rng.sample(range(400), 30)
    ]
    df = spark.createDataFrame(entries, "basket int, item string")
    results = []

    def measure_shuffle(pairs_per_tile):
        monkeypatch.setattr(
            "shelfwatch.operators.cooccurrence.MEETINGS_PER_TILE", pairs_per_tile
        )
        return count_shuffled_rows(
            spark,
            lambda: results.append(rows(find_top_cooccurrences(df, ["basket"], 3))),
        )

    assert measure_shuffle(2_000) < 1.2 * measure_shuffle(200_000)
    assert results[0] == results[1]
