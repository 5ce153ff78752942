"""Match related books, and compare lists by the books they share."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from shelfwatch.functions.text import folded, normalize_text
from shelfwatch.operators.charts import chart_rows
from shelfwatch.operators.components import with_component
from shelfwatch.operators.cooccurrence import find_top_cooccurrences
from shelfwatch.operators.similarity import similar_sets, find_similar_texts
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import checkpoint_to_storage
from shelfwatch.schemas import CHART_KEY


def cluster_works(silver: DataFrame) -> DataFrame:
    """Group products into connected components, linking any that ever shared a normalized title and author."""
    title_authors = silver.select("id_producto", "titulo", "autor").distinct()
    signature = struct(folded("titulo").alias("title"), folded("autor").alias("author"))
    signatures = checkpoint_to_storage(
        title_authors.select("id_producto", signature.alias("signature"))
    )
    valid_signatures = signatures.filter(
        "signature.title <> '' AND signature.author <> ''"
    )
    products = with_component(
        signatures.select("id_producto").distinct(),
        valid_signatures,
        node="id_producto",
        tie="signature",
    )
    edition_counts = prepare_for_skew_join(
        products.groupBy("component").agg(count("*").alias("editions"))
    )
    return products.join(edition_counts, "component").select(
        "id_producto", col("component").alias("work_id"), "editions"
    )


def find_similar_titles(
    silver: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find near-duplicate title pairs by trigram similarity, catching typos and added edition notes."""
    titles = (
        silver.select("titulo")
        .distinct()
        .select(normalize_text("titulo").alias("text"))
        .distinct()
    )
    return find_similar_texts(titles, threshold).toDF(
        "title_a", "title_b", "similarity"
    )


def find_overlapping_lists(
    silver: DataFrame, threshold: Fraction = Fraction(2, 5)
) -> DataFrame:
    """Find pairs of lists whose all-time product sets are similar."""
    list_products = silver.select(
        col("list_id").alias("owner"), col("id_producto").alias("token")
    ).distinct()
    return similar_sets(list_products, threshold).toDF(
        "list_a", "list_b", "shared_books", "similarity"
    )


def find_co_charting_books(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """For each book, return the `top_n` books that most often appear in the same chart."""
    entries = chart_rows(silver).withColumnRenamed("id_producto", "item")
    cooccurrences = find_top_cooccurrences(entries, CHART_KEY, top_n)
    return cooccurrences.toDF(
        "id_producto", "place", "partner_id", "shared_charts", "overlap"
    )
