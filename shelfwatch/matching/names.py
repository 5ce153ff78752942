"""Match author and publisher name variants that Gold treats as distinct because it only normalizes case."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from shelfwatch.functions.text import folded, normalize_text
from shelfwatch.operators.components import with_component
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.operators.star import NAME_KINDS
from shelfwatch.runtime import checkpoint_to_storage


def find_spelling_variants(silver: DataFrame) -> DataFrame:
    """Return spellings that differ only in case, accents, spacing or punctuation, with their preferred spelling."""
    spellings = checkpoint_to_storage(
        silver.unpivot("id_producto", list(NAME_KINDS), "kind", "spelling")
        .groupBy("kind", "spelling")
        .agg(count_distinct("id_producto").alias("products"))
        .withColumn("folded", folded("spelling"))
    )
    variant_groups = (
        spellings.filter("folded <> ''")
        .groupBy("kind", "folded")
        .agg(
            _most_frequent_name("spelling").alias("preferred"),
            count("*").alias("spellings"),
        )
        .filter("spellings > 1")
    )
    variants = spellings.join(prepare_for_skew_join(variant_groups), ["kind", "folded"])
    return variants.select("kind", "spelling", "folded", "products", "preferred")


def cluster_author_aliases(silver: DataFrame) -> DataFrame:
    """Group author names into connected components, linking any that appeared on the same product."""
    product_authors = silver.select("id_producto", "autor").distinct()
    normalized_authors = checkpoint_to_storage(
        product_authors.select(
            "id_producto", normalize_text("autor").alias("name")
        ).distinct()
    )
    valid_authors = normalized_authors.filter("name <> ''")
    name_counts = valid_authors.groupBy("name").agg(count("*").alias("products"))
    clustered_names = with_component(
        name_counts, valid_authors, node="name", tie="id_producto"
    )
    clusters = clustered_names.groupBy("component").agg(
        _most_frequent_name("name").alias("canonical_name"), count("*").alias("aliases")
    )
    return clustered_names.join(prepare_for_skew_join(clusters), "component").drop(
        "component"
    )


def _most_frequent_name(name_col: str) -> Column:
    """Return an aggregate for the name with the most `products`. Ties go to the name that sorts first."""
    return F.min(struct(-col("products"), name_col))[name_col]
