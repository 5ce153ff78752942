"""Monitor the Silver parsers, which fall back to a default instead of failing when nothing matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    explode,
    split,
    transform,
)

from shelfwatch.functions.fields import NOT_AVAILABLE, is_recognised
from shelfwatch.functions.text import trimmed
from shelfwatch.operators.cards import count_cards, deduplicate_cards
from shelfwatch.schemas import SNAPSHOT_KEY

DEFAULTS = {
    "editorial": None,
    "anio": 0,
    "edicion": NOT_AVAILABLE,
    "estado": None,
    "tipo_libro": NOT_AVAILABLE,
    "porcentaje_descuento": 0,
    "precio_antes": 0,
}


def default_rates(silver: DataFrame) -> DataFrame:
    """Count, per day and field, the cards with the default value and the snapshots in which every card has it."""
    default_conditions = {
        name: col(name).eqNullSafe(default) for name, default in DEFAULTS.items()
    }
    snapshot_counts = count_cards(
        silver, [*SNAPSHOT_KEY, "fecha_ingesta"], **default_conditions
    )
    return (
        snapshot_counts.unpivot(
            ["fecha_ingesta", "cards"], list(DEFAULTS), "field", "defaulted"
        )
        .groupBy("fecha_ingesta", "field")
        .agg(
            F.sum("cards").alias("cards"),
            F.sum("defaulted").alias("defaulted"),
            (F.sum("defaulted") / F.sum("cards")).alias("default_share"),
            count_if(col("defaulted") == col("cards")).alias("blank_snapshots"),
        )
    )


def unrecognised_terms(bronze: DataFrame) -> DataFrame:
    """List the metadata segments after the publisher that no parser recognises."""

    def is_unrecognised(segment: Column, position: Column) -> Column:
        return (position > 0) & (segment != "") & ~is_recognised(segment)

    # A product's metadata repeats from day to day, so aggregate identical strings before splitting them.
    metadata_counts = (
        deduplicate_cards(bronze, "id_producto", "metadatos")
        .groupBy("id_producto", "metadatos")
        .count()
    )
    terms = array_distinct(
        F.filter(transform(split("metadatos", ","), trimmed), is_unrecognised)
    )
    return (
        metadata_counts.withColumn("term", explode(terms))
        .groupBy("term")
        .agg(
            F.sum("count").alias("cards"),
            count_distinct("id_producto").alias("products"),
            F.min("metadatos").alias("example"),
        )
    )
