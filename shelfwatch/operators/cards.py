"""Transform validated fetches into Bronze cards, and Bronze cards into Silver cards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    shiftright,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from shelfwatch.functions import fields
from shelfwatch.functions.times import run_date_text, strict_date
from shelfwatch.schemas import CARD_KEY, SNAPSHOT_KEY


def get_latest_passing_fetches(validated_fetches: DataFrame) -> DataFrame:
    """Return each snapshot's latest passing attempt, so a later failure never overrides a success."""
    return (
        validated_fetches.filter(size("violations") == 0)
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.max("attempt").alias("attempt"), max_by("cards", "attempt").alias("cards")
        )
    )


def bronze_cards(fetches: DataFrame) -> DataFrame:
    """Explode fetches into one row per card. The ingestion date comes from the run id, not the fetch time."""
    dated_fetches = fetches.withColumn("fecha_ingesta", run_date_text(col("run_id")))
    return dated_fetches.select("*", inline("cards")).drop("cards")


def silver_cards(bronze: DataFrame) -> DataFrame:
    """Parse Bronze cards row by row. An unparseable sale price or date becomes null."""
    metadata = col("metadatos")
    return bronze.select(
        *CARD_KEY,
        "id_producto",
        "titulo",
        "autor",
        fields.publisher(metadata).alias("editorial"),
        fields.year(metadata).alias("anio"),
        fields.edition(metadata).alias("edicion"),
        fields.condition(metadata).alias("estado"),
        fields.binding(metadata).alias("tipo_libro"),
        fields.sale_price(col("precio_final")).alias("precio_final"),
        fields.discount(col("porcentaje_descuento")).alias("porcentaje_descuento"),
        fields.previous_price(col("precio_antes")).alias("precio_antes"),
        strict_date(col("fecha_ingesta")).alias("fecha_ingesta"),
    )


def deduplicate_cards(cards: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per card, with its key and `columns`.

    Rows with the same snapshot and ranking are exact duplicates, so the other columns need not be read.
    """
    return cards.select(*CARD_KEY, *columns).distinct()


def count_cards(
    cards: DataFrame, key: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count distinct cards per key, in total (`cards`) and for each condition. `key` must include the snapshot.

    Each ranking sets one bit in a bitmap, so duplicates count once and up to 64 cards are shuffled as one row.
    """
    bit_mask = expr("shiftleft(1L, cast(ranking & 63 AS INT))")
    predicates = {"cards": lit(True)} | conditions
    bitmap_words = cards.groupBy(*key, shiftright("ranking", 6)).agg(
        *(
            bit_or(when(condition, bit_mask).otherwise(0)).alias(name)
            for name, condition in predicates.items()
        )
    )
    return bitmap_words.groupBy(*key).agg(
        *(F.sum(bit_count(name)).alias(name) for name in predicates)
    )


def keep_best_ranked(
    cards: DataFrame, key: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Keep `ranking` and `columns` of the best-ranked card per key. `key` must include the snapshot."""
    if all(isinstance(cards.schema[name].dataType, NumericType) for name in columns):
        # Numeric columns allow a hash aggregate. Strings force a sort aggregate, where a single struct is cheapest.
        best_values = (min_by(name, "ranking").alias(name) for name in columns)
        return cards.groupBy(*key).agg(F.min("ranking").alias("ranking"), *best_values)
    return (
        cards.groupBy(*key)
        .agg(F.min(struct("ranking", *columns)).alias("best"))
        .select(*key, "best.*")
    )


def recency_key(*leading_columns: str) -> Column:
    """Build a sort key whose maximum is the latest card: by run, with ties going to the lowest list and ranking."""
    return struct(
        *leading_columns,
        "run_id",
        bitwise_not("list_id").alias("list"),
        bitwise_not("ranking").alias("place"),
    )
