"""Summary statistics over all Silver cards: distinct counts, price quantiles and frequent names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from shelfwatch.functions.text import normalize_text
from shelfwatch.operators.cards import deduplicate_cards
from shelfwatch.operators.charts import with_list_labels
from shelfwatch.operators.star import NAME_KINDS
from shelfwatch.runtime import checkpoint_to_storage
from shelfwatch.schemas import BINARY, DATE, TEXT, schema
from shelfwatch.sources.partitioned import PartitionedTable

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
SKETCHES = schema(store=TEXT, fecha_ingesta=DATE, books=BINARY, authors=BINARY)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


class DistinctCountSketches:
    """Persisted HyperLogLog sketches of books and authors per store and day, mergeable over any period."""

    def __init__(self, spark: SparkSession, path: str):
        partition_exprs = {"month": date_format("fecha_ingesta", "yyyy-MM")}
        self.table = PartitionedTable(
            spark, path, SKETCHES, partition_exprs, ["fecha_ingesta"]
        )

    def store_days(self, silver: DataFrame, lists: DataFrame) -> None:
        """Write sketches for the dates in `silver`, replacing any existing sketches for those dates."""
        # Hash the values first, because HLL sketches ignore empty strings.
        sketches = (
            with_list_labels(silver, lists, "store")
            .groupBy("store", "fecha_ingesta")
            .agg(
                hll_sketch_agg(xxhash64("id_producto"), SKETCH_BITS).alias("books"),
                hll_sketch_agg(xxhash64(normalize_text("autor")), SKETCH_BITS).alias(
                    "authors"
                ),
            )
        )
        self.table.replace(sketches, silver.select("fecha_ingesta").distinct())

    def estimates(self) -> DataFrame:
        """Estimate each store's distinct books and authors per day, per month and overall, using only the sketches."""
        periods = array(col("fecha_ingesta").cast("string"), "month", lit("all"))
        return (
            self.table.read()
            .withColumn("period", explode(periods))
            .groupBy("store", "period")
            .agg(
                *(
                    hll_sketch_estimate(hll_union_agg(name)).alias(name)
                    for name in ("books", "authors")
                )
            )
        )


def price_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate each publisher's p10, p50 and p90 sale price, using bounded memory regardless of group size."""
    cards = deduplicate_cards(
        silver.filter("precio_final > 0"), "editorial", "precio_final"
    )
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "precio_final", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        cards.groupBy(coalesce(normalize_text("editorial"), lit("")).alias("publisher"))
        .agg(count("*").alias("cards"), quantiles.alias("prices"))
        .select(
            "publisher",
            "cards",
            *(col("prices")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def frequent_names(silver: DataFrame, min_per_mille: int = 5) -> DataFrame:
    """Find authors and publishers that appear on at least `min_per_mille` of every 1,000 cards.

    Deduplicating cards is the expensive step. Counting raw names afterwards is cheap, so exact counts are used.
    """
    raw_names = deduplicate_cards(silver, *NAME_KINDS).unpivot(
        [], list(NAME_KINDS), "kind", "name"
    )
    raw_name_counts = checkpoint_to_storage(raw_names.groupBy("kind", "name").count())
    total_cards = (
        raw_name_counts.filter(col("kind") == NAME_KINDS[0])
        .agg(F.sum("count"))
        .scalar()
    )
    return (
        raw_name_counts.groupBy("kind", normalize_text("name").alias("name"))
        .agg(F.sum("count").alias("cards"))
        .filter(
            (col("name") != "") & (col("cards") * 1000 >= total_cards * min_per_mille)
        )
    )
