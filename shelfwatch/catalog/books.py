"""Book catalogue upserts, book attribute history (SCD Type 2) and change detection for reloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from shelfwatch.functions.text import normalize_text, trimmed
from shelfwatch.operators.cards import keep_best_ranked, recency_key
from shelfwatch.operators.charts import window_by_date
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.schemas import (
    BOOK_MASTER,
    DATE,
    INT,
    SILVER,
    SNAPSHOT_KEY,
    TEXT,
    schema,
)
from shelfwatch.sources.versioned import VersionedTable

# The `action` column records what the latest merge did to each book.
CATALOGUE_SCHEMA = schema(*BOOK_MASTER, action=TEXT)
BOOK_VERSION_SCHEMA = schema(
    id_producto=TEXT,
    version=INT,
    titulo=TEXT,
    autor=TEXT,
    editorial=TEXT,
    valid_from=DATE,
    valid_to=DATE,
)

# Maps Silver attribute columns to catalogue columns.
_ATTRIBUTE_SOURCE_COLUMNS = {
    "titulo": "titulo_libro",
    "autor": "nombre_autor",
    "editorial": "nombre_editorial",
}


def open_catalogue(
    spark: SparkSession, path: str, master: DataFrame | None = None
) -> VersionedTable:
    """Open the catalogue table, seeding it from `master` (if given) when no version exists yet."""
    table = VersionedTable(spark, path, CATALOGUE_SCHEMA)
    if master is not None and not table.current_path():
        table.publish(master.withColumn("action", lit("inserted")))
    return table


def merge_catalogue(catalogue: DataFrame, silver: DataFrame) -> DataFrame:
    """Insert new books from Silver, and update existing books' attributes where Silver is more recent."""
    updates = silver.groupBy(col("id_producto").alias("id_libro")).agg(
        F.min("fecha_ingesta").alias("first_date"),
        F.max("fecha_ingesta").alias("last_date"),
        max_by(struct(*_ATTRIBUTE_SOURCE_COLUMNS), recency_key("fecha_ingesta")).alias(
            "latest"
        ),
    )
    is_newer = expr(
        "last_date IS NOT NULL AND (last_seen IS NULL OR last_seen < last_date)"
    )
    return (
        catalogue.withColumn("is_known", lit(True))
        .join(updates, "id_libro", "full")
        .select(
            "id_libro",
            *(
                when(is_newer, trimmed(f"latest.{source_col}"))
                .otherwise(col(target_col))
                .alias(target_col)
                for source_col, target_col in _ATTRIBUTE_SOURCE_COLUMNS.items()
            ),
            least("first_seen", "first_date").alias("first_seen"),
            greatest("last_seen", "last_date").alias("last_seen"),
            when(isnull("is_known"), "inserted")
            .when(is_newer, "updated")
            .otherwise("kept")
            .alias("action"),
        )
    )


def upsert_catalogue(table: VersionedTable, silver: DataFrame) -> str:
    """Atomically upsert Silver into the catalogue table and return the new version's path."""
    return table.publish(merge_catalogue(table.read(), silver))


def book_versions(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's title, author and publisher.

    Uses the latest card per product and day, ignoring changes in case or surrounding whitespace.
    A version is valid until the next one starts, including days when the product is absent.
    """
    product_window = window_by_date("id_producto")
    daily = silver.groupBy("id_producto", "fecha_ingesta").agg(
        max_by(struct(*_ATTRIBUTE_SOURCE_COLUMNS), recency_key()).alias("shown")
    )
    normalized_attributes = array(
        *(normalize_text(f"shown.{name}") for name in _ATTRIBUTE_SOURCE_COLUMNS)
    )
    version_starts = (
        daily.withColumn("state", normalized_attributes)
        .withColumn(
            "is_start", ~col("state").eqNullSafe(lag("state").over(product_window))
        )
        .filter("is_start")
    )
    return version_starts.select(
        "id_producto",
        row_number().over(product_window).alias("version"),
        "shown.*",
        col("fecha_ingesta").alias("valid_from"),
        lead("fecha_ingesta").over(product_window).alias("valid_to"),
    )


def publish_book_versions(silver: DataFrame, path: str) -> VersionedTable:
    """Rebuild the book versions from the full Silver history, replacing the table's contents."""
    table = VersionedTable(silver.sparkSession, path, BOOK_VERSION_SCHEMA)
    table.publish(book_versions(silver))
    return table


def diff_reloaded_snapshots(existing: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return the products inserted, deleted or updated in each reloaded snapshot."""
    join_keys = [*SNAPSHOT_KEY, "id_producto"]
    value_cols = [name for name in SILVER.names if name not in join_keys]

    def prepare_diff_side(cards: DataFrame, alias: str) -> DataFrame:
        deduplicated = keep_best_ranked(
            cards, join_keys, [column for column in value_cols if column != "ranking"]
        )
        return deduplicated.select(*join_keys, struct(*value_cols).alias(alias))

    affected = existing.join(
        prepare_for_skew_join(reloads.select(SNAPSHOT_KEY).distinct()),
        SNAPSHOT_KEY,
        "left_semi",
    )
    old, new = col("old"), col("new")
    changed_cols = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in value_cols)
    )
    return (
        prepare_diff_side(affected, "old")
        .join(prepare_diff_side(reloads, "new"), join_keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *join_keys,
            when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
            .alias("change"),
            when(old.isNotNull() & new.isNotNull(), changed_cols).alias(
                "changed_columns"
            ),
            old.ranking.alias("old_ranking"),
            new.ranking.alias("new_ranking"),
            old.precio_final.alias("old_price"),
            new.precio_final.alias("new_price"),
        )
    )
