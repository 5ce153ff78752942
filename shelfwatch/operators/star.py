"""The Gold star schema: a ranking fact table with publisher, author and book dimensions.

Every table is built per snapshot, so batching snapshots in one job gives the same rows as processing
them separately. When several cards map to the same row, the best-ranked card is kept.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    pmod,
    posexplode,
    when,
)

from shelfwatch.functions.keys import NULL_MEMBER_KEY, member_key
from shelfwatch.functions.text import normalize_text, trimmed
from shelfwatch.operators.cards import keep_best_ranked
from shelfwatch.runtime import shuffle_partition_count
from shelfwatch.schemas import SNAPSHOT_KEY

# The Silver columns that become name dimensions.
NAME_KINDS = ("autor", "editorial")

# `arrange(rows, *key)` repartitions rows, co-locating those with the same snapshot and key. Each table preserves
# that partitioning, so a caller can get the layout it needs without a second shuffle.
Partitioner = Callable[..., DataFrame]


def _keep_partitioning(rows: DataFrame, *key: str) -> DataFrame:
    return rows


def build_name_members(
    silver: DataFrame, kind: str, arrange: Partitioner = _keep_partitioning
) -> DataFrame:
    """Return one row per snapshot and lower-cased name, with its `key` and one original spelling."""
    return keep_best_ranked(
        arrange(silver.withColumn("key", shown_key(kind)), "key"),
        [*SNAPSHOT_KEY, "key"],
        [kind],
    )


def build_name_dimension(
    silver: DataFrame, kind: str, arrange: Partitioner = _keep_partitioning
) -> DataFrame:
    """Build the author or publisher dimension. Deduplication ignores only case, and null gets its own member."""
    key = coalesce("key", lit(NULL_MEMBER_KEY))
    members = build_name_members(silver, kind, arrange)
    return members.select(
        *SNAPSHOT_KEY, key.alias(f"id_{kind}"), col(kind).alias(f"nombre_{kind}")
    )


def shown_key(kind: str) -> Column:
    """Return the dimension key for a card's lower-cased, untrimmed name."""
    return member_key(lower(kind))


def member_lookup_key(kind: str) -> Column:
    """Return a book's dimension lookup key, which is derived from the trimmed name."""
    return member_key(normalize_text(kind))


def books(
    silver: DataFrame, *columns: str, arrange: Partitioner = _keep_partitioning
) -> DataFrame:
    """Return `columns` and the dimension lookup keys of the best-ranked card per snapshot and product.

    `is_padded` flags cards where surrounding whitespace makes a lookup key differ from the card's own dimension key.
    """
    lookup_keys = {f"id_{kind}": member_lookup_key(kind) for kind in NAME_KINDS}
    is_padded = reduce(
        or_, (~col(kind).eqNullSafe(trimmed(kind)) for kind in NAME_KINDS)
    )
    cards = arrange(
        silver.withColumns({**lookup_keys, "is_padded": is_padded}), "id_producto"
    )
    return keep_best_ranked(
        cards, [*SNAPSHOT_KEY, "id_producto"], [*columns, *lookup_keys, "is_padded"]
    )


def resolve_dimension_keys(
    book_rows: DataFrame, silver: DataFrame, arrange: Partitioner = _keep_partitioning
) -> DataFrame:
    """Set the author and publisher keys from `books` to null where the snapshot has no matching dimension member.

    An unpadded name always matches the member derived from its own card, so only the few books with a
    padded name need a join. A padded name matches only if the snapshot also contains it unpadded.
    """
    member_keys = posexplode(array(*map(shown_key, NAME_KINDS))).alias("kind", "key")
    members = (
        silver.select(*SNAPSHOT_KEY, member_keys)
        .distinct()
        .withColumn("found", col("key"))
    )
    key_columns = [f"id_{kind}" for kind in NAME_KINDS]
    resolved_books = (
        book_rows.filter("is_padded")
        .select("*", posexplode(array(*key_columns)).alias("kind", "key"))
        .join(members.hint("shuffle_hash"), [*SNAPSHOT_KEY, "kind", "key"], "left")
        .groupBy(book_rows.drop(*key_columns).columns)
        .agg(
            *(
                F.max(when(col("kind") == kind_index, col("found"))).alias(key)
                for kind_index, key in enumerate(key_columns)
            )
        )
    )
    return book_rows.filter("NOT is_padded").unionByName(
        arrange(resolved_books, "id_producto")
    )


def book_columns() -> list[Column]:
    """Return the Gold book id and title columns. The id is kept as an unmodified string."""
    return [
        col("id_producto").alias("id_libro"),
        trimmed("titulo").alias("titulo_libro"),
    ]


def build_book_dimension(
    silver: DataFrame, arrange: Partitioner = _keep_partitioning
) -> DataFrame:
    """Build the book dimension, with foreign keys to the author and publisher dimensions."""
    resolved_books = resolve_dimension_keys(
        books(silver, "titulo", arrange=arrange), silver, arrange
    )
    return resolved_books.select(
        *SNAPSHOT_KEY, *book_columns(), "id_autor", "id_editorial"
    )


def build_ranking_fact(
    silver: DataFrame, arrange: Partitioner = _keep_partitioning
) -> DataFrame:
    """Build the fact table with one rank per snapshot, book and date. Dropped duplicates leave gaps in the ranking."""
    return keep_best_ranked(
        arrange(silver, "id_producto"), [*SNAPSHOT_KEY, "id_producto", "fecha_ingesta"]
    ).select(
        *SNAPSHOT_KEY,
        col("id_producto").alias("id_libro"),
        "ranking",
        col("fecha_ingesta").alias("fecha_ranking"),
    )


def build_star(
    silver: DataFrame, arrange: Partitioner = _keep_partitioning
) -> dict[str, DataFrame]:
    """Build the four Gold tables, keyed by table name."""
    return {
        "dim_editorial": build_name_dimension(silver, "editorial", arrange),
        "dim_autor": build_name_dimension(silver, "autor", arrange),
        "dim_libro": build_book_dimension(silver, arrange),
        "fact_ranking": build_ranking_fact(silver, arrange),
    }


def join_star(
    star: dict[str, DataFrame], snapshots: DataFrame | None = None
) -> DataFrame:
    """Denormalize the star schema into one row per fact, with the book's title, author and publisher.

    The dimensions repeat in every snapshot and grow with the fact table, so none is broadcast. All four tables
    are co-partitioned by snapshot (one page's cards), so the three joins need no further shuffle. If given,
    `snapshots` is co-partitioned too; it filters the result to those snapshots and adds its extra columns.
    """
    num_partitions = shuffle_partition_count(star["fact_ranking"].sparkSession)
    partition_id = pmod(F.hash(*SNAPSHOT_KEY), lit(num_partitions))

    def repartition_by_snapshot(rows: DataFrame) -> DataFrame:
        return rows.withColumn("task", partition_id).repartitionById(
            num_partitions, "task"
        )

    joined = repartition_by_snapshot(star["fact_ranking"])
    extra_columns = []
    for dimension in ("libro", *NAME_KINDS):
        joined = joined.join(
            repartition_by_snapshot(star[f"dim_{dimension}"]).hint("merge"),
            [*SNAPSHOT_KEY, f"id_{dimension}", "task"],
            "left",
        )
    if snapshots is not None:
        joined = joined.join(
            repartition_by_snapshot(snapshots).hint("shuffle_hash"),
            [*SNAPSHOT_KEY, "task"],
        )
        extra_columns = snapshots.drop(*SNAPSHOT_KEY).columns
    return joined.select(
        *SNAPSHOT_KEY,
        *extra_columns,
        "id_libro",
        "fecha_ranking",
        "ranking",
        "titulo_libro",
        "id_autor",
        "nombre_autor",
        "id_editorial",
        "nombre_editorial",
    )
