"""Corpus table schemas, readers and the row keys that operators use to identify rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfwatch.runtime import repartition_if_small

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, repartitioning small inputs for expensive per-row processing."""
    return repartition_if_small(
        docs.select(*dict.fromkeys(["doc_id", "text", *extra_cols]))
    )


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a join key from `doc_id` and a hash of `text` and `extra_cols`.

    Results joined back on this key match the correct row even if ids are null or duplicated.
    """
    hash_inputs = [
        expr for name in ("text", *extra_cols) for expr in (col(name), isnull(name))
    ]
    # Match the nullable fields of a persisted key. Otherwise a join would cast this key and trigger another shuffle.
    return struct("doc_id", xxhash64(*hash_inputs)).cast(
        "struct<doc_id: bigint, content: bigint>"
    )


def deduplicate_by_row_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one full `row` per `key`, breaking ties by the lowest hash of the scalar columns other than `text`."""
    scalar_cols = [
        f"`{name}`"
        for name, dtype in docs.dtypes
        if name != "text" and "<" not in dtype and dtype != "variant"
    ]
    keyed = docs.select(
        row_key(*extra_cols).alias("key"),
        xxhash64(*scalar_cols).alias("rest"),
        struct("*").alias("row"),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("rest"))
    return (
        keyed.withColumn("place", row_number).filter("place = 1").select("key", "row")
    )


def get_consistent_labels(labels: DataFrame, *label_cols: str) -> DataFrame:
    """Return one row of 0/1 `label_cols` per `doc_id`, dropping documents with missing or conflicting labels."""
    label_aggs = [
        when((F.min(name) == F.max(name)) & F.min(name).isin(0, 1), F.min(name)).alias(
            name
        )
        for name in label_cols
    ]
    return labels.groupBy("doc_id").agg(*label_aggs).dropna()


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used to evaluate the classifiers."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
