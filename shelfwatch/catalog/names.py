"""Conformed author and publisher dimensions, merged incrementally with each load."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct

from shelfwatch.functions.keys import member_key
from shelfwatch.operators.star import NAME_KINDS
from shelfwatch.runtime import run_in_parallel
from shelfwatch.schemas import DATE, LONG, TEXT, schema
from shelfwatch.sources.versioned import VersionedTable

MEMBER_SCHEMA = schema(
    name_key=TEXT,
    member_id=LONG,
    name=TEXT,
    first_seen=DATE,
    last_seen=DATE,
    first_card=schema(run_id=TEXT, list_id=LONG, ranking=LONG),
)


class NameDimensions:
    """Author and publisher dimensions stored under `root`, with the same surrogate keys as Gold.

    Each member stores the spelling from its earliest card and a reference to that card. Merges are
    therefore idempotent, and loads may overlap or arrive out of order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {
            kind: VersionedTable(spark, f"{root}/{kind}", MEMBER_SCHEMA)
            for kind in NAME_KINDS
        }

    def merge(self, silver: DataFrame) -> dict[str, str]:
        """Upsert members from a Silver load and return the path of each dimension's new version."""
        return run_in_parallel(
            self.spark,
            {kind: partial(self._merge_kind, silver, kind) for kind in NAME_KINDS},
        )

    def read(self) -> DataFrame:
        """Return the union of both dimensions, with `kind` as the discriminator column."""
        dimensions = (
            table.read().select(lit(kind).alias("kind"), "*")
            for kind, table in self.tables.items()
        )
        return reduce(DataFrame.unionByName, dimensions).drop("first_card")

    def _merge_kind(self, silver: DataFrame, kind: str) -> str:
        updates = silver.filter(col(kind).isNotNull()).select(
            lower(kind).alias("name_key"),
            col(kind).alias("name"),
            col("fecha_ingesta").alias("first_seen"),
            col("fecha_ingesta").alias("last_seen"),
            struct("run_id", "list_id", "ranking").alias("first_card"),
        )
        table = self.tables[kind]
        members = (
            updates.unionByName(table.read().drop("member_id"))
            .groupBy("name_key")
            .agg(
                F.min(struct("first_card", "name")).alias("earliest"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        return table.publish(
            members.select("*", "earliest.*", member_key("name_key").alias("member_id"))
        )
