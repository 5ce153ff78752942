"""Report each snapshot's processing status based on the contents of the lake's tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from shelfwatch.schemas import SNAPSHOT_KEY
from shelfwatch.sources.lake import Lake


def snapshot_inventory(pages: DataFrame, lake: Lake) -> DataFrame:
    """Return the outcome, stored attempt and per-table row counts for each fetched snapshot."""
    tables = {
        "bronze_rows": lake.bronze,
        "silver_rows": lake.silver,
        "editorial_rows": lake.gold["dim_editorial"],
        "autor_rows": lake.gold["dim_autor"],
        "libro_rows": lake.gold["dim_libro"],
        "fact_rows": lake.gold["fact_ranking"],
    }
    partitions = lake.folders_of(pages)
    tagged_rows = pages.select(*SNAPSHOT_KEY, lit("fetched").alias("place"))
    for name, table in tables.items():
        attempt = col("attempt") if table is lake.bronze else lit(None).cast("int")
        stored_rows = table.read(partitions).select(
            *SNAPSHOT_KEY, lit(name).alias("place"), attempt.alias("attempt")
        )
        tagged_rows = tagged_rows.unionByName(stored_rows, allowMissingColumns=True)

    counts = tagged_rows.groupBy(SNAPSHOT_KEY).agg(
        F.max("attempt").alias("attempt"),
        *(count_if(col("place") == name).alias(name) for name in ("fetched", *tables)),
    )
    outcome = (
        when(col("bronze_rows") == 0, "failed_bronze")
        .when(col("silver_rows") == 0, "failed_silver")
        .when(least(*tables) == 0, "unfinished")
        .otherwise("done")
    )
    return counts.filter(col("fetched") > 0).select(
        *SNAPSHOT_KEY, outcome.alias("outcome"), "attempt", *tables
    )
