"""Daily chart fact table: one ranking per list and day, including the prices and formats that Gold omits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfwatch.operators.charts import chart_rows, with_chart_labels, ranking_block
from shelfwatch.operators.ordered import with_running_total
from shelfwatch.schemas import CHART_KEY
from shelfwatch.sources.partitioned import PartitionedTable

_OFFER_COLUMNS = (
    "estado",
    "tipo_libro",
    "precio_final",
    "porcentaje_descuento",
    "precio_antes",
)


def chart_fact(silver: DataFrame, lists: DataFrame) -> DataFrame:
    """Return every chart row with its store, category and a gap-free `position`."""
    latest_runs = (
        silver.select(*CHART_KEY, "run_id")
        .distinct()
        .groupBy(CHART_KEY)
        .agg(F.max("run_id").alias("run_id"), count("*").alias("runs_that_day"))
    )
    rows = chart_rows(
        silver,
        *_OFFER_COLUMNS,
        of=with_chart_labels(latest_runs, lists, "store", "category"),
    )
    position = (col("before") + 1).cast("int").alias("position")
    return with_running_total(
        rows, CHART_KEY, col("ranking"), ranking_block(), lit(1)
    ).select(
        *CHART_KEY,
        "id_producto",
        "run_id",
        "ranking",
        position,
        "runs_that_day",
        "store",
        "category",
        *_OFFER_COLUMNS,
    )


def publish_chart_fact(
    silver: DataFrame, lists: DataFrame, path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite the fact table's date partitions, limited to `dates` if given, and read the table back."""
    fact = chart_fact(
        (
            silver
            if dates is None
            else silver.filter(col("fecha_ingesta").isin(list(dates)))
        ),
        lists,
    )
    partition_exprs = {"fecha_ingesta": col("fecha_ingesta")}
    table = PartitionedTable(
        silver.sparkSession, path, fact.schema, partition_exprs, ["list_id", "position"]
    )
    table.overwrite(fact, [f"fecha_ingesta={day.isoformat()}" for day in dates or ()])
    return table.read().select(fact.columns)
