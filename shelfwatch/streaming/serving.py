"""Serving tables maintained incrementally from a stream of Silver rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.operators.cards import keep_best_ranked, recency_key
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import cached, checkpoint_to_storage
from shelfwatch.schemas import BOOLEAN, DATE, INT, LONG, SNAPSHOT_KEY, TEXT, schema
from shelfwatch.sources.partitioned import PartitionedTable, sharded_table, exclude_keys
from shelfwatch.streaming.arrivals import start


class CurrentCharts:
    """The latest ranking of each list, stored under `root` in `shards` partitions keyed by list."""

    COLUMNS = schema(
        list_id=LONG,
        id_producto=TEXT,
        run_id=TEXT,
        ranking=LONG,
        titulo=TEXT,
        autor=TEXT,
        precio_final=INT,
        fecha_ingesta=DATE,
    )

    def __init__(self, spark: SparkSession, root: str, shards: int | None = None):
        self.root = root
        self.table = sharded_table(
            spark, f"{root}/charts", self.COLUMNS, "list_id", shards
        )

    def follow(
        self, silver: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that consumes Silver rows."""
        return start(
            silver.select(self.COLUMNS.names),
            self.add,
            f"{self.root}/progress",
            trigger_interval,
        )

    def add(self, silver: DataFrame) -> None:
        """Merge rows into their shards: a newer run replaces a list's rows, and the same run adds to them.

        Stale and duplicate rows are dropped first, so only shards that receive new rows are rewritten.
        """
        self.table.recover()
        updates = checkpoint_to_storage(self._current(silver))
        if self.table.is_unwritten():
            self.table.overwrite(updates)
            return
        existing = self.table.read(self.table.folders_of(updates)).select(
            self.COLUMNS.names
        )
        # On a tie, the existing row sorts first and is kept.
        combined = existing.withColumn("is_new", lit(False)).unionByName(
            updates.withColumn("is_new", lit(True))
        )
        with cached(self._current(combined, "is_new")) as merged:
            if changed_partitions := self.table.folders_of(merged.filter("is_new")):
                self.table.overwrite(self.table.within(merged, changed_partitions))

    @staticmethod
    def _current(cards: DataFrame, *tiebreak_cols: str) -> DataFrame:
        latest_runs = (
            cards.select(SNAPSHOT_KEY)
            .distinct()
            .groupBy("list_id")
            .agg(F.max("run_id").alias("run_id"))
        )
        latest_cards = cards.join(
            prepare_for_skew_join(latest_runs), SNAPSHOT_KEY, "left_semi"
        )
        value_cols = ["titulo", "autor", "precio_final", "fecha_ingesta"]
        return keep_best_ranked(
            latest_cards, [*SNAPSHOT_KEY, "id_producto"], [*tiebreak_cols, *value_cols]
        )

    def read(self) -> DataFrame:
        """Return one row per list and product in the list's latest run."""
        return self.table.read().select(self.COLUMNS.names)


class PriceRecords:
    """The all-time low and latest price of each book, published under `root`.

    Spark's state store keeps one small row per book. Each batch writes only the records that changed
    to its own partition of the change feed, `feed`, so an alerting job can read just the unprocessed batches.
    `table` holds the current records in `shards` partitions keyed by book.
    """

    COLUMNS = schema(
        id_producto=TEXT,
        low_price=INT,
        low_date=DATE,
        low_list_id=LONG,
        latest_price=INT,
        latest_run_id=TEXT,
        at_low=BOOLEAN,
    )

    def __init__(self, spark: SparkSession, root: str, shards: int | None = None):
        self.root = root
        feed_schema = schema(*self.COLUMNS, batch=LONG)
        self.feed = PartitionedTable(
            spark, f"{root}/changes", feed_schema, {"batch": col("batch")}
        )
        self.table = sharded_table(
            spark, f"{root}/prices", self.COLUMNS, "id_producto", shards
        )

    def follow(
        self, silver: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that consumes Silver rows, ignoring non-positive prices."""
        price_stats = (
            silver.filter("precio_final > 0")
            .groupBy("id_producto")
            .agg(
                F.min(struct("precio_final", "fecha_ingesta", "list_id")).alias("low"),
                F.max(struct(recency_key().alias("card"), "precio_final")).alias(
                    "latest"
                ),
            )
        )
        records = price_stats.select(
            "id_producto",
            col("low.precio_final").alias("low_price"),
            col("low.fecha_ingesta").alias("low_date"),
            col("low.list_id").alias("low_list_id"),
            col("latest.precio_final").alias("latest_price"),
            col("latest.card.run_id").alias("latest_run_id"),
            (col("latest.precio_final") == col("low.precio_final")).alias("at_low"),
        )
        return start(records, self._publish, f"{self.root}/progress", trigger_interval)

    def read(self) -> DataFrame:
        """Return the current record for each book."""
        return self.table.read().select(self.COLUMNS.names)

    def changes(self, from_batch: int = 0) -> DataFrame:
        """Return the change feed from `from_batch` onward, including the `batch` column."""
        return self.feed.read().filter(col("batch") >= from_batch)

    def _publish(self, updates: DataFrame) -> None:
        """Upsert changed records, writing the append-only feed first so a replay neither loses nor duplicates rows."""
        self.table.recover()
        with cached(updates):
            existing = self.table.read(self.table.folders_of(updates)).select(
                self.COLUMNS.names
            )
            changed = checkpoint_to_storage(exclude_keys(updates, existing))
        if partitions := self.table.folders_of(changed):
            self.feed.insert(changed, ["id_producto"])
            self.table.replace(changed, changed.select("id_producto"), partitions)
