"""Streaming jobs that detect store outages and check whether requests were fulfilled in time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    shiftright,
    struct,
    to_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.times import epoch_micros
from shelfwatch.operators.charts import with_list_labels
from shelfwatch.operators.gates import is_success
from shelfwatch.operators.ordered import with_running_min
from shelfwatch.runtime import checkpoint_to_storage
from shelfwatch.schemas import (
    BOOLEAN,
    FETCH_KEY,
    INT,
    LONG,
    SNAPSHOT_KEY,
    TEXT,
    TIME,
    schema,
)
from shelfwatch.sources.lake import run_day_partitions_with_fallback
from shelfwatch.sources.partitioned import PartitionedTable, exclude_keys
from shelfwatch.streaming.arrivals import start

FETCH_LOG = schema(list_id=LONG, run_id=TEXT, attempt=INT, fetched_at=TIME, status=INT)


class FailureWindows:
    """Fetch and failure counts per store, in one-hour windows that slide every 15 minutes.

    Fetches are deduplicated through a log that omits page bodies. Each batch recomputes only the affected days.
    """

    COLUMNS = schema(
        store=TEXT, window_start=TIME, fetches=LONG, failures=LONG, alert=BOOLEAN
    )

    def __init__(self, spark: SparkSession, root: str, lists: DataFrame):
        self.root, self.lists = root, lists
        self.log = PartitionedTable(
            spark, f"{root}/fetches", FETCH_LOG, {"date": to_date("fetched_at")}
        )
        self.table = PartitionedTable(
            spark, f"{root}/windows", self.COLUMNS, {"date": to_date("window_start")}
        )

    def follow(
        self, pages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that consumes pages."""
        return start(
            pages.select(FETCH_LOG.names),
            self.add,
            f"{self.root}/progress",
            trigger_interval,
        )

    def add(self, pages: DataFrame) -> None:
        """Log new fetches and recompute their windows. Alerts need at least two failures and a failure rate >= 50%."""
        self.log.insert(pages.select(FETCH_LOG.names).distinct(), FETCH_KEY)

        affected_windows = pages.select(_window_start())
        # A day's last windows extend past midnight, so also read the next day's partition.
        lookup_times = array("window_start", col("window_start") + timedelta(days=1))
        fetches = self.log.read(
            self.log.folders_of(
                affected_windows.select(explode(lookup_times).alias("fetched_at"))
            )
        )
        affected_days = affected_windows.select(
            to_date("window_start").alias("day")
        ).distinct()

        failures = count_if(~is_success(col("status")))
        windows = (
            with_list_labels(fetches, self.lists, "store")
            .select("store", "status", _window_start())
            .groupBy("store", "window_start")
            .agg(
                count("*").alias("fetches"),
                failures.alias("failures"),
                ((failures >= 2) & (2 * failures >= count("*"))).alias("alert"),
            )
        )
        self.table.overwrite(
            windows.join(
                affected_days, to_date("window_start") == col("day"), "left_semi"
            )
        )

    def read(self) -> DataFrame:
        """Return one row per store and non-empty window, including windows that are still open."""
        return self.table.read().select(self.COLUMNS.names)


def _window_start() -> Column:
    return window("fetched_at", "60 minutes", "15 minutes").start.alias("window_start")


class RequestFetchJoin:
    """Join each Bronze request to the first successful fetch of its snapshot within `max_wait`.

    Requests and fetches are both persisted and partitioned by run date, so either can arrive first, and
    each batch matches only the requests for its own snapshots. New requests are appended; a partition is
    rewritten only if one of its existing results changes.
    """

    COLUMNS = schema(
        request_id=LONG,
        list_id=LONG,
        run_id=TEXT,
        requested_at=TIME,
        attempt=INT,
        wait_ms=LONG,
    )
    _REQUEST = ["request_id", *SNAPSHOT_KEY, "requested_at"]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_wait: timedelta = timedelta(minutes=30),
    ):
        self.root, self.patience = root, max_wait
        self.log = PartitionedTable(
            spark, f"{root}/fetches", FETCH_LOG, run_day_partitions_with_fallback()
        )
        self.table = PartitionedTable(
            spark, f"{root}/requests", self.COLUMNS, run_day_partitions_with_fallback()
        )

    def follow(
        self, requests: DataFrame, pages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Consume both streams in a single query to avoid concurrent writes."""
        bronze_requests = requests.filter(col("stage") == "bronze").select(
            self._REQUEST
        )
        successful_fetches = pages.filter(is_success(col("status"))).select(
            FETCH_LOG.names
        )
        return start(
            bronze_requests.unionByName(successful_fetches, allowMissingColumns=True),
            self._add,
            f"{self.root}/progress",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return one row per Bronze request, including unmatched requests."""
        answered = col("attempt").isNotNull().alias("answered")
        return self.table.read().select("request_id", answered, "attempt", "wait_ms")

    def _add(self, events: DataFrame) -> None:
        partitions = self.table.folders_of(events)
        is_request = col("request_id").isNotNull()
        self.log.insert(events.filter(~is_request).distinct(), FETCH_KEY, partitions)
        self.table.recover()
        existing = self.table.read(partitions).select(self.COLUMNS.names)
        affected_snapshots = events.select(SNAPSHOT_KEY).distinct()
        existing_requests = existing.join(
            affected_snapshots, SNAPSHOT_KEY, "left_semi"
        ).select(self._REQUEST)
        requests = existing_requests.union(
            events.filter(is_request).select(self._REQUEST)
        ).distinct()
        fetches = self.log.read(partitions).join(
            affected_snapshots, SNAPSHOT_KEY, "left_semi"
        )
        changed = checkpoint_to_storage(
            exclude_keys(
                match_requests_to_fetches(requests, fetches, self.patience), existing
            )
        )
        self.table.replace(changed, changed.select("request_id", "run_id"))


def match_requests_to_fetches(
    requests: DataFrame, fetches: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Add the `attempt` and `wait_ms` of the snapshot's first fetch within `max_wait` of each request.

    This forward as-of join unions request and fetch timestamps and takes a running minimum, latest first.
    Each snapshot costs O(requests + fetches) rows instead of their product, split into buckets of about an hour.
    """
    request_events = requests.withColumn("time", epoch_micros(col("requested_at")))
    fetch_events = fetches.withColumn("time", epoch_micros(col("fetched_at")))
    timeline = (
        fetch_events.select(
            *SNAPSHOT_KEY, "time", struct("time", "attempt").alias("fetch")
        )
        .unionByName(
            request_events.select(*SNAPSHOT_KEY, "time"), allowMissingColumns=True
        )
        .groupBy(*SNAPSHOT_KEY, "time")
        .agg(F.min("fetch").alias("fetch"))
    )
    latest_first = -col("time")
    wait_micros = col("lowest.time") - col("time")
    matches = (
        with_running_min(
            timeline, SNAPSHOT_KEY, latest_first, shiftright(latest_first, 32), "fetch"
        )
        .filter(wait_micros <= max_wait // timedelta(microseconds=1))
        .select(
            *SNAPSHOT_KEY,
            "time",
            "lowest.attempt",
            floor(wait_micros / 1000).alias("wait_ms"),
        )
    )
    return request_events.join(matches, [*SNAPSHOT_KEY, "time"], "left").drop("time")
