"""Streaming table sinks with exactly-once semantics across failures and restarts."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillgauge import settings
from tillgauge.functions.sql import quoted
from tillgauge.reports import (
    Report,
    new_report,
    latest_run_number,
    list_committed_reports,
)
from tillgauge.storage import new_scratch_path, small_table

# Use RocksDB with row count tracking disabled, as it costs an extra lookup for every key written.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Holds the ID of the micro-batch that wrote each row of a keyed table.
BATCH_COLUMN = "_batch"

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's trigger interval and the directory for its checkpoint and output tables.

    Without an ``interval`` the job stops after processing all available input.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, output: str | None, interval: str | None = None
    ) -> "StreamRun":
        """Create a run that resumes from ``output``, or starts in a new shared scratch directory if unset."""
        return cls(spark, output or new_scratch_path(spark, "stream"), interval)

    def execute(self, writer: DataStreamWriter, state_on_disk: bool = False) -> None:
        """Run the streaming query from its checkpoint until it terminates.

        Set ``state_on_disk`` when state grows with the number of records. It selects RocksDB unless
        the session already configures a state store provider. The query copies the configuration
        at startup, so the session's settings are restored afterwards.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        with settings.batched_listing(self.spark):
            with _QUERY_START_LOCK, settings.defaults(
                self.spark, ROCKSDB_STATE_CONF if state_on_disk else {}
            ):
                query = writer.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def remember(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        """Compute and persist a value on the first run, and return the same value after a restart."""
        path = f"{self.folder}/{name}"
        if committed_reports := list_committed_reports(self.spark, path):
            return committed_reports[min(committed_reports)].figures(name)
        with new_report(self.spark, path) as report:
            return report.note(name, compute_fn())

    def append(
        self, stream_df: DataFrame, name: str, state_on_disk: bool = False
    ) -> DataFrame:
        """Append the stream to a Parquet table, exactly once, and return the table."""
        path = f"{self.folder}/{name}"
        self.execute(
            stream_df.writeStream.format("parquet").option("path", path), state_on_disk
        )
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def upsert(
        self,
        stream_df: DataFrame,
        name: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (BATCH_COLUMN,),
        state_on_disk: bool = False,
    ) -> DataFrame:
        """Upsert the stream's updates into a ``KeyedTable`` and return its rows."""
        table = KeyedTable(
            self.spark, f"{self.folder}/{name}", stream_df.schema, keys, newest_by
        )
        self.execute(
            stream_df.writeStream.outputMode("update").foreachBatch(table.upsert),
            state_on_disk,
        )
        return table.read()


def read_batches(
    spark: SparkSession, batches: Sequence[Report], name: str, schema: StructType | str
) -> DataFrame:
    """Read the named table from the given micro-batches into a single DataFrame."""
    if not batches:
        return small_table(spark, schema)
    return spark.read.schema(schema).parquet(*[batch.path(name) for batch in batches])


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table holding the latest row per key.

    Each micro-batch writes only the changed keys, so its cost does not grow with the table. A full
    snapshot is written every ``snapshot_every`` batches, and reads start from the latest snapshot.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = (BATCH_COLUMN,)
    snapshot_every: int = 16

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, using partial aggregation to tolerate heavily skewed keys."""
        latest_row = max_by(struct("*"), struct(*map(quoted, self.newest_by)))
        return (
            df.groupBy(*map(quoted, self.keys))
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )

    def _since_snapshot(self) -> list[Report]:
        latest_batch_id = latest_run_number(self.spark, self.folder)
        snapshot_id = latest_batch_id - latest_batch_id % self.snapshot_every
        return list(
            list_committed_reports(
                self.spark, self.folder, range(snapshot_id, latest_batch_id + 1)
            ).values()
        )

    def _rows(self, batches: Sequence[Report]) -> DataFrame:
        return read_batches(
            self.spark,
            batches,
            "rows",
            StructType(list(self.schema)).add(BATCH_COLUMN, "long"),
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. The write is idempotent, so it is safe to retry after a failure."""
        df = batch_df.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))
        if batch_id and batch_id % self.snapshot_every == 0:
            prior_batches = list_committed_reports(
                self.spark, self.folder, range(batch_id - self.snapshot_every, batch_id)
            )
            df = df.unionByName(self._rows(list(prior_batches.values())))
        report = Report.create(self.spark, self.folder, batch_id)
        report.write("rows", self._newest(df))
        report.seal()

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        batches = self._since_snapshot()
        df = self._rows(batches)
        return (self._newest(df) if len(batches) > 1 else df).drop(BATCH_COLUMN)
