"""Exactly-once sinks for streaming queries.

Spark may replay a micro-batch after a failure. Each batch is published with its batch ID as the snapshot
version, so writes are idempotent. Batch IDs are only meaningful within one checkpoint, so a destination
rejects writes from any other checkpoint.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from routemark.errors import ForeignCheckpointError
from routemark.operators.bloom import split_by_keys
from routemark.operators.merging import latest_rows
from routemark.session import scratch_space, session_settings
from routemark.sources.snapshots import (
    Snapshots,
    read_json_file,
    get_folder_size,
    write_json_file,
)

COMPACT_EVERY = 50

# Deliveries can arrive weeks late and must still count, so no watermark bounds the state. Store it on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Target:
    """A stream's output directory and checkpoint location, which must always be used together.

    With a trigger ``interval`` such as ``"1 minute"``, the stream keeps running. Without one, it processes the
    available data and stops, which suits scheduled jobs.
    """

    destination: str
    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run ``write_batch`` on every micro-batch. Use RocksDB unless the session configures another state store."""
        spark = stream_df.sparkSession
        self._require_own_destination(spark)

        def claim_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._require_own_destination(spark):
                write_json_file(spark, self._owner_file, self._stream_identity(spark))
            with scratch_space(spark):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(claim_and_write_batch)
            .trigger(**trigger)
        )
        with _start_lock:
            defaults = {
                name: value
                for name, value in _STATE_STORE_SETTINGS.items()
                if spark.conf.get(name, None) is None
            }
            with session_settings(spark, defaults):
                return writer.start(checkpointLocation=self.checkpoint)

    @property
    def _owner_file(self) -> str:
        return f"{self.destination}/_stream.json"

    def _stream_identity(self, spark: SparkSession) -> dict | None:
        """Read the checkpoint metadata, where Spark stores the query ID."""
        return read_json_file(spark, f"{self.checkpoint}/metadata")

    def _require_own_destination(self, spark: SparkSession) -> bool:
        """Return whether this stream has claimed the destination. Raise if another stream owns it."""
        owner = read_json_file(spark, self._owner_file)
        if owner is not None and owner != self._stream_identity(spark):
            raise ForeignCheckpointError(
                f"{self.destination} belongs to another checkpoint than {self.checkpoint}"
            )
        return owner is not None


def append_batch(table: Snapshots, batch_df: DataFrame, batch_id: int) -> None:
    """Idempotently append a batch to a table that is read with ``read_all``."""
    if table.path_of(batch_id):
        # A replayed batch must still be fully evaluated, or its upstream state is not committed.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.publish(batch_df, batch_id)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``order`` per ``key`` (by default, the latest write).

    An upsert writes only the incoming rows, so its cost scales with batch size rather than table size. Every
    ``compact_every`` batches, the changes are compacted into a *run*, along with the newest runs that are no larger
    than all the data after them. This keeps write amplification logarithmic. Reads merge newer rows into the
    oldest run, the *base*, shuffling only the base rows whose keys were updated.
    """

    snapshots: Snapshots
    schema: StructType
    key: Sequence[str]
    order: str = "batch_id"
    compact_every: int = COMPACT_EVERY

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = batch_df.select(
            *self.schema.fieldNames(), lit(batch_id).cast("long").alias("batch_id")
        )
        append_batch(self.snapshots / "changes", changes_df, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(batch_id)

    def read(self) -> DataFrame:
        runs, change_paths = self._parts()
        return self._merged(list(runs.values()), change_paths).drop("batch_id")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return (self.snapshots / "changes").read(self.schema, batch_id)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        return latest_rows(df, self.key, self.order)

    def _runs_from(self, first_batch: int) -> Snapshots:
        """Return the runs that start at ``first_batch``, each versioned by its last batch ID."""
        return self.snapshots / (
            f"merged-from-{first_batch}" if first_batch else "merged"
        )

    def _parts(self) -> tuple[dict[int, str], list[str]]:
        """Return the active run paths keyed by first batch ID, and the paths of later, uncompacted batches."""
        runs, first_batch = {}, 0
        while versions := self._runs_from(first_batch).versions():
            runs[first_batch], first_batch = versions[max(versions)], max(versions) + 1
        return runs, list(
            (self.snapshots / "changes").versions_from(first_batch).values()
        )

    def _compact(self, batch_id: int) -> None:
        spark, (runs, change_paths) = self.snapshots.spark, self._parts()
        first_batch = batch_id + 1 - len(change_paths)
        runs_to_merge = []
        n_bytes = sum(get_folder_size(spark, path) for path in change_paths)
        for run_start, path in reversed(runs.items()):
            if (run_bytes := get_folder_size(spark, path)) > n_bytes:
                break
            first_batch = run_start
            runs_to_merge = [path, *runs_to_merge]
            n_bytes = n_bytes + run_bytes
        if change_paths:
            self._runs_from(first_batch).publish(
                self._merged(runs_to_merge, change_paths), batch_id
            )

    def _merged(self, run_paths: list[str], change_paths: list[str]) -> DataFrame:
        reader = self.snapshots.spark.read.schema(
            StructType([*self.schema, StructField("batch_id", LongType())])
        )
        base_df = reader.parquet(*run_paths[:1])
        updates_df = reader.parquet(*run_paths[1:], *change_paths)
        affected_df, unchanged_df = split_by_keys(base_df, updates_df, self.key)
        return unchanged_df.unionByName(
            self._one_per_key(affected_df.union(updates_df))
        )


class RunningTotals(KeyedTable):
    """A ``KeyedTable`` whose upserts increment the stored counts."""

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        return df.groupBy(*self.key).agg(*totals, F.max("batch_id").alias("batch_id"))
