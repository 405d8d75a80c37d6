"""File stream sources, and streaming jobs that can stop and resume at any point.

A job stores its offsets and state in ``<folder>/checkpoint`` and its result alongside. Restarting
on the same folder preserves exactly-once results. Jobs use no watermark, so duplicates and late
rows are handled correctly however late they arrive. The state this requires is kept on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabreg.functions.columns import column, create_local_dataframe
from tabreg.operators.incremental import LatestRows
from tabreg.session import is_local_mode
from tabreg.sources.files import READ_OPTIONS, load_csv
from tabreg.sources.filesystem import is_file
from tabreg.sources.snapshots import SnapshotStore
from tabreg.sources.storage import cached

BYTES_PER_BATCH = 256 * 2**30
RESULT = "result"

_STATE_STORE = "spark.sql.streaming.stateStore"
_MIN_STATE_PARTITIONS = 200


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    source_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving files at ``path`` as a stream.

    Each micro-batch is limited to ``files_per_batch`` files if set, otherwise to ``BYTES_PER_BATCH``.
    """
    trigger_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    if is_file(spark, path):
        # Spark's file source only accepts folders and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    options = {**READ_OPTIONS.get(source_format.lower(), {}), **trigger_limit}
    reader = spark.readStream.format(source_format).options(**options)
    if source_format.lower() == "csv":
        return load_csv(reader, path, schema, options)
    return reader.load(path, schema=schema)


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings with one partition per core. The count can't change later, so clusters get headroom."""
    min_partitions = 1 if is_local_mode(spark) else _MIN_STATE_PARTITIONS
    return {
        f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(
            max(min_partitions, spark.sparkContext.defaultParallelism)
        ),
    }


@contextmanager
def _use_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys that the session hasn't set."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@dataclass(frozen=True)
class Destination:
    """A streaming job's checkpoint and output folder, and its trigger interval.

    With an ``interval`` such as ``'1 minute'``, the job runs until stopped. Without one, it
    processes all available data and terminates.
    """

    folder: str
    interval: str | None = None

    def append(self, stream: DataFrame) -> StreamJob:
        """Append each row of a stream to a Parquet table exactly once."""
        table_path = f"{self.folder}/table"
        query = self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", table_path),
        )
        return StreamJob(
            query,
            lambda: stream.sparkSession.read.schema(stream.schema).parquet(table_path),
        )

    def publish(
        self,
        agg_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamJob:
        """After each batch, replace the result with ``transform`` applied to the complete streaming aggregate."""

        def replace_result(
            store: SnapshotStore, batch_df: DataFrame, batch_id: int
        ) -> None:
            # A partition commits its state only once fully consumed, and a join in ``transform`` may skip it.
            with cached(batch_df):
                batch_df.count()
                store.replace(RESULT, transform(batch_df))

        initial_df = transform(
            create_local_dataframe(agg_df.sparkSession, [], agg_df.schema.toDDL())
        )
        return self.for_each_batch(agg_df, "complete", replace_result, initial_df)

    def upsert(self, agg_df: DataFrame, keys: Sequence[str]) -> StreamJob:
        """After each batch, upsert only the changed groups of a streaming aggregate."""
        spark = agg_df.sparkSession
        table = LatestRows(spark, f"{self.folder}/groups", "key", ["batch_id"])

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            key = F.struct(*map(column, keys)).alias("key")
            row = F.struct("*").alias("row")
            if not table.merge(
                batch_df.select(
                    key, F.lit(batch_id).cast("long").alias("batch_id"), row
                ),
                str(batch_id),
            ):
                # A replayed batch must still be consumed for the aggregate to commit its state.
                batch_df.write.format("noop").mode("append").save()

        empty_df = create_local_dataframe(spark, [], agg_df.schema.toDDL())
        query = self._start(
            spark, agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
        return StreamJob(
            query,
            lambda: table.read().select("row.*") if table.fingerprints() else empty_df,
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        mode: str,
        handler: Callable[[SnapshotStore, DataFrame, int], None],
        initial_df: DataFrame,
    ) -> StreamJob:
        """Call ``handler`` on each batch to publish the ``RESULT`` table; until it does, the result is ``initial_df``.

        The last batch is replayed if the job stopped before committing it.
        """
        store = SnapshotStore(stream.sparkSession, f"{self.folder}/published")
        writer = stream.writeStream.outputMode(mode).foreachBatch(
            partial(handler, store)
        )
        query = self._start(stream.sparkSession, writer)
        return StreamJob(
            query, lambda: store.read(RESULT) if store.latest() else initial_df
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session's settings when it starts.
        with _use_session_defaults(spark, _get_state_store_defaults(spark)):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .start()
            )
