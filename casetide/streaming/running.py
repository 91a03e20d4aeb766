"""Utilities for starting streaming queries and replaying stored tables through them."""

import threading
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casetide.operators.groups import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from casetide.sources.deliveries import DeliveryPlan
from casetide.sources.folders import Folder, create_empty_df
from casetide.sources.stored_tables import BatchLog
from casetide.workspace import run_concurrently, log

# Keep state on disk in RocksDB rather than on the heap, and disable row count tracking, which costs an extra
# read per write. No query here emits output in a no-data micro-batch. Session settings take precedence.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
DROPPED_SCHEMA = "batch_id BIGINT, processed_at STRING, dropped BIGINT"
_QUERY_START_LOCK = threading.Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint under ``out_dir``."""
    defaults = {
        **STREAM_SETTINGS,
        SHUFFLE_PARTITIONS_KEY: get_shuffle_partitions(spark),
    }
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.option("checkpointLocation", f"{out_dir}/progress").start()
        finally:
            # A query copies the session config on start, so the defaults can be unset again.
            for key in unset_keys:
                spark.conf.unset(key)


def monitor_query(
    spark: SparkSession, query: StreamingQuery, out_dir: str, poll_seconds: int = 5
) -> None:
    """Wait for a query to terminate, reporting each micro-batch in which the watermark dropped rows.

    The counts are logged and appended to the table ``out_dir/dropped``. Rows that were already
    aggregated together count as one.
    """
    dropped_log = BatchLog(spark, f"{out_dir}/dropped", DROPPED_SCHEMA)
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        logged_batches = dropped_log.finished()
        for progress in query.recentProgress:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and str(progress.batchId) not in logged_batches:
                metrics_df = spark.createDataFrame(
                    [(progress.batchId, progress.timestamp, num_dropped)],
                    DROPPED_SCHEMA,
                )
                dropped_log.append(progress.batchId, metrics_df)
                log.warning(
                    "%d rows of batch %d came too late: see %s/dropped",
                    num_dropped,
                    progress.batchId,
                    out_dir,
                )


def replay(
    tables: Mapping[str, DataFrame],
    build_writer: Callable[..., DataStreamWriter],
    deliveries: DeliveryPlan,
) -> None:
    """Replay the unprocessed ``deliveries`` of stored tables, passing ``build_writer`` one stream per table.

    The query stops after each delivery and restarts from its checkpoint, as it would under a
    scheduler. Each delivery is one micro-batch, regardless of its number of files.
    """
    spark = next(iter(tables.values())).sparkSession
    out_dir = deliveries.folder
    inboxes = {
        name: BatchLog(spark, f"{out_dir}/inbox/{name}", df.schema)
        for name, df in tables.items()
    }
    writer = build_writer(*(inbox.stream() for inbox in inboxes.values())).trigger(
        availableNow=True
    )
    consumed_markers = Folder(spark, f"{out_dir}/inbox/_consumed")
    for batch_id, batch_filter in enumerate(deliveries.conditions()):
        # After a restart, the query must not run until the interrupted delivery has been rewritten.
        if consumed_markers.holds(str(batch_id)):
            continue
        appends = [
            partial(inboxes[name].append, batch_id, df.filter(batch_filter))
            for name, df in tables.items()
        ]
        run_concurrently(spark, *appends)
        monitor_query(spark, start(spark, writer, out_dir), out_dir)
        consumed_markers.touch(str(batch_id))


def replay_into_table(
    tables: Mapping[str, DataFrame],
    transform: Callable[..., DataFrame],
    deliveries: DeliveryPlan,
) -> DataFrame:
    """Replay tables through ``transform``, append the results to the ``output`` table, and return it."""
    path = f"{deliveries.folder}/output"
    template_df = transform(*tables.values())

    def build_writer(*streams: DataFrame) -> DataStreamWriter:
        return transform(*streams).writeStream.format("parquet").option("path", path)

    replay(tables, build_writer, deliveries)
    spark = template_df.sparkSession
    return (
        spark.read.schema(template_df.schema).parquet(path)
        if deliveries.cuts
        else create_empty_df(spark, template_df.schema)
    )


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow record batch, before any shuffle.

    Streaming deduplication has no map-side combine, so without this all duplicates of a row
    would be shuffled to a single task.
    """

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            groups = pa.table(record_batch).group_by(
                record_batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
