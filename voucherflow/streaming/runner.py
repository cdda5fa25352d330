"""Helpers to read source tables as streams and commit each micro-batch exactly once."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from voucherflow.operators.joins import anti_join
from voucherflow.settings import Settings
from voucherflow.sources.files import Location
from voucherflow.sources.partitions import read_folders
from voucherflow.sources.schemas import SCHEMAS, TABLE_KEYS
from voucherflow.sources.scratch import stage, workspace
from voucherflow.sources.tables import Tables, get_validated_source_path
from voucherflow.sources.warehouse import Changes, Warehouse

BatchJob = Callable[[Tables, DataFrame], Changes]

_STREAMING = "spark.sql.streaming"
_STREAM_OPTIONS = {
    # An hour of keys may not fit in memory, so use RocksDB with changelog checkpointing.
    f"{_STREAMING}.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The next data batch evicts expired state. A no-data batch would commit nothing new.
    f"{_STREAMING}.noDataMicroBatches.enabled": "false",
}

_query_start_lock = threading.Lock()


def create_file_stream_reader(
    spark: SparkSession, settings: Settings
) -> DataStreamReader:
    """Create a stream reader for files not yet recorded in the checkpoint, oldest first."""
    # By default Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    return reader


def read_stream(warehouse: Warehouse, table: str, settings: Settings) -> DataFrame:
    """Read a source table as a Parquet file stream."""
    spark = warehouse.spark
    source = warehouse.latest().source
    path = get_validated_source_path(spark, source, table)
    reader = create_file_stream_reader(spark, settings).schema(SCHEMAS[table])
    # File streams require a directory or glob, so a single-file table is passed as a glob.
    is_folder = Location(spark, path).is_folder()
    return reader.parquet(path if is_folder else f"{source}/{{{table}.parquet}}")


def deduplicate_stream(
    stream: DataFrame,
    key_columns: Sequence[str],
    settings: Settings,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Emit the first row for each key, then only rows with a greater ``order_by`` value.

    The state store holds one row per key for a window of ``settings.state_seconds``, after which
    the watermark evicts it, so state size scales with the input rate rather than total history. A
    key that recurs in a later window is emitted again, so the job must also deduplicate against
    its own tables.

    The watermark uses processing time, because an event-time watermark would drop late rows. This
    is an aggregation because ``dropDuplicatesWithinWatermark`` shuffles every duplicate of a row to
    one task, whereas partial aggregation merges them before the shuffle.
    """
    state_ttl = f"{round(settings.state_seconds * 1000)} milliseconds"
    watermarked = stream.withColumn("_came_at", F.current_timestamp()).withWatermark(
        "_came_at", state_ttl
    )
    latest_row = F.max_by(
        F.struct(*watermarked.columns), F.struct(*order_by, -F.unix_micros("_came_at"))
    )
    return (
        watermarked.groupBy(F.window("_came_at", state_ttl), *key_columns)
        .agg(latest_row.alias("_kept"), F.max("_came_at").alias("_batch_at"))
        .filter("_kept._came_at = _batch_at")
        .select(*[f"_kept.{name}" for name in stream.columns])
    )


def drain(warehouse: Warehouse, name: str, stream: DataFrame, job: BatchJob) -> Tables:
    """Run ``job`` on all new data since the last checkpoint and return the latest tables."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with workspace(warehouse.spark):
            # Materialize even replayed batches, because that is what updates the state store.
            # AQE is disabled in the streaming session, so the job runs in the warehouse's session.
            staged_batch = stage(batch, warehouse.spark)
            warehouse.run(
                f"{name}-batch-{batch_id}", lambda tables: job(tables, staged_batch)
            )

    with _stream_options(warehouse.spark):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
            .trigger(availableNow=True)
            .foreachBatch(commit_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if warehouse.finished(f"{name}-batch-0") is None:
        # No data has arrived yet. Commit empty output tables so that they can still be read.
        empty_batch = read_folders(warehouse.spark, stream.schema, [])
        warehouse.run(f"{name}-idle", lambda tables: job(tables, empty_batch))
    return warehouse.latest()


def drain_deduplicated(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    job: BatchJob,
    settings: Settings,
) -> Tables:
    """Like ``drain``, but pass each row to ``job`` only once, however late its duplicates arrive.

    Recent duplicates are dropped by the state store, and older ones by an anti-join on seen ids.
    """
    seen_table = f"seen_by_{name}"
    key_columns = TABLE_KEYS[seen_table]

    def process_new_rows(tables: Tables, batch: DataFrame) -> Changes:
        if seen_table in tables:
            batch = stage(
                anti_join(batch, tables.look_up(seen_table, batch), key_columns)
            )
        return job(tables, batch) + Changes(
            append={seen_table: batch.select(*key_columns)}
        )

    return drain(
        warehouse,
        name,
        deduplicate_stream(stream, key_columns, settings),
        process_new_rows,
    )


@contextmanager
def _stream_options(spark: SparkSession) -> Iterator[None]:
    """Apply default options to queries started in this block, without overriding session config."""
    with _query_start_lock:
        missing_options = {
            key: default
            for key, default in _STREAM_OPTIONS.items()
            if not spark.conf.get(key, None)
        }
        for key, value in missing_options.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in missing_options:
                spark.conf.unset(key)
