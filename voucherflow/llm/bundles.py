"""Group large numbers of small records in Spark without the overhead of one row per record.

Shuffling a row costs about a microsecond and a few dozen bytes, which is excessive for a single
hash or posting. Instead, each task bundles its records by shard (a hash range) into one row with a
binary column per field. Spark groups the bundles by shard, and each shard is reduced with NumPy.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.llm.arrays import from_binary_array, run_start_mask, to_binary_array
from voucherflow.llm.key_index import KeyIndex

type Records = dict[str, np.ndarray]

# Large enough to produce well-filled bundles. Bundling needs a few times this much memory.
BUFFER_BYTES = 8 * 1024 * 1024
# Spark reads stored rows in batches of 4,096. At this pack size, a batch takes tens of MB.
RECORDS_PER_PACK = 512


def compute_num_shards(
    spark: SparkSession, total_size: int | None, size_per_shard: int
) -> int:
    """Return a shard count that bounds shard size and hashes evenly across shuffle partitions."""
    return max(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        (total_size or 0) // size_per_shard,
    )


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) + 2**31) * n_shards >> 32


def shard_id_column(key_col: str, n_shards: int) -> Column:
    """Return the Spark column expression equivalent to ``get_shard_ids``."""
    return F.shiftright((F.shiftright(key_col, 32) + 2**31) * n_shards, 32).alias(
        "shard"
    )


def coalesce_records(chunks: Iterable[Records], min_bytes: int) -> Iterator[Records]:
    """Concatenate consecutive chunks until they reach ``min_bytes``, to produce larger bundles."""
    buffer, buffered_bytes = [], 0

    def flush() -> Records:
        merged = {
            name: np.concatenate([chunk[name] for chunk in buffer])
            for name in buffer[0]
        }
        buffer.clear()
        return merged

    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += sum(values.nbytes for values in chunk.values())
        if buffered_bytes >= min_bytes:
            yield flush()
            buffered_bytes = 0
    if buffer:
        yield flush()


def sum_by_key(records: Records, keys: np.ndarray, *sum_fields: str) -> Records:
    """Return one record per distinct key, in arbitrary order, with ``sum_fields`` summed."""
    index = KeyIndex(keys)
    unique_indices = np.flatnonzero(index.places == np.arange(len(keys)))
    return {
        name: (index.sums(values) if name in sum_fields else values).take(
            unique_indices
        )
        for name, values in records.items()
    }


def bundle_schema(fields: Mapping[str, type]) -> str:
    return ", ".join(["shard long", *(f"{name} binary" for name in fields)])


def to_bundles(records: Records, fields: Mapping[str, type]) -> pa.RecordBatch:
    """Serialize records into one row per distinct ``shard``."""
    shards = records["shard"]
    # Downcast because NumPy sorts small integer types in linear time.
    downcast_shards = shards.astype(np.min_scalar_type(shards.max(initial=0)))
    order = np.argsort(downcast_shards, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(downcast_shards[order]))
    offsets = np.append(run_starts, len(order))
    columns = {
        name: to_binary_array(
            records[name].astype(dtype, copy=False).take(order), offsets
        )
        for name, dtype in fields.items()
    }
    return pa.record_batch({"shard": shards[order[run_starts]], **columns})


def from_bundles(bundles: pa.Table, fields: Mapping[str, type]) -> Records:
    return {
        name: from_binary_array(bundles[name].combine_chunks(), dtype)[0]
        for name, dtype in fields.items()
    }


def map_to_bundles(
    rows: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Records]],
    fields: Mapping[str, type],
) -> DataFrame:
    """Map each partition to records with ``map_fn`` and bundle them by shard."""

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc()
        for records in map_fn(batches):
            yield to_bundles(records, fields)

    return rows.mapInArrow(bundle_partition, bundle_schema(fields))


@cache
def _freeze_gc() -> None:
    """Exclude loaded modules from the garbage collection a Python worker runs after every task."""
    gc.collect()
    gc.freeze()


def pack_schema(fields: Mapping[str, type]) -> str:
    return ", ".join(f"{name} binary" for name in fields)


def to_packs(records: Records, fields: Mapping[str, type]) -> pa.RecordBatch:
    """Serialize records into packs: unsharded, size-limited bundles for storage, not grouping."""
    columns = {
        name: records[name].astype(dtype, copy=False) for name, dtype in fields.items()
    }
    n_records = len(next(iter(columns.values())))
    offsets = np.append(np.arange(0, n_records, RECORDS_PER_PACK), n_records)
    return pa.record_batch(
        {name: to_binary_array(values, offsets) for name, values in columns.items()}
    )


def iter_pack_records(
    batches: Iterator[pa.RecordBatch], fields: Mapping[str, type]
) -> Iterator[Records]:
    """Deserialize batches of packs into coalesced chunks of records."""
    return coalesce_records(
        (from_bundles(pa.table(batch), fields) for batch in batches), BUFFER_BYTES
    )


def packed(rows: DataFrame, fields: Mapping[str, type]) -> DataFrame:
    """Convert a DataFrame with one row per record into packs."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (to_packs(records, fields) for records in iter_row_records(batches))

    return rows.select(*fields).mapInArrow(pack_partition, pack_schema(fields))


def as_records(rows: pa.RecordBatch | pa.Table) -> Records:
    return {name: rows[name].to_numpy() for name in rows.schema.names}


def iter_row_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    """Convert Arrow batches into coalesced chunks of records, with one record per row."""
    return coalesce_records(map(as_records, batches), BUFFER_BYTES)


def reduce_by_shard(
    rows: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Records]],
    fields: Mapping[str, type],
    reduce_fn: Callable[[int, Records], dict],
    schema: str,
) -> DataFrame:
    """Map rows to records with a ``shard`` and the typed ``fields``, then reduce each shard.

    ``reduce_fn`` receives a shard id and all its records, and returns the columns of ``schema``.
    """

    def reduce_shard(bundles: pa.Table) -> pa.Table:
        return pa.table(
            reduce_fn(bundles["shard"][0].as_py(), from_bundles(bundles, fields))
        )

    return (
        map_to_bundles(rows, map_fn, fields)
        .groupBy("shard")
        .applyInArrow(reduce_shard, schema)
    )
