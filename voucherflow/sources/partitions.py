"""Parquet tables partitioned by key, so that jobs read only the partitions they need.

Rows are hash-partitioned into ``n_shards`` shards, which avoids skew by issuer or day. Ids increase
in arrival order, so tables keyed by id are also range-partitioned: current work is confined to the
latest ranges, and older ones are left untouched.

The ledger and its amounts are also bucketed by voucher id, with one bucket per shard. Spark can
then join them to each other, and to a change feed, without shuffling them.
"""

import hashlib
import threading
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voucherflow.operators.joins import flag_bloom_matches
from voucherflow.sources.files import Location, parquet_writer
from voucherflow.sources.schemas import (
    BUCKET_SORT_COLUMNS,
    MONOTONIC_ID_COLUMNS,
    TABLE_KEYS,
)

PARTITION = "partition_no"
FILE = "_metadata.file_path"

# Session config key that overrides the shard count for tables written from scratch.
SHARDS_OPTION = "spark.voucherflow.shards"
MIN_SHARDS, MAX_SHARDS = 8, 4096
SHARD_BYTES = 128 * 1024 * 1024

# Number of ids per shard in each id range. Ranges wrap around, so sparse ids create at most
# MAX_ID_RANGES partitions per shard.
IDS_PER_PARTITION = 2**22
MAX_ID_RANGES = 256

_table_registration_lock = threading.Lock()


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout. If ``n_shards`` is set, each folder is named after its partition.

    ``tally`` holds the control totals (voucher count and id checksum) of the ledger or a log of it.
    """

    schema: dict
    folders: Sequence[str]
    n_shards: int | None = None
    tally: Sequence[int] | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def folders_of(self, numbers: Collection[int]) -> list[str]:
        return [folder for folder in self.folders if number_of(folder) in numbers]

    def size(self, spark: SparkSession) -> int:
        return sum(Location(spark, folder).size() for folder in self.folders)


def compute_shard_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the configured shard count, or a power of two based on the data size."""
    default_shards = min(
        max(MIN_SHARDS, 1 << (n_bytes // SHARD_BYTES).bit_length()), MAX_SHARDS
    )
    return int(spark.conf.get(SHARDS_OPTION, None) or default_shards)


def partition_id_expr(table: str, n_shards: int) -> Column:
    """Build an expression that computes a row's partition id from its key."""
    key_columns = TABLE_KEYS[table]
    shard = f"pmod(hash({', '.join(key_columns)}), {n_shards})"
    if key_columns[0] not in MONOTONIC_ID_COLUMNS:
        return F.expr(shard)
    id_range = f"pmod(coalesce({key_columns[0]}, 0) div {n_shards * IDS_PER_PARTITION}, {MAX_ID_RANGES})"
    return F.expr(f"int({id_range}) * {n_shards} + {shard}")


def number_of(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def get_partition_ids(keys_df: DataFrame, table: str, layout: TableLayout) -> set[int]:
    """Return the ids of the partitions that the keys map to."""
    typed_keys_df = keys_df.to(
        StructType([layout.columns.toNullable()[name] for name in TABLE_KEYS[table]])
    )
    partition_ids_df = typed_keys_df.agg(
        F.collect_set(partition_id_expr(table, layout.n_shards))
    )
    return set(partition_ids_df.collect()[0][0])


def find_files_with_keys(rows: DataFrame, keys_df: DataFrame) -> list[str]:
    """Return the files in a scan that may contain any of the keys, reading only the key columns."""
    file_keys_df = rows.select(*keys_df.columns, F.col(FILE).alias("file"))
    matches_df = flag_bloom_matches(
        file_keys_df, keys_df, keys_df.columns, "is_wanted"
    ).filter("is_wanted")
    return matches_df.agg(F.collect_set("file")).collect()[0][0]


def restrict_scan_to_files(rows: DataFrame, files: Collection[str]) -> DataFrame:
    """Filter a scan by file path so that Spark reads only the given files."""
    return rows.filter(
        f"{FILE} IN ({', '.join(map(_quote_sql_string, files))})" if files else "false"
    )


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str], **options: bool
) -> DataFrame:
    if not folders:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(*null_columns).limit(0)
    return spark.read.schema(schema).parquet(*folders, **options).select(*schema.names)


def read_table(
    spark: SparkSession,
    table: str,
    layout: TableLayout,
    numbers: Collection[int] | None = None,
) -> DataFrame:
    """Read a table. If it is partitioned, ``numbers`` optionally selects the partitions to read."""
    if not layout.n_shards:
        return read_folders(spark, layout.columns, layout.folders)
    folders = layout.folders if numbers is None else layout.folders_of(numbers)
    if table not in BUCKET_SORT_COLUMNS or not folders:
        return read_folders(spark, layout.columns, folders)
    # The planner only looks up a catalog table's size when the query has a partition filter.
    predicate = (
        "IS NOT NULL" if numbers is None else f"IN ({', '.join(map(str, numbers))})"
    )
    df = spark.table(_register_bucketed_table(spark, table, layout))
    return df.filter(f"{PARTITION} {predicate}").select(*layout.columns.names)


def write_partitions(
    rows: DataFrame, table: str, n_shards: int, folder: str, shuffle: bool = True
) -> list[str]:
    """Write partitioned Parquet to a new directory and return the partition paths.

    Rebalancing splits large partitions across tasks and coalesces small ones. Disable ``shuffle``
    if the rows are already clustered by key.
    """
    spark = rows.sparkSession
    key_columns = TABLE_KEYS[table]
    rows = rows.withColumn(PARTITION, partition_id_expr(table, n_shards))
    if shuffle:
        rows = rows.hint("rebalance", PARTITION)
    if table in BUCKET_SORT_COLUMNS:
        # Bucketing requires saveAsTable. The table is external, so dropping it keeps its files.
        temp_table = f"voucherflow_writing_{uuid.uuid4().hex}"
        writer = (
            parquet_writer(rows).partitionBy(PARTITION).bucketBy(n_shards, *key_columns)
        )
        writer.sortBy(*BUCKET_SORT_COLUMNS[table]).saveAsTable(temp_table, path=folder)
        spark.sql(f"DROP TABLE {temp_table}")
    else:
        sorted_df = rows.sortWithinPartitions(PARTITION, *key_columns)
        parquet_writer(sorted_df).partitionBy(PARTITION).save(folder)
    names = Location(spark, folder).children()
    return sorted(
        (f"{folder}/{n}" for n in names if n.startswith(PARTITION)), key=number_of
    )


def _register_bucketed_table(
    spark: SparkSession, table: str, layout: TableLayout
) -> str:
    """Register an external table that exposes the layout's buckets to Spark; return its name."""
    digest = hashlib.sha256("\n".join(layout.folders).encode()).hexdigest()[:32]
    name = f"voucherflow_{table}_{digest}"
    with _table_registration_lock:
        if not spark.catalog.tableExists(name):
            temp_table = f"voucherflow_declaring_{uuid.uuid4().hex}"
            spark.sql(f"""
                CREATE TABLE {temp_table} ({layout.columns.toNullable().toDDL()}, {PARTITION} INT)
                USING parquet PARTITIONED BY ({PARTITION})
                CLUSTERED BY ({TABLE_KEYS[table][0]}) INTO {layout.n_shards} BUCKETS
                LOCATION {_quote_sql_string(layout.folders[-1].rpartition("/")[0])}""")
            partition_specs = " ".join(
                f"PARTITION ({PARTITION} = {number_of(folder)}) LOCATION {_quote_sql_string(folder)}"
                for folder in layout.folders
            )
            spark.sql(f"ALTER TABLE {temp_table} ADD {partition_specs}")
            # Rename last, so that an interruption cannot leave an empty table under the final name.
            spark.sql(f"ALTER TABLE {temp_table} RENAME TO {name}")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
