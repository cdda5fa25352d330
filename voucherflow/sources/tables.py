"""Snapshot reads of source tables and published job outputs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.operators.joins import bloom_filter_rows
from voucherflow.sources import partitions
from voucherflow.sources.files import Location
from voucherflow.sources.partitions import TableLayout
from voucherflow.sources.schemas import SCHEMAS, TABLE_KEYS, check_schema

# Tables with one row per issuer are broadcast if their size on disk is within this threshold.
# Above it, they are shuffled like any other table.
PER_ISSUER_TABLES = ("issuers", "void_counters", "certificates")
BROADCAST_BYTES = 16 * 1024 * 1024

# These tables make up most of the data volume, so the warehouse never copies them. It stores only
# the rows that jobs write, which are merged over the source rows by key on read.
SHARED_TABLES = ("artifacts", "requests")


def get_validated_source_path(spark: SparkSession, source: str, table: str) -> str:
    """Validate a source table against its declared schema and return its path."""
    path = f"{source}/{table}.parquet"
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"table {table} is not at {path}")
    _check_stored_schema(spark, table, path, location.modified_at())
    return path


@lru_cache(maxsize=256)
def _check_stored_schema(
    spark: SparkSession, table: str, path: str, modified_at: int
) -> None:
    """Validate the Parquet footer schema, since Spark would read a missing column as nulls.

    ``modified_at`` is part of the cache key, so the check reruns when the path is modified.
    """
    check_schema(table, SCHEMAS[table], spark.read.parquet(path).schema)


def upsert_rows(
    rows: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``rows``, replacing existing rows that have a matching key."""
    unchanged_df = rows.join(updates_df.select(*key), list(key), "left_anti")
    return unchanged_df.select(*rows.columns).unionByName(updates_df)


@dataclass(frozen=True)
class Tables:
    """A snapshot of all tables at one version. Version 0 contains only the source tables.

    ``source_stamps`` holds the fingerprints of the source tables as of their last ingestion.
    """

    spark: SparkSession
    source: str | None
    version: int = 0
    run_id: str | None = None
    layouts: Mapping[str, TableLayout] = field(default_factory=dict)
    outputs: Mapping[str, Sequence[str]] = field(default_factory=dict)
    source_stamps: Mapping[str, str] = field(default_factory=dict)
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __contains__(self, name: str) -> bool:
        return name in self.substitutes or name in self.layouts or self.in_source(name)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table. Its files are listed only once, so repeated reads see the same rows."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def get(self, name: str) -> DataFrame | None:
        """Return a table, or None if it doesn't exist yet."""
        return self[name] if name in self else None

    def near(self, name: str, keys_df: DataFrame) -> DataFrame | None:
        """Read the partitions that the keys map to, or return None if the table doesn't exist."""
        if name not in self:
            return None
        return self._read(
            name, lambda layout: self._partitions(name, layout, keys_df)[0]
        )

    def look_up(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Look up keys in a table with large rows. May return Bloom filter false positives.

        Only the keys' partitions are scanned. If those have multiple files, as an unpartitioned
        source does, the key columns are scanned first, and only files with a matching key are
        read in full. The table's rows are not shuffled.
        """
        keys_df = keys_df.select(*TABLE_KEYS[name])

        def read_matching_rows(layout: TableLayout) -> DataFrame:
            df, n_partitions = self._partitions(name, layout, keys_df)
            if len(df.inputFiles()) > n_partitions:
                df = partitions.restrict_scan_to_files(
                    df, partitions.find_files_with_keys(df, keys_df)
                )
            return bloom_filter_rows(df, keys_df, keys_df.columns)

        return self._read(name, read_matching_rows)

    def narrowed(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a table through a row-wise, key-preserving transformation, such as file parsing.

        The transformation runs at the scan, so a shared table's merge joins only its output.
        """
        if name in self.substitutes:
            return transform(self.substitutes[name])
        return self._read(
            name,
            lambda layout: transform(partitions.read_table(self.spark, name, layout)),
        )

    def written(self, name: str) -> DataFrame:
        """Return only the rows that this version's run wrote to a table."""
        # A run's first write to a new table is partitioned, but its later writes are not.
        schema = self.layouts[name].columns
        folders = self.outputs[name]
        return partitions.read_folders(
            self.spark, schema, folders, recursiveFileLookup=True
        )

    def held(self, name: str) -> DataFrame:
        """Return the rows stored in the warehouse. For shared tables, this excludes source rows."""
        return partitions.read_table(self.spark, name, self.layouts[name])

    def substituting(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with some tables overridden, to run a job on a subset of its input."""
        return replace(self, substitutes={**self.substitutes, **overrides})

    def in_source(self, name: str) -> bool:
        if self.source is None or name not in SCHEMAS:
            return False
        return Location(self.spark, f"{self.source}/{name}.parquet").exists()

    def layout(self, name: str) -> TableLayout:
        return self.layouts[name] if name in self.layouts else self.source_layout(name)

    def source_layout(self, name: str) -> TableLayout:
        if self.source is None or name not in SCHEMAS:
            raise KeyError(f"no job has written table {name} yet")
        return TableLayout(
            SCHEMAS[name].jsonValue(),
            [get_validated_source_path(self.spark, self.source, name)],
        )

    def _open(self, name: str) -> DataFrame:
        df = self._read(
            name, lambda layout: partitions.read_table(self.spark, name, layout)
        )
        if name in PER_ISSUER_TABLES and name not in self.substitutes:
            if self.layout(name).size(self.spark) <= BROADCAST_BYTES:
                return F.broadcast(df)
        return df

    def _read(
        self, name: str, read_layout: Callable[[TableLayout], DataFrame]
    ) -> DataFrame:
        if name in self.substitutes:
            return self.substitutes[name]
        df = read_layout(self.layout(name))
        if name in SHARED_TABLES and name in self.layouts and self.in_source(name):
            return upsert_rows(
                read_layout(self.source_layout(name)), df, TABLE_KEYS[name]
            )
        return df

    def _partitions(
        self, name: str, layout: TableLayout, keys_df: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the rows of the partitions that the keys map to, and the partition count."""
        if not layout.n_shards:
            return partitions.read_table(self.spark, name, layout), 1
        partition_ids = (
            partitions.get_partition_ids(keys_df, name, layout)
            if layout.folders
            else set()
        )
        return partitions.read_table(self.spark, name, layout, partition_ids), len(
            partition_ids
        )
