"""Incremental reads of the rows added to a source table since the last run.

The warehouse stores a read marker per file: its size, modification time, row count and maximum id.
Markers are committed with the run's results, so a failed run rereads the same rows on retry.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voucherflow.sources.changes import Changes
from voucherflow.sources.partitions import FILE, restrict_scan_to_files, read_folders
from voucherflow.sources.tables import Tables, upsert_rows

_READ_MARKER_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "stamp": pa.string(),
        "n_rows": pa.int64(),
        "last_id": pa.int64(),
    }
)


class Increment(NamedTuple):
    """New rows and their read marker updates. ``marks`` is None if no file is new or modified."""

    rows: DataFrame
    marks: Changes | None


def read_increment(
    tables: Tables, name: str, id_column: str, consumer: str
) -> Increment:
    """Return the source rows a consumer has not read yet, possibly with some it already has.

    Unchanged files are skipped. New and modified files are filtered to rows above the high-water
    mark, the maximum id read so far. If a file has gained rows at or below that mark, it contains
    late-arriving data and is read in full.
    """
    spark = tables.spark
    layout = tables.source_layout(name)
    markers_table = f"{name}_read_by_{consumer}"
    markers_df = tables.get(markers_table)
    if markers_df is None:
        markers_df = read_folders(spark, from_arrow_schema(_READ_MARKER_SCHEMA), [])
    files_df = spark.read.load(list(layout.folders), "binaryFile").selectExpr(
        f"{FILE} AS file",
        "concat(length, '-', unix_millis(modificationTime)) AS current",
    )
    changed_files = (
        files_df.join(markers_df, "file", "left")
        .where("NOT current <=> stamp")
        .collect()
    )
    if not changed_files:
        return Increment(read_folders(spark, layout.columns, []), None)

    # Create the scan after listing files, so that it includes every file that gets marked as read.
    source_df = read_folders(spark, layout.columns, layout.folders)
    high_water_mark = (
        markers_df.agg(F.max("last_id")).first()[0] if markers_table in tables else None
    )
    is_above_mark = (
        F.lit(True) if high_water_mark is None else F.col(id_column) > high_water_mark
    )
    by_file = restrict_scan_to_files(
        source_df, [row.file for row in changed_files]
    ).groupBy(F.col(FILE).alias("file"))
    stats_df = by_file.agg(
        F.count("*").alias("n_rows"),
        F.max(id_column).alias("last_id"),
        F.count_if(is_above_mark).alias("n_above"),
    )
    file_stats = {row.file: row.asDict() for row in stats_df.collect()}
    previous_counts = {row.file: row.n_rows or 0 for row in changed_files}
    late_files = {
        file
        for file, stats in file_stats.items()
        if stats["n_rows"] - stats["n_above"] != previous_counts[file]
    }

    increment_df = (
        restrict_scan_to_files(source_df, file_stats.keys() - late_files)
        .where(is_above_mark)
        .union(restrict_scan_to_files(source_df, late_files))
    )
    new_markers = [
        {"file": row.file, "stamp": row.current} | file_stats.get(row.file, {})
        for row in changed_files
    ]
    new_markers_df = spark.createDataFrame(
        pa.Table.from_pylist(new_markers, _READ_MARKER_SCHEMA)
    )
    return Increment(
        increment_df,
        Changes(
            replace={markers_table: upsert_rows(markers_df, new_markers_df, ["file"])}
        ),
    )
