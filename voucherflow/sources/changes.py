"""Table change sets and the Spark jobs that write them.

Updates are copy-on-write: each affected partition is rewritten as its existing rows, anti-joined
with the changed keys, plus the new rows. Other partitions are untouched; nothing is merged on read.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voucherflow.operators.joins import anti_join
from voucherflow.sources import partitions
from voucherflow.sources.files import Location, has_document_columns, write_parquet
from voucherflow.sources.parallel import run_in_parallel
from voucherflow.sources.partitions import TableLayout
from voucherflow.sources.schemas import (
    BUCKET_SORT_COLUMNS,
    TABLE_KEYS,
    CHECKSUMMED_LOGS,
    check_schema,
)
from voucherflow.sources.tables import SHARED_TABLES, Tables
from voucherflow.sources.tally import (
    FailedCheck,
    Tally,
    check_ledger_totals,
    get_observed_metrics,
    observe_control_totals,
    compute_control_totals,
)

LEDGER = "vouchers"

# New rows are merged into a partition's latest folder until it reaches this size. Later rows go to
# a new folder, and the full one is rewritten only if one of its own rows changes.
FULL_FOLDER_BYTES = 32 * 1024 * 1024
# New documents that add at least this much to a partition skip the merge and keep their own folder.
OWN_FOLDER_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class Changes:
    """A job's changes to publish, keyed by table name.

    Attributes:
        replace: Rows that overwrite the entire table.
        append: Rows to add.
        upsert: Rows to insert, replacing all existing rows with the same key.
        remove: Keys to delete, unless they are also upserted. Source rows are never deleted.
        checks: Validators that receive the written tables and raise to prevent publishing.
        reloads_ledger: Whether the replacement ledger comes from another system and may contain
            different vouchers.

    Unless reloaded, the ledger must retain each voucher exactly once and gain exactly the appended
    vouchers.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    upsert: Mapping[str, DataFrame] = field(default_factory=dict)
    remove: Mapping[str, DataFrame] = field(default_factory=dict)
    checks: Sequence[Callable[[Tables], None]] = ()
    reloads_ledger: bool = False

    def __post_init__(self) -> None:
        if conflicting_tables := self.replace.keys() & {
            *self.append,
            *self.upsert,
            *self.remove,
        }:
            raise ValueError(
                f"tables {sorted(conflicting_tables)} are both replaced and changed"
            )
        if unkeyed_tables := {*self.upsert, *self.remove} - TABLE_KEYS.keys():
            raise ValueError(
                f"tables {sorted(unkeyed_tables)} have no key to change rows by"
            )

    def __add__(self, other: "Changes") -> "Changes":
        """Combine two change sets. Both may append to the same table or upsert disjoint keys."""

        def union_by_table(
            left: Mapping[str, DataFrame], right: Mapping[str, DataFrame]
        ) -> dict:
            unioned = {
                name: left[name].unionByName(right[name])
                for name in left.keys() & right.keys()
            }
            return {**left, **right, **unioned}

        if conflicting_tables := self.replace.keys() & other.replace.keys():
            raise ValueError(f"both sides replace {sorted(conflicting_tables)}")
        return Changes(
            {**self.replace, **other.replace},
            union_by_table(self.append, other.append),
            union_by_table(self.upsert, other.upsert),
            union_by_table(self.remove, other.remove),
            (*self.checks, *other.checks),
            self.reloads_ledger or other.reloads_ledger,
        )

    def tables(self) -> list[str]:
        return list({**self.replace, **self.append, **self.upsert, **self.remove})

    def new_rows(self, name: str) -> list[DataFrame]:
        return [
            rows_by_table[name]
            for rows_by_table in (self.append, self.upsert)
            if name in rows_by_table
        ]


def write_changes(before: Tables, changes: Changes, folder: str) -> Tables:
    """Write all changed tables in parallel, run the checks and return the updated tables."""
    names = changes.tables()
    write_tasks = [
        partial(_write_table, before, changes, name, f"{folder}/{name}")
        for name in names
    ]
    layouts = dict(zip(names, run_in_parallel(before.spark, write_tasks)))
    outputs = {name: [f"{folder}/{name}"] for name in names}
    after = replace(before, layouts={**before.layouts, **layouts}, outputs=outputs)
    for check in changes.checks:
        check(after)
    return after


def _write_table(before: Tables, changes: Changes, name: str, path: str) -> TableLayout:
    """Write a table's new rows to ``path`` and any rewritten partitions to a sibling folder."""
    if name in changes.replace:
        return _overwrite_table(before, changes, name, changes.replace[name], path)
    if name in before:
        for rows in changes.new_rows(name):
            check_schema(name, before.layout(name).columns, rows.schema)
    if name in CHECKSUMMED_LOGS:
        return _append_to_checksummed_log(before, name, changes.append[name], path)
    if name not in before or name in SHARED_TABLES and name not in before.layouts:
        return _overwrite_table(
            before, changes, name, _union_incoming_rows(before, changes, name), path
        )
    if name not in TABLE_KEYS:
        write_parquet(changes.append[name], path)
        return replace(
            before.layout(name), folders=[*before.layout(name).folders, path]
        )
    if name == LEDGER:
        return _merge_ledger_buckets(before, changes, path)
    return _merge_partitions(before, changes, name, path)


def _append_to_checksummed_log(
    before: Tables, name: str, rows: DataFrame, path: str
) -> TableLayout:
    """Append rows and update the log's control totals, backfilling them once if missing."""
    rows, get_appended_totals = observe_control_totals(rows)
    write_parquet(rows, path)
    if name not in before:
        return TableLayout(rows.schema.jsonValue(), [path], tally=get_appended_totals())
    old_layout = before.layout(name)
    totals = Tally(*old_layout.tally or compute_control_totals(before[name])).plus(
        get_appended_totals()
    )
    return replace(old_layout, folders=[*old_layout.folders, path], tally=totals)


def _overwrite_table(
    before: Tables, changes: Changes, name: str, rows: DataFrame, path: str
) -> TableLayout:
    schema = rows.schema.jsonValue()
    if name not in TABLE_KEYS:
        write_parquet(rows, path)
        return TableLayout(schema, [path])
    n_shards = _n_shards(before, changes, name)
    if name != LEDGER:
        return TableLayout(
            schema, partitions.write_partitions(rows, name, n_shards, path), n_shards
        )
    rows, get_written_totals = observe_control_totals(rows.repartition(n_shards, "id"))
    folders = partitions.write_partitions(rows, name, n_shards, path, shuffle=False)
    if LEDGER in before and not changes.reloads_ledger:
        check_ledger_totals(
            Tally(
                *before.layout(LEDGER).tally or compute_control_totals(before[LEDGER])
            ),
            get_written_totals(),
        )
    return TableLayout(schema, folders, n_shards, get_written_totals())


def _merge_partitions(
    before: Tables, changes: Changes, name: str, path: str
) -> TableLayout:
    """Rewrite partitions with inserts, updates or deletes. A source table is loaded in full."""
    spark = before.spark
    old_layout = before.layout(name)
    key_columns = TABLE_KEYS[name]
    n_shards = old_layout.n_shards or _n_shards(before, changes, name)
    rows = _union_incoming_rows(before, changes, name)
    standalone_folders = []
    if has_document_columns(rows):
        written_folders = partitions.write_partitions(rows, name, n_shards, path)
        standalone_folders = [
            folder
            for folder in written_folders
            if Location(spark, folder).size() >= OWN_FOLDER_BYTES
        ]
        affected_partitions = set(map(partitions.number_of, written_folders))
        rows = partitions.read_folders(spark, rows.schema, written_folders)
        rows_to_merge = partitions.read_folders(
            spark, rows.schema, _exclude_folders(written_folders, standalone_folders)
        )
    else:
        rows, affected_partitions = _write_new_rows(rows, name, n_shards, path)
        rows_to_merge = rows
    changed_key_dfs = [rows.select(*key_columns)] if name in changes.upsert else []
    if name in changes.remove:
        changed_key_dfs.append(changes.remove[name].select(*key_columns))
        affected_partitions |= partitions.get_partition_ids(
            changed_key_dfs[-1], name, replace(old_layout, n_shards=n_shards)
        )
    if old_layout.n_shards and not affected_partitions:
        return old_layout

    keys = reduce(DataFrame.union, changed_key_dfs) if changed_key_dfs else None
    folders_to_rewrite = (
        old_layout.folders_of(affected_partitions)
        if old_layout.n_shards
        else old_layout.folders
    )
    if name not in BUCKET_SORT_COLUMNS:
        closed_partitions = set(map(partitions.number_of, standalone_folders))
        folders_to_rewrite = _select_folders_to_rewrite(
            spark,
            replace(old_layout, folders=folders_to_rewrite),
            keys,
            closed_partitions,
        )
    unchanged_rows = anti_join(
        partitions.read_folders(spark, old_layout.columns, folders_to_rewrite),
        keys,
        key_columns,
    )
    merged_rows = rows_to_merge.unionByName(unchanged_rows)
    folders = partitions.write_partitions(merged_rows, name, n_shards, f"{path}-merged")
    return TableLayout(
        old_layout.schema,
        _exclude_folders(old_layout.folders, folders_to_rewrite)
        + standalone_folders
        + folders,
        n_shards,
    )


def _merge_ledger_buckets(before: Tables, changes: Changes, path: str) -> TableLayout:
    """Like ``_merge_partitions``, but merge by bucket and validate the observed control totals."""
    if LEDGER in changes.remove:
        raise FailedCheck(
            "the run would lose vouchers: none is ever removed from the ledger"
        )
    spark = before.spark
    old_layout = before.layout(LEDGER)
    n_shards = old_layout.n_shards or _n_shards(before, changes, LEDGER)
    get_appended_totals: Callable[[], Tally] = Tally
    if LEDGER in changes.append:
        appended_rows, get_appended_totals = observe_control_totals(
            changes.append[LEDGER]
        )
        changes = replace(changes, append={LEDGER: appended_rows})
    rows, affected_partitions = _write_new_rows(
        _union_incoming_rows(before, changes, LEDGER), LEDGER, n_shards, path
    )
    if old_layout.n_shards and not affected_partitions:
        return old_layout

    existing_rows = partitions.read_table(
        spark, LEDGER, old_layout, affected_partitions
    )
    existing_rows, get_existing_totals = observe_control_totals(
        existing_rows
        if old_layout.n_shards
        else existing_rows.repartition(n_shards, "id")
    )
    # Co-partition the incoming rows with the buckets so one task joins and writes each bucket.
    incoming_rows = rows.repartition(n_shards, "id").select(
        "id", F.struct("*").alias("newer")
    )
    non_key_columns = [name for name in rows.columns if name != "id"]
    merge_exprs = {
        name: F.expr(f"if(newer IS NULL, {name}, newer.{name})")
        for name in non_key_columns
    }
    joined_rows = existing_rows.join(incoming_rows.hint("merge"), "id", "full")
    merged_rows, get_written_totals = observe_control_totals(
        joined_rows.withColumns(merge_exprs).select(*rows.columns)
    )
    folders = partitions.write_partitions(
        merged_rows, LEDGER, n_shards, f"{path}-merged", shuffle=False
    )
    check_ledger_totals(
        get_existing_totals().plus(get_appended_totals()), get_written_totals()
    )

    unchanged_folders = (
        _exclude_folders(old_layout.folders, old_layout.folders_of(affected_partitions))
        if old_layout.n_shards
        else []
    )
    totals = Tally(*old_layout.tally or get_existing_totals()).plus(
        get_appended_totals()
    )
    return TableLayout(old_layout.schema, unchanged_folders + folders, n_shards, totals)


def _union_incoming_rows(before: Tables, changes: Changes, name: str) -> DataFrame:
    """Union a table's appended and upserted rows, aligned to its columns if the table exists."""
    if name not in before:
        return reduce(DataFrame.unionByName, changes.new_rows(name))
    schema = before.layout(name).columns
    incoming_dfs = changes.new_rows(name) or [
        partitions.read_folders(before.spark, schema, [])
    ]
    return reduce(
        DataFrame.union, [rows.select(*schema.names) for rows in incoming_dfs]
    )


def _write_new_rows(
    rows: DataFrame, name: str, n_shards: int, path: str
) -> tuple[DataFrame, set[int]]:
    """Write rows to ``path`` and return them as read back, along with their partition ids."""
    observation = Observation()
    partition_ids = F.collect_set(partitions.partition_id_expr(name, n_shards)).alias(
        "numbers"
    )
    write_parquet(rows.observe(observation, partition_ids), path)
    stored_rows = partitions.read_folders(rows.sparkSession, rows.schema, [path])
    return stored_rows, set(get_observed_metrics(observation).get("numbers", ()))


def _select_folders_to_rewrite(
    spark: SparkSession,
    touched: TableLayout,
    keys: DataFrame | None,
    closed: Collection[int],
) -> list[str]:
    """Return the folders in ``touched`` that contain any of ``keys`` or can accept new rows.

    A partition's latest folder accepts new rows unless it is full or the partition is ``closed``.
    """
    latest_folders = {
        partitions.number_of(folder): folder for folder in touched.folders
    }
    candidate_folders = [
        folder
        for partition_id, folder in latest_folders.items()
        if partition_id not in closed
    ]
    open_folders = [
        folder
        for folder in candidate_folders
        if Location(spark, folder).size() < FULL_FOLDER_BYTES
    ]
    sealed_folders = _exclude_folders(touched.folders, open_folders)
    if keys is None or not sealed_folders:
        return open_folders
    matching_files = partitions.find_files_with_keys(
        partitions.read_folders(spark, touched.columns, sealed_folders), keys
    )
    # Spark reports file paths as URLs, so compare only the run, table and partition segments.
    matching_suffixes = {tuple(file.split("/")[-4:-1]) for file in matching_files}
    return open_folders + [
        folder
        for folder in sealed_folders
        if tuple(folder.split("/")[-3:]) in matching_suffixes
    ]


def _n_shards(before: Tables, changes: Changes, name: str) -> int:
    """Return the shard count for a new table layout. Amounts use the same count as the ledger."""
    if (
        name in BUCKET_SORT_COLUMNS
        and LEDGER in before.layouts
        and LEDGER not in changes.replace
    ):
        return before.layouts[LEDGER].n_shards
    sizing_tables = {LEDGER} if name in BUCKET_SORT_COLUMNS else {LEDGER, name}
    sizes = [
        before.layout(table).size(before.spark)
        for table in sizing_tables
        if table in before
    ]
    return partitions.compute_shard_count(before.spark, max(sizes, default=0))


def _exclude_folders(
    folders: Sequence[str], excluded_folders: Sequence[str]
) -> list[str]:
    excluded = set(excluded_folders)
    return [folder for folder in folders if folder not in excluded]
