"""Atomic, idempotent publishing of job outputs.

A job writes plain Parquet to its own directories, then commits by creating the next numbered
manifest, which lists the directories of every table. Readers resolve tables through manifests, so
they see all of a run or none of it. Nothing is overwritten, so earlier versions stay readable::

    versions/0000000007.json
    runs/<run id>/<version>-<attempt>/<table>/                        the run's output rows
    runs/<run id>/<version>-<attempt>/<table>-merged/partition_no=3/  a rewritten partition
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from voucherflow.sources.arrivals import ingest_new_vouchers
from voucherflow.sources.changes import LEDGER, Changes, write_changes
from voucherflow.sources.files import Location
from voucherflow.sources.partitions import TableLayout
from voucherflow.sources.scratch import new_scratch_path, workspace
from voucherflow.sources.tables import Tables, upsert_rows
from voucherflow.sources.tally import (
    check_ledger_totals,
    observe_control_totals,
    compute_control_totals,
)

log = logging.getLogger(__name__)

DRAFT_TABLE_PREFIX = "draft_"
_CHANGED_VOUCHERS_TABLE = f"{DRAFT_TABLE_PREFIX}vouchers"
_NEW_IDS_TABLE = f"{DRAFT_TABLE_PREFIX}new_ids"
STAGED_ARRIVALS_TABLE = f"{DRAFT_TABLE_PREFIX}arrivals"

Job = Callable[[Tables], Changes]


class ConcurrentRunError(RuntimeError):
    """Raised when another run commits first. This run publishes nothing and is safe to retry."""


class Warehouse:
    """Versioned tables stored under ``root``, layered over a read-only ``source``.

    The source is a directory of tables or another warehouse, and defaults to the last run's source.
    If ``root`` is omitted, this is a dry run that writes its versions to a new scratch directory.
    """

    def __init__(
        self, spark: SparkSession, source: str | Tables | None, root: str | None = None
    ):
        self.spark = spark
        self.is_trial = root is None
        self.root = Location(spark, root or new_scratch_path(spark)).absolute()
        self._base = (
            source if isinstance(source, Tables) else open_tables(spark, source)
        )

    def latest(self) -> Tables:
        """Return the latest snapshot.

        Versions are contiguous, so an exponential search finds it without listing the manifests.
        """
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        next_version = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not self._manifest(n).exists(),
        )
        return self.version(next_version - 1)

    def version(self, version: int) -> Tables:
        """Return the snapshot at the given version."""
        if version == 0:
            return replace(self._base, version=0, run_id=None, outputs={})
        manifest = json.loads(self._manifest(version).read_text())
        layouts = {
            name: TableLayout(**layout)
            for name, layout in manifest.pop("layouts").items()
        }
        manifest["source"] = self._base.source or manifest["source"]
        return Tables(self.spark, version=version, layouts=layouts, **manifest)

    def finished(self, run_id: str) -> Tables | None:
        """Return the snapshot that a run published, or None if it has not committed."""
        for attempt in Location(self.spark, f"{self.root}/runs/{run_id}").children():
            version = int(attempt.partition("-")[0])
            if self._manifest(version).exists():
                tables = self.version(version)
                if tables.run_id == run_id:
                    return tables
        return None

    def run(self, run_id: str, job: Job, arrivals_table: str | None = None) -> Tables:
        """Run a job on the latest snapshot and publish its changes, unless already published.

        New vouchers and amounts are ingested from the source first. Raises FailedCheck without
        publishing if the job would drop or duplicate a voucher, or if one of its own checks fails.
        If ``arrivals_table`` is set, new vouchers are written there instead of to the ledger.
        """
        if published := self.finished(run_id):
            log.info("%s is already published as version %d", run_id, published.version)
            return published
        before = self.latest()
        folder = f"{self.root}/runs/{run_id}/{before.version + 1}-{uuid.uuid4().hex}"
        with workspace(self.spark):
            before = ingest_new_vouchers(before, f"{folder}-arrivals", arrivals_table)
            after = write_changes(before, job(before), folder)
        return self._publish(run_id, before.version + 1, after)

    def run_steps(
        self, run_id: str, steps: Mapping[str, Job], holds_arrivals: bool = False
    ) -> Tables:
        """Run several jobs in order and publish their changes as one version.

        Steps commit to a private draft warehouse, so a restart resumes after the last completed
        step. Changed vouchers accumulate there and are merged into the ledger once, at the end.
        With ``holds_arrivals``, new source vouchers are staged in STAGED_ARRIVALS_TABLE until then.
        Tables whose name starts with DRAFT_TABLE_PREFIX are not published.
        """
        if published := self.finished(run_id):
            log.info("%s is already published as version %d", run_id, published.version)
            return published
        before = self.latest()
        version = before.version + 1
        draft = Warehouse(
            self.spark, before, f"{self.root}/runs/{run_id}/{version}-draft"
        )
        jobs = {step: partial(_run_step_in_draft, job) for step, job in steps.items()}
        arrivals_table = STAGED_ARRIVALS_TABLE if holds_arrivals else None
        outputs: dict[str, list[str]] = {}
        for step, job in {**jobs, "write_ledger": _build_ledger_changes}.items():
            for name, folders in draft.run(step, job, arrivals_table).outputs.items():
                outputs.setdefault(name, []).extend(folders)
        after = draft.latest()
        public_tables = replace(
            after,
            layouts=_exclude_draft_tables(after.layouts),
            outputs=_exclude_draft_tables(outputs),
        )
        return self._publish(run_id, version, public_tables)

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/versions/{version:010d}.json")

    def _publish(self, run_id: str, version: int, tables: Tables) -> Tables:
        manifest = {
            "run_id": run_id,
            "source": tables.source,
            "layouts": {
                name: asdict(layout) for name, layout in tables.layouts.items()
            },
            "outputs": tables.outputs,
            "source_stamps": tables.source_stamps,
        }
        if not self._manifest(version).publish_text(json.dumps(manifest)):
            raise ConcurrentRunError(
                f"version {version} of {self.root} appeared during {run_id}"
            )
        log.info("%s published version %d of %s", run_id, version, self.root)
        return replace(tables, version=version, run_id=run_id)


def open_tables(spark: SparkSession, folder: str | None) -> Tables:
    """Open the tables in a source directory, or the latest snapshot if it is a warehouse."""
    if folder is None:
        return Tables(spark, None)
    warehouse = Warehouse(spark, None, folder)
    latest = warehouse.latest()
    return latest if latest.version else Tables(spark, warehouse.root)


def without_draft_changes(tables: Tables) -> Tables:
    """Return a step's tables with the stored ledger, excluding its pending draft changes."""
    return replace(tables, substitutes={})


def get_draft_changed_vouchers(tables: Tables) -> DataFrame:
    """Return the latest state of the vouchers inserted or updated by the run's earlier steps."""
    return tables[_CHANGED_VOUCHERS_TABLE]


def _exclude_draft_tables(by_table: Mapping) -> dict:
    return {
        name: value
        for name, value in by_table.items()
        if not name.startswith(DRAFT_TABLE_PREFIX)
    }


def _run_step_in_draft(job: Job, tables: Tables) -> Changes:
    """Run a step with pending ledger changes applied, redirecting its ledger writes to the draft."""
    if STAGED_ARRIVALS_TABLE in tables:
        tables = tables.substituting(
            vouchers=tables[LEDGER].unionByName(tables[STAGED_ARRIVALS_TABLE])
        )
    previous_draft_df = tables.get(_CHANGED_VOUCHERS_TABLE)
    if previous_draft_df is not None:
        tables = tables.substituting(
            vouchers=upsert_rows(tables[LEDGER], previous_draft_df, ["id"])
        )
    changes = job(tables)
    if not changes.new_rows(LEDGER):
        return changes
    changed_df = reduce(DataFrame.unionByName, changes.new_rows(LEDGER))
    draft_df = (
        changed_df
        if previous_draft_df is None
        else upsert_rows(previous_draft_df, changed_df, ["id"])
    )
    append = dict(changes.append)
    upsert = dict(changes.upsert)
    upsert.pop(LEDGER, None)
    if LEDGER in append:
        append[_NEW_IDS_TABLE] = append.pop(LEDGER).select("id")
    return replace(changes, append=append, upsert=upsert) + Changes(
        {_CHANGED_VOUCHERS_TABLE: draft_df}
    )


def _build_ledger_changes(tables: Tables) -> Changes:
    """Build ledger changes from the draft vouchers and the staged arrivals, with updates applied."""
    changes = _build_draft_voucher_changes(tables)
    arrivals_df = tables.get(STAGED_ARRIVALS_TABLE)
    if arrivals_df is None:
        return changes
    if LEDGER not in changes.upsert:
        return changes + Changes(append={LEDGER: arrivals_df})
    changed_df = changes.upsert[LEDGER]
    arrival_ids_df = arrivals_df.select("id")
    unchanged_df = arrivals_df.join(changed_df, "id", "left_anti")
    inserts_df, get_written_totals = observe_control_totals(
        unchanged_df.unionByName(changed_df.join(arrival_ids_df, "id"))
    )
    return replace(
        changes, upsert={LEDGER: changed_df.join(arrival_ids_df, "id", "left_anti")}
    ) + Changes(
        append={LEDGER: inserts_df},
        checks=[
            lambda _: check_ledger_totals(
                compute_control_totals(arrivals_df), get_written_totals()
            )
        ],
    )


def _build_draft_voucher_changes(tables: Tables) -> Changes:
    if _CHANGED_VOUCHERS_TABLE not in tables:
        return Changes()
    draft_df = tables[_CHANGED_VOUCHERS_TABLE]
    if _NEW_IDS_TABLE not in tables:
        return Changes(upsert={LEDGER: draft_df})
    return Changes(
        append={LEDGER: draft_df.join(tables[_NEW_IDS_TABLE], "id", "left_semi")},
        upsert={LEDGER: draft_df.join(tables[_NEW_IDS_TABLE], "id", "left_anti")},
    )
