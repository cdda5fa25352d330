import hashlib
import io
import json
import random
import zipfile
from datetime import date, datetime

import pytest

from tests.builders import (
    DIRECT_RUC,
    OSE_ID,
    OSE_RUC,
    settings_after,
    collect_sorted_rows,
    artifact_row,
    voucher,
)
from tests.event_log import labelled, get_task_metrics
from voucherflow import FailedCheck, open_tables
from voucherflow.operators import archives
from voucherflow.plans.archives import deliver_monthly_archives, export_monthly_archives

SHARED = f"{DIRECT_RUC}/shared.xml"
FOREIGN = f"{OSE_RUC}/own.xml"
EMPTY = f"{DIRECT_RUC}/e.zip"


def read_zip_entries(volume: bytes) -> dict[str, bytes]:
    with zipfile.ZipFile(io.BytesIO(volume)) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def read_archive_volumes(spark, output) -> dict[str, bytes]:
    return dict(
        collect_sorted_rows(
            open_tables(spark, output)["archive_volumes"], "path", "content"
        )
    )


def test_archives_contain_only_issuer_files_and_can_be_rebuilt_individually(
    spark, source, output, tmp_path
):
    vouchers = [
        voucher(
            1, ruta_xml=SHARED, ruta_cdr=FOREIGN, serie=" ñ\n", documento_cliente=""
        ),
        voucher(2, ruta_xml=SHARED, ruta_cdr=EMPTY),
        voucher(
            3, ruta_xml=SHARED, fecha_emision=datetime(2024, 9, 30, 23, 59, 59, 999_999)
        ),
        voucher(4, ruta_cdr=f"{DIRECT_RUC}/../x.zip"),
        voucher(5, empresa_id=OSE_ID, ruta_xml=FOREIGN),
        voucher(6, fecha_emision=None),
        voucher(7, empresa_id=99),
    ]
    artifacts = [
        artifact_row(SHARED, b"\xff cut"),
        artifact_row(FOREIGN),
        artifact_row(EMPTY, b""),
    ]
    source_dir = source(vouchers=vouchers, artifacts=artifacts)
    exported = export_monthly_archives(spark, source_dir, output)
    assert collect_sorted_rows(exported, "id", "xml_status", "cdr_status") == [
        (1, "packed", "refused"),
        (2, "packed", "missing"),
        (3, "packed", "none"),
        (4, "missing", "refused"),
        (5, "packed", "none"),
    ]
    passthrough_cols = ("id", "serie", "documento_cliente", "fecha_emision", "total")
    assert collect_sorted_rows(exported, *passthrough_cols) == [
        tuple(map(row.get, passthrough_cols)) for row in vouchers[:5]
    ]
    tables = open_tables(spark, output)
    assert collect_sorted_rows(tables["unarchived_vouchers"], "reason") == [
        ("undated",),
        ("unknown_issuer",),
    ]
    assert collect_sorted_rows(tables["unarchived_files"], "id") == [
        (1,),
        (2,),
        (4,),
        (4,),
    ]

    before = read_archive_volumes(spark, output)
    october_path = f"{DIRECT_RUC}/{DIRECT_RUC}-2024-10-0001.zip"
    source(artifacts=[artifact_row(vouchers[3]["ruta_xml"], b"found")])
    rebuilt = export_monthly_archives(
        spark, source_dir, output, settings_after(1), DIRECT_RUC, date(2024, 10, 9)
    )
    assert collect_sorted_rows(rebuilt, "id", "xml_status") == [
        (id, "packed") for id in (1, 2, 4)
    ]
    after = read_archive_volumes(spark, output)
    assert after.keys() == before.keys()
    assert [path for path in after if after[path] != before[path]] == [october_path]

    assert deliver_monthly_archives(spark, output, str(tmp_path / "out")).count() == 3
    entries = read_zip_entries((tmp_path / "out" / october_path).read_bytes())
    assert [
        json.loads(line)["id"] for line in entries.pop("register.jsonl").splitlines()
    ] == [1, 2, 4]
    assert entries == {SHARED: b"\xff cut", vouchers[3]["ruta_xml"]: b"found"}


def test_archive_with_missing_file_is_not_published(spark, source, output, monkeypatch):
    def pack_without_files(register, files, pack=archives.pack_volumes):
        return pack(register, files.limit(0))

    monkeypatch.setattr(archives, "pack_volumes", pack_without_files)
    source_dir = source(
        vouchers=[voucher(1, ruta_xml=SHARED)], artifacts=[artifact_row(SHARED)]
    )
    with pytest.raises(FailedCheck, match="archive and register disagree.*shared.xml"):
        export_monthly_archives(spark, source_dir, output)
    assert open_tables(spark, output).version == 0


def test_volumes_are_read_once_for_validation_and_result(
    spark, source, output, monkeypatch
):
    read_calls = []

    def read_volumes_spy(volumes, read=archives.read_volumes):
        read_calls.append(volumes)
        return read(volumes)

    monkeypatch.setattr(archives, "read_volumes", read_volumes_spy)
    source_dir = source(
        vouchers=[voucher(1, ruta_xml=SHARED)], artifacts=[artifact_row(SHARED, b"a")]
    )
    for n_runs in (1, 2):
        exported = export_monthly_archives(spark, source_dir, output)
        assert collect_sorted_rows(exported, "id", "xml_sha256") == [
            (1, hashlib.sha256(b"a").hexdigest())
        ]
        assert len(read_calls) == n_runs


def test_export_reads_bounded_number_of_records_per_voucher(spark, source, output):
    vouchers = [voucher(id) for id in range(2000)]
    source_dir = source(
        vouchers=vouchers, artifacts=[artifact_row(row["ruta_xml"]) for row in vouchers]
    )
    with labelled(spark, "export passes"):
        exported = export_monthly_archives(spark, source_dir, output)
    assert exported.filter("xml_status = 'packed'").count() == len(vouchers)
    tasks = get_task_metrics(spark)["export passes"]
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 17 * len(
        vouchers
    )


def test_null_paths_and_duplicate_vouchers_are_archived_or_reported(
    spark, source, output
):
    duplicates = [
        voucher(1, ruta_xml=SHARED, ruta_cdr=SHARED),
        voucher(2, fecha_emision=None),
    ] * 2
    edge_cases = [
        voucher(3, ruta_xml=None, serie=None),
        voucher(4, ruta_xml=archives.REGISTER),
    ]
    source_dir = source(
        vouchers=[*duplicates, *edge_cases, voucher(5, empresa_id=None)],
        artifacts=[artifact_row(SHARED)],
    )
    exported = export_monthly_archives(spark, source_dir, output)
    assert collect_sorted_rows(exported, "id", "xml_status", "cdr_status") == [
        (1, "packed", "packed"),
        (1, "packed", "packed"),
        (3, "none", "none"),
        (4, "refused", "none"),
    ]
    [volume] = read_archive_volumes(spark, output).values()
    assert read_zip_entries(volume).keys() == {SHARED, archives.REGISTER}
    unarchived = collect_sorted_rows(
        open_tables(spark, output)["unarchived_vouchers"], "id", "reason"
    )
    assert unarchived == [(2, "undated"), (2, "undated"), (5, "unknown_issuer")]
    assert export_monthly_archives(
        spark, source_dir, output, settings_after(1), OSE_RUC
    ).isEmpty()


def test_missing_duplicate_and_unregistered_files_are_mismatches(spark):
    month = date(2024, 10, 1)
    kinds = archives.FILE_KINDS
    paths = {
        name: f"{DIRECT_RUC}/{name}.xml"
        for name in ("sound", "lacking", "doubled", "unnamed")
    }
    file_columns_ddl = ", ".join(
        f"ruta_{k} string, {k}_status string, {k}_sha256 string" for k in kinds
    )
    register = spark.createDataFrame(
        [
            (DIRECT_RUC, month, id, paths[name], "packed", "a", None, "none", None)
            for id, name in enumerate(
                ["sound", "sound", "lacking", "doubled", "doubled"]
            )
        ],
        f"ruc string, issue_month date, id long, {file_columns_ddl}",
    )
    extracted = spark.createDataFrame(
        [
            (DIRECT_RUC, month, paths[name], "a")
            for name in ("sound", "doubled", "doubled", "unnamed")
        ],
        "ruc string, issue_month date, path string, sha256 string",
    )
    mismatches = collect_sorted_rows(
        archives.find_mismatched_files(register, extracted), "path", "surplus"
    )
    assert mismatches == [
        (paths["doubled"], 1),
        (paths["lacking"], -1),
        (paths["unnamed"], 1),
    ]


def test_validated_export_returns_file_digests_without_extra_shuffle(
    spark, source, output
):
    duplicates = [voucher(1, ruta_xml=SHARED, ruta_cdr=SHARED)] * 2
    edge_cases = [
        voucher(2, ruta_xml=None, ruta_cdr=EMPTY),
        voucher(3, empresa_id=OSE_ID, ruta_xml=SHARED),
    ]
    source_dir = source(
        vouchers=[*duplicates, *edge_cases],
        artifacts=[artifact_row(SHARED, b"a"), artifact_row(EMPTY, b"")],
    )
    digest = hashlib.sha256(b"a").hexdigest()
    columns = ("id", "xml_sha256", "cdr_sha256")
    expected = [
        (1, digest, digest),
        (1, digest, digest),
        (2, None, None),
        (3, None, None),
    ]
    validated = export_monthly_archives(spark, source_dir, output)
    with labelled(spark, "checked export"):
        assert sorted(validated.select(*columns).collect()) == expected
    tasks = get_task_metrics(spark)["checked export"]
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) == len(expected)
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        == 0
    )

    rerun = export_monthly_archives(spark, source_dir, output)
    assert rerun.dtypes == validated.dtypes
    assert collect_sorted_rows(rerun, *validated.columns) == collect_sorted_rows(
        validated, *validated.columns
    )
