"""Monthly ZIP archives per issuer, containing a voucher register and the referenced files.

A single issuer-month can account for a third of the file store, so each archive is split into
volumes of about VOLUME_BYTES that are built by separate tasks. Every volume is a standalone ZIP
file with a subset of the files, under their stored paths, and of the register, as JSON Lines. A
summary too large for one volume is split into entries ``path~1of3``, ``path~2of3``, ..., which
can be concatenated to restore the file.
"""

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherflow.functions import paths
from voucherflow.functions.common import is_null_or_empty
from voucherflow.operators import parts
from voucherflow.operators.joins import skew_join
from voucherflow.sources.schemas import ARCHIVE_KEY
from voucherflow.sources.scratch import stage

VOLUME_BYTES = 32 * 1024 * 1024
PARTS_PER_ENTRY = 16
REGISTER = "register.jsonl"

NONE = "none"
REFUSED = "refused"
MISSING = "missing"
PACKED = "packed"
FILE_KINDS = ("xml", "cdr")

_VOUCHER_FIELDS = {
    "id": "long",
    "tipo": "int",
    "serie": "string",
    "correlativo": "long",
    "fecha_emision": "timestamp_ntz",
    "documento_cliente": "string",
    "total": "decimal(18,2)",
    "estado_id": "int",
}
_FILE_FIELDS = [
    name.format(k) for k in FILE_KINDS for name in ("ruta_{}", "{}_status", "{}_sha256")
]
_LINE_FIELDS = _VOUCHER_FIELDS | dict.fromkeys(_FILE_FIELDS, "string")
_JSON = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Voucher columns required to build an archive.
ARCHIVED_COLUMNS = (
    *ARCHIVE_KEY,
    *_VOUCHER_FIELDS,
    *[f"ruta_{kind}" for kind in FILE_KINDS],
)


def with_issue_month(vouchers: DataFrame) -> DataFrame:
    return vouchers.withColumn(
        "issue_month", F.trunc(F.to_date("fecha_emision"), "month")
    )


def referenced_paths(vouchers: DataFrame) -> DataFrame:
    """Return the file paths referenced by the vouchers that are allowed in their archives."""
    file_refs = vouchers.selectExpr("ruc", "stack(2, ruta_xml, ruta_cdr) AS path")
    return file_refs.filter(_is_allowed_path("path")).select("path")


def build_register(vouchers: DataFrame, files: DataFrame) -> DataFrame:
    """Build one register row per voucher, with the status and digest of its XML and CDR files."""
    # Both joins reuse the same shuffle of the digests, so each file is hashed only once.
    digests = parts.compute_digests(files).filter("n_bytes > 0")
    for kind in FILE_KINDS:
        path_col = f"ruta_{kind}"
        status = (
            F.when(is_null_or_empty(path_col), NONE)
            .when(~_is_allowed_path(path_col), REFUSED)
            .when(F.isnull("sha256"), MISSING)
            .otherwise(PACKED)
        )
        is_packed = F.col(f"{kind}_status") == PACKED
        file_cols = {
            f"{kind}_{c}": F.when(is_packed, F.col(c)) for c in ("n_bytes", "sha256")
        }
        joined = skew_join(
            vouchers, digests.withColumnRenamed("path", path_col), [path_col], "left"
        )
        joined = joined.withColumn(f"{kind}_status", status)
        vouchers = joined.withColumns(file_cols).drop(*digests.columns)
    return vouchers.select(*ARCHIVE_KEY, *_LINE_FIELDS, "xml_n_bytes", "cdr_n_bytes")


def explode_register_files(register: DataFrame) -> DataFrame:
    """Unpivot the register to one row per voucher and file, with path, status and sha256."""
    fields = ("status", "sha256")
    columns = [
        name
        for k in FILE_KINDS
        for name in (f"ruta_{k}", *[f"{k}_{f}" for f in fields])
    ]
    stack_sql = (
        f"stack({len(FILE_KINDS)}, {', '.join(columns)}) AS (path, {', '.join(fields)})"
    )
    return register.selectExpr(*ARCHIVE_KEY, "id", stack_sql)


def pack_volumes(register: DataFrame, files: DataFrame) -> DataFrame:
    """Pack the register and its files into ZIP volumes, as (ruc, issue_month, path, content)."""
    json_line = F.concat(F.to_json(F.struct(*_LINE_FIELDS), _JSON), F.lit("\n")).cast(
        "binary"
    )
    lines = register.select(
        *ARCHIVE_KEY, F.lit(REGISTER).alias("name"), "id", json_line.alias("content")
    )
    sizes = stage(_member_sizes(register, json_line))
    n_volumes = F.ceil(F.sum("n_bytes") / VOLUME_BYTES).alias("n_volumes")
    volume_counts = stage(sizes.groupBy(*ARCHIVE_KEY).agg(n_volumes))

    packed_files = sizes.filter(F.col("path") != REGISTER)
    entries = skew_join(packed_files, _build_zip_entries(files), ["path"]).select(
        *ARCHIVE_KEY, "name", "content"
    )
    assigned = skew_join(
        lines.unionByName(entries, allowMissingColumns=True), volume_counts, ARCHIVE_KEY
    )
    assigned = assigned.withColumn(
        "volume_no", F.pmod(F.xxhash64("name", "id"), "n_volumes") + 1
    )
    volume_key = [*ARCHIVE_KEY, "volume_no"]

    def zip_volume(members: pa.Table) -> pa.Table:
        chunks_by_name: dict[str, list[bytes]] = {}
        ordered = members.sort_by([("name", "ascending"), ("id", "ascending")])
        for name, content in zip(
            ordered["name"].to_pylist(), ordered["content"].to_pylist()
        ):
            chunks_by_name.setdefault(name, []).append(content)
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, chunks in chunks_by_name.items():
                compression = (
                    zipfile.ZIP_STORED
                    if name.endswith(".zip")
                    else zipfile.ZIP_DEFLATED
                )
                archive.writestr(zipfile.ZipInfo(name), b"".join(chunks), compression)
        return members.select(volume_key)[:1].append_column(
            "content", pa.array([buffer.getvalue()])
        )

    volumes = assigned.groupBy(*volume_key).applyInArrow(
        zip_volume, assigned.select(*volume_key, "content").schema
    )
    month = F.substring_index(F.col("issue_month").cast("string"), "-", 2)
    path = F.format_string("%1$s/%1$s-%2$s-%3$04d.zip", "ruc", month, "volume_no")
    return volumes.select(*ARCHIVE_KEY, path.alias("path"), "content")


def read_volumes(volumes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extract ZIP volumes and return their register rows and the digest of each archived file."""

    def unzip_volumes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    names, contents = archive.namelist(), map(
                        archive.read, archive.infolist()
                    )
                    entries = {
                        "name": names,
                        "content": pa.array(contents, pa.binary()),
                    }
                keys = {
                    name: pa.repeat(batch[name][i], len(names)) for name in ARCHIVE_KEY
                }
                yield pa.record_batch(keys | entries)

    def part_suffix_sql(group: int) -> str:
        return f"coalesce(try_cast(regexp_extract(name, '~(.*)of(.*)', {group}) AS long), 1)"

    schema = "ruc string, issue_month date, name string, content binary"
    entries = volumes.mapInArrow(unzip_volumes, schema).selectExpr(
        *ARCHIVE_KEY,
        "substring_index(name, '~', 1) AS path",
        f"{part_suffix_sql(1)} AS part_no",
        f"{part_suffix_sql(2)} AS n_parts",
        "sha2(content, 256) AS sha256",
        f"if(name = '{REGISTER}' OR contains(name, '~'), content, NULL) AS content",
    )
    entries = stage(entries)
    parsed_line = F.from_json(
        "line", ", ".join(map(" ".join, _LINE_FIELDS.items())), _JSON
    )
    register = stage(
        entries.filter(F.col("path") == REGISTER)
        .selectExpr(*ARCHIVE_KEY, r"explode(split(string(content), '\n')) AS line")
        .filter("line != ''")
        .select(*ARCHIVE_KEY, F.inline(F.array(parsed_line)))
    )
    file_key = [*ARCHIVE_KEY, "path"]
    multipart_digests = parts.compute_digests(
        entries.filter("n_parts > 1"), file_key
    ).select(*file_key, "sha256")
    return register, entries.filter("content IS NULL").select(
        *file_key, "sha256"
    ).union(multipart_digests)


def find_mismatched_files(register: DataFrame, extracted_files: DataFrame) -> DataFrame:
    """Return files that are missing, duplicated, modified or not allowed in their archive."""
    file_key = [*ARCHIVE_KEY, "path", "sha256"]
    expected = (
        explode_register_files(register)
        .filter(F.col("status") == PACKED)
        .select(*file_key)
    )
    combined = expected.withColumn("is_held", F.lit(False)).union(
        extracted_files.select(*file_key, F.lit(True))
    )
    # A file must appear exactly once per archive, no matter how many vouchers reference it.
    count_diffs = combined.groupBy(*file_key).agg(
        F.expr("count_if(is_held) - int(any(NOT is_held)) AS surplus")
    )
    return count_diffs.filter((F.col("surplus") != 0) | ~_is_allowed_path("path"))


def archived_vouchers(
    register: DataFrame, extracted_files: DataFrame, is_validated: bool = False
) -> DataFrame:
    """Return the register's vouchers with the digests of the files extracted from their archive.

    Set ``is_validated`` if ``find_mismatched_files`` returned no rows for these inputs. The
    register's digests then match those of the extracted files, so the lookup is skipped.
    """
    if not is_validated:
        for kind in FILE_KINDS:
            digests = extracted_files.toDF(
                *ARCHIVE_KEY, f"ruta_{kind}", f"{kind}_sha256"
            )
            register = skew_join(
                register.drop(f"{kind}_sha256"), digests, digests.columns[:-1], "left"
            )
    value_cols = [
        name for name in _LINE_FIELDS if name != "id" and not name.startswith("ruta_")
    ]
    return register.select("id", *ARCHIVE_KEY, *value_cols)


def _is_allowed_path(path: str) -> Column:
    """Check that a path is safe to extract and is inside the directory of the row's issuer."""
    return paths.is_safe_path(path) & F.expr(f"startswith({path}, concat(ruc, '/'))")


def _member_sizes(register: DataFrame, json_line: Column) -> DataFrame:
    """Return path and n_bytes for each archive's register and each distinct packed file."""
    file_cols = ", ".join(f"ruta_{kind}, {kind}_n_bytes" for kind in FILE_KINDS)
    stack_sql = f"stack({len(FILE_KINDS) + 1}, '{REGISTER}', line_bytes, {file_cols}) AS (path, n_bytes)"
    entry_bytes = F.col("n_bytes") + F.length("path")
    n_bytes = F.when(F.col("path") == REGISTER, F.sum(entry_bytes)).otherwise(
        F.max(entry_bytes)
    )
    return (
        register.withColumn("line_bytes", F.octet_length(json_line).cast("long"))
        .selectExpr(*ARCHIVE_KEY, stack_sql)
        .filter("n_bytes IS NOT NULL")
        .groupBy(*ARCHIVE_KEY, "path")
        .agg(n_bytes.alias("n_bytes"))
    )


def _build_zip_entries(files: DataFrame) -> DataFrame:
    """Combine file parts into ZIP entries, returned as (path, name, content)."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("part_no", "content")))[
        "content"
    ]
    name_sql = (
        "if(n_entries = 1, path, concat(path, '~', entry_no, 'of', n_entries)) AS name"
    )
    multipart_entries = (
        files.filter("n_parts > 1")
        .groupBy(
            "path",
            parts.part_number("part_no", PARTS_PER_ENTRY).alias("entry_no"),
            parts.part_number("n_parts", PARTS_PER_ENTRY).alias("n_entries"),
        )
        .agg(
            F.aggregate(
                sorted_parts, F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("content")
        )
        .selectExpr("path", name_sql, "content")
    )
    return (
        files.filter("n_parts = 1")
        .selectExpr("path", "path AS name", "content")
        .union(multipart_entries)
    )
