"""Chunking of arbitrarily large documents into ordered parts of bounded size.

One issuer can account for a third of all receipts in a single day, so its summary may not fit in
a row. Files of any size are therefore read, signed and sent as (path, part_no, n_parts, content)
rows. Concatenating the parts in order reproduces the file. Every part but the last is a multiple
of three bytes long, so their base64 encodings can be concatenated too.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from voucherflow.functions.common import fingerprint_columns

PART_COLUMNS = ("path", "part_no", "n_parts", "content")


def as_single_parts(files: DataFrame) -> DataFrame:
    """Convert whole-file rows to single-part files by setting part_no and n_parts to 1."""
    return files.withColumns(dict.fromkeys(["part_no", "n_parts"], F.expr("1L")))


def part_number(line_no: str, lines_per_part: int) -> Column:
    """Return the number of the part that contains a line. Both numbers are 1-based."""
    return F.expr(f"({line_no} - 1) div {lines_per_part} + 1")


def concat_lines(xml: Column) -> Column:
    """Return an aggregate that concatenates the lines of one part, ordered by line_no."""
    lines = F.sort_array(F.collect_list(F.struct("line_no", xml.alias("xml"))))
    return F.array_join(lines["xml"], "")


def part_text(header: Column, lines: Column | str, footer: str) -> Column:
    """Build an XML part from its lines, adding the header if first and the footer if last."""
    text = F.concat_ws("", F.when(F.col("part_no") == 1, header), lines)
    return F.when(F.expr("part_no = n_parts"), F.concat(text, F.lit(footer))).otherwise(
        F.concat(text, base64_padding(text))
    )


def base64_padding(text: Column) -> Column:
    """Return the spaces needed to pad ``text`` to a multiple of three bytes."""
    return F.repeat(F.lit(" "), F.pmod(-F.octet_length(text), F.lit(3)))


def compute_digests(parts: DataFrame, key_cols: Sequence[str] = ("path",)) -> DataFrame:
    """Compute n_bytes and sha256 for each file, identified by ``key_cols``.

    Single-part files are hashed natively in Spark. SHA-256 cannot be parallelised, so the parts of
    a multipart file are streamed through one task in order, one Arrow batch at a time.
    """
    single_part_digests = parts.where("n_parts = 1").select(
        *key_cols, *fingerprint_columns("content")
    )
    arrow_schema = to_arrow_schema(single_part_digests.schema)

    def hash_sorted_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_key, file_parts in groupby(
            rows, lambda row: {name: row[name] for name in key_cols}
        ):
            digest, n_bytes = hashlib.sha256(), 0
            for part in file_parts:
                digest.update(part["content"])
                n_bytes += len(part["content"])
            fingerprint = {"n_bytes": n_bytes, "sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist([file_key | fingerprint], arrow_schema)

    multipart = (
        parts.where("n_parts > 1")
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "part_no")
    )
    return single_part_digests.union(
        multipart.select(*key_cols, "content").mapInArrow(
            hash_sorted_parts, single_part_digests.schema
        )
    )


def concat_parts(parts: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Concatenate ``text_cols`` into one row per file, for consumers that need it. No job does."""
    group_cols = [
        name for name in parts.columns if name not in ("part_no", "n_parts", *text_cols)
    ]
    sorted_parts = F.sort_array(F.collect_list(F.struct("part_no", *text_cols))).alias(
        "in_order"
    )
    concatenated_cols = [
        F.array_join(f"in_order.{name}", "").alias(name) for name in text_cols
    ]
    return (
        parts.groupBy(*group_cols)
        .agg(sorted_parts)
        .select(*group_cols, *concatenated_cols)
    )
