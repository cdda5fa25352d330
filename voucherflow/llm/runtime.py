"""Shared Spark utilities for operators: size-bounded Arrow batches and scratch file cleanup."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, wraps
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherflow.llm.arrays import slice_by_cost, run_start_mask, segment_sums
from voucherflow.sources.files import Location
from voucherflow.sources.scratch import new_scratch_path, staged_result

# Arrays derived from this much text stay in the CPU cache and use a few tens of MB.
SLICE_BYTES = 1024 * 1024

_OPERATOR_OPTIONS = {
    # Every step writes a staged table, so its shuffle files can be deleted as soon as it finishes
    # instead of at the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: several copies of each are held, off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000k",
}


def operator[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame transformation to run eagerly and keep only its result on disk."""
    staged_build = staged_result(build)

    @wraps(build)
    def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        ship_library(spark.sparkContext)
        previous_options = {key: spark.conf.get(key) for key in _OPERATOR_OPTIONS}
        _configure(spark, _OPERATOR_OPTIONS)
        try:
            return staged_build(df, *args, **kwargs)
        finally:
            _configure(spark, previous_options)

    return wrapper


def _configure(spark: SparkSession, options: dict[str, str]) -> None:
    for key, value in options.items():
        spark.conf.set(key, value)


@lru_cache(maxsize=1)
def ship_library(context: SparkContext) -> None:
    """Ship this package to the executors so that it does not have to be installed on them."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("voucherflow"), "voucherflow"
        ):
            archive.writestr(name, source)
    spark = SparkSession.active()
    location = Location(spark, f"{new_scratch_path(spark)}.zip")
    location.write_bytes(buffer.getvalue())
    context.addPyFile(location.absolute())


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def slice_texts(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch into slices of about ``n_bytes``, without splitting any individual text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[row_slice] for row_slice in slice_by_cost(sizes, n_bytes))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps an array of texts to one result per text."""
    ship_library(SparkSession.active().sparkContext)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in slice_texts(texts, slice_bytes)]
        )

    # Nondeterministic, so the optimiser does not copy the UDF into filters and evaluate it twice.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
    key_cols: Sequence[str],
    cost_col: str,
    budget: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key_cols`` so that no group is split across batches.

    The sum of ``cost_col`` in a batch exceeds ``budget`` by at most one group. This allows many
    small groups to be processed in one vectorised step, which ``applyInArrow`` cannot do.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            run_start_mask(*[rows[column].to_numpy() for column in key_cols])
        )
        group_costs = segment_sums(rows[cost_col].to_numpy()[: starts[-1]], starts)
        for group_slice in slice_by_cost(group_costs, budget):
            yield rows[starts[group_slice.start] : starts[group_slice.stop]]
        pending = [rows[starts[-1] :]]
    yield from pending


def document_key() -> Column:
    """Return a key that identifies and orders documents even if ids are null or duplicated.

    Rows with the same ``doc_id`` and ``text`` share a key.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str, **computed_cols: Column) -> DataFrame:
    """Reverse ``pack_row``, adding result columns or replacing existing ones of the same name."""
    row = F.col("row")
    for name, column in (
        {name: F.col(name) for name in result_cols} | computed_cols
    ).items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return distinct (text, label) for up to ``max_documents`` ids in ``labels`` (doc_id, label).

    The ids with the lowest hashes are sampled, so the result is deterministic. Null ids and labels
    are ignored, and an id with several labels gets the highest one.
    """
    doc_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select("text", "label").distinct()
