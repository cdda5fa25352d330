"""PCA whitening of embeddings with MLlib's BlockMatrix.

Rows are indexed, centred and split into blocks. The scatter matrix is computed as ``X.T @ X`` and
decomposed with NumPy's ``eigh``, and a second block multiplication projects the rows.

BlockMatrix partitions a multiplication by its *output* blocks. The scatter matrix of a tall matrix
is a single block, so one task would process every row. To avoid this, the input blocks are spread
over ``lanes`` block columns, making the output a square grid of blocks distributed over all tasks.

BlockMatrix also plans each multiplication in a single process and shuffles both operands. Blocks
are therefore multiplied in *bands* of bounded size, and each band's shuffle files are removed
before the next band starts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from voucherflow.llm.runtime import operator, unpack_row, pack_row
from voucherflow.sources.scratch import stage, new_staging_path, workspace

# Approximate block size. With these defaults, a band is 16 GB and is multiplied in ~2,000 tasks.
VALUES_PER_BLOCK = 2**18
BLOCKS_PER_BAND = 2**13
BLOCKS_PER_TASK = 4
# Parquet is read and written by row groups, which would otherwise hold a hundred blocks or more.
BLOCKS_PER_FILE = 8


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on ``n`` vectors.

    Attributes:
        sums: The sum of each dimension.
        variances: The top eigenvalues of the covariance matrix (divisor n), in descending order.
        axes: The corresponding unit eigenvectors as columns, each with its largest entry positive.
        total_variance: The trace of the covariance matrix.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


def fit_whitening(
    rows: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    values_per_block: int = VALUES_PER_BLOCK,
) -> WhiteningModel:
    """Fit up to ``n_components`` principal components on all valid vectors in a column.

    A valid vector is non-null, non-empty, has no null or non-finite entries, and has the most
    common length among such vectors (ties go to the longest). Rows are not deduplicated.
    Zero-variance directions cannot be whitened and are dropped, so empty input, a single row or
    identical rows produce no components. Repeated eigenvalues get arbitrary orthonormal axes. The
    covariance matrix must fit in one task's memory.
    """
    with workspace(rows.sparkSession):
        return _fit(rows.select(column), column, n_components, values_per_block)[0]


@operator
def whiten(
    rows: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Add ``whitened``: the centred vector projected on each component and scaled to unit variance.

    Rows are dropped if their vector is null, has a null or non-finite entry, or does not match the
    model's dimension. All other rows, including duplicates, are kept with their columns; an
    existing ``whitened`` column is overwritten. A model without components produces empty arrays,
    and empty input gives empty output.
    """
    indexed_df = _number_usable_rows(rows, column, len(model.sums))
    n = indexed_df.count()
    bands = _centred_bands(indexed_df, n, model.mean, values_per_block) if n else []
    return _apply_whitening(model, indexed_df, bands)


def fit_and_whiten(
    rows: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    values_per_block: int = VALUES_PER_BLOCK,
) -> tuple[WhiteningModel, DataFrame]:
    """Return the results of ``fit_whitening`` and ``whiten``, with the same edge-case handling.

    Rows are indexed, centred and split into blocks once, and both multiplications reuse the blocks.
    """
    model = None

    @operator
    def fit_and_project(rows: DataFrame) -> DataFrame:
        nonlocal model
        model, indexed_df, bands = _fit(rows, column, n_components, values_per_block)
        return _apply_whitening(model, indexed_df, bands)

    whitened_df = fit_and_project(rows)
    return model, whitened_df


def identity_error(
    rows: DataFrame, n_components: int, column: str = "whitened"
) -> float:
    """Return the maximum absolute entry of (covariance - identity), or 0 for empty input."""
    errors = [
        F.abs(F.covar_pop(F.col(column)[i], F.col(column)[j]) - int(i == j))
        for i in range(n_components)
        for j in range(i + 1)
    ]
    return errors and rows.agg(F.array_max(F.array(*errors))).first()[0] or 0.0


@dataclass(frozen=True)
class _Band:
    """A slice of a tall matrix starting at ``first_row``, as ``count`` (block, matrix) rows.

    The last block of the matrix is zero-padded.
    """

    rows: DataFrame
    first_row: int
    count: int
    height: int
    width: int

    @property
    def lanes(self) -> int:
        return math.ceil(math.sqrt(self.count / BLOCKS_PER_TASK))

    def for_many_tasks(self) -> "_Band":
        """Pad the band with empty partitions so that multiplying it runs one task per lane pair.

        A product inherits its partition count from its operands. Adding empty ones moves no data.
        """
        empty_df = self.rows.sparkSession.range(
            0, 1, numPartitions=self.lanes**2
        ).filter("id < 0")
        padding_df = empty_df.select("id", F.lit(None).cast(MatrixUDT()))
        return replace(self, rows=self.rows.union(padding_df))

    def laid_out(self, row_expr: str, lane_expr: str, n_block_rows: int) -> BlockMatrix:
        """Build a matrix of ``lanes`` block columns, indexing blocks by the two SQL expressions."""
        blocks_df = self.rows.select(
            F.struct(F.expr(row_expr), F.expr(lane_expr)), "matrix"
        )
        shape = n_block_rows * self.height, self.lanes * self.width
        # The constructor makes the same call, but first serialises every value through Python.
        java_matrix = callMLlibFunc(
            "createBlockMatrix", blocks_df, self.height, self.width, *shape
        )
        return BlockMatrix(java_matrix, self.height, self.width)


def _fit(
    rows: DataFrame, column: str, n_components: int | None, values_per_block: int
) -> tuple[WhiteningModel, DataFrame, Sequence[_Band]]:
    """Fit the model and return it with the indexed training rows and their bands."""
    length_counts_df = (
        _filter_finite(rows, column)
        .groupBy(F.size(_vector(column)).alias("length"))
        .count()
    )
    dimension, n = length_counts_df.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    indexed_df = _number_usable_rows(rows, column, dimension)
    if n == 0:
        return (
            WhiteningModel(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0),
            indexed_df,
            [],
        )

    sums_df = indexed_df.select(F.posexplode("vector")).groupBy("pos").sum("col")
    sums = np.array([total for _, total in sorted(sums_df.collect())])
    bands = _centred_bands(indexed_df, n, sums / n, values_per_block)
    covariance = sum(map(_scatter_matrix, bands)) / n

    variances, axes = (np.flip(array, -1) for array in np.linalg.eigh(covariance))
    # Eigenvalues below the tolerance are rounding error from centring or from the decomposition.
    precision = dimension * np.finfo(float).eps
    tolerance = max(
        variances[0] * precision, (np.abs(sums / n).max() * precision) ** 2 * n
    )
    component_idx = np.flatnonzero(variances > tolerance)[:n_components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(dimension)])
    model = WhiteningModel(
        n,
        sums,
        variances[component_idx],
        (axes * signs)[:, component_idx],
        float(covariance.trace()),
    )
    return model, indexed_df, bands


def _apply_whitening(
    model: WhiteningModel, indexed_df: DataFrame, bands: Sequence[_Band]
) -> DataFrame:
    """Multiply the bands by the whitening matrix and join the result back to the indexed rows."""
    if not bands or len(model.variances) == 0:
        return unpack_row(indexed_df, whitened=F.array().cast("array<double>"))
    spark = indexed_df.sparkSession
    matrix = model.axes / np.sqrt(model.variances)
    staging_path = new_staging_path(spark)
    for band in bands:
        _write_projection(band, matrix, f"{staging_path}/{band.first_row}")
    projected_df = spark.read.parquet(staging_path, recursiveFileLookup=True)
    return unpack_row(indexed_df.join(projected_df, "row_no"), "whitened")


def _vector(column: str) -> Column:
    return F.col("row")[column].cast("array<double>")


def _filter_finite(rows: DataFrame, column: str) -> DataFrame:
    is_finite = F.forall(_vector(column), lambda x: F.abs(x) < math.inf)
    return rows.select(pack_row()).filter((F.size(_vector(column)) > 0) & is_finite)


def _number_usable_rows(rows: DataFrame, column: str, dimension: int) -> DataFrame:
    """Return the valid rows as (row, vector, row_no), numbered consecutively from 0.

    Per-partition offsets avoid repartitioning the rows to number them.
    """
    position_cols = {
        "slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    valid_df = _filter_finite(rows, column).filter(F.size(_vector(column)) == dimension)
    staged_df = stage(valid_df.withColumns(position_cols))
    partition_stats_df = staged_df.groupBy("slice").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy(F.lit(0)).orderBy("slice")
    ) - F.col("size")
    offsets_df = stage(
        partition_stats_df.select(
            "slice", (n_preceding - F.col("first")).alias("offset")
        )
    )
    return staged_df.join(offsets_df, "slice").select(
        "row", _vector(column).alias("vector"), F.expr("place + offset AS row_no")
    )


def _centred_bands(
    indexed_df: DataFrame, n: int, mean: np.ndarray, values_per_block: int
) -> list[_Band]:
    spark, width = indexed_df.sparkSession, len(mean)
    height = min(n, max(1, values_per_block // width))
    # Centre after the shuffle: centred values use the full mantissa and compress poorly.
    centred = F.zip_with("vector", F.lit(mean.tolist()), lambda x, centre: x - centre)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("row_no", centred.alias("centred")))
    )
    # MLlib's internal struct representation of a row-major dense matrix.
    matrix_expr = f"""struct(
        tinyint(1) AS type, {height} AS numRows, {width} AS numCols,
        cast(NULL AS array<int>) AS colPtrs, cast(NULL AS array<int>) AS rowIndices,
        concat(values, array_repeat(0D, {height * width} - size(values))) AS values,
        true AS isTransposed) AS matrix"""
    blocks_df = (
        indexed_df.selectExpr(f"row_no div {height} AS block", "row_no", "vector")
        .repartition("block")
        .groupBy("block")
        .agg(F.flatten(sorted_rows["centred"]).alias("values"))
        .selectExpr(
            f"block div {BLOCKS_PER_BAND} band",
            f"block % {BLOCKS_PER_BAND} block",
            matrix_expr,
        )
    )
    staging_path = new_staging_path(spark)
    blocks_df.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).partitionBy(
        "band"
    ).parquet(staging_path)

    reader = spark.read.schema(
        StructType().add("block", LongType()).add("matrix", MatrixUDT())
    )
    n_blocks, bands = math.ceil(n / height), []
    for band_idx, first_block in enumerate(range(0, n_blocks, BLOCKS_PER_BAND)):
        count = min(BLOCKS_PER_BAND, n_blocks - first_block)
        band_df = reader.parquet(f"{staging_path}/band={band_idx}")
        bands.append(_Band(band_df, first_block * height, count, height, width))
    return bands


def _scatter_matrix(band: _Band) -> np.ndarray:
    """Compute ``X.T @ X`` for the band by summing one partial product per lane pair."""
    lanes = band.lanes
    left = band.for_many_tasks().laid_out("block", f"block % {lanes}", band.count)
    right = band.laid_out("block", f"block div {lanes} % {lanes}", band.count)
    partial_products = left.transpose().multiply(right).blocks
    scatter = partial_products.map(lambda block: block[1].toArray()).treeReduce(np.add)
    partial_products.cleanShuffleDependencies(blocking=True)
    return scatter


def _write_projection(band: _Band, matrix: np.ndarray, output_path: str) -> None:
    """Multiply the band by a small matrix, replicated per lane, and write (row_no, whitened)."""
    spark = band.rows.sparkSession
    lanes = band.lanes
    first_row = band.first_row
    height = band.height
    n_block_rows = math.ceil(band.count / lanes)
    reshaped = band.for_many_tasks().laid_out(
        f"block div {lanes}", f"block % {lanes}", n_block_rows
    )
    dense = DenseMatrix(*matrix.shape, matrix.ravel(order="F"))
    diagonal_blocks = spark.sparkContext.range(lanes, numSlices=1).map(
        lambda lane: ((lane, lane), dense)
    )
    diagonal = BlockMatrix(
        diagonal_blocks, *matrix.shape, *(lanes * size for size in matrix.shape)
    )
    product = reshaped.multiply(diagonal).blocks.map(
        lambda block: (block[0][0] * lanes + block[0][1], block[1].toArray().tolist())
    )
    (
        spark.createDataFrame(
            product, "block long, rows array<array<double>>", verifySchema=False
        )
        .selectExpr("block", "posexplode(rows) AS (place, whitened)")
        .selectExpr(f"{first_row} + block * {height} + place AS row_no", "whitened")
        .write.parquet(output_path)
    )
    product.cleanShuffleDependencies(blocking=True)
