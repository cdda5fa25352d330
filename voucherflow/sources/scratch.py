"""Staging of intermediate tables in the cluster's shared checkpoint directory.

Staging materializes a table once for reuse, truncates its lineage so that executor loss causes no
recomputation, and gives the planner accurate size statistics.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from voucherflow.sources.files import Location, write_parquet

LOCAL_SCRATCH_VARIABLE = "VOUCHERFLOW_LOCAL_SCRATCH"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    The setting is optional only in local mode, which falls back to the VOUCHERFLOW_LOCAL_SCRATCH
    environment variable, then to a directory under the SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    return os.environ.get(LOCAL_SCRATCH_VARIABLE, default_dir)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/voucherflow-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Provide a temporary directory for tables staged in this block, and delete it on exit."""
    folder = new_scratch_path(spark)
    token = _workspace.set(folder)
    try:
        yield
    finally:
        _workspace.reset(token)
        Location(spark, folder).delete()


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, optionally in another session."""
    spark = spark or df.sparkSession
    return _write_and_read_back(df, new_staging_path(spark), spark)


def staged_result[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to stage its result and clean up its intermediate staged tables.

    The function's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(build)
    def wrapper(spark_or_df: SparkSession | DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = (
            spark_or_df
            if isinstance(spark_or_df, SparkSession)
            else spark_or_df.sparkSession
        )
        folder = new_staging_path(spark)
        with workspace(spark):
            return _write_and_read_back(
                build(spark_or_df, *args, **kwargs), folder, spark
            )

    return wrapper


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path for a staged table, inside the current workspace if there is one."""
    parent = _workspace.get()
    return f"{parent}/{uuid.uuid4().hex}" if parent else new_scratch_path(spark)


def _write_and_read_back(df: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    write_parquet(df, folder)
    return spark.read.schema(df.schema).parquet(folder)
