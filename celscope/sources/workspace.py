"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from celscope.errors import InputError
from celscope.sources.filesystem import Folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_active_units_of_work: ContextVar[tuple[ExitStack, ...]] = ContextVar(
    "open_units", default=()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="celscope-"))
    return sc.getCheckpointDir()


def new_output_location(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, for runs that specify no output location."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{_unique_name(label)}"


def create_temp_location(
    spark: SparkSession, label: str, outlive_unit: bool = False
) -> str:
    """Create a checkpoint subdirectory that is deleted when the current ``unit_of_work`` or the application ends.

    With ``outlive_unit``, cleanup is deferred to the scope enclosing the innermost unit. Use it for that unit's result.
    """
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = _unique_name(label)
    delete_temp_dir = folder.create_temporary(name)
    if active_units := _active_units_of_work.get()[: -1 if outlive_unit else None]:
        active_units[-1].callback(delete_temp_dir)
    return folder.path(name)


def materialize(rows: DataFrame, outlive_unit: bool = False) -> DataFrame:
    """Write the rows to Parquet in a directory from :func:`create_temp_location`, and read them back.

    This truncates the lineage. Unlike a checkpoint, it also allows downstream column pruning and
    gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    location = f"{create_temp_location(spark, 'step', outlive_unit)}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def unit_of_work() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so that they do not accumulate in long runs."""
    with ExitStack() as cleanup:
        cleanup.callback(
            _active_units_of_work.reset,
            _active_units_of_work.set((*_active_units_of_work.get(), cleanup)),
        )
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the actions inside the block. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _unique_name(label: str) -> str:
    return f"celscope-{label}-{uuid.uuid4().hex}"
