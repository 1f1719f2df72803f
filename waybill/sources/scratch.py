"""Materialize intermediate results to shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waybill.session import is_local
from waybill.sources.files import Location

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/waybill/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_snapshots(spark: SparkSession) -> Iterator[None]:
    """Write snapshots taken in this context to a temporary directory that is deleted on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        Location(spark, temp_dir).remove()


def snapshot(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` in the scratch directory and read them back, truncating their lineage.

    Unlike ``checkpoint()``, Parquet supports column pruning and gives the optimizer an accurate size,
    so it can broadcast a small result without first shuffling the other side of the join.
    The result is bound to the ``reader`` session, which defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    return _write_and_reload(rows, _snapshot_path(spark), spark)


def snapshot_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return a :func:`snapshot` of the result of ``build_fn`` and delete any intermediate snapshots it created."""
    path = _snapshot_path(spark)
    with temporary_snapshots(spark):
        return _write_and_reload(build_fn(), path, spark)


def _snapshot_path(spark: SparkSession) -> str:
    temp_dir = _temporary_folder.get()
    return (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_scratch_path(spark, "snapshot")
    )


def _write_and_reload(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def snapshot_with_count(
    rows: DataFrame, condition: Column | None = None, reader: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Return a :func:`snapshot` and its row count in one pass, counting only rows matching ``condition`` if given."""
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    snapshot_df, metrics = snapshot_with_metrics(rows, reader, rows=count_expr)
    return snapshot_df, metrics["rows"]


def snapshot_with_metrics(
    df: DataFrame, reader: SparkSession | None = None, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return a :func:`snapshot` and a dict of small named aggregates observed in the same pass."""
    observation = Observation()
    snapshot_df = snapshot(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        reader,
    )
    return snapshot_df, observation.get
