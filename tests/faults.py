"""Helpers for injecting write failures, listing data files and counting the rows a job reads."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from waybill.sources.table import Table


@contextmanager
def stopped_at(folder: str, after: Callable | None = None) -> Iterator[None]:
    """Fail the write to the table whose path ends in ``folder``, and assert that the block raises.

    Nothing is written to that table, unless ``after`` selects rows for a partial write before the failure.
    """
    original_write = Table._write

    def failing_write(table, rows, mode, layout=None):
        if not table.path.endswith(folder):
            return original_write(table, rows, mode, layout)
        if after:
            original_write(table, after(rows), mode)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield


def list_data_files(table: Table, partition: object = "*") -> set[Path]:
    """Return the Parquet files of a table, optionally limited to one partition."""
    partition_dir = f"{table.partition_by}={partition}/" if table.partition_by else ""
    return set(Path(table.path).glob(f"{partition_dir}*.parquet"))


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read across all of its scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
