"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory is read-only, so queries that write tables use a new lake under ``spark.checkpoint.dir``
and return the stored data. The ``sql`` directory contains equivalent DuckDB queries for cross-checking results.
"""

from waybill.queries import (
    ingestion,
    layers,
    monitors,
    predictions,
    reports,
    serving,
    warehouse,
)
from waybill.queries.common import QUERIES

__all__ = [
    "QUERIES",
    "ingestion",
    "layers",
    "monitors",
    "predictions",
    "reports",
    "serving",
    "warehouse",
]
