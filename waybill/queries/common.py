"""What the ready-made runs share: their registry, default parameters, and a lake of their own to write to."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from waybill.session import apply_default_settings
from waybill.sources.lake import Lake
from waybill.sources.scratch import new_scratch_path

# Fixed rather than "now", so that two runs over one data folder give the same rows.
LOAD_TIME = datetime(2026, 4, 27, tzinfo=UTC)
INITIAL_LOAD_END_DATE = date(2026, 3, 26)
DASHBOARD_DAY = date(2026, 3, 27)

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Offer a function on the command line, and have it tune whatever session it is given."""

    @wraps(function)
    def run(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
        return function(apply_default_settings(spark), data_dir, **parameters)

    QUERIES[function.__name__] = run
    return run


def new_lake(spark: SparkSession) -> Lake:
    """An empty lake in the cluster's shared folder."""
    return Lake(spark, new_scratch_path(spark, "lake"))
