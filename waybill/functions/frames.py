"""DataFrame helpers for schema conformance, unions and evaluating expensive expressions once."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.schemas import Schema


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling those missing from ``df`` with null."""
    existing_columns = set(df.columns)
    exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Limited to one column per projection.

    Catalyst's predicate pushdown inlines a projected expression into the filter once per reference. It cannot
    push through a generator, so the expression is wrapped in one that yields exactly one row.
    """
    return F.explode(F.array(expr))
