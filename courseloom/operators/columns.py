"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, blocking predicate pushdown so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the column's expression once per
    reference. It cannot push the filter below a generator that produces the column.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
