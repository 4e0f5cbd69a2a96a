"""Helpers that stop Catalyst's predicate pushdown from duplicating expensive parsing.

A filter on a parsed value can never reach the file reader. Pushing it down only inlines the parsing
expression into every comparison, and each copy is evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer


def add_pushdown_barrier(parsed_df: DataFrame) -> DataFrame:
    """Stop parsing from being inlined into later filters and lambdas. Rows and column pruning are unaffected.

    Catalyst does not push predicates through a projection with a non-deterministic column. Apply
    filters on raw columns before this step so that they can still reach the reader.
    """
    return (
        parsed_df.selectExpr("*", "spark_partition_id() AS _task")
        .filter("_task >= 0")
        .drop("_task")
    )


def unnest(df: DataFrame, array: Column | str, output_col: str) -> DataFrame:
    """Return one row per non-null array element, avoiding the non-empty filters inferred for ``explode``."""
    return df.withColumn(output_col, explode_outer(array)).filter(
        col(output_col).isNotNull()
    )
