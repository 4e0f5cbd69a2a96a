"""Helpers for column names and references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Column expressions through unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name from a file header so it can be selected even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix the name with underscores until it does not collide with any column of the DataFrames."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
