"""Collision-free names for the temporary columns that operators add to an input DataFrame."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it differs from every column in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
