"""Carrying whole input rows through an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, **computed: Column) -> DataFrame:
    """``df`` as one struct column ``row``, beside the ``computed`` columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    return df.select(row, *[value.alias(name) for name, value in computed.items()])


def unpacked(df: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """Back to the input's ``columns``, then ``results``.

    A result with the name of an input column takes that column's place.
    """
    by_name = {name.lower(): value for name, value in results.items()}
    kept = [
        by_name.pop(c.lower(), F.col("row").getField(c)).alias(c) for c in columns
    ]
    rest = [value.alias(name) for name, value in results.items() if name.lower() in by_name]
    return df.select(*kept, *rest)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many leading underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
