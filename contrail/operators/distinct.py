"""Exact copies of rows, found without moving whole rows.

``dropDuplicates`` over a wide table keeps every row in the memory of the task
that read it and then shuffles it, only to find that hardly any has a copy. Here
one number per row is counted instead. A row whose number occurs once has no
copy and stays where it is; only rows that share a number are compared in full,
so the result is exact however many numbers coincide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from contrail.sources.sinks import remove_scratch, stored

_NUMBER = "_row_number"
#: The most shared numbers that every task gets a copy of.
_MOST_SHARED = 2_000_000


def split_copies(df: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """``df`` in two parts: rows that surely have no copy, and all the others.

    Reads ``df`` once at the call. A part is None if the other one is all of
    ``df``: without copies there are no others, and with more than two million
    shared numbers every row counts as one.
    """
    numbered = df.withColumn(_NUMBER, F.xxhash64(*df.columns))
    counts = numbered.groupBy(_NUMBER).agg(F.count(F.lit(1)).alias("n"))
    shared, path = stored(counts.where("n > 1").select(_NUMBER), "shared-numbers")
    n = shared.count()
    if n == 0 or n > _MOST_SHARED:
        remove_scratch(df.sparkSession, path)
        return (None, df) if n else (df, None)
    shared = F.broadcast(shared)
    single = numbered.join(shared, _NUMBER, "left_anti").drop(_NUMBER)
    return single, numbered.join(shared, _NUMBER, "left_semi").drop(_NUMBER)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each different row of ``df`` once (NULL equals NULL, text exact).

    As with ``dropDuplicates``, -0.0 equals 0.0 and comes out as 0.0.
    The few rows that had copies are stored, so that a job that uses the result
    more than once doesn't look for them again.
    """
    single, others = split_copies(df)
    if single is None:
        return others.dropDuplicates()
    # Adding zero turns -0.0 into 0.0 and changes no other number.
    real = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    single = single.withColumns({c: (F.col(c) + F.lit(0.0)).cast(df.schema[c].dataType) for c in real})
    if others is None:
        return single
    kept, _ = stored(others.dropDuplicates(), "copies")
    return single.union(kept)
