"""Mergeable sketches for approximate distinct counts and heavy hitters.

Distinct counts use Spark's DataSketches HLL aggregate. Values are hashed
to 64 bits first, so every value (the empty string included) is counted;
small sets stay in the sketch's exact list mode, and large ones have a
relative standard error of about 1.1% at the default ``lg_k`` of 13.
Sketches merge in the partial aggregation, so a hot group costs one sketch
per task, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 13


def distinct_key(*cols: str | Column) -> Column:
    """A 64-bit hash standing for the tuple of ``cols``; NULL if any is NULL."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    return F.when(~any_null, F.xxhash64(*parts))


def distinct_sketch(*cols: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """HLL sketch of the distinct non-NULL tuples of ``cols`` (binary, mergeable)."""
    return F.hll_sketch_agg(distinct_key(*cols), lg_k)


def approx_distinct(*cols: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL tuples of ``cols``."""
    return F.hll_sketch_estimate(distinct_sketch(*cols, lg_k=lg_k))


def heavy_hitters(col: str, k: int, tracked: int = 10000) -> Column:
    """Frequent-items sketch result: array of (item, count) for the k most
    frequent non-NULL values, counts within about 3.5 / tracked of the row
    count. Built on Spark's ``approx_top_k`` aggregate."""
    return F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(tracked)})")
