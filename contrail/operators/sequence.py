"""The previous row of each row within ordered groups, without ordering a
whole group in one task.

A plain ``lag`` over ``Window.partitionBy(group)`` sends every row of a
group to one task. Here rows are ordered by ``(bucket, *order)`` within a
group in two window passes: the first orders rows within each
(group, bucket); the second orders only the first and last row of every
bucket across the group, while all other rows stay where they are.
The first row of a bucket then takes the last row of the bucket before it.
A hot group is spread over as many tasks as it has buckets, and there is no
self-join. The more rows a bucket has, the fewer are moved twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str],
    carry: Sequence[str],
    name: str = "prev",
) -> DataFrame:
    """``df`` plus a struct column ``name`` holding the ``carry`` columns of
    the previous row in (``bucket``, ``*order``) order within ``group``;
    NULL for the first row of a group. ``bucket`` must not be NULL, and
    (``bucket``, ``*order``) should be unique within a group for the order
    to be total."""
    cols = df.columns
    within = Window.partitionBy(*group, bucket).orderBy(*order)
    row = F.struct(*[F.col(c).alias(c) for c in carry])
    first_pass = df.select(
        *cols,
        F.lag(row).over(within).alias("_prev_in_bucket"),
        F.lead(F.lit(1)).over(within).isNull().alias("_is_last"),
    )
    is_head = F.col("_prev_in_bucket").isNull()
    is_edge = is_head | F.col("_is_last")
    across = Window.partitionBy(*group).orderBy(bucket, "_is_last")
    edges = first_pass.where(is_edge).select(
        *cols,
        F.when(is_head, F.lag(row).over(across)).otherwise(F.col("_prev_in_bucket")).alias(name),
    )
    inner = first_pass.where(~is_edge).select(*cols, F.col("_prev_in_bucket").alias(name))
    return edges.union(inner)
