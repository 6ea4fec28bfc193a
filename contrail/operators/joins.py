"""Fact-to-dimension lookups.

Joins are inner equi-joins on one code with exact text equality; NULL keys
match nothing and a code listed twice multiplies the fact row. The join
strategy is left to Spark's planner: a dimension whose estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, so the fact is
never shuffled, and a larger one falls back to a shuffled join that AQE
can split when a hot key (a hub airport) skews it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join ``dim`` onto ``fact`` by ``fact_key == dim_key``.

    ``columns`` maps dimension columns to the names they take in the result,
    so one dimension can be joined in several roles without name clashes.
    """
    key_alias = f"__{fact_key}__key"
    side = dim.select(
        F.col(dim_key).alias(key_alias),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    joined = fact.join(side, fact[fact_key] == side[key_alias], how)
    return joined.drop(key_alias)
