"""Flag tests and the per-carrier outcome measures.

Flags (``cancelled``, ``diverted``) are integers that mean "yes" only when
exactly 1; NULL is not 1. Reason codes are compared case-sensitively.

The outcome measures come in two forms: ``outcome_measures`` computes the
final values in one aggregation, while ``outcome_partials`` keeps sums and
counts that can be added across batches and turned into the same values by
``outcome_finish``. Incremental and streaming jobs use the second form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schemas import REASON_COLUMNS

OUTCOME_COLUMNS = [
    "correct_count",
    "diverted_count",
    "cancelled_count",
    "avg_distance",
    "avg_air_time",
] + [name for _, name in REASON_COLUMNS]

_PARTIAL_COUNTS = ["correct_count", "diverted_count", "cancelled_count"] + [
    name for _, name in REASON_COLUMNS
]
PARTIAL_COLUMNS = _PARTIAL_COUNTS + [
    "distance_sum",
    "distance_n",
    "air_time_sum",
    "air_time_n",
    "flights",
]


def is_one(c: str | Column) -> Column:
    """True when the flag equals 1; NULL flags are false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col == 1, F.lit(False))


def not_one(c: str | Column) -> Column:
    """True when the flag is anything but 1, NULL included."""
    return ~is_one(c)


def eq_flag(c: str | Column, value) -> Column:
    """1 when the column equals ``value`` (case-sensitive for text), else 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == value, 1).otherwise(0)


def _reason_counts() -> list[Column]:
    return [
        F.count_if(F.col("cancellation_reason") == code).alias(name)
        for code, name in REASON_COLUMNS
    ]


def outcome_measures() -> list[Column]:
    """Aggregate columns of the carrier outcome summary, in output order."""
    return [
        F.count_if(not_one("cancelled") & not_one("diverted")).alias("correct_count"),
        F.count_if(is_one("diverted")).alias("diverted_count"),
        F.count_if(is_one("cancelled")).alias("cancelled_count"),
        F.avg("distance").alias("avg_distance"),
        F.avg("air_time").alias("avg_air_time"),
        *_reason_counts(),
    ]


def outcome_partials() -> list[Column]:
    """Additive aggregate columns from which the outcome measures follow."""
    return [
        F.count_if(not_one("cancelled") & not_one("diverted")).alias("correct_count"),
        F.count_if(is_one("diverted")).alias("diverted_count"),
        F.count_if(is_one("cancelled")).alias("cancelled_count"),
        *_reason_counts(),
        F.sum(F.col("distance").cast("long")).alias("distance_sum"),
        F.count("distance").alias("distance_n"),
        F.sum("air_time").alias("air_time_sum"),
        F.count("air_time").alias("air_time_n"),
        F.count(F.lit(1)).alias("flights"),
    ]


def outcome_merge() -> list[Column]:
    """Aggregate columns that add partial rows of one key together."""
    out = []
    for name in PARTIAL_COLUMNS:
        if name == "air_time_sum":
            out.append(F.sum(name).alias(name))
        else:
            out.append(F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name))
    return out


def outcome_finish() -> list[Column]:
    """Final outcome columns, in output order, from merged partial columns."""
    return [
        F.col("correct_count"),
        F.col("diverted_count"),
        F.col("cancelled_count"),
        F.try_divide(F.col("distance_sum").cast("double"), F.col("distance_n")).alias(
            "avg_distance"
        ),
        F.try_divide(F.col("air_time_sum"), F.col("air_time_n")).alias("avg_air_time"),
        *[F.col(name) for _, name in REASON_COLUMNS],
    ]
