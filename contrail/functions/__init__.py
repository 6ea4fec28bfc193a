"""Column expressions shared by the queries: flags, measures and statistics."""

from contrail.functions.measures import (
    eq_flag,
    is_one,
    not_one,
    outcome_finish,
    outcome_measures,
    outcome_partials,
    outcome_merge,
)
from contrail.functions.stats import haversine_miles, ols_columns, pearson

__all__ = [
    "eq_flag",
    "haversine_miles",
    "is_one",
    "not_one",
    "ols_columns",
    "outcome_finish",
    "outcome_measures",
    "outcome_merge",
    "outcome_partials",
    "pearson",
]
