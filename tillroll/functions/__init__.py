"""Column expressions shared by the mart's operators.

All are compositions of built-in Spark SQL functions, so they compile into
whole-stage code and never call back into Python.
"""

from tillroll.functions.expressions import (
    build_time,
    decimal_ratio,
    exact_decimal_ratio,
    flag,
    trim_spaces,
    upper_trim,
)

__all__ = [
    "build_time",
    "decimal_ratio",
    "exact_decimal_ratio",
    "flag",
    "trim_spaces",
    "upper_trim",
]
