"""Column expressions shared by the operators; all run inside the JVM."""

from tradeweave.functions.values import (
    clamped_difference,
    clean_columns,
    heading,
    na_to_zero,
    nan_to_null,
    strip_key_prefix,
    sum_or_zero,
    zero_to_null,
)

__all__ = [
    "clamped_difference",
    "clean_columns",
    "heading",
    "na_to_zero",
    "nan_to_null",
    "strip_key_prefix",
    "sum_or_zero",
    "zero_to_null",
]
