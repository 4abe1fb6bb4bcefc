"""Column names for helpers that must not collide with a caller's columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with its columns called ``names`` renamed, and a function that gives them their names back."""
    held = {}
    for name in names:
        if name in df.columns:
            other = name + "_"
            while other in df.columns:
                other += "_"
            held[name] = other
    return df.withColumnsRenamed(held), lambda out: out.withColumnsRenamed({new: old for old, new in held.items()})
