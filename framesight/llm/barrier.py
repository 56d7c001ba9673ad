"""Columns that Spark computes once, and names that no other column has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with more columns, each computed exactly once for a row.

    A plain projection may be merged into the next one, which moves its expressions into lambdas
    that run for every array element.  A generator of one element is never merged.
    """
    made = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))).alias("made")
    return rows.select("*", made).select(*[rows[c] for c in rows.columns], "made.*")


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` is called so, in any case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
