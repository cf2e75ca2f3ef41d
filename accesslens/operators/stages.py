"""Evaluate expensive per-row expressions once.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting the full expressions, and it inlines struct fields into
every reference.  For parsers that fan one parsed value (a JSON object, a
token array) out into many columns this evaluates the parse many times per
row.  Adding the columns through a generator (``inline`` of a one-element
array) is a boundary neither rule crosses: the generator evaluates each
expression once, and filters above it test plain attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, **cols: Column) -> DataFrame:
    """``df`` plus the named columns, each computed once per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in cols.items()]))))
