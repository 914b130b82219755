"""Predicates on status codes.

Ledger stock and sales treat a missing status differently, so there are two
predicates. Both compare the raw column with literals so that Spark pushes them
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def posted(status: Column, void_status: str) -> Column:
    """A counted ledger row: status neither void nor missing (NULL or '')."""
    return (status != F.lit(void_status)) & (status != F.lit(""))


def not_void(status: Column, void_status: str) -> Column:
    """Not cancelled: a missing status (NULL or '') counts as valid."""
    return ~status.eqNullSafe(F.lit(void_status))
