"""Exact monetary totals, id ranges and hash buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartferry.functions.columns import ColumnOrName, as_column

ID_RANGE_WIDTH = 1000

TOTAL_TYPE = "decimal(38,2)"


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to :data:`TOTAL_TYPE`, replacing null with 0.00."""
    return F.zeroifnull(amount).cast(TOTAL_TYPE)


def money_total(amount: ColumnOrName) -> Column:
    """Sum amounts exactly to the cent at any row count, returning 0.00 for empty or all-null input."""
    return money_or_zero(F.sum(as_column(amount).cast(TOTAL_TYPE)))


def total(column: ColumnOrName) -> Column:
    """Sum an integer column, returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(column))


def id_range_start(key: ColumnOrName, width: int = ID_RANGE_WIDTH) -> Column:
    """Return the exclusive lower bound of a positive id's range: 0 for ids 1 to ``width``, and so on."""
    zero_based_id = as_column(key) - 1
    return zero_based_id - zero_based_id % width


def hash_bucket(key: ColumnOrName, buckets: Column | int) -> Column:
    """Hash a key to a bucket from 0 to ``buckets - 1``. The result is deterministic, so task retries are safe."""
    return F.pmod(F.xxhash64(key), buckets).cast("int")
