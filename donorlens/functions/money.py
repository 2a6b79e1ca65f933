"""Exact money arithmetic for aggregations.

Amounts are decimal(18,2).  Spark sums them into decimal(28,2), which is
wider than a long, so every update of such a sum goes through
``java.math.BigDecimal``.  Summing the amount in integer cents uses
primitive longs instead and is exact (a long holds 92 quadrillion dollars;
under ANSI mode an overflow raises rather than wraps); the total is turned
back into decimal(28,2) once per output row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def cents(amount: Column) -> Column:
    """A two-decimal amount as integer cents (NULL stays NULL)."""
    return (amount * 100).cast("long")


def from_cents(total: Column) -> Column:
    """A sum of cents back as decimal(28,2) dollars."""
    return (total.cast("decimal(28,0)") / 100).cast(MONEY)


def sum_money(amount: Column) -> Column:
    """Sum of amounts as decimal(28,2); NULL when there is no non-NULL amount."""
    return from_cents(F.sum(cents(amount)))


def total_money(amount: Column) -> Column:
    """Sum of amounts as decimal(28,2); 0 when there is nothing to add."""
    return F.coalesce(sum_money(amount), F.lit(0).cast(MONEY))
