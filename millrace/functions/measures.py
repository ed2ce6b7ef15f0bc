"""Sums, ratios and flags with consistent null handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY = "decimal(38,2)"


def _to_column(value: str | Column) -> Column:
    return col(value) if isinstance(value, str) else value


def or_zero(value: str | Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: str | Column, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null when there are none."""
    return or_zero(F.sum(value if where is None else when(where, _to_column(value))))


def to_money(amount: str | Column) -> Column:
    """Cast an amount to `MONEY`, the decimal type used for all reported monetary totals."""
    return _to_column(amount).cast(MONEY)


def sum_money(amount: str | Column, where: Column | None = None) -> Column:
    """Sum an amount with `total` and cast the result with `to_money`."""
    return to_money(total(amount, where))


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide as doubles, returning null when the denominator is null or zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def is_true(flag: str | Column) -> Column:
    """Check whether a flag is true, treating null as false."""
    return _to_column(flag).eqNullSafe(True)


def accepted_or_default(
    value: str | Column, accepted_values: Sequence[str], default: str
) -> Column:
    """Return `value` if it exactly matches one of `accepted_values`, or `default` for anything else, including null."""
    return when(_to_column(value).isin(*accepted_values), _to_column(value)).otherwise(
        default
    )
