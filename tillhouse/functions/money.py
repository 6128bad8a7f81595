"""Money arithmetic. Amounts use decimals, so totals do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Type of a summed amount. Re-aggregated totals are cast back to it to keep stored schemas stable.
MONEY_TOTAL = DecimalType(22, 2)


def round_money(amount: Column) -> Column:
    """Round a decimal to cents, with ties rounded away from zero."""
    return F.round(amount, 2)


def net_revenue(price: Column, quantity: Column, discount: Column) -> Column:
    """Return price times quantity after a fractional discount, rounded to cents."""
    return round_money(price * quantity * (1 - discount))


def mean_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents, or null if the count is 0."""
    return round_money(F.try_divide(total.cast(MONEY_TOTAL), count)).cast(MONEY_TOTAL)


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Use as the last step before presenting a result."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
