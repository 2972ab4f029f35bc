"""Exact decimal arithmetic for monetary amounts, always rounding half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DecimalType

from revtide.months import MONTHS_PER_YEAR

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)
RATE_TYPE = DecimalType(14, 6)
PERCENT_TYPE = DecimalType(18, 1)


def divide_and_round(dividend: str, divisor: str, result_type: DecimalType) -> Column:
    """Return ``dividend / divisor`` rounded once to ``result_type``; null on division by zero or overflow.

    Spark's decimal division first rounds to an intermediate scale, which can push a value just below a midpoint
    onto it. Integer division in half-units avoids this double rounding. ``result_type`` may have up to 18 digits.
    """
    half_unit = Decimal(5).scaleb(-result_type.scale - 1)
    min_divisor_ratio = Decimal(5).scaleb(result_type.scale - result_type.precision - 1)
    return expr(f"""CASE WHEN abs({divisor}) > abs({dividend}) * {min_divisor_ratio:f}
            THEN try_cast((({dividend}) * {1 / half_unit:f} DIV ({divisor})) * {half_unit} AS {result_type.simpleString()})
        END""")


def net_of_tax(gross: str, tax_rate: str) -> Column:
    """Return the amount net of tax in the billing currency. ``tax_rate`` is a fraction such as 0.19."""
    return divide_and_round(gross, f"1 + {tax_rate}", AMOUNT_TYPE)


def net_in_eur(gross: str, tax_rate: str, exchange_rate: str) -> Column:
    """Return the amount net of tax in EUR; null unless the exchange rate (local units per EUR) is positive."""
    converted = divide_and_round(
        gross, f"(1 + {tax_rate}) * ({exchange_rate})", AMOUNT_TYPE
    )
    return when(expr(f"{exchange_rate} > 0"), converted)


def monthly_amount(net: str, months: int = MONTHS_PER_YEAR) -> Column:
    """Return the monthly recurring amount: ``net`` divided evenly over ``months``."""
    return expr(f"CAST(({net}) / {months} AS {AMOUNT_TYPE.simpleString()})")


def cast_to_total(amount: str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, the output type of all monetary totals."""
    return expr(f"CAST({amount} AS {TOTAL_TYPE.simpleString()})")


def total(amount: str) -> Column:
    """Aggregate function: sum the non-null amounts, returning null if there are none."""
    return cast_to_total(f"sum({amount})")


def sum_or_zero(amount: str) -> Column:
    """Aggregate function: sum the non-null amounts, returning 0 if there are none."""
    return cast_to_total(f"coalesce(sum({amount}), 0)")


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` as an unrounded double; null if ``denominator`` is 0."""
    return expr(f"try_divide(double({numerator}), double({denominator})) * 100")
