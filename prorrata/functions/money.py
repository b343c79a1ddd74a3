"""Monetary column functions. Amounts are always decimals and round half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, translate, when

from prorrata.functions import ColumnOrName, as_column, integer_divide
from prorrata.functions.text import matches_fully

AMOUNT = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
EXACT_SHARE_TYPE = "decimal(28,6)"
EXACT_FEE_TYPE = "decimal(28,8)"
CENT = Decimal("0.01")

# Late-fee rates: for paying between the two due dates, and for paying after both or not at all.
GRACE_RATE = Decimal("0.02")
LATE_RATE = Decimal("0.05")

# Manually entered amounts may use "." or "," for either separator; bank amounts use a decimal point.
MANUAL_AMOUNT_PATTERN = "-?[0-9]+([.,][0-9]{3})*([.,][0-9]{2})?"
BANK_AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{2})?"


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round the amount to cents."""
    return as_column(amount).cast(TOTAL_TYPE)


def round_to_cents_or_zero(amount: ColumnOrName) -> Column:
    """Round the amount to cents, treating null as zero."""
    return coalesce(round_to_cents(amount), lit(0))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amount over rows matching the optional `where` condition, or return zero if none do."""
    return round_to_cents_or_zero(
        F.sum(amount if where is None else when(where, as_column(amount)))
    )


def exact_share(
    amount: ColumnOrName, percentage: ColumnOrName = "coeficiente"
) -> Column:
    """Return a unit's unrounded prorated share of an amount, or null if either input is null."""
    return (round_to_cents(amount) * as_column(percentage) * lit(Decimal("0.01"))).cast(
        EXACT_SHARE_TYPE
    )


def unit_due(amount: ColumnOrName, percentage: ColumnOrName = "coeficiente") -> Column:
    """Return a unit's billed share, rounded to cents, or zero if either input is null."""
    return round_to_cents_or_zero(exact_share(amount, percentage))


def divide_to_cents(dividend: Column, divisor: Column) -> Column:
    """Divide and round to cents, avoiding double rounding.

    High-precision decimal division rounds to six places, which can push a quotient up to a half
    cent. Truncating the quotient to three places first prevents this.
    """
    return round_to_cents(
        (dividend - dividend % (divisor * lit(Decimal("0.001")))) / divisor
    )


def integer_divide_amount(amount: Column, divisor: Decimal) -> Column:
    """Integer-divide an amount by a divisor that is a whole number of cents.

    Decimal division is much slower than integer division, so it is used only for very large amounts.
    """
    bigint_quotient = integer_divide((amount * 100).cast("bigint"), int(divisor * 100))
    return when(F.abs(amount) < 10**16, bigint_quotient).otherwise(
        integer_divide(amount, lit(divisor))
    )


def late_fee(due: ColumnOrName, paid: ColumnOrName) -> Column:
    """Compute the unrounded late fee using `first_paid`, `last_paid`, `first_due` and `second_due`.

    If nothing was paid, the late rate applies to the full amount due. Otherwise the outstanding
    balance incurs the grace rate if the first payment fell between the due dates, plus the late
    rate if the last payment fell after the second due date. Overpayment can give a negative fee,
    and a null date never makes a payment late.
    """
    due = as_column(due)
    paid = as_column(paid)
    zero_rate = lit(Decimal("0.00"))
    first_paid = col("first_paid")
    second_due = col("second_due")
    first_paid_in_grace_period = (first_paid > col("first_due")) & (
        first_paid <= second_due
    )
    grace_rate = when(first_paid_in_grace_period, GRACE_RATE).otherwise(zero_rate)
    late_rate = when(col("last_paid") > second_due, LATE_RATE).otherwise(zero_rate)
    rate = grace_rate + late_rate
    fee = when(paid == 0, due * lit(LATE_RATE)).when(rate > 0, (due - paid) * rate)
    return fee.otherwise(0).cast(EXACT_FEE_TYPE)


def strip_currency_formatting(text: ColumnOrName) -> Column:
    """Remove spaces and currency signs."""
    return translate(text, " $", "")


def parse_typed_amount(text: ColumnOrName) -> Column:
    """Parse a manually entered amount such as 1,234.50, 1.234,50, 1,234,50 or $ 1.234.

    Only a final separator followed by two digits is treated as the decimal separator.
    """
    stripped = strip_currency_formatting(text)
    normalized = translate(regexp_replace(stripped, "[.,](?=[0-9]{3})", ""), ",", ".")
    return when(
        matches_fully(stripped, MANUAL_AMOUNT_PATTERN), normalized.try_cast(AMOUNT)
    )


def parse_bank_amount(text: ColumnOrName) -> Column:
    """Parse a bank amount (decimal point, no thousands separators), returning null if invalid."""
    stripped = strip_currency_formatting(text)
    return when(matches_fully(stripped, BANK_AMOUNT_PATTERN), stripped.try_cast(AMOUNT))


def parse_percentage(text: ColumnOrName) -> Column:
    """Parse a percentage (0 to 100, up to two decimals after "," or "."), returning null if invalid."""
    value = translate(text, ",", ".").try_cast("decimal(5,2)")
    return when(
        matches_fully(text, "[0-9]{1,3}([.,][0-9]{1,2})?") & (value <= 100), value
    )
