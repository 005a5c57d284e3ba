"""Exact arithmetic on money and quantities.

Both use decimals because floating-point sums depend on the order in which partitions finish.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, nullif, regexp_extract, try_divide, when

MONEY = "decimal(18,2)"
QUANTITY = "decimal(12,3)"
# Wider than QUANTITY because product returns can push a stock balance above any single quantity.
BALANCE = "decimal(18,3)"
# Unrounded sum of quantity * price.
REVENUE = "decimal(38,5)"

_SIGNIFICAND = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL_PATTERN = rf"\A{_SIGNIFICAND}\s*+\z"
_SCIENTIFIC_NOTATION_PATTERN = rf"\A{_SIGNIFICAND}[eE]([+-]?\d++)\s*+\z"
_NONZERO_SIGNIFICAND = r"\A[^eE1-9]*+[1-9]"


def parse_quantity(text: Column) -> Column:
    """Parse a user-entered quantity, rounding to three decimal places. Return null if it is invalid.

    A valid quantity is an ASCII number with an optional sign, decimal point, exponent and surrounding
    whitespace, whose absolute value is below one billion after rounding.
    """
    value = text.try_cast(QUANTITY)
    exponent = regexp_extract(text, _SCIENTIFIC_NOTATION_PATTERN, 1).try_cast("double")
    # An exponent beyond this limit overflows or rounds to zero, but the cast would still try to expand it.
    exponent_limit = length(text) + 9
    # Validate before casting, because every failed cast throws and catches an exception internally.
    scientific_value = (
        when(~text.rlike(_SCIENTIFIC_NOTATION_PATTERN), None)
        .when(
            ~text.rlike(_NONZERO_SIGNIFICAND) | (exponent < -exponent_limit),
            lit(0).cast(QUANTITY),
        )
        .when(exponent <= exponent_limit, value)
    )
    return when(text.rlike(_DECIMAL_PATTERN), value).otherwise(scientific_value)


def mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is zero."""
    return try_divide(total.cast("double"), count)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return the exact mean rounded to two decimal places (HALF_UP), or null if ``count`` is zero.

    Dividing first would cause double rounding, which can give the wrong result near a tie.
    """
    numerator = F.abs(total).cast("decimal(32,2)") * 200 + count
    denominator = nullif(count * 2, lit(0))
    hundredths = ((numerator - numerator % denominator) / denominator).cast(
        "decimal(32,0)"
    )
    return (when(total < 0, -hundredths).otherwise(hundredths) / 100).cast(
        "decimal(32,2)"
    )


def money_text(amount: Column) -> Column:
    """Format a decimal amount to two decimal places (HALF_UP), e.g. ``-1234.50``."""
    return amount.cast("decimal(38,2)").cast("string")


def whole_units(quantity: Column) -> Column:
    """Truncate a quantity toward zero, e.g. 23.5 becomes 23."""
    return quantity.cast("bigint")
