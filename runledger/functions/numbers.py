"""Integer division, and formatting of doubles for error messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    isnan,
    java_method,
    lit,
    pmod,
    regexp_replace,
    when,
)

# Spark's bundled JSON writer produces the shortest representation; a cast does not before Java 19 (2e23 is
# formatted as 1.9999999999999998E23).
_NUMBER_WRITER = "com.fasterxml.jackson.core.io.NumberOutput"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the whole bigint range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def float_text(value: Column) -> Column:
    """Format `value` as the shortest decimal that round-trips: 100.0, 10000000.0, 1e+16, 2.5e-07, nan, -inf."""
    digits = java_method(lit(_NUMBER_WRITER), lit("toString"), value, lit(True))
    signed_exponent = regexp_replace(digits, r"E(\d)", "E+$1")
    two_digit_exponent = regexp_replace(signed_exponent, r"E-(\d)$", "E-0$1")
    scientific = regexp_replace(two_digit_exponent, r"(\.0)?E", "e")
    positional = regexp_replace(
        digits.cast("decimal(38,21)").cast("string"), r"(?<!\.)0+$", ""
    )
    magnitude = F.abs(value)
    return (
        when(isnan(value), "nan")
        .when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .when(magnitude == 0, digits)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), positional)
        .when(value.isNotNull(), scientific)
    )
