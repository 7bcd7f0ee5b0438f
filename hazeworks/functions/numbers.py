"""Column expressions for parsing and rounding numbers."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    try_divide,
    when,
)

from hazeworks.functions.text import extract_full_match

# Stricter than a cast, which also accepts 'NaN', 'inf', '1d' and hexadecimal. The possessive
# quantifiers keep matching linear-time on long invalid input.
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null. Unlike `when`, this evaluates `number` only once."""
    return get(reduce(array_remove, (math.nan, math.inf, -math.inf), array(number)), 0)


def parse_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null if invalid."""
    return finite_or_null(extract_full_match(text, _DECIMAL_PATTERN).try_cast("double"))


def parse_whole_number(text: Column | str, kind: str = "bigint") -> Column:
    """Parse an integer that fits type `kind`, or return null. Also accepts '17.0' and '1.7e1'."""
    integer_text = extract_full_match(text, "[+-]?+[0-9]++", ending=r"(?:\.0*+)?+")
    decimal_text = extract_full_match(text, _DECIMAL_PATTERN)
    as_double = decimal_text.try_cast("double")
    # The double filters out fractions and extreme exponents, but is too imprecise for the result.
    as_decimal = decimal_text.try_cast("decimal(38,19)")
    in_range = (as_double % 1 == 0) & (F.abs(as_double) < 1e19)
    exact_value = when(as_double == 0, 0).when(
        in_range, when(as_decimal % 1 == 0, as_decimal.try_cast(kind))
    )
    return coalesce(integer_text.try_cast(kind), exact_value)


def parse_flag(text: Column | str) -> Column:
    """Return true for a non-zero number and false for zero, invalid input or null."""
    return coalesce(parse_number(text) != 0, lit(False))


def round_float_noise(number: Column | str) -> Column:
    """Round to 10 decimals to remove floating-point noise caused by summation order in a mean."""
    return F.round(number, 10)


def reported(number: Column) -> Column:
    """Round for reporting: to 10 decimals, then to 2, with ties rounded away from zero."""
    rounded = F.round(number.try_cast("decimal(38,10)"), 2).cast("double")
    return coalesce(rounded, number)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two means, returning null if the denominator rounds to zero at 10 decimals."""
    return when(round_float_noise(denominator) != 0, try_divide(numerator, denominator))
