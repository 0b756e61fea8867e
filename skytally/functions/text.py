"""Column expressions for cleaning and parsing the feed's string values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    regexp_extract,
    rtrim,
    substring_index,
    translate,
    when,
)
from pyspark.sql.types import IntegralType

from skytally.functions.columns import ColumnOrName, as_column

NOT_AVAILABLE = "N/A"

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "1f" and hexadecimal floats.
_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def is_known(value: ColumnOrName) -> Column:
    """Check that `value` is not a missing-value marker (null, '' or 'N/A'). Never returns null."""
    value = as_column(value)
    return value.isNotNull() & ~value.isin("", NOT_AVAILABLE)


def known_or_null(value: ColumnOrName) -> Column:
    """Normalise the feed's missing-value markers to null."""
    return when(is_known(value), as_column(value))


def first_word(value: ColumnOrName) -> Column:
    """Return the text before the first space, or all of it if none. A leading space gives ''."""
    return substring_index(value, " ", 1)


def replace_values(value: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving others unchanged."""
    replaced = value = as_column(value)
    for old, new in replacements.items():
        replaced = when(value == old, new).otherwise(replaced)
    return replaced


def parse_decimal(value: ColumnOrName) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces; null if it is invalid."""
    value = as_column(value)
    return when(value.rlike(_DECIMAL), value.try_cast("double"))


def parse_integer(value: ColumnOrName, integer_type: IntegralType) -> Column:
    """Parse a string as an integer; null if it is fractional, out of range or not numeric.

    Whole numbers in float notation, such as "35000.0" or "1e3", are accepted within a double's exact
    integer range. The fractional part is checked on the digits, since a double may round it away.
    """
    value, number = as_column(value), parse_decimal(value)
    mantissa = regexp_extract(value, r"[\d.]+", 0)
    exponent = coalesce(
        regexp_extract(value, r"[eE](\S+)", 1).try_cast("double"), lit(0)
    )
    significant_digits = length(rtrim(translate(mantissa, ".", ""), lit("0")))
    integer_digits = length(substring_index(mantissa, ".", 1)) + exponent
    is_whole = (F.abs(number) < 2**53) & (
        significant_digits <= greatest(integer_digits, lit(0))
    )
    return coalesce(
        value.try_cast(integer_type), when(is_whole, number.try_cast(integer_type))
    )
