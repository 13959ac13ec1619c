"""Parsing, casting and rounding of measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    count_if,
    isnan,
    lit,
    nanvl,
    rint,
    transform,
    when,
)

_NUMBER_PATTERN = r"\A[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_JOINED_NUMBERS_PATTERN = r"\A(?:-?[0-9]+[.,])*+\z"
_TIE_DECIMALS = 8


def is_number(text: Column) -> Column:
    """Check whether ``text`` consists of digits with an optional sign, fraction and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a number. Return null for invalid input, including ``NaN``, ``1d`` and ``inf``, which a cast accepts."""
    return when(is_number(text), text.try_cast("double"))


def parse_numbers(texts: Column) -> Column:
    """Apply :func:`parse_number` to an array. One regex match on the joined values usually allows a direct cast."""
    is_safe_to_cast = concat_ws(",", texts, lit("")).rlike(_JOINED_NUMBERS_PATTERN)
    return when(is_safe_to_cast, texts.try_cast("array<double>")).otherwise(
        transform(texts, parse_number)
    )


def cast_code(number: Column) -> Column:
    """Cast an hourly or daily code to an integer. Files and the archive API may encode codes as floats (``61.0``)."""
    return rint(number).try_cast("int")


def cast_measure(measure: Column, float32: bool = False) -> Column:
    """Cast a measure to double. With ``float32``, reduce its precision to match a mart stored as 32-bit floats."""
    return (measure.cast("float") if float32 else measure).cast("double")


def null_if_nan(measure: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, which would corrupt rain counts and maximums."""
    return nanvl(measure, lit(None))


def is_present(measure: Column) -> Column:
    return measure.isNotNull() & ~isnan(measure)


def zero_if_null(measure: Column) -> Column:
    return coalesce(measure, lit(0))


def round_measure(measure: Column, decimals: int = 2) -> Column:
    """Round half away from zero, first rounding to eight decimals so that summation order cannot affect ties."""
    return F.round(F.round(measure, _TIE_DECIMALS), decimals)


def rainy_days(precipitation: Column) -> Column:
    """Aggregate: count the rows with precipitation above zero."""
    return count_if(precipitation > 0)


def rainy_percentage(precipitation: Column) -> Column:
    """Aggregate: return the percentage of rows with precipitation above zero."""
    return lit(100.0) * rainy_days(precipitation) / count("*")
