"""Strict parsing of numeric strings: whitespace is not trimmed, and ``4F`` is not accepted as the float 4."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

_INTEGER = r"[+-]?[0-9]+"
_NUMBER = r"NaN|[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY = r"-?Infinity"
_PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"


def _full_match(text: Column, *patterns: str) -> Column:
    return text.rlike(rf"\A(?:{'|'.join(patterns)})\z")


def is_integer(text: Column) -> Column:
    """Return whether the string is an optionally signed integer of any length."""
    return _full_match(text, _INTEGER)


def is_number(text: Column) -> Column:
    """Return whether the string is NaN, or digits with an optional sign, fraction and exponent."""
    return _full_match(text, _NUMBER)


def is_plain_decimal(text: Column) -> Column:
    """Return whether the string is digits with an optional minus sign and fraction."""
    return _full_match(text, _PLAIN_DECIMAL)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast the string to ``data_type``, returning null for invalid values.

    ``Infinity`` is accepted as Spark writes it, so that exported data round-trips.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        text = F.when(_full_match(text, _INTEGER), text)
    elif isinstance(data_type, NumericType):
        text = F.when(_full_match(text, _NUMBER, _INFINITY), text)
    return text.try_cast(data_type.simpleString())


def decimal_sort_key(text: Column) -> Column:
    """Build a key that sorts plain decimal strings of any length by exact value, breaking ties lexicographically.

    It compares the signed length of the integer part, then the significant digits. Negative numbers
    use the nines' complement of their digits, so that larger magnitudes sort first.
    """
    digits = F.regexp_replace(text, r"\A-?0*|\.0*\z|(\.[0-9]*[1-9])0*\z", "$1")
    sign = F.when(digits == "", 0).when(text.startswith("-"), -1).otherwise(1)
    complement = F.concat(F.translate(digits, "0123456789", "9876543210"), F.lit("~"))
    return F.struct(
        (sign * (F.length(F.substring_index(digits, ".", 1)) + 1)).alias("magnitude"),
        F.when(sign < 0, complement).otherwise(digits).alias("digits"),
        text.alias("text"),
    )
