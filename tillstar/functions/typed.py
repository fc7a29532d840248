"""Strict parsing of strings into numbers and dates. Invalid input returns null.

A plain cast is more lenient than the star schema allows: it accepts tabs around a number, non-ASCII
digits and other date formats. Each conversion therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    lit,
    month,
    quarter,
    regexp_replace,
    timestamp_add,
    unix_micros,
    weekday,
    when,
    year,
)

_MANTISSA = r"[+-]?(?>[0-9]+\.?[0-9]*|\.[0-9]+)"
_EXPONENT = r"[eE][+-]?[0-9]+"
# Literals such as 0e99 and 1e-999999: zero at any scale, but their exponents break a decimal cast.
_ZERO_OR_UNDERFLOW_NUMBER = (
    rf"\A *(?:[+-]?(?:0+\.?0*|\.0+){_EXPONENT}|{_MANTISSA}[eE]-0*[1-9]\d{{4,}}) *\z"
)
_PLAIN_NUMBER = rf" *{_MANTISSA} *\z"
_SCIENTIFIC_NUMBER = rf"(?!{_ZERO_OR_UNDERFLOW_NUMBER}) *{_MANTISSA}{_EXPONENT} *\z"
_CASTABLE_NUMBER = rf"\A(?:{_PLAIN_NUMBER}|{_SCIENTIFIC_NUMBER})"

_MONTH_DAY_YEAR = r"\A([0-9]{1,2})/(?: (?=[0-9]/))?([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def to_number(text: Column, data_type: str) -> Column:
    """Parse a decimal literal as ``data_type``, rounding once with HALF_UP; null on overflow."""
    literal = when(text.rlike(_CASTABLE_NUMBER), text).when(
        text.rlike(_ZERO_OR_UNDERFLOW_NUMBER), "0"
    )
    if data_type.startswith("decimal"):
        return literal.try_cast(data_type)
    # Round through a decimal first, because a direct integer cast rejects fractional strings.
    return literal.try_cast("decimal(19,0)").try_cast(data_type)


def to_date(text: Column) -> Column:
    """Parse a valid month/day/year date with a four-digit year and no surrounding characters."""
    iso_text = regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    return when(text.rlike(_MONTH_DAY_YEAR), iso_text.try_cast("date"))


def format_date(date_col: str) -> Column:
    """Format a date as ``MM/dd/yyyy``, which ``to_date`` accepts."""
    return regexp_replace(
        col(date_col).cast("string"), r"^(\d+)-(\d+)-(\d+)$", "$2/$3/$1"
    )


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Derive the date dimension attributes. Weekdays run from 1 (Monday) to 7 (Sunday)."""
    return {
        "day_num": dayofmonth(date_col),
        "month_num": month(date_col),
        "year_num": year(date_col),
        "quarter_num": quarter(date_col),
        "day_of_week_num": weekday(date_col) + 1,
    }


def to_utc(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
