"""Parsing numbers, dates and fields out of raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as quote feeds and CSV exports write it: optional sign,
# digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar date written yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Field texts that mean "no value" in landing files, compared in lower case.
MISSING_TEXTS = ("null", "n/a")


# Characters removed around fields: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def unquote(text: Column) -> Column:
    """Drop one pair of surrounding double quotes."""
    return F.when(
        (F.length(text) >= 2) & text.startswith('"') & text.endswith('"'),
        text.substr(F.lit(2), F.length(text) - 2),
    ).otherwise(text)


def is_number(text: Column) -> Column:
    """True when the text is a decimal number."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """The number a text holds, NULL unless it is a decimal number that a double can hold."""
    number = text.try_cast("double")
    return F.when(is_number(text) & (F.abs(number) < float("inf")), number)


def to_whole_number(text: Column) -> Column:
    """A whole number however written (``445``, ``445.0``, ``4.1169394E7``).

    NULL when the text is not a number, has a fraction, or exceeds BIGINT.
    """
    exact = F.when(is_number(text), text.try_cast("decimal(38,18)"))
    # The decimal keeps 18 places; a plain number's fraction is judged on all of its digits.
    fraction = text.rlike(r"\.\d*[1-9]\d*\s*$")
    whole = F.when((exact == F.floor(exact)) & ~fraction, exact.try_cast("bigint"))
    # Most volumes are plain digits, which need no decimal.
    return F.when(text.rlike(r"^[0-9]{1,18}(\.0*)?$"), F.substring_index(text, ".", 1).try_cast("bigint")).otherwise(whole)


def to_iso_date(text: Column) -> Column:
    """The date a ``yyyy-MM-dd`` text names; NULL for other shapes or impossible days."""
    return F.when(
        F.coalesce(text.rlike(ISO_DATE_PATTERN), F.lit(False)),
        text.try_cast("date"),
    )


def is_missing_text(text: Column) -> Column:
    """True for an empty field or one holding ``null`` or ``n/a`` in any case."""
    lowered = F.lower(text)
    missing = text.isNull() | (text == "")
    for word in MISSING_TEXTS:
        missing = missing | (lowered == word)
    return missing
