"""Typed parsing of text fields and the warehouse's length rules."""

from pyspark.sql import Column, functions as F

_INT_PATTERN = r"^[+-]?[0-9]+$"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_ws(x) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike `trim`)."""
    return F.regexp_replace(_c(x), r"^\s+|\s+$", "")


def is_int_text(x) -> Column:
    """True when the text, once stripped, is an optional sign and digits inside the int range."""
    s = strip_ws(x)
    return F.coalesce(s.rlike(_INT_PATTERN) & s.try_cast("int").isNotNull(), F.lit(False))


def int_or_null(x) -> Column:
    """The text as an int when `is_int_text`, else NULL (no rounding, no partial parse)."""
    s = strip_ws(x)
    return F.when(s.rlike(_INT_PATTERN), s.try_cast("int"))


def decimal_or_null(x, precision: int = 38, scale: int = 18) -> Column:
    """The text as a decimal when it is digits with optional sign and fraction, else NULL."""
    s = strip_ws(x)
    return F.when(s.rlike(_DECIMAL_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def tristate_flag(x) -> Column:
    """true, false, anything else -> 1, 0, NULL."""
    c = _c(x)
    return F.when(c, F.lit(1)).when(~c, F.lit(0)).cast("int")


def fits_length(x, limit: int) -> Column:
    """A NULL, or a text whose length without trailing spaces is within the limit."""
    c = _c(x)
    return c.isNull() | (F.length(F.rtrim(c)) <= limit)


def cut_trailing_spaces(x, limit: int) -> Column:
    """Cut a text to the limit when only trailing spaces are lost (a fixed-width column's rule)."""
    c = _c(x)
    return F.when(F.length(c) > limit, F.substring(c, 1, limit)).otherwise(c)
