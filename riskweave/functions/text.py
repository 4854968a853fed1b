"""Text cleaning and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F. (?U) makes \s Unicode-aware.
_SPACE_CLASS = r"[\s\x1c-\x1f]"
_EDGE_SPACE = rf"(?U)^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"
_ONLY_SPACE = rf"(?U)^{_SPACE_CLASS}*$"

# A PAN (Indian permanent account number): five letters, four digits, one letter.
PAN_PATTERN = r"^[A-Z]{5}[0-9]{4}[A-Z]$"


def strip_space(col: Column) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, separators) at both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def same_name_key(col: Column) -> Column:
    """The name in lower case, without white space at its ends and with single spaces inside; null if nothing is left."""
    single = F.regexp_replace(strip_space(col), rf"(?U){_SPACE_CLASS}+", " ")
    return F.nullif(F.lower(single), F.lit(""))


def is_blank(col: Column) -> Column:
    """True when the text is null or holds only white space."""
    return col.isNull() | col.rlike(_ONLY_SPACE)


def clean_pan(col: Column) -> Column:
    """The typed PAN with surrounding white space removed, upper-cased."""
    return F.upper(strip_space(col))


def pan_is_valid(col: Column) -> Column:
    """True exactly when the cleaned PAN has the 5-letter, 4-digit, 1-letter shape.

    Null input gives false, never null.
    """
    return F.coalesce(clean_pan(col).rlike(PAN_PATTERN), F.lit(False))


def yes_no(col: Column) -> Column:
    """'Yes' for true, 'No' for false."""
    return F.when(col, F.lit("Yes")).otherwise(F.lit("No"))


def plain_decimal_fraction(col: Column) -> Column:
    """Digits after the decimal point of a double's shortest text form.

    Handles the plain form (``40100.5``) and the exponent form Java uses from
    1e7 upwards (``1.234567825E7``, whose fraction is ``25``) and below 0.001
    (``5.0E-4``, whose fraction is ``0005``).
    """
    s = col.cast("string")
    plain = F.regexp_extract(s, r"^-?\d+\.(\d+)$", 1)
    mantissa = F.regexp_extract(s, r"^-?\d\.(\d+)E\d+$", 1)
    exponent = F.regexp_extract(s, r"E-?(\d+)$", 1).try_cast("int")
    from_large = F.substring(mantissa, exponent + 1, F.lit(1_000))
    digits = F.regexp_replace(F.regexp_replace(s, r"^-?(\d)\.(\d+)E.*$", "$1$2"), "0+$", "")
    from_small = F.concat(F.repeat(F.lit("0"), exponent - 1), digits)
    return F.when(F.length(plain) > 0, plain).when(s.contains("E-"), from_small).otherwise(from_large)


def rupees(col: Column) -> Column:
    """Money as the report prints it: '₹ 200,000', or '₹ 1,234.5' when not whole."""
    whole = F.floor(col)
    integer_text = F.format_number(whole.cast("double"), 0)
    frac = plain_decimal_fraction(col)
    text = F.when(
        col == whole,
        integer_text,
    ).otherwise(F.concat(integer_text, F.lit("."), frac))
    return F.concat(F.lit("₹ "), text)
