"""Parsing and cleaning expressions for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that, trimmed and upper-cased, stands for a missing value in the raw
# files (spreadsheet and export conventions).
NULL_TOKENS = ("", "N/A", "NA", "NULL", "NONE", "NAN")

# A SKU may carry a product prefix: "SKU", any case, then one optional
# separator ("-", "_" or a space), e.g. "SKU-101001", "sku_101001".
SKU_PREFIX_PATTERN = r"(?i)SKU[-_ ]?"

# A plain dot-decimal number such as "3", "3.00" or "-1.5".
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# A client code: the letter c and seven digits (after normalising).
CLIENT_CODE_PATTERN = r"^c[0-9]{7}$"


def is_null_token(c: Column) -> Column:
    """True for null and for the textual null tokens.

    Longer text can't be a token, which its length tells more quickly than its upper case.
    """
    text = F.trim(c)
    return c.isNull() | ((F.length(text) <= max(map(len, NULL_TOKENS))) & F.upper(text).isin(*NULL_TOKENS))


def null_if_token(c: Column) -> Column:
    """The text unchanged, or null when it is a null token."""
    return F.when(~is_null_token(c), c)


def parse_sku(c: Column) -> Column:
    """SKU text to BIGINT: drop every SKU prefix, read a number, keep integrals."""
    number = F.regexp_replace(c, SKU_PREFIX_PATTERN, "").try_cast("double")
    return F.when((number % 1) == 0, number.try_cast("bigint"))


def parse_date(c: Column, fmt: str) -> Column:
    """Date in a layout's own format; null unless a real calendar date.

    Single-letter day and month fields accept one or two digits; parsing is
    strict, so 31/13/2025 or 2025/2/30 give null.
    """
    return F.try_to_date(c, fmt)


def parse_plain_decimal(c: Column) -> Column:
    """A plain dot-decimal number, else null (comma decimals, tokens, junk)."""
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))


def normalise_name(c: Column) -> Column:
    """Client text for matching: lower case with every space removed."""
    return F.replace(F.lower(c), F.lit(" "), F.lit(""))


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "MM")


def month_text(d: Column) -> Column:
    """The date's month as yyyy-MM."""
    return F.date_format(d, "yyyy-MM")
