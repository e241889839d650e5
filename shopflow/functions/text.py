"""Trimming, SKU and number rules for raw text fields."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim strips every character from U+0000 to U+0020 at both ends.
EDGE_CHARACTERS = "".join(map(chr, range(0x21)))

# A SKU: 3 to 64 ASCII letters, digits or dashes, not starting with a dash.
SKU_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9-]{2,63}\z"

# A number: optional sign, decimal digits of any script with an optional
# point, optional exponent.  An integer: optional sign and digits.
NUMBER_PATTERN = r"\A[+-]?(?:\p{Nd}+(?:\.\p{Nd}*)?|\.\p{Nd}+)(?:[eE][+-]?\p{Nd}+)?\z"
INTEGER_PATTERN = r"\A[+-]?\p{Nd}+\z"

# Canonical 8-4-4-4-12 hexadecimal UUID text, any case.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# The zero digit of every script, derived from the Unicode database, so the
# sign of a value such as "-0.0004" can be told from "-0.000".
ZERO_DIGITS = "".join(
    ch for ch in map(chr, range(0x110000))
    if unicodedata.category(ch) == "Nd" and unicodedata.digit(ch, None) == 0)


def jtrim(c: Column) -> Column:
    """Strip control characters and spaces (U+0000..U+0020) at both ends."""
    return F.btrim(c, F.lit(EDGE_CHARACTERS))


def is_sku(trimmed: Column) -> Column:
    """True when an already trimmed value passes the SKU rule; null input is false."""
    return F.coalesce(trimmed.rlike(SKU_PATTERN), F.lit(False))


def is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def is_number(trimmed: Column) -> Column:
    return F.coalesce(trimmed.rlike(NUMBER_PATTERN), F.lit(False))


def is_negative_number(trimmed: Column) -> Column:
    """True for a number text whose exact value is below zero."""
    mantissa = F.regexp_extract(trimmed, r"\A-([^eE]*)", 1)
    digits = F.translate(F.translate(mantissa, ".", ""), ZERO_DIGITS, "")
    return is_number(trimmed) & trimmed.startswith("-") & (F.length(digits) > 0)


def parse_decimal(trimmed: Column, scale: int) -> Column:
    """The number rounded half-up to ``scale`` places, as decimal(38, scale).

    Null for text that is not a number, and also for a number too large for
    38 digits; ``is_number`` tells the two apart.  Exponents too long for a
    decimal's text, such as that of 1e-99999999999, still give 0.
    """
    decimal = f"decimal(38,{scale})"
    vanishing = F.when(trimmed.try_cast("double") == 0, F.lit(0).cast(decimal))
    return F.when(is_number(trimmed), F.coalesce(trimmed.try_cast(decimal), vanishing))


def parse_integer(trimmed: Column, low: int, high: int, type_name: str) -> Column:
    """A whole number within [low, high] as ``type_name``, else null."""
    value = F.when(F.coalesce(trimmed.rlike(INTEGER_PATTERN), F.lit(False)),
                   trimmed.try_cast("decimal(38,0)"))
    return F.when(value.between(low, high), value.cast(type_name))
