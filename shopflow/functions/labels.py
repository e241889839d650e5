"""Display text: money, weight and time labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_money(amount: Column) -> Column:
    """Amount with exactly two decimals and no grouping, e.g. ``1299.00``."""
    return amount.cast("decimal(38,2)").cast("string")


def money_label(amount: Column) -> Column:
    """``$`` and the amount with two decimals: ``$1299.00``."""
    return F.concat(F.lit("$"), plain_money(amount))


def plain_weight(weight: Column) -> Column:
    """Weight without trailing fractional zeros or a bare point: ``0.35``, ``2``."""
    text = weight.cast("decimal(38,3)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+\z", "$1"), r"\.\z", "")


def weight_label(weight: Column) -> Column:
    return F.concat(plain_weight(weight), F.lit(" kg"))


def _utc_text(ts: Column, length: int) -> Column:
    """The first characters of ``yyyy-MM-dd HH:mm:ss`` in UTC.

    The time is counted from 1970 without a zone: formatting in the session's
    zone would skip or repeat an hour where its clocks change.
    """
    seconds = F.unix_seconds(ts)
    local = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.floor(seconds / 86400).cast("int"), F.lit(0), F.lit(0), F.pmod(seconds, F.lit(86400)).cast("decimal(18,6)"))
    return F.substring(local.cast("string"), 1, length)


def minute_label(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` in UTC, seconds dropped."""
    return _utc_text(ts, 16)


def second_label(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, a dash for null."""
    return F.coalesce(_utc_text(ts, 19), F.lit("-"))
