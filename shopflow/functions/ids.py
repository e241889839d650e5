"""Deterministic identifiers.

New orders and jobs get a UUID derived from their natural key (the
idempotency key, the file reference) rather than a random one, so a
recomputed or repeated task produces the same id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_uuid(namespace: str, key: Column) -> Column:
    """A lower-case, canonical, version-3 shaped UUID from MD5(namespace:key)."""
    h = F.md5(F.concat(F.lit(namespace + ":"), key))
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def order_id_for_key(trimmed_key: Column) -> Column:
    return name_uuid("order", trimmed_key)


def job_id_for_file(file_reference: Column) -> Column:
    return name_uuid("import-job", file_reference)


def next_id(base: int, seq: Column) -> Column:
    """A new identity value: after every stored id (``base`` is their maximum)
    and unique per request, since ``seq`` (from 0) is unique.  No global
    numbering pass or shuffle is needed."""
    return F.lit(base) + F.lit(1) + seq
