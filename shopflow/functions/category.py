"""The eighteen product categories: display labels and stored codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category display labels, in their natural order.  The stored code of a
# label is the label upper-cased with " & " written as "_AND_".
CATEGORY_LABELS = [
    "Accessories", "Beauty", "Books", "Clothing", "Electronics", "Food & Beverage",
    "Footwear", "Games", "Gifts", "Health", "Home & Office", "Kitchen", "Misc",
    "Outdoors", "Pets", "Sports", "Stationery", "Tools",
]


def code_of(label: str) -> str:
    return label.upper().replace(" & ", "_AND_")


CATEGORY_CODES = [code_of(label) for label in CATEGORY_LABELS]


def _literal_map(pairs: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs.items())])


def code_for_label(trimmed: Column) -> Column:
    """Code of the label matching ``trimmed`` ignoring case, else null."""
    mapping = _literal_map({label.lower(): code_of(label) for label in CATEGORY_LABELS})
    return F.try_element_at(mapping, F.lower(trimmed))


def label_for_code(code: Column) -> Column:
    """Display label of a stored code; null for a value that is no code."""
    mapping = _literal_map({code_of(label): label for label in CATEGORY_LABELS})
    return F.try_element_at(mapping, code)


def is_code(code: Column) -> Column:
    return F.coalesce(code.isin(CATEGORY_CODES), F.lit(False))


def code_for_label_param(label: str | None) -> str | None:
    """Resolve a category search parameter: trimmed, matched ignoring case."""
    if label is None:
        return None
    wanted = label.strip(" \t\n\r\x0b\x0c\x00").lower()
    for known in CATEGORY_LABELS:
        if known.lower() == wanted:
            return code_of(known)
    return None
