"""Reading stored JSON text strictly, with Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.functions.text import is_uuid


def parse_json_text(text: Column) -> Column:
    """The variant value of a text that is one JSON value and nothing else, else null.

    Spark's parser stops after the first value.  A text with anything left over
    breaks at least one of two wrappings, as an array element or as a field.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(as_element.isNotNull() & as_field.isNotNull(), F.try_parse_json(text))


def reasons_from_text(text: Column) -> Column:
    """A stored reason list: the JSON array of strings, else ``[text]``.

    Text that does not parse, or parses to anything other than an array
    whose elements are all strings, becomes a one-element list holding the
    text exactly.
    """
    parsed = parse_json_text(text)
    kind = F.schema_of_variant(parsed)
    as_array = F.try_variant_get(parsed, "$", "array<string>")
    strict = (kind.isin("ARRAY<STRING>", "ARRAY<VOID>")
              & F.coalesce(~F.exists(as_array, lambda x: x.isNull()), F.lit(True)))
    return F.when(text.isNull(), F.lit(None)).when(
        F.coalesce(strict, F.lit(False)), as_array).otherwise(F.array(text))


def json_string_field(text: Column, field: str) -> Column:
    """The string value of ``field`` in a JSON object, else null."""
    parsed = parse_json_text(text)
    value = F.try_variant_get(parsed, f"$.{field}", "variant")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT<")
    return F.when(is_object & (F.schema_of_variant(value) == "STRING"),
                  F.try_variant_get(parsed, f"$.{field}", "string"))


def snapshot_order_id(snapshot: Column) -> Column:
    """The order id named by a key snapshot, lower-cased, when it is a UUID."""
    order_id = json_string_field(snapshot, "orderId")
    return F.when(is_uuid(order_id), F.lower(order_id))
