"""Field rules for feed records, product forms and purchase requests.

All checks are column expressions evaluated in one projection, so
validation is a narrow, fully parallel map over the input with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.category import code_for_label
from shopflow.functions.text import (
    is_negative_number, is_number, is_sku, jtrim, parse_decimal, parse_integer)

INT_MAX = 2_147_483_647
LONG_MAX = 9_223_372_036_854_775_807
PRICE_LIMIT = 10 ** 10
WEIGHT_LIMIT = 10 ** 6
NAME_LIMIT = 255

# Reason codes of the product field rules, in reporting order.
FIELD_REASONS = [
    ("sku", "INVALID_SKU"),
    ("name", "INVALID_NAME"),
    ("category", "INVALID_CATEGORY"),
    ("price", "INVALID_PRICE"),
    ("stock", "INVALID_STOCK"),
    ("weightKg", "INVALID_WEIGHT"),
]


def _product_checks(df: DataFrame) -> DataFrame:
    """Add ``_v_*`` helper columns with the typed value and verdict per field."""
    price_text = jtrim(F.translate(F.col("price"), "$,", ""))
    weight_text = jtrim(F.col("weight_kg"))
    price_number = is_number(price_text) & ~is_negative_number(price_text)
    weight_number = is_number(weight_text) & ~is_negative_number(weight_text)
    return (
        df.withColumn("_v_sku", jtrim(F.col("sku")))
        .withColumn("_v_name", jtrim(F.col("name")))
        .withColumn("_v_category", code_for_label(jtrim(F.col("category"))))
        .withColumn("_v_price_ok", F.coalesce(price_number, F.lit(False)))
        .withColumn("_v_price", parse_decimal(price_text, 2))
        .withColumn("_v_stock", parse_integer(jtrim(F.col("stock")), 0, INT_MAX, "int"))
        .withColumn("_v_weight_ok", F.coalesce(weight_number, F.lit(False)))
        .withColumn("_v_weight", parse_decimal(weight_text, 3))
        .withColumn("_v_desc", F.coalesce(jtrim(F.col("description")), F.lit("")))
        .withColumn("_f_sku", ~is_sku(F.col("_v_sku")))
        .withColumn("_f_name", F.coalesce(F.col("_v_name") == "", F.lit(True)))
        .withColumn("_f_category", F.col("_v_category").isNull())
        .withColumn("_f_price_form", ~F.col("_v_price_ok"))
        .withColumn("_f_price_zero", F.col("_v_price_ok") & F.coalesce(F.col("_v_price") == 0, F.lit(False)))
        .withColumn("_f_stock", F.col("_v_stock").isNull())
        .withColumn("_f_weight", ~F.col("_v_weight_ok"))
        .withColumn("_out_of_range",
                    F.coalesce(F.length("_v_name") > NAME_LIMIT, F.lit(False))
                    | (F.col("_v_price_ok") & F.coalesce(F.col("_v_price") >= PRICE_LIMIT, F.lit(True)))
                    | (F.col("_v_weight_ok") & F.coalesce(F.col("_v_weight") >= WEIGHT_LIMIT, F.lit(True))))
    )


def _typed(fail: Column, value: Column, type_name: str | None = None) -> Column:
    value = value.try_cast(type_name) if type_name else value
    return F.when(~fail, value)


def _typed_values(price_fail: Column) -> list[tuple[str, Column]]:
    return [
        ("sku", _typed(F.col("_f_sku"), F.col("_v_sku"))),
        ("name", _typed(F.col("_f_name"), F.col("_v_name"))),
        ("description", F.col("_v_desc")),
        ("category", _typed(F.col("_f_category"), F.col("_v_category"))),
        ("price", _typed(price_fail, F.col("_v_price"), "decimal(12,2)")),
        ("stock", _typed(F.col("_f_stock"), F.col("_v_stock"))),
        ("weight_kg", _typed(F.col("_f_weight"), F.col("_v_weight"), "decimal(9,3)")),
    ]


def _typed_fields(price_fail: Column) -> list[Column]:
    return [value.alias(name) for name, value in _typed_values(price_fail)]


def codes_where(flags: list[tuple[Column, str]]) -> Column:
    """The codes whose flag is true, in order.

    Built with ``concat`` of one- or zero-element arrays rather than
    ``array_compact``, which evaluates a lambda and would take the whole
    projection out of generated code.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(flag, F.array(F.lit(code))).otherwise(empty) for flag, code in flags])


def _reason_list(flags: list[tuple[Column, str]], out_of_range: Column) -> Column:
    any_failed = F.lit(False)
    for flag, _ in flags:
        any_failed = any_failed | flag
    return F.when(~any_failed & out_of_range, F.array(F.lit("OUT_OF_RANGE"))).otherwise(codes_where(flags))


def feed_validate(feed_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the seven raw fields of every feed record and list its failures.

    ``reasons`` holds INVALID_SKU, INVALID_NAME, INVALID_CATEGORY,
    INVALID_PRICE, INVALID_STOCK and INVALID_WEIGHT in that order, or
    OUT_OF_RANGE alone when every field passes but the name, price or weight
    exceeds what the catalog stores.  Failed fields are null.  ``keep`` names
    extra input columns to carry through (such as ``ts`` or ``raw_line``).
    """
    checked = _product_checks(feed_rows)
    price_fail = F.col("_f_price_form") | F.col("_f_price_zero")
    flags = [
        (F.col("_f_sku"), "INVALID_SKU"),
        (F.col("_f_name"), "INVALID_NAME"),
        (F.col("_f_category"), "INVALID_CATEGORY"),
        (price_fail, "INVALID_PRICE"),
        (F.col("_f_stock"), "INVALID_STOCK"),
        (F.col("_f_weight"), "INVALID_WEIGHT"),
    ]
    return checked.select(
        "seq", "import_job_id", "row_number", *_typed_fields(price_fail),
        _reason_list(flags, F.col("_out_of_range")).alias("reasons"),
        *(keep or []))


def _field_error_map(entries: list[tuple[Column, str, str]]) -> Column:
    empty = F.array().cast("array<struct<k:string,v:string>>")
    parts = [F.when(flag, F.array(F.struct(F.lit(key).alias("k"), F.lit(code).alias("v")))).otherwise(empty)
             for flag, key, code in entries]
    return F.map_from_entries(F.concat(*parts))


def product_create_validate(changes: DataFrame) -> DataFrame:
    """Check create forms and report the first error per field as a map.

    A price that parses but rounds to 0.00 is reported only when every other
    field passes; a form failing nothing else but exceeding the stored
    limits gets OUT_OF_RANGE under ``__general__``.
    """
    checked = _product_checks(changes.filter(F.col("action") == "create"))
    others_fail = (F.col("_f_sku") | F.col("_f_name") | F.col("_f_category")
                   | F.col("_f_price_form") | F.col("_f_stock") | F.col("_f_weight"))
    price_fail = F.col("_f_price_form") | (F.col("_f_price_zero") & ~others_fail)
    errors = _field_error_map([
        (F.col("_f_sku"), "sku", "INVALID_SKU"),
        (F.col("_f_name"), "name", "INVALID_NAME"),
        (F.col("_f_category"), "category", "INVALID_CATEGORY"),
        (price_fail, "price", "INVALID_PRICE"),
        (F.col("_f_stock"), "stock", "INVALID_STOCK"),
        (F.col("_f_weight"), "weightKg", "INVALID_WEIGHT"),
    ])
    general = F.when((F.size(errors) == 0) & F.col("_out_of_range"),
                     F.create_map(F.lit("__general__"), F.lit("OUT_OF_RANGE"))).otherwise(errors)
    return (checked.select("seq", "ts", *_typed_fields(price_fail), general.alias("field_errors"))
            .withColumn("valid", F.size("field_errors") == 0))


def product_edit_validate(changes: DataFrame) -> DataFrame:
    """Check edit forms: SKU first, then the fields, then the expected version.

    A SKU failing its rule makes the row NOT_FOUND with nothing else checked
    (the typed fields stay null; the trimmed SKU and description still show).
    An unreadable version makes it CONFLICT, alongside any field errors.
    """
    checked = (_product_checks(changes.filter(F.col("action") == "edit"))
               .withColumn("_v_version", parse_integer(jtrim(F.col("version")), 0, LONG_MAX, "bigint")))
    bad_sku = F.col("_f_sku")
    bad_version = F.col("_v_version").isNull()
    others_fail = (F.col("_f_name") | F.col("_f_category") | F.col("_f_price_form")
                   | F.col("_f_stock") | F.col("_f_weight") | bad_version)
    price_fail = F.col("_f_price_form") | (F.col("_f_price_zero") & ~others_fail)
    errors = _field_error_map([
        (F.col("_f_name"), "name", "INVALID_NAME"),
        (F.col("_f_category"), "category", "INVALID_CATEGORY"),
        (price_fail, "price", "INVALID_PRICE"),
        (F.col("_f_stock"), "stock", "INVALID_STOCK"),
        (F.col("_f_weight"), "weightKg", "INVALID_WEIGHT"),
    ])
    general = F.when((F.size(errors) == 0) & ~bad_version & F.col("_out_of_range"),
                     F.create_map(F.lit("__general__"), F.lit("OUT_OF_RANGE"))).otherwise(errors)
    empty = F.create_map().cast("map<string,string>")
    fields = dict(_typed_values(price_fail))
    # The SKU names the product: it is shown trimmed even when it fails its
    # rule (that makes the row NOT_FOUND), and the description always shows.
    fields["sku"] = F.col("_v_sku")
    fields["description"] = F.col("_v_desc")
    keep = ("sku", "description")
    out = checked.select(
        "seq", "ts",
        *[(value if name in keep else F.when(~bad_sku, value)).alias(name) for name, value in fields.items()],
        F.when(~bad_sku, F.col("_v_version")).alias("expected_version"),
        F.when(bad_sku, empty).otherwise(general).alias("field_errors"),
        F.when(bad_sku, F.lit("NOT_FOUND")).when(bad_version, F.lit("CONFLICT")).alias("row_error"),
    )
    return out.withColumn("valid", (F.size("field_errors") == 0) & F.col("row_error").isNull())


def purchase_validate(purchases: DataFrame) -> DataFrame:
    """Check purchase requests before any key or stock is touched.

    INVALID_SKU, INVALID_QUANTITY, INVALID_TOKEN and INVALID_KEY are all
    collected, in that order.  SKU, token and key come out trimmed, or null
    when they fail.  Other input columns (``ts``) are carried through.
    """
    extra = [c for c in purchases.columns
             if c not in ("seq", "sku", "quantity", "payment_token", "idempotency_key")]
    # Trim each field once; the checks below read the trimmed columns.
    trimmed = purchases.select("seq", jtrim(F.col("sku")).alias("_sku"), "quantity",
                               jtrim(F.col("payment_token")).alias("_token"),
                               jtrim(F.col("idempotency_key")).alias("_key"), *extra)
    bad_sku = ~is_sku(F.col("_sku"))
    bad_qty = F.coalesce(F.col("quantity") <= 0, F.lit(True))
    bad_token = F.coalesce(~F.length("_token").between(1, 255), F.lit(True))
    bad_key = F.coalesce(~F.length("_key").between(1, 128), F.lit(True))
    reasons = codes_where([(bad_sku, "INVALID_SKU"), (bad_qty, "INVALID_QUANTITY"),
                           (bad_token, "INVALID_TOKEN"), (bad_key, "INVALID_KEY")])
    return trimmed.select(
        "seq", F.when(~bad_sku, F.col("_sku")).alias("sku"), "quantity",
        F.when(~bad_token, F.col("_token")).alias("payment_token"),
        F.when(~bad_key, F.col("_key")).alias("idempotency_key"),
        reasons.alias("reasons"), *extra,
        (~(bad_sku | bad_qty | bad_token | bad_key)).alias("valid"))
