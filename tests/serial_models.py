"""Plain-Python models that serve requests one at a time, in arrival order.

They restate the shop rules directly and are the brute-force reference the
Spark jobs are compared with.
"""

from __future__ import annotations

import hashlib
import json
import re
from decimal import Decimal

import pandas as pd

EDGE = "".join(map(chr, range(0x21)))
SKU_RE = re.compile(r"[A-Za-z0-9][A-Za-z0-9-]{2,63}")
UUID_RE = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")


def trim(value):
    return None if value is None else value.strip(EDGE)


def valid_sku(value) -> bool:
    return value is not None and SKU_RE.fullmatch(value) is not None


def _none(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    return v


def records(df: pd.DataFrame) -> list[dict]:
    return [{k: _none(v) for k, v in row.items()} for row in df.to_dict("records")]


def snapshot_order(snapshot):
    try:
        doc = json.loads(snapshot)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("orderId"), str):
        return None
    oid = doc["orderId"]
    return oid.lower() if UUID_RE.fullmatch(oid) else None


def snap_id(snapshot):
    """Order id of a snapshot; ids of orders made in this run are kept as is."""
    try:
        doc = json.loads(snapshot)
    except (TypeError, ValueError):
        return None
    oid = doc.get("orderId") if isinstance(doc, dict) else None
    if isinstance(oid, str) and oid.startswith("new:"):
        return oid
    return snapshot_order(snapshot)


def serial_checkout(purchases, payments, products, keys, orders, meanwhile=None, sold_versions=None):
    """Outcome per request and final stock/version per SKU.

    ``meanwhile(seq, live, stock, version)`` may change the catalog before each
    request, and once more with None at the end; ``sold_versions`` receives the
    version that each sale left.
    """
    live = {p["sku"]: p for p in records(products) if p["deleted_at"] is None}
    stock = {s: int(p["stock"]) for s, p in live.items()}
    version = {s: int(p["version"]) for s, p in live.items()}
    key_state = {k["key"]: [k["request_hash"], k["status"], k["response_snapshot"]] for k in records(keys)}
    order_status = {o["id"]: o["status"] for o in records(orders)}
    order_keys = {o["idempotency_key"] for o in records(orders)}
    pay = {}
    for p in records(payments):
        pay.setdefault(p["idempotency_key"], p["payment_outcome"])
    out = {}
    available = {}
    for r in sorted(records(purchases), key=lambda r: r["seq"]):
        if meanwhile:
            meanwhile(r["seq"], live, stock, version)
        sku, token, key, qty = trim(r["sku"]), trim(r["payment_token"]), trim(r["idempotency_key"]), r["quantity"]
        ok = (valid_sku(sku) and qty is not None and qty > 0 and token is not None and 1 <= len(token) <= 255
              and key is not None and 1 <= len(key) <= 128)
        if not ok:
            out[r["seq"]] = ("INVALID", False, None)
            continue
        qty = int(qty)
        fp = hashlib.sha256(f"{sku}|{qty}|{token}".encode()).hexdigest()
        if key in key_state:
            h, status, snap = key_state[key]
            if h != fp:
                out[r["seq"]] = ("KEY_MISMATCH", False, None)
            elif status == "COMPLETED":
                oid = snap_id(snap)
                st = order_status.get(oid)
                if st == "CONFIRMED":
                    out[r["seq"]] = ("CONFIRMED", True, oid)
                elif st == "REJECTED":
                    out[r["seq"]] = ("PAYMENT_REJECTED", True, oid)
                else:
                    out[r["seq"]] = ("DUPLICATE", False, None)
            else:
                out[r["seq"]] = ("DUPLICATE", False, None)
            continue
        key_state[key] = [fp, "IN_PROGRESS", None]
        answer = pay.get(key)
        if sku not in live:
            out[r["seq"]] = ("PRODUCT_NOT_FOUND", False, None)
            continue
        price = Decimal(live[sku]["price"])
        available[r["seq"]] = stock[sku]
        if qty > stock[sku]:
            out[r["seq"]] = ("INSUFFICIENT_STOCK", False, None)
        elif answer == "UNAVAILABLE":
            out[r["seq"]] = ("GATEWAY_UNAVAILABLE", False, None)
        elif price * qty >= 10 ** 10:
            out[r["seq"]] = ("OUT_OF_RANGE", False, None)
        elif answer != "APPROVED":
            if key in order_keys:
                out[r["seq"]] = ("PAYMENT_REJECTED", False, None)
            else:
                oid = f"new:{key}"
                order_status[oid] = "REJECTED"
                order_keys.add(key)
                key_state[key] = [fp, "COMPLETED", json.dumps({"orderId": oid})]
                out[r["seq"]] = ("PAYMENT_REJECTED", False, oid)
        else:
            stock[sku] -= qty
            version[sku] += 1
            if sold_versions is not None:
                sold_versions[r["seq"]] = version[sku]
            oid = f"new:{key}"
            order_status[oid] = "CONFIRMED"
            order_keys.add(key)
            key_state[key] = [fp, "COMPLETED", json.dumps({"orderId": oid})]
            out[r["seq"]] = ("CONFIRMED", False, oid)
    if meanwhile:
        meanwhile(None, live, stock, version)
    out["available"] = available
    return out, stock, version


NUMBER_RE = re.compile(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?")
INTEGER_RE = re.compile(r"[+-]?\d+")
LABELS = ["Accessories", "Beauty", "Books", "Clothing", "Electronics", "Food & Beverage", "Footwear",
          "Games", "Gifts", "Health", "Home & Office", "Kitchen", "Misc", "Outdoors", "Pets", "Sports",
          "Stationery", "Tools"]
CODES = {label.lower(): label.upper().replace(" & ", "_AND_") for label in LABELS}


def parse_number(text):
    """(is a non-negative number, exact value) of trimmed text."""
    if text is None or not NUMBER_RE.fullmatch(text):
        return False, None
    value = Decimal(text)
    return value >= 0, value


def form_fields(r, check_version: bool):
    """Typed values and the set of failing fields of one product form."""
    from decimal import ROUND_HALF_UP
    fails = []
    sku = trim(r["sku"])
    name = trim(r["name"])
    category = CODES.get((trim(r["category"]) or "\x00").lower())
    ok_price, price = parse_number(trim(None if r["price"] is None else r["price"].replace("$", "").replace(",", "")))
    ok_weight, weight = parse_number(trim(r["weight_kg"]))
    stock_text = trim(r["stock"])
    stock = int(stock_text) if stock_text is not None and INTEGER_RE.fullmatch(stock_text) else None
    if not valid_sku(sku):
        fails.append("sku")
    if not name:
        fails.append("name")
    if category is None:
        fails.append("category")
    price2 = price.quantize(Decimal("0.01"), ROUND_HALF_UP) if ok_price else None
    if not ok_price:
        fails.append("price")
    if stock is None or not 0 <= stock <= 2 ** 31 - 1:
        fails.append("stock")
    if not ok_weight:
        fails.append("weight")
    version = None
    if check_version:
        v = trim(r["version"])
        version = int(v) if v is not None and INTEGER_RE.fullmatch(v) else None
        if version is not None and not 0 <= version <= 2 ** 63 - 1:
            version = None
    zero = ok_price and price2 == 0
    weight3 = weight.quantize(Decimal("0.001"), ROUND_HALF_UP) if ok_weight else None
    out_of_range = ((name is not None and len(name) > 255) or (ok_price and price2 >= 10 ** 10)
                    or (ok_weight and weight3 >= 10 ** 6))
    values = (name, trim(r["description"]) or "", category, price2, stock, weight3)
    return sku, fails, zero, out_of_range, version, values


def serial_catalog_changes(products, changes):
    """Outcome and version_after per change request, applied in seq order."""
    state = {}
    for p in records(products):
        values = (p["name"], p["description"] or "", p["category"], Decimal(p["price"]), int(p["stock"]),
                  Decimal(p["weight_kg"]))
        state[p["sku"]] = {"live": p["deleted_at"] is None, "version": int(p["version"]), "values": values}
    out = {}
    for r in sorted(records(changes), key=lambda r: r["seq"]):
        action = r["action"]
        if action == "delete":
            sku = trim(r["sku"])
            if not valid_sku(sku) or sku not in state or not state[sku]["live"]:
                out[r["seq"]] = ("NOT_FOUND", None)
            else:
                state[sku]["live"] = False
                state[sku]["version"] += 1
                out[r["seq"]] = ("DELETED", state[sku]["version"])
            continue
        if action not in ("create", "edit"):
            out[r["seq"]] = ("INVALID", None)
            continue
        sku, fails, zero, oor, version, values = form_fields(r, action == "edit")
        if action == "create":
            if fails or (zero and not fails) or (oor and not fails and not zero):
                out[r["seq"]] = ("INVALID", None)
            elif sku in state:
                out[r["seq"]] = ("DUPLICATE_SKU", None)
            else:
                state[sku] = {"live": True, "version": 0, "values": values}
                out[r["seq"]] = ("CREATED", 0)
            continue
        if "sku" in fails:
            out[r["seq"]] = ("NOT_FOUND", None)
        elif fails or (zero and version is not None) or (oor and version is not None):
            out[r["seq"]] = ("INVALID", None)
        elif version is None:
            out[r["seq"]] = ("CONFLICT", None)
        elif sku not in state or not state[sku]["live"]:
            out[r["seq"]] = ("NOT_FOUND", None)
        elif version != state[sku]["version"]:
            out[r["seq"]] = ("CONFLICT", None)
        else:
            if values != state[sku]["values"]:
                state[sku]["version"] += 1
                state[sku]["values"] = values
            out[r["seq"]] = ("EDITED", state[sku]["version"])
    return out, state


def serial_timeline(feed, changes, purchases, payments, products, keys, orders):
    """Outcome and version_after per row of the three tables, and the final values of each live or deleted SKU."""
    waiting = []
    for source, table in enumerate((feed, changes, purchases)):
        at = None
        for r in sorted(records(table), key=lambda r: r["seq"]):
            at = r["ts"] if at is None else max(at, r["ts"])
            waiting.append((at, source, r["seq"], r))
    waiting.sort(key=lambda e: e[:3], reverse=True)
    values = {p["sku"]: (p["name"], p["description"] or "", p["category"], Decimal(p["price"]), Decimal(p["weight_kg"]))
              for p in records(products)}
    versions = {p["sku"]: int(p["version"]) for p in records(products)}
    out, sold_versions = {}, {}

    def put(sku, new, number, live, stock, version):
        live[sku], stock[sku], version[sku] = {"price": new[3]}, new[4], number
        values[sku] = (*new[:4], new[5])
        versions[sku] = number

    def act(source, r, live, stock, version):
        if source == 1 and r["action"] == "delete":
            sku = trim(r["sku"])
            if sku not in live:
                return "NOT_FOUND", None
            del live[sku]
            versions[sku] = version[sku] + 1
            return "DELETED", versions[sku]
        edit = source == 1 and r["action"] == "edit"
        sku, fails, zero, too_large, expected, new = form_fields(r, edit)
        if source == 0:
            if fails or zero or too_large or (sku in values and sku not in live):
                return "REJECTED", None
            put(sku, new, version[sku] + 1 if sku in values else 0, live, stock, version)
            return "IMPORTED", version[sku]
        if r["action"] not in ("create", "edit"):
            return "INVALID", None
        if edit and "sku" in fails:
            return "NOT_FOUND", None
        if fails or (zero or too_large) and not (edit and expected is None):
            return "INVALID", None
        if not edit:
            if sku in values:
                return "DUPLICATE_SKU", None
            put(sku, new, 0, live, stock, version)
            return "CREATED", 0
        if expected is None:
            return "CONFLICT", None
        if sku not in live:
            return "NOT_FOUND", None
        if expected != version[sku]:
            return "CONFLICT", None
        if (values[sku], stock[sku]) != ((*new[:4], new[5]), new[4]):
            put(sku, new, version[sku] + 1, live, stock, version)
        return "EDITED", version[sku]

    def meanwhile(seq, live, stock, version):
        while waiting:
            _, source, number, r = waiting.pop()
            if source == 2:
                assert number == seq
                return
            out[source, number] = act(source, r, live, stock, version)

    bought, stock, version = serial_checkout(purchases, payments, products, keys, orders, meanwhile, sold_versions)
    bought.pop("available")
    for seq, (outcome, replayed, _) in bought.items():
        out[2, seq] = (outcome, sold_versions.get(seq)) if not replayed else (outcome, None)
    for sku in versions:
        if sku in version:
            versions[sku] = max(versions[sku], version[sku])
    return out, values, stock, versions
