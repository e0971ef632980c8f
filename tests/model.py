"""A small row-at-a-time model of the admin and lead endpoints, used as a
brute-force check of the parallel Spark jobs. It applies requests one by one
in seq order to in-memory tables, following the endpoint rules directly."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

WS = "\t\n\x0b\x0c\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
EMAIL = re.compile(rf"[^@{WS}]+@[^@{WS}]+\.[^@{WS}]+")
PHONE = re.compile(rf"\+?[0-9{WS}\-()]{{10,}}")
PATH = re.compile(r"/api/(cars|customers|orders|test-drive|contact)(/([0-9]+)(/(status|payment|delivery|response))?)?")
ORDER_STATUSES = {"pending", "confirmed", "in_production", "ready", "delivered", "cancelled"}
PAYMENT_STATUSES = {"pending", "partial", "paid"}
BOOKING_STATUSES = {"pending", "confirmed", "completed", "cancelled"}
MESSAGE_STATUSES = {"new", "in_progress", "resolved"}


def load(root: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = f"{root}/{name}.parquet"
    cur = con.execute(f"SELECT * FROM read_parquet('{path}/*.parquet' )" if os.path.isdir(path) else f"SELECT * FROM read_parquet('{path}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def falsy(v) -> bool:
    if v is None or v is False or v == "":
        return True
    return isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0


def sent(body: dict, key: str) -> bool:
    return key in body and body[key] is not None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def parse_body(body):
    if body is None:
        return {}
    try:
        o = json.loads(body)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def to_int(v):
    t = as_text(v)
    if t is None or isinstance(v, bool) or not re.fullmatch(rf"[{WS}]*[+-]?[0-9]+[{WS}]*", t):
        return None
    n = int(t.strip("\t\n\x0b\x0c\r \u00a0\u1680\u2028\u2029\u202f\u205f\u3000\ufeff"))
    return n if -2**31 <= n < 2**31 else None


def to_money(v):
    t = as_text(v)
    if t is None or isinstance(v, bool) or not re.fullmatch(
            rf"[{WS}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[{WS}]*", t):
        return None
    try:
        d = Decimal(t.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 10 else None


def to_date(v):
    t = as_text(v)
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def to_bool(v):
    t = as_text(v)
    if t is None:
        return None
    t = t.strip().lower()
    if t in ("t", "true", "y", "yes", "1"):
        return True
    if t in ("f", "false", "n", "no", "0"):
        return False
    return None


def route(method: str, path: str):
    m = PATH.fullmatch(path or "")
    if not m:
        return None
    res = m.group(1).replace("-", "_")
    tid = m.group(3)
    sub = m.group(5) or ""
    if method == "POST" and tid is None and res in ("cars", "customers", "orders"):
        return res, "create", None
    if tid is None:
        return None
    tid = int(tid)
    if method == "PUT" and sub == "" and res in ("cars", "customers"):
        return res, "update", tid
    if method == "PUT" and sub == "status" and res in ("orders", "test_drive", "contact"):
        return res, "status", tid
    if method == "PUT" and sub in ("payment", "delivery") and res == "orders":
        return res, sub, tid
    if method == "PUT" and sub == "response" and res == "contact":
        return res, "response", tid
    if method == "DELETE" and sub == "":
        return res, "delete", tid
    return None


def requests(root: str, resource: str, actions: set[str]) -> list[dict]:
    seen, out = set(), []
    for r in sorted(load(root, "admin_requests"), key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        routed = route(r["method"], r["path"])
        if routed and routed[0] == resource and routed[1] in actions:
            body = parse_body(r["body"])
            out.append({**r, "action": routed[1], "target": routed[2], "b": body})
    return out


CAR_TEXT = {"model": 100, "engine": 100, "transmission": 50, "drive_type": 50, "exterior_color": 50,
            "interior_color": 50, "description": None, "image": 255}
CAR_REQUIRED = ("model", "year", "engine", "transmission", "drive_type", "exterior_color",
                "interior_color", "wheel_size", "price")


def car_value_fits(key: str, v) -> bool:
    if v is None:
        return True
    if key in ("year", "wheel_size", "stock_quantity"):
        return to_int(v) is not None
    if key == "price":
        return to_money(v) is not None
    if key == "is_available":
        return to_bool(v) is not None
    if isinstance(v, (dict, list)):
        return False
    limit = CAR_TEXT[key]
    return limit is None or len(as_text(v)) <= limit


def add_cars(root: str) -> dict[int, tuple]:
    cars = load(root, "cars")
    next_id = max([c["id"] for c in cars] or [0])
    out = {}
    for r in requests(root, "cars", {"create"}):
        b = r["b"]
        if b is None:
            out[r["seq"]] = ("bad_body", None)
        elif any(falsy(b.get(k)) for k in CAR_REQUIRED):
            out[r["seq"]] = ("missing_field", None)
        elif not all(car_value_fits(k, b.get(k)) for k in list(CAR_TEXT) + ["year", "wheel_size", "price",
                                                                           "stock_quantity"]):
            out[r["seq"]] = ("constraint", None)
        else:
            next_id += 1
            out[r["seq"]] = ("ok", next_id)
    return out


def patch_cars(root: str) -> dict[int, tuple]:
    ids = {c["id"] for c in load(root, "cars")}
    out = {}
    keys = list(CAR_TEXT) + ["year", "wheel_size", "price", "stock_quantity", "is_available"]
    for r in requests(root, "cars", {"update"}):
        b = r["b"]
        if b is None:
            o = "bad_body"
        elif r["target"] not in ids:
            o = "not_found"
        elif not all(car_value_fits(k, b.get(k)) for k in keys):
            o = "constraint"
        else:
            o = "ok"
        out[r["seq"]] = (o, r["target"])
    return out


def retire_cars(root: str) -> dict[int, tuple]:
    ids = {c["id"] for c in load(root, "cars")}
    return {r["seq"]: ("bad_body" if r["b"] is None else "not_found" if r["target"] not in ids else "ok",
                       r["target"]) for r in requests(root, "cars", {"delete"})}


def _simple_status(root, resource, action, table, key, allowed):
    ids = {c["id"] for c in load(root, table)}
    out = {}
    for r in requests(root, resource, {action}):
        b = r["b"]
        if b is None:
            o = "bad_body"
        elif b.get(key) not in allowed or not isinstance(b.get(key), str):
            o = "bad_status"
        elif r["target"] not in ids:
            o = "not_found"
        else:
            o = "ok"
        out[r["seq"]] = (o, r["target"])
    return out


def set_payment_status(root):
    return _simple_status(root, "orders", "payment", "car_orders", "paymentStatus", PAYMENT_STATUSES)


def set_test_drive_status(root):
    return _simple_status(root, "test_drive", "status", "test_drive_requests", "status", BOOKING_STATUSES)


def set_contact_status(root):
    return _simple_status(root, "contact", "status", "contact_requests", "status", MESSAGE_STATUSES)


def set_delivery_date(root):
    ids = {c["id"] for c in load(root, "car_orders")}
    out = {}
    for r in requests(root, "orders", {"delivery"}):
        b = r["b"]
        if b is None:
            o = "bad_body"
        elif falsy(b.get("deliveryDate")):
            o = "missing_field"
        elif r["target"] not in ids:
            o = "not_found"
        elif to_date(b.get("deliveryDate")) is None:
            o = "constraint"
        else:
            o = "ok"
        out[r["seq"]] = (o, r["target"])
    return out


def answer_contacts(root):
    ids = {c["id"] for c in load(root, "contact_requests")}
    out = {}
    for r in requests(root, "contact", {"response"}):
        b = r["b"]
        resp = None if b is None else b.get("response")
        if b is None:
            o = "bad_body"
        elif not isinstance(resp, str) or re.fullmatch(rf"[{WS}]*", resp):
            o = "blank_response"
        elif r["target"] not in ids:
            o = "not_found"
        else:
            o = "ok"
        out[r["seq"]] = (o, r["target"])
    return out


def _deletes(root, resource, table):
    ids = {c["id"] for c in load(root, table)}
    out = {}
    for r in requests(root, resource, {"delete"}):
        if r["b"] is None:
            o = "bad_body"
        elif r["target"] not in ids:
            o = "not_found"
        else:
            o = "ok"
            ids.discard(r["target"])
        out[r["seq"]] = (o, r["target"])
    return out


def delete_test_drives(root):
    return _deletes(root, "test_drive", "test_drive_requests")


def delete_contacts(root):
    return _deletes(root, "contact", "contact_requests")


def delete_customers(root):
    ids = {c["id"] for c in load(root, "customers")}
    deps = ({b["customer_id"] for b in load(root, "test_drive_requests")}
            | {o["customer_id"] for o in load(root, "car_orders")})
    out = {}
    for r in requests(root, "customers", {"delete"}):
        if r["b"] is None:
            o = "bad_body"
        elif r["target"] not in ids:
            o = "not_found"
        elif r["target"] in deps:
            o = "has_dependents"
        else:
            o = "ok"
            ids.discard(r["target"])
        out[r["seq"]] = (o, r["target"])
    return out


def _customer_checks(b, update: bool):
    def bad_email(v):
        return not (isinstance(v, str) and EMAIL.fullmatch(v))

    def bad_phone(v):
        return not (isinstance(v, str) and PHONE.fullmatch(v))
    too_long = any(sent(b, k) and len(as_text(b[k])) > n for k, n in (("name", 100), ("email", 100), ("phone", 20)))
    return bad_email, bad_phone, too_long


def add_customers(root):
    custs = load(root, "customers")
    emails = {c["email"] for c in custs}
    phones = {c["phone"] for c in custs}
    next_id = max([c["id"] for c in custs] or [0])
    out = {}
    for r in requests(root, "customers", {"create"}):
        b = r["b"]
        if b is None:
            out[r["seq"]] = ("bad_body", None)
            continue
        bad_email, bad_phone, too_long = _customer_checks(b, False)
        email, phone = as_text(b.get("email")), as_text(b.get("phone"))
        if any(falsy(b.get(k)) for k in ("name", "phone", "email")):
            o = "missing_field"
        elif bad_email(b.get("email")):
            o = "bad_email"
        elif bad_phone(b.get("phone")):
            o = "bad_phone"
        elif email in emails or phone in phones:
            o = "duplicate"
        elif too_long:
            o = "constraint"
        else:
            o = "ok"
            emails.add(email)
            phones.add(phone)
            next_id += 1
        out[r["seq"]] = (o, next_id if o == "ok" else None)
    return out


def patch_customers(root):
    custs = {c["id"]: dict(c) for c in load(root, "customers")}
    out = {}
    for r in requests(root, "customers", {"update"}):
        b, c = r["b"], r["target"]
        if b is None:
            out[r["seq"]] = ("bad_body", c)
            continue
        bad_email, bad_phone, too_long = _customer_checks(b, True)
        if c not in custs:
            o = "not_found"
        elif sent(b, "email") and b["email"] != "" and bad_email(b["email"]):
            o = "bad_email"
        elif sent(b, "phone") and b["phone"] != "" and bad_phone(b["phone"]):
            o = "bad_phone"
        elif (sent(b, "email") and any(k != c and v["email"] == as_text(b["email"]) for k, v in custs.items())) or \
                (sent(b, "phone") and any(k != c and v["phone"] == as_text(b["phone"]) for k, v in custs.items())):
            o = "duplicate"
        elif too_long:
            o = "constraint"
        else:
            o = "ok"
            for k in ("name", "phone", "email", "address", "notes"):
                if sent(b, k):
                    custs[c][k] = as_text(b[k])
        out[r["seq"]] = (o, c)
    return out


def orders_model(root, kinds: set[str]):
    """Order requests of ``kinds`` (create, status, delete) applied together in
    seq order. Returns outcomes and per-car (taken, returned)."""
    customers = {c["id"] for c in load(root, "customers")}
    cars = {c["id"]: dict(c) for c in load(root, "cars")}
    orders = {o["id"]: dict(o) for o in load(root, "car_orders")}
    next_id = max(list(orders) or [0])
    out, moves = {}, {}
    for r in requests(root, "orders", kinds):
        b, seq = r["b"], r["seq"]
        if b is None:
            out[seq] = ("bad_body", None if r["action"] == "create" else r["target"])
            continue
        if r["action"] == "create":
            if any(falsy(b.get(k)) for k in ("customerId", "carId", "orderDate", "totalAmount")):
                out[seq] = ("missing_field", None)
                continue
            cid, kid = to_int_big(b.get("customerId")), to_int_big(b.get("carId"))
            car = cars.get(kid)
            if cid not in customers:
                o = "customer_not_found"
            elif car is None or car["is_available"] is not True:
                o = "car_unavailable"
            elif car["stock_quantity"] is None or car["stock_quantity"] <= 0:
                o = "out_of_stock"
            elif to_date(b.get("orderDate")) is None or \
                    (sent(b, "deliveryDate") and to_date(b.get("deliveryDate")) is None) or \
                    to_money(b.get("totalAmount")) is None:
                o = "constraint"
            else:
                o = "ok"
            if o != "ok":
                out[seq] = (o, None)
                continue
            next_id += 1
            car["stock_quantity"] -= 1
            orders[next_id] = {"id": next_id, "car_id": kid, "status": "pending"}
            moves.setdefault(kid, [0, 0])[0] += 1
            out[seq] = ("ok", next_id)
        elif r["action"] == "status":
            status = b.get("status")
            order = orders.get(r["target"])
            if not isinstance(status, str) or status not in ORDER_STATUSES:
                o = "bad_status"
            elif order is None:
                o = "not_found"
            else:
                o = "ok"
                if status == "cancelled" and order["status"] != "cancelled":
                    car = cars.get(order["car_id"])
                    if car is not None:
                        if car["stock_quantity"] is not None:
                            car["stock_quantity"] += 1
                        moves.setdefault(order["car_id"], [0, 0])[1] += 1
                order["status"] = status
            out[seq] = (o, r["target"])
        else:
            order = orders.get(r["target"])
            if order is None:
                o = "not_found"
            elif order["status"] == "delivered":
                o = "delivered"
            else:
                o = "ok"
                del orders[r["target"]]
                car = cars.get(order["car_id"])
                if car is not None:
                    if car["stock_quantity"] is not None:
                        car["stock_quantity"] += 1
                    moves.setdefault(order["car_id"], [0, 0])[1] += 1
            out[seq] = (o, r["target"])
    stock0 = {c["id"]: c["stock_quantity"] for c in load(root, "cars")}
    ledger = {k: (stock0[k], t, ret, None if stock0[k] is None else stock0[k] - t + ret)
              for k, (t, ret) in moves.items() if k in stock0}
    return out, ledger


def to_int_big(v):
    t = as_text(v)
    if t is None or isinstance(v, bool) or not re.fullmatch(r" *[+-]?[0-9]+ *", t):
        return None
    return int(t)


def resolve_model(root, leads: list[dict]):
    """Leads (seq, name, email, phone) in seq order against the customers."""
    custs = {c["id"]: dict(c) for c in load(root, "customers")}
    by_email = {c["email"]: k for k, c in custs.items()}
    by_phone = {c["phone"]: k for k, c in custs.items()}
    next_id = max(list(custs) or [0])
    out = {}
    for lead in sorted(leads, key=lambda x: x["seq"]):
        ke, kp = by_email.get(lead["email"]), by_phone.get(lead["phone"])
        if ke is not None and kp is not None and ke != kp:
            out[lead["seq"]] = ("identity_conflict", None)
            continue
        k = ke if ke is not None else kp
        if k is None:
            next_id += 1
            k = next_id
            custs[k] = {"email": None, "phone": None}
            outcome = "created"
        else:
            outcome = "matched"
        old = custs[k]
        if by_email.get(old["email"]) == k:
            del by_email[old["email"]]
        if by_phone.get(old["phone"]) == k:
            del by_phone[old["phone"]]
        custs[k] = {"email": lead["email"], "phone": lead["phone"], "name": lead["name"]}
        by_email[lead["email"]] = k
        by_phone[lead["phone"]] = k
        out[lead["seq"]] = (outcome, k)
    return out
