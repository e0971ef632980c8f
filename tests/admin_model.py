"""A row-at-a-time model of all admin requests in one arrival order, with the
tables they leave and the cells they change."""

from __future__ import annotations

from tests import model

TABLES = {"cars": "cars", "customers": "customers", "orders": "car_orders", "test_drive": "test_drive_requests",
          "contact": "contact_requests"}


def as_logged(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return str(value).lower() if isinstance(value, bool) else str(value)


class Store:
    """The tables, and a log of every cell that a request changes."""

    def __init__(self, tables: dict[str, dict[int, dict]]):
        self.tables, self.next = tables, {name: max(rows or [0]) + 1 for name, rows in tables.items()}
        self.log, self.outcomes = [], {}

    def write(self, seq: int, name: str, row: int, /, **values) -> None:
        stored = self.tables[name][row]
        for column, value in values.items():
            if as_logged(stored.get(column)) != as_logged(value) and column not in ("created_at", "updated_at"):
                self.log.append((seq, name, row, column, as_logged(stored.get(column)), as_logged(value)))
            stored[column] = value

    def create(self, seq: int, name: str, /, **values) -> int:
        row = self.next[name]
        self.next[name] += 1
        self.tables[name][row] = {"id": row}
        self.write(seq, name, row, **values)
        return row

    def delete(self, seq: int, name: str, row: int) -> None:
        self.write(seq, name, row, **{c: None for c in self.tables[name][row] if c != "id"})
        del self.tables[name][row]


def car_values(b: dict, keys) -> dict:
    read = {"year": model.to_int, "wheel_size": model.to_int, "stock_quantity": model.to_int, "price": model.to_money,
            "is_available": model.to_bool}
    return {k: read.get(k, model.as_text)(b[k]) for k in keys if model.sent(b, k)}


CAR_KEYS = [*model.CAR_TEXT, "year", "wheel_size", "price", "stock_quantity", "is_available"]


def apply_one(s: Store, r: dict, resource: str, action: str, target: int | None) -> tuple[str, int | None]:
    b, seq, now, name = r["b"], r["seq"], r["received_at"], TABLES[resource]
    rows, cars = s.tables[name], s.tables["cars"]
    new = {"created_at": now, "updated_at": now}
    if b is None:
        return "bad_body", target
    optional = lambda *keys: {k: model.as_text(b[k]) for k in keys if not model.falsy(b.get(k))}  # noqa
    sent_text = lambda *keys: {k: model.as_text(b[k]) for k in keys if model.sent(b, k)}  # noqa

    def restock(car_id: int) -> None:
        if car_id in cars and cars[car_id]["stock_quantity"] is not None:
            s.write(seq, "cars", car_id, stock_quantity=cars[car_id]["stock_quantity"] + 1)

    if (resource, action) == ("cars", "create"):
        if any(model.falsy(b.get(k)) for k in model.CAR_REQUIRED):
            return "missing_field", None
        if not all(model.car_value_fits(k, b.get(k)) for k in CAR_KEYS[:-1]):
            return "constraint", None
        values = {"stock_quantity": 1} | car_values(b, [*model.CAR_REQUIRED, "stock_quantity"]) | optional("description", "image")
        return "ok", s.create(seq, name, is_available=True, **values, **new)
    if (resource, action) == ("orders", "create"):
        if any(model.falsy(b.get(k)) for k in ("customerId", "carId", "orderDate", "totalAmount")):
            return "missing_field", None
        customer, car_id = model.to_int_big(b["customerId"]), model.to_int_big(b["carId"])
        car, delivery = cars.get(car_id), b.get("deliveryDate")
        if customer not in s.tables["customers"]:
            return "customer_not_found", None
        if car is None or car["is_available"] is not True:
            return "car_unavailable", None
        if (car["stock_quantity"] or 0) <= 0:
            return "out_of_stock", None
        day, amount = model.to_date(b["orderDate"]), model.to_money(b["totalAmount"])
        if day is None or amount is None or not model.falsy(delivery) and model.to_date(delivery) is None:
            return "constraint", None
        s.write(seq, "cars", car_id, stock_quantity=car["stock_quantity"] - 1)
        return "ok", s.create(seq, name, customer_id=customer, car_id=car_id, order_date=day, total_amount=amount, status="pending",
                              delivery_date=None if model.falsy(delivery) else model.to_date(delivery), payment_status="pending",
                              **optional("notes"), **new)
    if resource == "customers" and action != "delete":
        bad_email, bad_phone, too_long = model._customer_checks(b, action == "update")
        others = [c for i, c in rows.items() if i != target]
        if action == "create":
            if any(model.falsy(b.get(k)) for k in ("name", "phone", "email")):
                return "missing_field", None
        elif target not in rows:
            return "not_found", target
        if model.sent(b, "email") and (b["email"] != "" or action == "create") and bad_email(b["email"]):
            return "bad_email", target
        if model.sent(b, "phone") and (b["phone"] != "" or action == "create") and bad_phone(b["phone"]):
            return "bad_phone", target
        if any(model.sent(b, k) and any(c[k] == model.as_text(b[k]) for c in others) for k in ("email", "phone")):
            return "duplicate", target
        if too_long:
            return "constraint", target
        if action == "create":
            return "ok", s.create(seq, name, **optional("name", "phone", "email", "address", "notes"), **new)
        s.write(seq, name, target, updated_at=now, **sent_text("name", "phone", "email", "address", "notes"))
        return "ok", target

    # Everything else names a stored row.
    if action == "status":
        allowed = {"orders": model.ORDER_STATUSES, "test_drive": model.BOOKING_STATUSES, "contact": model.MESSAGE_STATUSES}[resource]
        if not isinstance(b.get("status"), str) or b["status"] not in allowed:
            return "bad_status", target
    if action == "payment" and (not isinstance(b.get("paymentStatus"), str) or b["paymentStatus"] not in model.PAYMENT_STATUSES):
        return "bad_status", target
    if action == "delivery" and model.falsy(b.get("deliveryDate")):
        return "missing_field", target
    if action == "response" and (not isinstance(b.get("response"), str) or model.re.fullmatch(rf"[{model.WS}]*", b["response"])):
        return "blank_response", target
    if target not in rows:
        return "not_found", target
    row, values = rows[target], {"updated_at": now}
    if resource == "cars":
        if action == "delete":
            values["is_available"] = False
        elif not all(model.car_value_fits(k, b.get(k)) for k in CAR_KEYS):
            return "constraint", target
        else:
            values |= car_values(b, CAR_KEYS)
    elif action == "delete":
        if resource == "orders" and row["status"] == "delivered":
            return "delivered", target
        if resource == "customers":
            if any(x["customer_id"] == target for t in ("test_drive_requests", "car_orders") for x in s.tables[t].values()):
                return "has_dependents", target
            for i, message in s.tables["contact_requests"].items():
                if message["customer_id"] == target:
                    s.write(seq, "contact_requests", i, customer_id=None)
        if resource == "orders":
            restock(row["car_id"])
        s.delete(seq, name, target)
        return "ok", target
    elif action == "status":
        if resource == "orders" and b["status"] == "cancelled" and row["status"] != "cancelled":
            restock(row["car_id"])
        values |= {"status": b["status"], **sent_text("response" if resource == "contact" else "notes")}
    elif action == "payment":
        values |= {"payment_status": b["paymentStatus"], **sent_text("notes")}
    elif action == "delivery":
        if model.to_date(b["deliveryDate"]) is None:
            return "constraint", target
        values["delivery_date"] = model.to_date(b["deliveryDate"])
    elif action == "response":
        values |= {"response": b["response"], "status": "resolved"}
    s.write(seq, name, target, **values)
    return "ok", target


def apply_all(tables: dict[str, list[dict]], requests: list[dict]) -> Store:
    """Apply ``requests (seq, received_at, method, path, body)`` one by one."""
    store, seen = Store({name: {row["id"]: dict(row) for row in rows} for name, rows in tables.items()}), set()
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        routed = model.route(r["method"], r["path"])
        if routed is None:
            store.outcomes[r["seq"]] = ("unknown_route", None)
        else:
            store.outcomes[r["seq"]] = apply_one(store, r | {"b": model.parse_body(r["body"])}, *routed)
    return store
