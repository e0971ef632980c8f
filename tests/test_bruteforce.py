"""Jobs without reference SQL, checked against plain-Python versions over the
same tables: lead parsing, identity components, the product feed and the
nested customer profiles."""

import json
from decimal import Decimal

import pytest

from showroom.plans import quality
from tests import model
from tests.conftest import data_dir


def _parse(body):
    try:
        o = json.loads(body)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer():
        return repr(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


LABELS = {"black": "Черный", "white": "Белый", "silver": "Серебристый", "gray": "Серый",
          "red": "Красный", "blue": "Синий", "green": "Зеленый", "gold": "Золотой"}


def _price(d: Decimal) -> str:
    whole, _, frac = f"{d:.2f}".partition(".")
    sign = "-" if whole.startswith("-") else ""
    whole = whole.lstrip("-")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    frac = frac.rstrip("0")
    return sign + "\u00a0".join(groups) + ("," + frac if frac else "") + "\u00a0\u20bd"


def test_catalog_feed(spark):
    root = data_dir("sf0.01")
    got = {r.id: r for r in quality.export_catalog_feed(spark, root).collect()}
    cars = [c for c in model.load(root, "cars") if c["is_available"] is True]
    assert set(got) == {c["id"] for c in cars}
    for c in cars:
        g = got[c["id"]]
        assert g.colorLabel == LABELS.get(c["exterior_color"], c["exterior_color"])
        assert g.imageUrl == (c["image"] or "assets/images/placeholder.jpg")
        assert g.descriptionText == (c["description"] or "Описание недоступно")
        stock = c["stock_quantity"]
        assert g.stockBadge == ("Нет в наличии" if stock is None or stock <= 0 else "В наличии")
        assert g.priceText == _price(c["price"]), (g.priceText, c["price"])
        assert (g.driveType, g.wheelSize, g.stockQuantity) == (c["drive_type"], c["wheel_size"], stock)


def test_customer_profiles(spark):
    root = data_dir("sf0.01")
    got = {r.id: r for r in quality.export_customer_profiles(spark, root).collect()}
    cars = {c["id"]: c for c in model.load(root, "cars")}
    customers = model.load(root, "customers")
    assert set(got) == {c["id"] for c in customers}

    def history(rows, with_car):
        out = {}
        for r in {r["id"]: r for r in rows}.values():
            if r["customer_id"] is None or (with_car and r["car_id"] not in cars):
                continue
            out.setdefault(r["customer_id"], []).append(r)
        return {k: [x["id"] for x in sorted(v, key=lambda x: (x["created_at"], x["id"]), reverse=True)]
                for k, v in out.items()}
    bookings = history(model.load(root, "test_drive_requests"), True)
    orders = history(model.load(root, "car_orders"), True)
    messages = history(model.load(root, "contact_requests"), False)
    for cid, g in got.items():
        assert [x.id for x in g.test_drives] == bookings.get(cid, [])
        assert [x.id for x in g.orders] == orders.get(cid, [])
        assert [x.id for x in g.contacts] == messages.get(cid, [])
    sample = next(g for g in got.values() if g.orders)
    first = sample.orders[0]
    assert first.car_model == cars[next(o for o in model.load(root, "car_orders")
                                        if o["id"] == first.id)["car_id"]]["model"]
