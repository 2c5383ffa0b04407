"""Reports on loaded orders and judged change requests, against plain loops."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

from orderpulse.plans.change_requests import judge_changes, reached_rows, with_outcomes, write_changes
from orderpulse.plans.insights import late_sales, product_pairs, stock_after, value_distribution

from tests.events import EventLog


def test_percentiles_are_values_of_baskets(spark):
    rng = Random(1)
    values = {k: [Decimal(rng.randrange(-5000, 90000)) / 100 for _ in range(n)] for k, n in [("a", 1), ("b", 2), ("c", 301)]}
    rows = [(k, v) for k, vs in values.items() for v in vs]
    got = value_distribution(spark.createDataFrame(rows, "k string, value decimal(18,2)"), ["k"]).collect()
    for r in got:
        ordered = sorted(values[r.k])
        at = lambda tenths: next(v for i, v in enumerate(ordered, 1) if i * 10 >= len(ordered) * tenths)
        assert (r.baskets, r.p50, r.p90) == (len(ordered), at(5), at(9))
    assert len(got) == 3


def test_product_pairs(spark):
    rng = Random(2)
    lines = [(str(rng.randrange(40)), rng.choice("abcdefé")) for _ in range(150)]
    orders = defaultdict(set)
    for order, product in lines:
        orders[order].add(product)
    held = Counter(p for products in orders.values() for p in products)
    both = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    got = product_pairs(spark.createDataFrame(lines, "order_id string, product string")).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == dict(both)
    for r in got:
        assert (r.orders_a, r.orders_b) == (held[r.product_a], held[r.product_b])
        assert abs(r.lift - r.orders_together * len(orders) / (r.orders_a * r.orders_b)) < 1e-9


def test_stock_runs_out(spark):
    rng, start = Random(3), datetime(2026, 1, 1)
    lines = [(rng.randrange(3), f"o{i}", start + timedelta(hours=rng.randrange(100)), rng.randrange(1, 30)) for i in range(30)]
    offers = spark.range(4).toDF("offer_id")
    got = stock_after(offers, spark.createDataFrame(lines, "offer_id long, order_id string, created_at timestamp, quantity int"))
    for r in got.collect():
        left, ran_out, short = 100, None, 0
        for _, _, when, quantity in sorted((x for x in lines if x[0] == r.offer_id), key=lambda x: (x[2], x[1])):
            short += quantity > left
            left -= quantity
            ran_out = ran_out or (when if left <= 0 else None)
        assert (r.units_ordered, r.units_left, r.ran_out_at, r.orders_short) == (100 - left, left, ran_out, short)


def test_late_sales(spark):
    log = EventLog()
    log.order("prompt", "India", [("Lamp", "Oak", 1, "10")])
    log.order("apart", "India", [("Lamp", "Oak", 2, "20")], inv_t=-61)
    log.order("never late", "India", [("Desk", "Oak", 4, "40")])
    log.order("delayed", "India", [("Lamp", "Oak", 8, "80")])
    raw = spark.createDataFrame([r if i < 15 else (*r[:5], r[5] + timedelta(minutes=31)) for i, r in enumerate(log.rows)],
                                "key string, value string, topic string, partition int, offset long, timestamp timestamp")
    assert [tuple(r) for r in late_sales(raw).collect()] == [("India", "Lamp", "Oak", 2, 10, 100, 11, 110)]


def test_change_requests(spark):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), columns)
    place = "country string"
    tables = {
        "customer_bio": table("customer_id long", (1,), (2,)),
        "address": table("customer_id long, country string", (1, "India"), (2, "India")),
        "country": table(place, ("India",)), **{lv: table(place, ("India",)) for lv in ("state", "city", "postalcode", "street")},
        "catalog_names": table("dimension string, name string", ("product", "Lamp"), ("product", "Desk"), ("seller", "S")),
        "offer_terms": table("product_name string, material_name string, seller_name string, offer_id long",
                             ("Lamp", "Oak", "S", 7), ("Desk", "Oak", "S", 8)),
        "product_category": table("product_name string, category_name string", ("Lamp", "Light")),
        "customer_order": table("order_id string, customer_id long", ("o", 2), ("bare", 2)),
        "order_products": table("order_id string, offer_id long", ("o", 7)),
        **{name: table("order_id string", ("o",)) for name in ("order_summary", "order_status", "payment_transaction")},
        "shipment_order": table("order_id string", ("bare",)),
        "shipment_tracker": table("order_id string, tracker_id string", ("bare", "t")),
        "shipment_status": table("tracker_id string", ("t",), ("t",)),
    }
    cases = [("customer", 1, None, None, None, "applied", 2), ("customer", 2, None, None, None, "blocked", 0),
             ("customer", 1, None, 2, None, "taken", 0), ("customer", None, "1", None, None, "invalid", 0),
             ("country", None, "India", None, "Bharat", "applied", 7), ("country", None, "india", None, None, "absent", 0),
             ("product", None, "Lamp", None, None, "blocked", 0), ("product", None, "Lamp", None, "Lantern", "applied", 6),
             ("product", None, "Desk", None, None, "applied", 5), ("seller", None, "S", None, None, "blocked", 0),
             ("order", None, "o", None, None, "blocked", 0), ("order", None, "bare", None, None, "applied", 5),
             ("order", None, "bare", None, "x", "invalid", 0), ("shipment", None, "bare", None, None, "applied", 4),
             ("tracker", None, "t", None, "u", "applied", 3), (None, None, "t", None, None, "invalid", 0)]
    asked = spark.createDataFrame([(i, *c[:5]) for i, c in enumerate(cases)],
                                  "request_id long, entity string, customer_id long, key string, new_customer_id long, new_key string")
    got = judge_changes(asked, reached_rows(tables)).orderBy("request_id").collect()
    assert [(r.outcome, r.affected_rows) for r in got] == [c[5:] for c in cases]


def test_each_table_is_read_once_for_all_its_keys(spark, capsys):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), columns)
    place, order = "country string", "order_id string"
    tables = {
        "customer_bio": table("customer_id long"), "address": table("customer_id long, country string", (None, "India"), (1, "India")),
        **{lv: table(place) for lv in ("country", "state", "city", "postalcode", "street")},
        "catalog_names": table("dimension string, name string"), "product_category": table("product_name string, category_name string"),
        "offer_terms": table("product_name string, material_name string, seller_name string, offer_id long",
                             ("Lamp", "Oak", "S", 7), ("Lamp", "Elm", "S", None)),
        "customer_order": table("order_id string, customer_id long"),
        "order_products": table("order_id string, offer_id long", ("o", 7), ("p", 7), ("p", None)),
        **{name: table(order) for name in ("order_summary", "order_status", "payment_transaction", "shipment_order")},
        "shipment_tracker": table("order_id string, tracker_id string"), "shipment_status": table("tracker_id string"),
    }
    reached = reached_rows(tables)
    reached.explain()
    # Order lines, trackers and their states are read once more, for the joins.
    assert capsys.readouterr().out.count("Scan ExistingRDD") == len(tables) + 3
    got = {(r.entity, r.key): tuple(r)[2:] for r in reached.collect()}
    # An offer counts once however often it was sold, and one without an id was not sold.
    assert got["product", "Lamp"] == (0, 8, 0, 1) and got["material", "Elm"] == (0, 4, 0, 0)
    assert got["customer", None] == (0, 1, 0, 0) and got["country", "India"] == (0, 2, 0, 0)


def test_changes_are_written(spark, tmp_path):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), columns)
    place = "country string"
    tables = {
        "customer_bio": table("customer_id long", (1,), (2,), (3,)),
        "address": table("customer_id long, country string", (1, "India"), (2, "India"), (3, "Peru")),
        **{lv: table(place, ("India",), ("Peru",)) for lv in ("country", "state", "city", "postalcode", "street")},
        "catalog_names": table("dimension string, name string", ("product", "Lamp"), ("product", "Desk"), ("seller", "Lamp")),
        "offer_terms": table("product_name string, material_name string, seller_name string, offer_id long, created_at int",
                             ("Lamp", "Oak", "Lamp", 7, 0), ("Desk", "Oak", "Lamp", 8, 0)),
        "product_category": table("product_name string, category_name string", ("Lamp", "Light"), ("Desk", "Work")),
        "customer_order": table("order_id string, customer_id long", ("o", 2), ("bare", 2)),
        "order_products": table("order_id string, offer_id long", ("o", 7)),
        **{name: table("order_id string", ("o",)) for name in ("order_summary", "order_status", "payment_transaction")},
        "shipment_order": table("order_id string", ("bare",), ("o",)),
        "shipment_tracker": table("order_id string, tracker_id string", ("bare", "t"), ("o", "u")),
        "shipment_status": table("tracker_id string", ("t",), ("t",), ("u",)),
    }
    cases = [("customer", 1, None, 9, None), ("customer", 3, None, 9, None), ("customer", 3, None, None, None),
             ("customer", 2, None, None, None), ("country", None, "India", None, "Bharat"),
             ("country", None, "India", None, None), ("product", None, "Lamp", None, "Lantern"),
             ("product", None, "Desk", None, None), ("seller", None, "Lamp", None, None), ("order", None, "bare", None, None),
             ("order", None, "o", None, None), ("tracker", None, "u", None, "v"), ("seller", None, "Lamp", None, None)]
    asked = spark.createDataFrame([(i, *c, i) for i, c in enumerate(cases)],
                                  "request_id long, entity string, customer_id long, key string, new_customer_id long, "
                                  "new_key string, created_at int")
    write_changes(tables, with_outcomes(asked, reached_rows(tables)), str(tmp_path))
    stored = lambda name: sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{name}").collect()))
    # The first of two requests for one row or one new key is made.
    assert stored("customer_bio") == [(2,), (9,)]
    assert stored("address") == [(2, "Bharat"), (9, "Bharat")]
    assert stored("country") == stored("street") == [("Bharat",), ("Peru",)]
    assert stored("catalog_names") == [("product", "Lantern"), ("seller", "Lamp")]
    assert stored("offer_terms") == [("Lantern", "Oak", "Lamp", 7, 0)]
    assert stored("product_quantity") == [("Lantern", "Oak", "Lamp", 100, 0)]
    assert stored("product_category") == [("Lantern", "Light")]
    assert stored("customer_order") == [("o", 2)] and stored("order_products") == [("o", 7)]
    assert stored("shipment_order") == [("o",)] and stored("shipment_tracker") == [("o", "v")]
    assert stored("shipment_status") == [("v",)]
    assert stored("blocked_requests") == [(3, "customer", "2"), (8, "seller", "Lamp"), (10, "order", "o"), (12, "seller", "Lamp")]
    line = '{"order_id":"o","offer_id":7}'
    assert stored("blocking_rows") == [
        ("customer", "2", "customer_order", '{"order_id":"bare","customer_id":2}'),
        ("customer", "2", "customer_order", '{"order_id":"o","customer_id":2}'),
        ("order", "o", "order_products", line), *[("order", "o", name, '{"order_id":"o"}') for name in (
            "order_status", "order_summary", "payment_transaction")],
        ("seller", "Lamp", "order_products", line)]


def test_customer_documents_unnest_to_the_directory(spark, data_root):
    from orderpulse.plans.profiles import customer_directory, customer_documents
    base = f"{data_root}/sf0.001"
    flat = customer_documents(spark, base).select(
        "id", "name", "mobileNumber", "emailId", "address.street", "address.city", "address.state",
        "address.postalCode", "address.country", "address.fullAddress")
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, customer_directory(spark, base).collect()))
