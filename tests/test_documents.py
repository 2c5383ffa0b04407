"""Order documents, their events and requests, and surrogate keys, on the smallest table set."""

import json
import os

import pytest

from orderpulse.plans import checkout, orders
from orderpulse.plans.keys import assign_keys, entity_keys
from orderpulse.plans.profiles import customer_directory, profile_records
from orderpulse.plans.catalog import catalog_records


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def by_order(df):
    return {r.order_id: r for r in df.collect()}


def test_documents_and_events(spark, base):
    documents = by_order(checkout.order_documents(spark, base))
    built, final = by_order(orders.build_orders(spark, base)), by_order(checkout.collect_on_delivery(spark, base))
    gates, requests = by_order(checkout.gate_shipments(spark, base)), by_order(checkout.shipment_requests(spark, base))
    people = {r.customer_id: r for r in customer_directory(spark, base).collect()}
    decided = by_order(checkout.checkout_choices(spark, base))
    assert documents.keys() == built.keys() and documents
    for oid, d in documents.items():
        person, paid = people[built[oid].customer_id], final[oid]
        assert (d.customer.id, d.customer.email, d.customer.full_address) == (person.customer_id, person.email_id, person.full_address)
        assert (d["items"], d.order_summary) == (built[oid]["items"], built[oid].order_summary)
        assert (d.order_status, d.payment.payment_method, d.payment.payment_status, d.payment.has_transaction_id) == (
            paid.order_status, paid.payment_method, paid.payment_status, paid.has_transaction_id)
        shipped = gates[oid].ships
        assert d.shipping == ((requests[oid].delivery_name, requests[oid].delivery_mobile, requests[oid].delivery_address,
                               gates[oid].shipping_status) if shipped else None)

    events = {(r.order_id, r.key): r for r in checkout.fan_out_events(spark, base).collect()}
    assert len(events) == 5 * len(documents)
    for (oid, key), r in events.items():
        d, value = documents[oid], json.loads(r.value)
        assert r.topic == f"{key}_created" and value.pop("orderId") == oid
        when = decided[oid].decided_at.isoformat(timespec="microseconds") + "+00:00"
        assert value.pop("eventTime") == when
        if key == "customer":
            assert value == {"customerId": d.customer.id, "name": d.customer.name, "mobileNumber": d.customer.mobile,
                             "emailId": d.customer.email, "address": d.customer.country}
        elif key == "inventory":
            names = {"sold_by": "soldBy", "total_price": "totalPrice"}
            assert value == {"itemsOrdered": [{names.get(k, k): v for k, v in i.asDict().items()} for i in d["items"]]}
        elif key == "order":
            assert value == {"orderStatus": d.order_status, "orderSummary": d.order_summary.asDict(), "created_at": when}
        elif key == "payment":
            assert (value.pop("transactionId") is not None) == d.payment.has_transaction_id
            assert value == {"paymentType": d.payment.payment_type, "paymentMethod": d.payment.payment_method,
                             "amount": d.payment.amount, "paymentStatus": d.payment.payment_status, "processedAt": when}
        else:
            assert (value.pop("trackerId") is not None) == (d.shipping is not None)
            to = d.shipping and {"name": d.shipping.name, "mobileNumber": d.shipping.mobile, "address": d.shipping.address}
            assert value == {"deliveryTo": to, "shippingStatus": d.shipping and d.shipping.shipping_status,
                             "updated_at": when if d.shipping else None}


def test_order_requests_load_back(spark, base):
    """Loading the requests gives the lines and totals that were priced."""
    requests = orders.order_requests(spark, base)
    offers = catalog_records(spark, base)
    lines = {(r.order_id, r.offer_id): (r.quantity, r.total_price) for r in orders.order_products(requests, offers).collect()}
    priced = {}
    for r in sorted(orders.price_lines(spark, base).collect(), key=lambda r: r.position):
        priced.setdefault((r.order_id, r.offer_id), (r.quantity, r.line_total))
    loaded = {r.order_id for r in requests.select("order_id").collect()}
    assert lines == {k: v for k, v in priced.items() if k[0] in loaded}
    totals = {r.order_id: r.grand_total for r in orders.order_summaries(requests).collect()}
    want = {r.order_id: r.grand_total for r in orders.order_summary_by_line(spark, base).collect()}
    assert totals == {k: v for k, v in want.items() if k in loaded}


def test_keys_are_unique_and_do_not_depend_on_the_split(spark, base):
    keys = {(r.entity, r.natural_key): r.id for r in assign_keys(spark, base).collect()}
    assert len({(e, i) for (e, _), i in keys.items()}) == len(keys) and {e for e, _ in keys} == {
        "customer", "product", "material", "category", "seller", "offer"}
    people, offers = profile_records(spark, base), catalog_records(spark, base)
    for part in (0, 1):
        some = entity_keys(people.where(f"request_id % 2 = {part}"), offers.where(f"request_id % 2 = {part}"))
        for r in some.where("entity != 'customer'").collect():
            assert keys[r.entity, r.natural_key] == r.id
