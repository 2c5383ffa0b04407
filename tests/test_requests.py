import json

from orderpulse.sources.requests import judge_requests, read_requests


def test_status_requests_split_into_valid_and_rejects(spark, tmp_path):
    # Made-up status update requests, two of them broken on purpose.
    lines = [
        json.dumps({"request_id": 1, "order_id": "o1", "order_status": "Confirmed",
                    "updated_at": "2026-03-01T12:00:00+00:00"}),
        json.dumps({"request_id": 2, "order_id": "o2", "order_status": "Confirmed",
                    "updated_at": "2026-03-01T12:00:00"}),
        json.dumps({"request_id": "three", "order_id": "o3", "order_status": "Confirmed",
                    "updated_at": "2026-03-01T12:00:00Z"}),
        '{"request_id": 4, "order_id": "o4", "order_sta',
        json.dumps({"request_id": 5, "order_id": "o5", "updated_at": "2026-03-01T12:00:00Z"}),
    ]
    path = tmp_path / "status.jsonl"
    path.write_text("\n".join(lines) + "\n")
    valid, rejects = read_requests(spark, str(path), "status")
    assert sorted(r.request_id for r in valid.collect()) == [1, 2]
    times = {r.request_id: r.updated_at for r in valid.collect()}
    assert times[1] == times[2]
    reasons = sorted((r.outcome, r.field) for r in rejects.collect())
    assert reasons == [("malformed", None), ("missing_field", "order_status"), ("wrong_type", "request_id")]


def test_faults_are_told_apart_at_every_depth(spark):
    """Order requests, made up and broken on purpose."""
    good = {"request_id": 1, "order_id": "o", "customer_id": 2, "items": [{"id": 1, "quantity": 2, "totalPrice": "1"}],
            "order_summary": {"itemsSubtotal": "1", "tax": "1", "discount": "1", "grandTotal": "1"},
            "created_at": "2026-03-01T12:00:00.123456Z"}
    item = good["items"][0]
    cases = [
        (good, "accepted", None), (good | {"items": []}, "accepted", None), (good | {"more": [1]}, "accepted", None),
        (good | {"items": None}, "missing_field", "items"), (good | {"items": [item, None]}, "missing_field", "items[]"),
        (good | {"items": [item, item | {"quantity": None}]}, "missing_field", "items[].quantity"),
        (good | {"items": [item | {"quantity": "2"}]}, "wrong_type", "items[].quantity"),
        (good | {"items": [item | {"quantity": 2.5}]}, "wrong_type", "items[].quantity"),
        (good | {"items": [item | {"quantity": 3_000_000_000}]}, "wrong_type", "items[].quantity"),
        (good | {"items": "none"}, "wrong_type", "items"), (good | {"items": [7]}, "wrong_type", "items[]"),
        (good | {"order_summary": {"tax": "1"}}, "missing_field", "order_summary.itemsSubtotal"),
        (good | {"order_summary": good["order_summary"] | {"tax": 1}}, "wrong_type", "order_summary.tax"),
        (good | {"created_at": "soon", "customer_id": None}, "missing_field", "customer_id"),
        (good | {"created_at": "soon"}, "wrong_type", "created_at"),
        ([good], "malformed", None), ("text", "malformed", None), (None, "malformed", None),
    ]
    texts = [json.dumps(c) for c, _, _ in cases] + [json.dumps(good) + " {}", json.dumps(good)[:-1], json.dumps(good) + ",{}", None, ""]
    want = [(o, f) for _, o, f in cases] + [("malformed", None)] * 5
    requests = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = {r.n: r for r in judge_requests(requests, "order").collect()}
    assert [(got[i].outcome, got[i].field) for i in range(len(texts))] == want
    assert got[0].record.created_at.microsecond == 123456 and got[3].record is None


def test_each_value_is_looked_at_once(spark):
    """The type of a value is not asked for again with every other field of its object or list."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    judged = judge_requests(spark.createDataFrame([("{}",)], "text string"), "order")
    plan = judged._jdf.queryExecution().analyzed().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    single_values = ["request_id", "order_id", "customer_id", "id", "quantity", "totalPrice",
                     "itemsSubtotal", "tax", "discount", "grandTotal", "created_at"]
    assert plan.count("schema_of_variant") == len(single_values)
