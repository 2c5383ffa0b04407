import datetime as dt
from decimal import Decimal

from orderpulse.operators.iterative import accept_first_on_both, connected_components
from orderpulse.plans import catalog as cat
from orderpulse.plans import profiles as prof
from orderpulse.schemas import CATALOG_RECORD, PROFILE_RECORD


def t(i):
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=i)


def profile(rid, mobile, email, state="S1", city="C1", created=None, name="Test Person"):
    # Made-up sign-up for the test.
    return (rid, rid + 1000, name, mobile, email, dt.date(1990, 1, 1), "female", "India", state,
            city, "560001", "1 Main Road", created or t(rid))


def sequential_accept(rows):
    """The rule applied one record at a time, for comparison."""
    seen_m, seen_e, out = set(), set(), []
    for rid, m, e, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        if m in seen_m or e in seen_e:
            continue
        seen_m.add(m)
        seen_e.add(e)
        out.append(rid)
    return sorted(out)


def test_refused_record_claims_nothing(spark):
    recs = spark.createDataFrame([profile(1, "m1", "e1"), profile(2, "m1", "e2"),
                                  profile(3, "m2", "e2")], PROFILE_RECORD)
    out = {r.request_id: r.outcome for r in prof.profile_outcomes(recs).collect()}
    assert out == {1: "accepted", 2: "conflict", 3: "accepted"}


def test_chain_needs_several_rounds(spark):
    rows = [(1, "m1", "e1", t(1)), (2, "m1", "e2", t(2)), (3, "m2", "e2", t(3)),
            (4, "m2", "e3", t(4)), (5, "m3", "e3", t(5)), (6, "m4", "e1", t(0)),
            (7, "m5", "e5", t(7)), (8, "m5", "e6", t(7))]
    df = spark.createDataFrame(rows, "request_id long, m string, e string, created_at timestamp")
    got = sorted(r.request_id for r in accept_first_on_both(
        df, "request_id", "m", "e", ["created_at", "request_id"]).collect())
    assert got == sequential_accept(rows)


def test_acceptance_matches_sequential_rule_on_table(spark, sf001):
    recs = prof.profile_records(spark, sf001)
    valid = prof.with_reason(recs).where("reason is null")
    rows = [(r.request_id, r.mobile_number, r.email_id, r.created_at) for r in valid.collect()]
    got = sorted(r.request_id for r in prof.accepted_records(recs).collect())
    assert got == sequential_accept(rows)


def test_same_city_name_under_two_states(spark):
    recs = spark.createDataFrame([profile(1, "m1", "e1", state="North", city="Springfield"),
                                  profile(2, "m2", "e2", state="South", city="Springfield")],
                                 PROFILE_RECORD)
    acc = prof.accepted_records(recs)
    assert prof.geography_level(acc, "city").count() == 2
    ids = prof.level_ids(acc).select("city_id").distinct().count()
    assert ids == 2


def test_directory_round_trip(spark):
    recs = spark.createDataFrame([profile(1, "m1", "e1"), profile(2, "m2", "e2", city="C2"),
                                  profile(3, "m1", "e3")], PROFILE_RECORD)
    d = prof.directory_from_records(recs).collect()
    assert sorted(r.mobile_number for r in d) == ["m1", "m2"]
    assert {r.full_address for r in d} == {"1 Main Road, C1, S1, 560001, India",
                                          "1 Main Road, C2, S1, 560001, India"}


def test_rerun_on_stored_customers_accepts_nothing_new(spark):
    recs = spark.createDataFrame([profile(1, "m1", "e1"), profile(2, "m2", "e2")], PROFILE_RECORD)
    stored = prof.load_profiles(recs)["customer_bio"]
    again = prof.profile_outcomes(recs, existing_customers=stored)
    assert {r.outcome for r in again.collect()} == {"conflict"}


def catalog_row(rid, product, material, seller, category, price, created):
    return (rid, 500 + rid, product, material, category, seller, Decimal(price), Decimal("0.10"),
            Decimal("0.05"), created)


def test_first_catalog_submission_wins(spark):
    recs = spark.createDataFrame([
        catalog_row(2, "Lamp", "Brass", "Shop", "Lighting", "10.00", t(1)),
        catalog_row(1, "Lamp", "Brass", "Shop", "Decor", "12.00", t(2)),
        catalog_row(3, "Lamp", "brass", "Shop", "Decor", "9.00", t(3)),
        catalog_row(4, "L" * 31, "Brass", "Shop", "Decor", "9.00", t(4)),
    ], CATALOG_RECORD)
    out = {r.request_id: r.outcome for r in cat.catalog_outcomes(recs).collect()}
    assert out == {2: "new_offer", 1: "known_offer", 3: "new_offer", 4: "invalid"}
    terms = {(r.material_name): str(r.price) for r in cat.offer_terms(cat.valid_records(recs)).collect()}
    assert terms == {"Brass": "10.00", "brass": "9.00"}
    cats = cat.product_categories(cat.valid_records(recs)).collect()
    assert [(r.product_name, r.category_name) for r in cats] == [("Lamp", "Lighting")]


def test_split_load_equals_single_load(spark):
    rows = [catalog_row(i, f"P{i % 3}", "Oak", f"S{i % 2}", f"C{i}", f"{i}.00", t(i)) for i in range(1, 9)]
    all_at_once = cat.load_catalog(spark.createDataFrame(rows, CATALOG_RECORD))
    first = cat.load_catalog(spark.createDataFrame(rows[:4], CATALOG_RECORD))
    second = cat.load_catalog(spark.createDataFrame(rows[4:], CATALOG_RECORD),
                              existing={k: v for k, v in first.items()})
    for name in ["offer_terms", "product_category"]:
        merged = first[name].unionByName(second[name])
        assert sorted(merged.collect()) == sorted(all_at_once[name].collect())


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_value = {}
    for n, v in pairs:
        find(n)
        if v in by_value:
            parent[find(n)] = find(by_value[v])
        else:
            by_value[v] = n
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark, sf001):
    recs = prof.profile_records(spark, sf001).collect()
    pairs = []
    for r in recs:
        pairs.append((r.request_id, f"r:{r.request_id}"))
        if r.mobile_number is not None:
            pairs.append((r.request_id, f"m:{r.mobile_number}"))
        if r.email_id is not None:
            pairs.append((r.request_id, f"e:{r.email_id}"))
    expect = brute_components(pairs)
    df = spark.createDataFrame(pairs, "n long, v string")
    got = {r.n: r.component for r in connected_components(df, "n", "v").collect()}
    assert got == expect


def test_ignored_catalog_changes(spark):
    recs = spark.createDataFrame([
        catalog_row(1, "Lamp", "Brass", "Shop", "Lighting", "10.00", t(1)),
        catalog_row(2, "Lamp", "Brass", "Shop", "Lighting", "12.00", t(2)),
        catalog_row(3, "Lamp", "Brass", "Shop", "Lighting", "10.00", t(3)),
        catalog_row(4, "Lamp", "Brass", "Shop", "Decor", "10.00", t(4)),
    ], CATALOG_RECORD)
    got = {r.request_id: list(r.changed) for r in cat.catalog_changes_ignored(recs).collect()}
    assert got == {2: ["price"], 4: ["category"]}


def test_status_timeline(spark):
    from orderpulse.plans.orders import status_timeline
    h = spark.createDataFrame([("o", t(0), "Placed"), ("o", t(90), "Confirmed"), ("p", t(5), "Placed")],
                              "order_id string, updated_at timestamp, order_status string")
    rows = {(r.order_id, r.step): (r.order_status, r.hours_in_status)
            for r in status_timeline(h).collect()}
    assert rows == {("o", 1): ("Placed", 1.5), ("o", 2): ("Confirmed", None), ("p", 1): ("Placed", None)}


def test_every_kind_of_violation_is_reported(spark):
    """Rows made up for the test, each breaking one declared constraint."""
    from orderpulse.plans.constraints import check_tables
    tables = {
        "customer_order": spark.createDataFrame([("a", 1, t(0)), ("a", 1, t(0)), ("b", None, t(0)), ("c" * 256, 2, t(0))],
                                                "order_id string, customer_id long, created_at timestamp"),
        "payment_transaction": spark.createDataFrame(
            [("t", "a", "prepaid", None, Decimal(1), "paid", t(0)), ("t", "a", "prepaid", None, Decimal(1), "paid", t(0)),
             (None, "a", "prepaid", None, Decimal(10 ** 8), "paid", t(0)), (None, "a", "prepaid", None, Decimal(1), "paid", t(0)),
             ("u", "x", "barter", "cow", Decimal(1), "paid", t(0)), ("v", "x", "prepaid", None, Decimal(1), "paid", t(0))],
            "transaction_id string, order_id string, payment_type string, payment_method string, amount decimal(18,2), "
            "payment_status string, processed_at timestamp"),
        "payment_dimensions": spark.createDataFrame([("payment_type", "prepaid", t(0)), ("payment_status", "paid", t(0)),
                                                     ("payment_status", "barter", t(0))],
                                                    "dimension string, name string, created_at timestamp"),
    }
    report = check_tables(tables).collect()
    found = {(r.table, r.check, r["columns"]): (r.violations, r.example) for r in report if r.violations}
    assert found == {
        ("customer_order", "not_null", "customer_id"): (1, '{"order_id":"b"}'),
        ("customer_order", "max_length_255", "order_id"): (1, '{"order_id":"%s"}' % ("c" * 256)),
        ("customer_order", "unique", "order_id"): (1, '["a"]'),
        ("payment_transaction", "decimal_10_2", "amount"): (1, '{"transaction_id":null,"order_id":"a"}'),
        ("payment_transaction", "unique", "transaction_id,order_id"): (1, '["t","a"]'),
        ("payment_transaction", "foreign_key:customer_order", "order_id"): (2, '["x"]'),
        ("payment_transaction", "foreign_key:payment_dimensions", "'payment_type',payment_type"): (1, '["payment_type","barter"]'),
        ("payment_transaction", "foreign_key:payment_dimensions", "'payment_method',payment_method"): (1, '["payment_method","cow"]'),
    }
    assert len(report) == len({tuple(r)[:3] for r in report}) == 25


def test_components_on_a_long_chain(spark):
    # Records 0..199 linked in a line: i and i+1 share value "c<i>".
    pairs = [(i, f"c{i}") for i in range(200)] + [(i + 1, f"c{i}") for i in range(199)]
    df = spark.createDataFrame(pairs, "n long, v string")
    got = {r.n: r.component for r in connected_components(df, "n", "v").collect()}
    assert set(got.values()) == {0} and len(got) == 200


def test_quarantine_needs_one_whole_object_and_a_dated_time(spark):
    from orderpulse.operators.events import quarantine
    # Made-up messages, some of them deliberately corrupted.
    good = '{"orderId": "o", "eventTime": "2026-03-01T10:00:00+00:00"}'
    cases = [(good, None), (good + " junk }", "malformed_json"), (good + ' {"x": 1}', "malformed_json"),
             ('{"orderId": "o", "address": {"a": 1}', "malformed_json"),
             ('{"orderId": "o", "eventTime": 1700000000}', "missing_event_time"),
             ('{"orderId": "o", "eventTime": "12:30"}', "missing_event_time")]
    raw = spark.createDataFrame([("customer", v, "t", 0, i) for i, (v, _) in enumerate(cases)],
                                "key string, value string, topic string, partition int, offset long")
    got = {r.offset: r.reason for r in quarantine(raw).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases) if reason}


def test_much_repeated_line_expands_fully(spark):
    from orderpulse.operators.fulfilment import expand_lines
    groups = spark.createDataFrame([("a", 100_000), ("b", 1), ("c", 1024)], "order_id string, lines long")
    got = {r.order_id: r["count"] for r in expand_lines(groups).groupBy("order_id").count().collect()}
    assert got == {"a": 100_000, "b": 1, "c": 1024}


def test_cluster_needs_a_shared_checkpoint_folder():
    from types import SimpleNamespace

    import pytest

    from orderpulse.session import checkpoint_dir
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default),
                              sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(cluster)
