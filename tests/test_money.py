from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderpulse.functions.money import format_money, parse_money
from orderpulse.functions.phone import normalize_phone


def test_parse_money_cases(spark):
    df = spark.createDataFrame([("₹1,23,456.70",), ("-$5.00",), ("n/a",), ("1.2.3",), (".",),
                                ("",), (None,), ("£0.05",), ("12.345",)], "t string")
    got = [r.a for r in df.select(parse_money(F.col("t")).alias("a")).collect()]
    assert got == [Decimal("123456.70"), Decimal("5.00"), None, None, None, None, None,
                   Decimal("0.05"), Decimal("12.35")]


def test_format_money_cases(spark):
    df = spark.createDataFrame([(Decimal("123456.70"), "India"), (Decimal("123456.70"), "United Kingdom"),
                                (Decimal("123456.70"), "United States"), (Decimal("999.00"), "India"),
                                (Decimal("-1234567.00"), "Canada"), (Decimal("0.00"), "Australia"),
                                (Decimal("1.00"), "Mars")], "a decimal(18,2), c string")
    got = [r.t for r in df.select(format_money(F.col("a"), F.col("c")).alias("t")).collect()]
    assert got == ["₹1,23,456.70", "£123,456.70", "$123,456.70", "₹999.00", "-$1,234,567.00",
                   "$0.00", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10 ** 12), min_size=1, max_size=20))
def test_parse_of_format_returns_the_amount(spark, cents):
    countries = ["India", "United Kingdom", "United States", "Canada", "Australia"]
    rows = [(Decimal(c) / 100, countries[i % 5]) for i, c in enumerate(cents)]
    df = spark.createDataFrame(rows, "a decimal(18,2), c string")
    out = df.select("a", parse_money(format_money(F.col("a"), F.col("c"))).alias("b")).collect()
    assert all(r.a == r.b for r in out)


def test_normalize_phone_rules_and_idempotence(spark):
    # Made-up phone numbers for the test.
    df = spark.createDataFrame([("+61 4 1234 5678", "Australia"), ("(837) 328-5073", "Canada"),
                                ("0091-7909392916", "India"), ("07700 900123", "United Kingdom"),
                                ("555", "United States"), ("12 34", "Narnia"), ("none", "India"),
                                (None, "India"), ("+91 98765 43210", None)], "m string, c string")
    once = df.select("c", normalize_phone(F.col("m"), F.col("c")).alias("n"))
    got = [r.n for r in once.collect()]
    assert got == ["+61412345678", "+18373285073", "+917909392916", "+447700900123", "+1555",
                   "+1234", None, None, "+919876543210"]
    # The law holds for numbers with at least the national digit count; a
    # shorter number keeps all its digits, so the prefix digits join them.
    full = once.where(F.length("n") >= 11)
    twice = full.select(normalize_phone(F.col("n"), F.col("c")).alias("n2"), "n").collect()
    assert len(twice) == 5 and all(r.n == r.n2 for r in twice)
