"""Loading request records in deliveries, against the tables already stored.

A delivery holds the records that arrived since the one before it.  Every record
is judged once against what is stored:

* loaded: its rows are appended to the stored tables, which are never updated;
* refused: it is kept with its reason;
* waiting: only its customer or its order is missing.  It is tried again with
  every later delivery, and order lines wait for their offer in the same way.

``loaded_on`` is the day on which a record and all that it depends on had
arrived, so several missed days can be delivered at once with the same result.

The verdicts of a delivery are written before any table.  A delivery that was
interrupted, or runs again, takes them from there and appends only what is missing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.functions.money import parse_money
from orderpulse.operators.first_wins import first_per_key, insert_if_absent, mark_first
from orderpulse.plans import catalog, orders, payments, profiles, shipments
from orderpulse.session import scratch_path
from orderpulse.sources import snapshots
from orderpulse.sources.requests import RECORD_SCHEMAS
from orderpulse.sources.sinks import append_new, read_stored, written
from orderpulse.sources.tables import read_table

#: Kind of record: its table, and the column that says when it arrived.
SOURCES = {
    "catalog": ("catalog_records", "created_at"), "profile": ("profile_records", "created_at"),
    "order": ("order_records", "created_at"), "payment": ("payment_records", "createdAt"),
    "shipment": ("shipment_records", "created_at"), "status": ("status_records", "updated_at"),
}
VERDICT = "source string, request_id long, delivered_on date, outcome string, loaded_on date, reason string"

TABLE_KEYS = {
    **{f"catalog/{t}": k for t, k in catalog.TABLE_KEYS.items() if t != "rejects"}, "catalog/offer_ids": ["offer_id"],
    **{f"profiles/{t}": k for t, k in profiles.TABLE_KEYS.items() if t != "rejects"},
    **{f"orders/{t}": k for t, k in orders.TABLE_KEYS.items() if "rejects" not in t}, "orders/order_days": ["order_id"],
    "profiles/currency_rejects": ["mobile_number"],
    **{f"payments/{t}": k for t, k in payments.TABLE_KEYS.items() if t != "rejects"},
    **{f"shipments/{t}": k for t, k in shipments.TABLE_KEYS.items() if t != "rejects"},
}


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


class Store:
    """The stored tables below one folder, and the deliveries that filled them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def table(self, name: str) -> DataFrame | None:
        """A stored table; None before its first row."""
        return read_stored(self.spark, f"{self.root}/{name}")

    def waiting(self, source: str, before: int | None = None) -> DataFrame | None:
        """The records of one kind that wait after the newest delivery, or the newest one before ``before``."""
        return snapshots.latest_before(self.spark, f"{self.root}/waiting/{source}", before)

    def final_verdicts(self, before: int | None = None) -> DataFrame:
        """Verdicts of loaded and refused records."""
        done = [i for i in snapshots.complete_batches(self.spark, f"{self.root}/verdicts") if before is None or i < before]
        paths = [snapshots.snapshot_path(f"{self.root}/verdicts", i) for i in done]
        return self.spark.read.schema(VERDICT).parquet(*paths) if paths else self.spark.createDataFrame([], VERDICT)

    def verdicts(self) -> DataFrame:
        """The current verdict of every delivered record."""
        out = self.final_verdicts()
        for source in ("order", "payment", "shipment", "status"):
            waiting = self.waiting(source)
            if waiting is not None:
                out = out.unionByName(waiting.select(
                    F.lit(source).alias("source"), "request_id", "delivered_on", F.lit("waiting").alias("outcome"),
                    F.lit(None).cast("date").alias("loaded_on"), F.lit(None).cast("string").alias("reason")))
        return out


def _verdicts(source: str, judged: DataFrame) -> DataFrame:
    """Final verdicts of judged records, which have delivered_on, loaded_on (null
    unless loaded) and reason (null unless refused)."""
    return judged.where("loaded_on is not null or reason is not null").select(
        F.lit(source).alias("source"), "request_id", "delivered_on",
        F.when(F.col("reason").isNull(), "loaded").otherwise("refused").alias("outcome"),
        F.when(F.col("reason").isNull(), F.col("loaded_on")).alias("loaded_on"), "reason")


def _without_repeats(rows: DataFrame, among: Column, key: list[str], arrival: list[str]) -> DataFrame:
    """Rows with the reason "repeat" on those of ``among`` that share their key with an earlier one of them."""
    marked = mark_first(rows, key, arrival, "request_id", among=among)
    return marked.withColumn("reason", F.when(among & ~F.col("is_first"), "repeat").otherwise(F.col("reason"))).drop("is_first")


def _without_stored(rows: DataFrame, stored: DataFrame | None, key: dict[str, str], reason: str,
                    among: Column | None = None) -> DataFrame:
    """Rows with ``reason`` set where the stored table has their key (a null never
    matches).  With ``among``, only rows that meet this condition are compared."""
    if stored is None:
        return rows
    taken = stored.select(*[F.col(c).alias(k) for k, c in key.items()]).distinct().withColumn("_taken", F.lit(True))
    found = F.col("_taken") if among is None else among & F.col("_taken")
    return rows.join(taken, list(key), "left").withColumn("reason", F.coalesce("reason", F.when(found, reason))) \
        .select(rows.columns)


class Delivery:
    """Judges one delivery and writes its rows."""

    def __init__(self, store: Store, number: int, records: dict[str, DataFrame]):
        self.store, self.number = store, number
        self.records = {source: records[source] if source in records else store.spark.createDataFrame([], RECORD_SCHEMAS[source])
                        for source in SOURCES}
        self.judged: dict[str, DataFrame] = {}

    def fresh(self, source: str) -> DataFrame:
        """The records of this delivery that no earlier one has seen."""
        arrival = SOURCES[source][1]
        rows = self.records[source].withColumn("delivered_on", utc_day(F.col(arrival)))
        seen = self.store.final_verdicts(self.number).where(F.col("source") == source).select("request_id")
        waiting = self.store.waiting(source, self.number)
        if waiting is not None:
            seen = seen.unionByName(waiting.select("request_id"))
        return rows.join(seen, "request_id", "left_anti")

    def keep(self, source: str, judged: DataFrame) -> DataFrame:
        """Write the judged records of one kind once; a delivery that runs again reads them back."""
        root = f"{self.store.root}/judged/{source}"
        if self.number not in snapshots.complete_batches(self.store.spark, root):
            snapshots.write_snapshot(judged, root, self.number)
        self.judged[source] = self.store.spark.read.parquet(snapshots.snapshot_path(root, self.number))
        return self.judged[source]

    def loaded(self, source: str) -> DataFrame:
        return self.judged[source].where("reason is null and loaded_on is not null")

    def candidates(self, source: str, fresh: DataFrame) -> DataFrame:
        """Fresh records and those that wait, the latter without a reason yet."""
        waiting = self.store.waiting(source, self.number)
        return fresh if waiting is None else fresh.unionByName(waiting.select(fresh.columns))

    def judge_catalog(self) -> None:
        rows = catalog.rejection_reason(self.fresh("catalog"))
        self.keep("catalog", rows.withColumn("loaded_on", F.col("delivered_on")))

    def judge_profiles(self) -> None:
        """A customer's mobile number and email must both be new, also to the stored customers."""
        rows = profiles.with_reason(self.fresh("profile"))
        accepted = profiles.profile_outcomes(rows.drop("reason"), self.store.table("profiles/customer_bio")) \
            .where("outcome = 'accepted'").select("request_id", F.lit(True).alias("_accepted"))
        self.keep("profile", rows.join(accepted, "request_id", "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_accepted").isNull(), "conflict")))
            .withColumn("loaded_on", F.col("delivered_on")).drop("_accepted"))

    def judge_orders(self) -> None:
        """The first valid record of an order counts, and keeps its order id while it waits."""
        fresh = _without_repeats(orders.with_reason(self.fresh("order")), F.col("reason").isNull(), ["order_id"], orders.ARRIVAL)
        for earlier in (self.store.table("orders/customer_order"), self.store.waiting("order", self.number)):
            fresh = _without_stored(fresh, earlier, {"order_id": "order_id"}, "repeat")
        rows = self.candidates("order", fresh)
        customers = self.loaded("profile").select("customer_id", "created_at")
        stored = self.store.table("profiles/customer_bio")
        if stored is not None:
            customers = customers.unionByName(stored.select("customer_id", "created_at"))
        since = customers.groupBy("customer_id").agg(utc_day(F.min("created_at")).alias("_since"))
        self.keep("order", rows.join(since, "customer_id", "left").withColumn(
            "loaded_on", F.when(F.col("_since").isNotNull(), F.greatest("delivered_on", "_since"))).drop("_since"))

    def order_days(self) -> DataFrame:
        """All loaded orders and the day on which each was loaded."""
        new = self.loaded("order").select("order_id", "loaded_on")
        stored = self.store.table("orders/order_days")
        return new if stored is None else new.unionByName(insert_if_absent(stored, new, ["order_id"]))

    def judge_parts(self, source: str, rows: DataFrame, order_id: str, key: list[str], arrival: list[str],
                    stored: DataFrame | None, stored_key: dict[str, str]) -> None:
        """Judge records that belong to an order: of those with equal keys the first to arrive loads."""
        days = self.days.select(F.col("order_id").alias(order_id), F.col("loaded_on").alias("_since"))
        rows = self.candidates(source, rows).join(days, order_id, "left").withColumn(
            "loaded_on", F.when(F.col("_since").isNotNull(), F.greatest("delivered_on", "_since"))).drop("_since")
        # A record that still waits for its order does not compete with any other.
        loadable = F.col("reason").isNull() & F.col("loaded_on").isNotNull() & F.col(key[0]).isNotNull()
        first = _without_repeats(rows, loadable, key, arrival)
        self.keep(source, _without_stored(first, stored, stored_key, "repeat", loadable))

    def judge(self) -> None:
        self.judge_catalog()
        self.judge_profiles()
        self.judge_orders()
        self.days = self.order_days()
        self.judge_parts("payment", payments.with_reason(self.fresh("payment")), "orderId", ["transactionId", "orderId"],
                         payments.ARRIVAL, self.store.table("payments/payment_transaction"),
                         {"transactionId": "transaction_id", "orderId": "order_id"})
        self.judge_parts("shipment", shipments.with_reason(self.fresh("shipment")), "orderId",
                         ["trackerId", "updated_at"], shipments.ARRIVAL, self.store.table("shipments/shipment_status"),
                         {"trackerId": "tracker_id", "updated_at": "updated_at"})
        self.judge_parts("status", orders.with_status_reason(self.fresh("status")), "order_id",
                         ["order_id", "updated_at"], ["request_id"], self.store.table("orders/order_status"),
                         {"order_id": "order_id", "updated_at": "updated_at"})

    def order_lines(self) -> tuple[DataFrame, DataFrame]:
        """Order lines that load now, and those that wait for their offer."""
        lines = orders.basket_items(self.loaded("order")).select(
            "order_id", "position", "created_at", F.col("it.id").alias("offer_id"), F.col("it.quantity").alias("quantity"),
            parse_money(F.col("it.totalPrice"), 10).alias("total_price")).where("quantity is not null and total_price is not null")
        waiting = self.store.waiting("order_line", self.number)
        lines = lines if waiting is None else lines.unionByName(waiting)
        offers = self.loaded("catalog").select("offer_id").distinct()
        stored = self.store.table("catalog/offer_ids")
        offers = offers if stored is None else offers.unionByName(stored.select("offer_id"))
        known = first_per_key(lines.join(offers, "offer_id", "left_semi"), ["order_id", "offer_id"], ["position"])
        return (known.select("order_id", "offer_id", "quantity", "total_price", "position", "created_at"),
                lines.join(offers, "offer_id", "left_anti").select(lines.columns))

    def tables(self, lines: DataFrame) -> dict[str, DataFrame]:
        """The rows that this delivery adds to each stored table."""
        offers, customers, headers = self.loaded("catalog"), self.loaded("profile"), self.loaded("order")
        terms = catalog.offer_terms(offers)
        sent = self.loaded("shipment")
        return {
            "catalog/names": catalog.catalog_names(offers), "catalog/product_category": catalog.product_categories(offers),
            "catalog/offer_terms": terms, "catalog/product_quantity": catalog.offer_stock(terms),
            "catalog/offer_ids": offers.select("offer_id").distinct(),
            "profiles/customer_bio": profiles.customer_bio(customers), "profiles/address": profiles.addresses(customers),
            "profiles/currency_rejects": profiles.currency_rejects(customers),
            **{f"profiles/{level}": profiles.geography_level(customers, level) for level in profiles.LEVELS},
            "orders/customer_order": orders.customer_orders(headers), "orders/order_products": lines,
            "orders/order_summary": orders.order_summaries(headers), "orders/order_days": headers.select("order_id", "loaded_on"),
            "orders/order_status": self.loaded("status").select("order_id", "updated_at", "order_status"),
            "payments/payment_dimensions": payments.payment_dimensions(self.records["payment"]),
            "payments/payment_transaction": payments.transaction_rows(self.loaded("payment")),
            "shipments/shipment_order": shipments.first_contacts(sent),
            "shipments/shipment_tracker": shipments.first_trackers(sent),
            "shipments/shipment_status": sent.select(F.col("trackerId").alias("tracker_id"), "updated_at", "status", "created_at"),
        }

    def run(self) -> None:
        self.judge()
        lines, waiting_lines = self.order_lines()
        verdicts = [_verdicts(source, self.judged[source]) for source in SOURCES]
        all_verdicts = verdicts[0]
        for other in verdicts[1:]:
            all_verdicts = all_verdicts.unionByName(other)
        writes = [lambda n=name, df=df: append_new(df, f"{self.store.root}/{n}", TABLE_KEYS[n])
                  for name, df in self.tables(lines).items()]
        for source in ("order", "payment", "shipment", "status"):
            rest = self.judged[source].where("reason is null and loaded_on is null").drop("loaded_on")
            writes.append(lambda s=source, df=rest: snapshots.write_snapshot(df, f"{self.store.root}/waiting/{s}", self.number))
        writes.append(lambda: snapshots.write_snapshot(waiting_lines, f"{self.store.root}/waiting/order_line", self.number))
        with ThreadPoolExecutor(8) as pool:  # the tables do not depend on each other
            list(pool.map(lambda write: write(), writes))
        snapshots.write_snapshot(all_verdicts, f"{self.store.root}/verdicts", self.number)


def deliver(store: Store, records: dict[str, DataFrame], number: int) -> None:
    """Load the records of delivery ``number`` (kind -> rows as the services sent
    them).  Numbers rise from delivery to delivery; an interrupted delivery is
    repeated under its own number.  Records that an earlier delivery has seen are
    left out, so a rerun under a new number adds nothing.
    """
    if number not in snapshots.complete_batches(store.spark, f"{store.root}/verdicts"):
        Delivery(store, number, records).run()


def deliver_by_day(store: Store, records: dict[str, DataFrame], days_at_once: int = 1) -> None:
    """Load records as they arrived, ``days_at_once`` UTC days in each delivery,
    numbered by the last of them."""
    spans = [df.agg(F.min(SOURCES[s][1]).alias("a"), F.max(SOURCES[s][1]).alias("b")) for s, df in records.items()]
    all_spans = spans[0]
    for span in spans[1:]:
        all_spans = all_spans.unionByName(span)
    first, last = all_spans.agg(F.unix_date(utc_day(F.min("a"))), F.unix_date(utc_day(F.max("b")))).first()
    if first is None:
        return
    ends = [min(day + days_at_once - 1, last) for day in range(first, last + 1, days_at_once)]
    parts = {}
    for source, df in records.items():
        # Records without a time, which every load refuses, come with the first delivery.
        day = F.coalesce(F.unix_date(utc_day(F.col(SOURCES[source][1]))), F.lit(first))
        end = F.least(day - (day - first) % days_at_once + days_at_once - 1, F.lit(last))
        # One folder for each delivery, so that none reads the records of all the others.
        parts[source] = written(df.withColumn("_delivery", end), f"{source}-deliveries", ["_delivery"])
    for end in ends:
        deliver(store, {source: df.where(F.col("_delivery") == end).drop("_delivery") for source, df in parts.items()}, end)


def raw_records(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {source: read_table(spark, base, table) for source, (table, _) in SOURCES.items()}


def next_number(store: Store) -> int:
    """The number of the next delivery, or of the last one if it was interrupted."""
    return max(snapshots.complete_batches(store.spark, f"{store.root}/verdicts"), default=-1) + 1


def daily_deliveries(spark: SparkSession, base: str, days_at_once: int = 50) -> DataFrame:
    """Load all request records in deliveries and return the verdict on each record:
    loaded, refused or still waiting, and the days on which it came and was loaded."""
    store = Store(spark, scratch_path(spark, "deliveries"))
    deliver_by_day(store, raw_records(spark, base), days_at_once)
    return store.verdicts().drop("reason")
