"""Linked accounts, restated months, purged customers and the message feed on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from retail_marts.operators import history, links, refresh, retention
from retail_marts.operators.conform import clean_customers, clean_products, clean_sales
from retail_marts.operators.quality import DataQualityError
from retail_marts.sources.store import TableStore
from retail_marts.streaming.return_messages import QUARANTINE, land_return_messages
from tests.shop import BATCH, SALES, raw_tables, sales_raw


def test_long_chains_stars_and_loops_are_one_component_each(spark):
    draw = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1300)]
    loop = [(7, 8), (8, 9), (9, 7), (7, 7)]
    edges = [e if draw.random() < 0.5 else e[::-1] for e in chain + star + loop]
    draw.shuffle(edges)
    found = {r.node: r.component for r in links.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 100 for i in range(101, 401)} | {i: 1000 for i in range(1001, 1300)} | {8: 7, 9: 7}
    assert found == want
    assert links.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_months_are_restated_when_a_landing_moves_or_withdraws_a_line(spark):
    raw = sales_raw(spark, [*SALES, ("SO3", 1, "1/31/2020", 2, 2, 2, 4, 2)])
    products = clean_products(raw_tables(spark)["products_raw"])
    found = history.revenue_restatements(raw, products).collect()
    figures = {(r.landed_at == BATCH[2], r.order_month_start.month): (r.revenue, r.units_sold, r.order_count) for r in found}
    # The second landing adds a unit to SO1, moves SO3 to January with 4 units and withdraws SO7.
    assert figures == {
        (False, 1): (130.0, 4, 2),
        (False, 2): (240.0, 9, 4),
        (True, 1): (270.0, 9, 3),
        (True, 2): (130.0, 7, 2),
    }


def test_dropped_rows_name_their_reason(spark):
    rows = history.dropped_sales_rows(sales_raw(spark, [*SALES, SALES[2], SALES[2], SALES[9]])).collect()
    assert sorted((r.OrderNumber, r.OrderLineItem, r.OrderQuantity, r.reason) for r in rows) == [
        ("SO1", 1, 1, "superseded"),
        ("SO1", 2, 1, "repeat"),
        ("SO1", 2, 1, "repeat"),
        ("SO6", 1, 1, "order_date"),
        ("SO7", 1, 0, "quantity"),
        ("SO7", 1, 0, "repeat"),
        ("SO7", 1, 1, "superseded"),
    ]


@pytest.fixture()
def published(spark, scratch):
    raw = raw_tables(spark)
    store = TableStore(spark, scratch)
    products, customers = clean_products(raw["products_raw"]), clean_customers(raw["customers_raw"])
    refresh.publish_sales_marts(store, clean_sales(sales_raw(spark)), products, customers)
    return store, products, customers


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


def marts(store):
    return rows_of(store.read(*refresh.CUSTOMERS)), rows_of(store.read(*refresh.MONTHS))


def after(job, store, *tables):
    """Both marts once ``job`` has run."""
    job(store, *tables)
    return marts(store)


def test_merged_values_equal_a_full_run_and_reruns_change_nothing(spark, published, scratch):
    store, products, customers = published
    later = dt.datetime(2020, 5, 1)
    # SO2 moves from customer 2 to 1, SO5 is withdrawn (its customer 4 had no other line), SO8 is new.
    landed = [("SO2", 1, "1/20/2020", 2, 1, 1, 2, 1), ("SO5", 1, "2/29/2020", 3, 4, 2, 0, 1), ("SO8", 1, "4/1/2020", 1, 3, 1, 3, 1)]
    new = sales_raw(spark, landed).withColumn("_ingestion_timestamp", F.lit(later))
    merged = after(refresh.refresh_sales_marts, store, new, products, customers)
    full = TableStore(spark, f"{scratch}/full")
    everything = clean_sales(sales_raw(spark).unionAll(new))
    assert merged == after(refresh.publish_sales_marts, full, everything, products, customers)
    assert {r[0] for r in merged[0]} == {1, 2, 3}
    assert [r[:2] for r in merged[1]] == [(2020, 1), (2020, 2), (2020, 4)]
    for rerun in (new, new.limit(0)):
        assert after(refresh.refresh_sales_marts, store, rerun, products, customers) == merged
    nobody = sales_raw(spark, [("SO9", 1, "4/1/2020", 1, None, 1, 3, 1)])
    with pytest.raises(DataQualityError):
        refresh.refresh_sales_marts(store, nobody, products, customers)
    assert marts(store) == merged


def test_new_lines_are_appended_to_the_clean_sales(spark, published, scratch):
    store, products, customers = published
    files = set(store.read(*refresh.SALES).inputFiles())
    # SO2 gets a second line in a published month; SO8 opens a new one.
    landed = [("SO2", 2, "1/20/2020", 1, 2, 1, 1, 1), ("SO8", 1, "4/1/2020", 1, 3, 1, 3, 1)]
    new = sales_raw(spark, landed).withColumn("_ingestion_timestamp", F.lit(dt.datetime(2020, 5, 1)))
    merged = after(refresh.refresh_sales_marts, store, new, products, customers)
    assert files < set(store.read(*refresh.SALES).inputFiles())
    everything = clean_sales(sales_raw(spark).unionAll(new))
    assert merged == after(refresh.publish_sales_marts, TableStore(spark, f"{scratch}/full"), everything, products, customers)


def test_a_refresh_that_stopped_halfway_can_be_repeated(spark, published, scratch, monkeypatch):
    store, products, customers = published
    # SO2 moves from customer 2, who has another order, to customer 1.
    new = sales_raw(spark, [("SO2", 1, "1/20/2020", 2, 1, 1, 2, 1)]).withColumn("_ingestion_timestamp", F.lit(dt.datetime(2020, 5, 1)))
    write = TableStore.overwrite
    written = []

    def stop_at_second_table(self, df, *table):
        if written:
            raise ConnectionError("made-up loss of the cluster between two writes")
        written.append(table)
        return write(self, df, *table)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(TableStore, "overwrite", stop_at_second_table)
        refresh.refresh_sales_marts(store, new, products, customers)
    repeated = after(refresh.refresh_sales_marts, store, new, products, customers)
    full = TableStore(spark, f"{scratch}/full")
    everything = clean_sales(sales_raw(spark).unionAll(new))
    assert repeated == after(refresh.publish_sales_marts, full, everything, products, customers)


def test_expired_customers_lose_contact_data_everywhere(spark, published):
    store, _, customers = published
    raw = raw_tables(spark)
    store.overwrite(raw["customers_raw"], "bronze", "customers_raw")
    store.overwrite(customers, "silver", "customers_clean")
    phones = spark.createDataFrame([(1, "555-0101"), (3, "555-0103"), (3, None), (99, "555-0199")], "CustomerKey long, Phone string")
    store.overwrite(phones, "bronze", "customer_phones_raw")
    store.overwrite(store.read("gold", "customer_value"), "gold_staging", "customer_value")
    # Customer 3 last ordered on 9 February; customer 1 before, but customer 4 has an unreadable date.
    for _ in range(2):
        found = retention.expire_customer_data(store, raw["sales_raw"], "2020-02-10")
        assert {r.CustomerKey: r.EmailAddress is None for r in found.collect()} == {1: True, 2: True, 3: True, 4: False}
        for layer in ("gold", "gold_staging"):
            assert {r.customer_id: r.full_name is None for r in store.read(layer, "customer_value").collect()} == {1: True, 2: True, 3: True, 4: False}
        assert {r.customer_id for r in store.read("silver", "customers_clean").where("email_address IS NULL").collect()} == {1, 2, 3}
        assert [r.CustomerKey for r in store.read("bronze", "customer_phones_raw").collect()] == [99]


def test_each_message_lands_once_however_it_arrives(spark, scratch):
    body = lambda product, quantity: f'{{"ReturnDate": "1/2/2024", "TerritoryKey": 1, "ProductKey": {product}, "ReturnQuantity": {quantity}}}'
    day = lambda d: dt.datetime(2024, 1, d)
    waves = [
        [(1, day(5), body(8, 1)), (2, day(1), body(7, 0)), (3, day(1), "{broken")],
        [(1, day(3), body(9, 2)), (1, day(3), body(9, 3)), (2, day(9), body(7, 5)), (4, day(2), body(9, "null"))],
    ]
    store, feed = TableStore(spark, f"{scratch}/tables"), f"{scratch}/feed"
    for wave in waves:
        spark.createDataFrame(wave, "message_id long, received_at timestamp, body string").repartition(3).write.mode("append").parquet(feed)
        landed = rows_of(land_return_messages(spark, feed, store, f"{scratch}/checkpoint", max_files_per_trigger=1))
    again = rows_of(land_return_messages(spark, feed, store, f"{scratch}/checkpoint"))
    want = [(1, day(3), "1/2/2024", 1, 9, 2), (4, day(2), "1/2/2024", 1, 9, None)]
    assert landed == again == want
    assert sorted(r.message_id for r in store.read(*QUARANTINE).collect()) == [2, 3]


def test_a_landing_reads_the_published_sales_twice_at_most(spark, published):
    store, products, customers = published
    before, read = store.read(*refresh.SALES).count(), spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    class Counting(TableStore):
        def read(self, layer, name):
            table = super().read(layer, name)
            return table.mapInArrow(counting, table.schema) if (layer, name) == refresh.SALES else table

    restated = sales_raw(spark, [("SO1", 2, "1/5/2020", 2, 1, 1, 7, 2)])
    refresh.refresh_sales_marts(Counting(spark, store.root), restated, products, customers)
    assert 0 < read.value <= 2 * before
