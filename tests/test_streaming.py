"""Incremental landing of sales files with a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from retail_marts.sources.schemas import SALES
from retail_marts.sources.store import TableStore
from retail_marts.streaming.ingest_stream import append_first_landings, ingest_new_sales_files

HEADER = "OrderDate,StockDate,OrderNumber,ProductKey,CustomerKey,TerritoryKey,OrderLineItem,OrderQuantity\n"

# File name, landing time and rows (order, line, quantity); all made up.
FILES = [
    ("Sales_2021.csv", dt.datetime(2022, 1, 2), [("SO1", 1, 1), ("SO1", 2, 1), ("SO2", 1, 3), ("SO2", 1, 3)]),
    ("Sales_2022.csv", dt.datetime(2023, 1, 2), [("SO3", 1, 2), ("SO4", None, 1)]),
    ("Sales_2021_resend.csv", dt.datetime(2024, 2, 1), [("SO1", 1, 1), ("SO5", 1, 4)]),
    ("Sales_2021_restated.csv", dt.datetime(2024, 3, 1), [("SO1", 2, 0), ("SO4", None, 9), ("SO6", 1, 1)]),
]


def land(folder: str, name: str, when: dt.datetime, rows) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER)
        for order, line, qty in rows:
            f.write(f"1/5/2021,12/1/2020,{order},310,{7},{1},{'' if line is None else line},{qty}\n")
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_stream_lands_first_landing_of_each_key_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store = TableStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    for name, when, rows in FILES[:2]:
        land(landing, name, when, rows)
    first = ingest_new_sales_files(spark, landing, store, checkpoint, max_files_per_trigger=1)
    assert first.count() == 6

    for name, when, rows in FILES[2:]:
        land(landing, name, when, rows)
    ingest_new_sales_files(spark, landing, store, checkpoint, max_files_per_trigger=1)
    # A restart with nothing new appends nothing.
    table = ingest_new_sales_files(spark, landing, store, checkpoint)
    got = sorted(
        (r.OrderNumber, r.OrderLineItem, r.OrderQuantity, os.path.basename(r._source_file)) for r in table.collect()
    )
    assert got == sorted(
        [
            ("SO1", 1, 1, "Sales_2021.csv"),
            ("SO1", 2, 1, "Sales_2021.csv"),
            ("SO2", 1, 3, "Sales_2021.csv"),
            ("SO2", 1, 3, "Sales_2021.csv"),
            ("SO3", 1, 2, "Sales_2022.csv"),
            ("SO4", None, 1, "Sales_2022.csv"),
            ("SO5", 1, 4, "Sales_2021_resend.csv"),
            ("SO6", 1, 1, "Sales_2021_restated.csv"),
        ],
        key=str,
    )


def test_late_files_land_with_their_new_keys_only(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store, checkpoint = TableStore(spark, os.path.join(scratch, "store")), os.path.join(scratch, "checkpoint")
    newest = dt.datetime(2024, 5, 20)
    land(landing, "newest.csv", newest, [("SO1", 1, 1)])
    ingest_new_sales_files(spark, landing, store, checkpoint)
    for days in (3, 8, 400):
        land(landing, f"late_{days}.csv", newest - dt.timedelta(days=days), [("SO1", 1, 7), (f"SO{days}", 1, 2)])
        table = ingest_new_sales_files(spark, landing, store, checkpoint)
    got = sorted((r.OrderNumber, r.OrderQuantity) for r in table.collect())
    assert got == [("SO1", 1), ("SO3", 2), ("SO400", 2), ("SO8", 2)]


def test_rerun_of_a_finished_batch_appends_nothing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(landing, *FILES[0])
    store = TableStore(spark, os.path.join(scratch, "store"))
    batch = (
        spark.read.schema(SALES)
        .option("header", "true")
        .csv(landing)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_source_file"),
            F.col("_metadata.file_modification_time").alias("_ingestion_timestamp"),
        )
    )
    keys = ["OrderNumber", "OrderLineItem"]
    assert append_first_landings(batch, store, keys) == 4
    assert append_first_landings(batch, store, keys) == 0


def test_each_batch_is_worked_out_once(spark, scratch):
    store, read = TableStore(spark, scratch), spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("id AS k", "timestamp_seconds(id) AS _ingestion_timestamp")
    batch = rows.mapInArrow(counting, rows.schema)
    assert append_first_landings(batch, store, ["k"]) == 100
    assert read.value <= 200  # once for the earliest landings, once for their rows
