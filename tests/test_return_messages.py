"""The return message feed against a plain computation, with made-up messages in several waves."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest

from retail_marts.sources.store import TableStore
from retail_marts.streaming.return_messages import MESSAGE, QUARANTINE, RETURNS, land_return_messages


def body(product: int, quantity: int) -> str:
    return f'{{"ReturnDate": "1/2/2024", "TerritoryKey": 1, "ProductKey": {product}, "ReturnQuantity": {quantity}}}'


def made_up_deliveries(seed: int, messages: int) -> list[tuple]:
    """Messages delivered one to four times, some at one time with other bodies, some with quantity 0."""
    draw = random.Random(seed)
    rows = []
    for message in range(messages):
        for _ in range(draw.randint(1, 4)):
            rows.append((message, dt.datetime(2024, 1, draw.randint(1, 4)), body(draw.randint(1, 3), draw.randint(0, 2))))
    draw.shuffle(rows)
    return rows + rows[:10]


def expected(rows: list[tuple]) -> tuple[set, set]:
    """Ids and times of accepted and of rejected messages, with their bodies."""
    first: dict = {}
    for message, time, text in rows:
        first[message] = min(first.get(message, (time, text)), (time, text))
    accepted = {(m, t, b) for m, (t, b) in first.items() if '"ReturnQuantity": 0' not in b}
    return accepted, {(m, t, b) for m, (t, b) in first.items()} - accepted


def published(store: TableStore) -> tuple[list, list]:
    accepted = [(r.message_id, r.received_at, body(r.ProductKey, r.ReturnQuantity)) for r in store.read(*RETURNS).collect()]
    return sorted(accepted), sorted(tuple(r) for r in store.read(*QUARANTINE).collect())


def deliver(spark, feed: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(feed)


def test_waves_in_any_order_and_a_stop_give_the_tables_of_one_run(spark, scratch, monkeypatch):
    store, feed, checkpoint = TableStore(spark, f"{scratch}/tables"), f"{scratch}/feed", f"{scratch}/checkpoint"
    rows = made_up_deliveries(3, 120)
    third = len(rows) // 3
    deliver(spark, feed, rows[:third])
    land_return_messages(spark, feed, store, checkpoint)
    assert published(store) == tuple(map(sorted, expected(rows[:third])))

    def stop(self, df, *table):
        raise ConnectionError("made-up loss of the cluster before outdated rows are removed")

    deliver(spark, feed, rows[third : 2 * third])
    with monkeypatch.context() as patched, pytest.raises(Exception, match="made-up loss"):
        patched.setattr(TableStore, "overwrite_staged", stop)
        land_return_messages(spark, feed, store, checkpoint)
    deliver(spark, feed, rows[2 * third :])
    land_return_messages(spark, feed, store, checkpoint)
    assert published(store) == tuple(map(sorted, expected(rows)))


@pytest.mark.parametrize("catalog", [False, True])
def test_new_messages_are_added_without_rewriting_the_tables(spark, scratch, catalog):
    store, feed, checkpoint = TableStore(spark, f"{scratch}/tables", catalog), f"{scratch}/feed", f"{scratch}/checkpoint"
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9)
    deliver(spark, feed, [(1, early, body(1, 1)), (2, early, body(1, 0))])
    land_return_messages(spark, feed, store, checkpoint)
    files = {f for table in (RETURNS, QUARANTINE) for f in glob.glob(f"{store.location(*table).removeprefix('file:')}/*.parquet")}
    deliver(spark, feed, [(1, late, body(2, 2)), (3, late, body(3, 1)), (4, late, body(3, 0))])
    land_return_messages(spark, feed, store, checkpoint)
    assert len(files) >= 2 and all(os.path.exists(f) for f in files)
    assert published(store) == (
        [(1, early, body(1, 1)), (3, late, body(3, 1))],
        [(2, early, body(1, 0)), (4, late, body(3, 0))],
    )
    if catalog:
        for table in (RETURNS, QUARANTINE):
            spark.sql(f"DROP TABLE {'.'.join(table)}")


def test_a_table_whose_replacement_was_cut_short_is_worked_out_anew(spark, scratch, monkeypatch):
    store, feed, checkpoint = TableStore(spark, f"{scratch}/tables"), f"{scratch}/feed", f"{scratch}/checkpoint"
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9)
    deliver(spark, feed, [(1, late, body(1, 1)), (2, late, body(1, 1))])
    land_return_messages(spark, feed, store, checkpoint)

    def half_written(self, df, *table):
        """What an overwrite leaves that stops after removing the old files."""
        df.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(self.path(*table))
        raise ConnectionError("made-up loss of the cluster during an overwrite")

    deliver(spark, feed, [(1, early, body(2, 2))])
    with monkeypatch.context() as patched, pytest.raises(Exception, match="made-up loss"):
        patched.setattr(TableStore, "overwrite_staged", half_written)
        land_return_messages(spark, feed, store, checkpoint)
    assert not store.is_whole(*RETURNS)
    land_return_messages(spark, feed, store, checkpoint)
    assert published(store) == ([(1, early, body(2, 2)), (2, late, body(1, 1))], [])


def test_an_empty_feed_gives_empty_tables(spark, scratch):
    store, feed = TableStore(spark, f"{scratch}/tables"), f"{scratch}/feed"
    os.makedirs(feed)
    assert land_return_messages(spark, feed, store, f"{scratch}/checkpoint").count() == 0
    assert published(store) == ([], [])
