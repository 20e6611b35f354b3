"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from retail_marts.operators import history
from retail_marts.operators import marts as M
from retail_marts.operators import relational
from retail_marts.operators import reports as R
from retail_marts.operators.conform import clean_sales, unique_line_check
from retail_marts.plans.context import Layers


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def layers(spark, sf_small):
    return Layers(spark, sf_small)


def test_grain_profile_reads_only_the_key_columns(layers):
    p = plan(M.order_grain_profile(layers.raw("sales_raw")))
    assert "ReadSchema: struct<OrderNumber:string,OrderLineItem:bigint>" in p


def test_return_filter_reaches_the_scan(layers):
    p = plan(layers.returns_clean)
    assert "GreaterThanOrEqual(ReturnQuantity,1)" in p


def test_lines_join_prices_without_a_shuffle_join(layers):
    p = plan(layers.lines)
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "ReadSchema: struct<ProductKey:bigint,ProductCost:double,ProductPrice:double>" in p


def test_monthly_mart_aggregates_partially_before_shuffles(layers):
    p = plan(layers.sales_by_month)
    assert "SortMergeJoin" not in p
    assert "HashAggregate" in p and "partial_" in p


def test_top_k_is_planned_per_task(layers):
    p = plan(R.top_customers(M.as_output(layers.customer_value), k=10))
    assert "TakeOrderedAndProject" in p


def steps(df, name: str) -> int:
    """How many steps of a plan have this name."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan(df), re.MULTILINE))


def shuffles_by_key(df) -> int:
    return len(re.findall(r"^Arguments: hashpartitioning", plan(df), re.MULTILINE))


def test_duplicate_keys_are_counted_after_one_shuffle(layers, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 1000)
    assert shuffles_by_key(M.duplicate_line_keys(layers.raw("sales_raw"))) == 1


def test_grain_profile_shuffles_keys_once(layers, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 1000)
    assert shuffles_by_key(M.order_grain_profile(layers.raw("sales_raw"))) == 1


def test_dropped_rows_are_found_in_one_shuffle_without_a_join(layers):
    dropped = history.dropped_sales_rows(layers.raw("sales_raw"))
    assert shuffles_by_key(dropped) == 1 and "Join" not in plan(dropped)


def test_clean_sales_are_sorted_once(layers):
    assert steps(layers.sales_clean, "Sort") == 1


def test_rows_of_a_crowded_line_alone_are_sorted_before_the_shuffle(layers):
    raw = layers.raw("sales_raw")
    copies = raw.limit(1).crossJoin(raw.sparkSession.range(500)).drop("id")
    cleaned = clean_sales(raw.unionAll(copies))
    assert steps(cleaned, "Sort") == 3  # the other lines after it, the crowded one before and after
    assert "Partial" in plan(cleaned)


def test_lines_of_an_order_meet_before_orders_are_counted(layers, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 1000)
    sales = relational.materialize(layers.sales_clean)
    lines = M.order_line_values(sales, layers.products_clean)
    by_territory = lines.groupBy("territory_id").agg(F.countDistinct("order_number"))
    assert shuffles_by_key(by_territory) == 2
    assert not re.search(r"hashpartitioning\(territory_id#\d+L?, order_number", plan(by_territory))


def test_line_keys_are_checked_without_combining_them_on_each_scan_task(layers, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 1000)
    check = unique_line_check(relational.materialize(layers.sales_clean))
    assert "REPARTITION_BY_NUM" in plan(check) and shuffles_by_key(check) == 1
