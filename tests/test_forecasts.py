"""Estimates against what really happened in the three months held back, and simple rules as a yardstick."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retail_marts.operators import baskets, forecasts
from retail_marts.operators.relational import materialize
from retail_marts.plans.context import Layers


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return Layers(spark, os.path.join(data_dir, "sf0.01"), reuse=("sales_clean",))


@pytest.fixture(scope="module")
def sales(layers):
    table = layers.sales_clean.select("order_number", "order_date", "customer_id", "product_id", "order_quantity").toPandas()
    return table.assign(order_date=pd.to_datetime(table.order_date))


@pytest.fixture(scope="module")
def first_month(spark, layers):
    after = forecasts.next_month(layers.sales_clean)
    return spark.range(1).select(F.add_months(F.lit(after), -3)).first()[0]


def test_demand_is_closer_than_last_year_repeated(layers, sales, first_month):
    found = forecasts.demand_forecast(layers.sales_clean, first_month).toPandas()
    known = sales[(sales.order_date < pd.Timestamp(first_month)) & sales.product_id.notna()]
    assert len(found) == 3 * known.product_id.nunique() and not found.duplicated(["product_id", "month_start"]).any()
    assert (found.forecast_units >= 0).all()
    units = sales.groupby(["product_id", sales.order_date.dt.to_period("M")]).order_quantity.sum()
    months = pd.to_datetime(found.month_start).dt.to_period("M")
    real = pd.Series([units.get((p, m), 0) for p, m in zip(found.product_id, months)])
    last_year = pd.Series([units.get((p, m - 12), 0) for p, m in zip(found.product_id, months)])
    assert (found.forecast_units - real).abs().sum() <= (last_year - real).abs().sum()


def test_reorder_probability_beats_the_average_and_recency(layers, sales, first_month):
    found = forecasts.reorder_probability(layers.sales_clean, first_month).toPandas()
    start = pd.Timestamp(first_month)
    last = sales[(sales.order_date < start) & sales.customer_id.notna()].groupby("customer_id").order_date.max()
    assert sorted(found.customer_id) == sorted(last.index) and found.probability.between(0, 1).all()
    ordered = set(sales[(sales.order_date >= start) & (sales.order_date < start + pd.DateOffset(months=3))].customer_id)
    found = found.assign(ordered=found.customer_id.isin(ordered).astype(int), last=found.customer_id.map(last))
    share = (found["last"] >= start - pd.DateOffset(months=3)).mean()
    assert ((found.probability - found.ordered) ** 2).mean() <= 1.05 * ((share - found.ordered) ** 2).mean()
    tenth = -(-len(found) // 10)
    hits = {c: found.sort_values([c, "customer_id"], ascending=False).head(tenth).ordered.sum() for c in ("probability", "last")}
    assert hits["probability"] >= hits["last"]


def test_recommendations_are_new_and_hit_more_than_ten_bestsellers(layers, sales, first_month):
    found = baskets.product_recommendations(layers.sales_clean, layers.products_clean, first_month).toPandas()
    start = pd.Timestamp(first_month)
    pairs = lambda rows: set(zip(rows.customer_id, rows.product_id))
    before, after = pairs(sales[sales.order_date < start]), pairs(sales[sales.order_date >= start])
    assert not pairs(found) & before and not found.duplicated(["customer_id", "product_id"]).any()
    catalogue = {r.product_id for r in layers.products_clean.select("product_id").collect()}
    own = collections.Counter(c for c, p in before if p in catalogue)
    ranks = found.groupby("customer_id")["rank"].agg(sorted)
    assert all(r == list(range(1, min(10, len(catalogue) - own[c]) + 1)) for c, r in ranks.items())
    bought = sales[(sales.order_date < start) & sales.product_id.isin(catalogue)].drop_duplicates(["customer_id", "product_id"])
    counts = bought.groupby("product_id").customer_id.nunique().reset_index().sort_values(["customer_id", "product_id"], ascending=[False, True])
    same = {(c, p) for c in found.customer_id.unique() for p in counts.product_id.head(10)}
    assert len(pairs(found) & after) >= len((same - before) & after)


def test_later_sales_never_change_an_estimate(layers, first_month):
    sales = layers.sales_clean
    past = materialize(sales.where(F.col("order_date") < F.lit(first_month)))
    for estimate in (forecasts.demand_forecast, forecasts.reorder_probability):
        assert {tuple(r) for r in estimate(sales, first_month).collect()} == {tuple(r) for r in estimate(past, first_month).collect()}


def test_short_histories(spark):
    # Sales made up for the test: two months, one customer, one product.
    rows = [("SO1", dt.date(2024, 4, 2), 1, 7, 5), ("SO2", dt.date(2024, 5, 9), 1, 7, 7)]
    few = spark.createDataFrame(rows, "order_number string, order_date date, customer_id long, product_id long, order_quantity long")
    few = few.withColumn("order_month_start", F.trunc("order_date", "month"))
    found = forecasts.demand_forecast(few, dt.date(2024, 6, 1)).orderBy("month_start").collect()
    assert [(r.month_start, r.forecast_units) for r in found] == [(dt.date(2024, m, 1), 1.0) for m in (6, 7, 8)]
    assert [tuple(r) for r in forecasts.reorder_probability(few, dt.date(2024, 6, 1)).collect()] == [(1, 0.5)]
    none = few.limit(0)
    assert forecasts.demand_forecast(none, dt.date(2024, 6, 1)).count() == forecasts.reorder_probability(none, dt.date(2024, 6, 1)).count() == 0
