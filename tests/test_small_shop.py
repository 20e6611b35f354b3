"""Known answers on the small hand-made shop."""

from __future__ import annotations

import pytest

from retail_marts.operators import marts as M
from retail_marts.operators import reports as R
from retail_marts.operators.ranking import interpolated_percentile, nearest_rank_percentile
from retail_marts.plans.context import Layers
from tests.shop import raw_tables


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(spark, raw=raw_tables(spark))


def test_clean_sales_keeps_latest_valid_lines(layers):
    rows = {(r.order_number, r.order_line_item): r.order_quantity for r in layers.sales_clean.collect()}
    # SO1 line 1 takes the later batch; SO6 has an impossible date; SO7's latest row withdraws it.
    assert rows == {("SO1", 1): 2, ("SO1", 2): 1, ("SO2", 1): 2, ("SO3", 1): 1, ("SO4", 1): 1, ("SO5", 1): 6}


def test_sales_by_month(layers):
    rows = {r.order_month: r for r in M.as_output(layers.sales_by_month).collect()}
    jan, feb = rows[1], rows[2]
    assert (jan.revenue, jan.cost, jan.gross_profit, jan.units_sold, jan.order_count, jan.active_customers) == (230.0, 132.0, 98.0, 5, 2, 2)
    assert (jan.gross_margin_pct, jan.average_order_value) == (42.61, 115.0)
    assert (feb.revenue, feb.cost, feb.gross_profit, feb.units_sold, feb.order_count, feb.active_customers) == (140.0, 70.0, 70.0, 8, 3, 3)
    assert (feb.gross_margin_pct, feb.average_order_value) == (50.0, 46.67)


def test_product_performance_ranks(layers):
    rows = {r.product_id: r for r in M.as_output(layers.product_performance).collect()}
    assert {k: (r.revenue, r.gross_profit, r.profit_rank) for k, r in rows.items()} == {
        1: (300.0, 120.0, 1),
        2: (40.0, 24.0, 2),
        3: (30.0, 24.0, 2),
    }
    assert rows[3].category_name is None and rows[1].category_name == "Gear"


def test_customer_value_segments(layers):
    rows = {r.customer_id: r for r in M.as_output(layers.customer_value).collect()}
    assert {k: r.lifetime_value for k, r in rows.items()} == {1: 210.0, 2: 30.0, 3: 100.0, 4: 30.0}
    assert {k: r.customer_segment for k, r in rows.items()} == {1: "High Value", 2: "Repeat", 3: "High Value", 4: "Standard"}
    assert {k: r.lifetime_value_rank for k, r in rows.items()} == {1: 1, 3: 2, 2: 3, 4: 3}


def test_percentile_cutoffs(layers, spark):
    values = spark.createDataFrame([(v,) for v in (210.0, 30.0, 100.0, 30.0)], "v double")
    assert nearest_rank_percentile(values, "v", 0.75) == (100.0, 4)
    assert interpolated_percentile(values, "v", 0.75) == (127.5, 4)
    four = spark.createDataFrame([(v,) for v in (10.0, 20.0, 30.0, 40.0)], "v double")
    assert interpolated_percentile(four, "v", 0.75)[0] == 32.5
    assert nearest_rank_percentile(four, "v", 0.75)[0] == 30.0


def test_territory_and_product_returns(layers):
    terr = {r.territory_id: r for r in M.as_output(layers.territory_performance).collect()}
    assert (terr[1].units_sold, terr[1].returned_units, terr[1].return_rate) == (5, 3, 60.0)
    assert (terr[2].units_sold, terr[2].returned_units, terr[2].return_rate) == (8, 0, 0.0)
    prod = {r.product_id: (r.sold_units, r.returned_units) for r in layers.return_by_product.collect()}
    # Product 4 was returned but never sold: it counts for its territory, not here.
    assert prod == {1: (3, 0), 2: (4, 2), 3: (6, 0)}


def test_reports_on_the_shop(layers):
    kpis = R.executive_kpis(layers.sales_by_month).first()
    assert (kpis.total_revenue, kpis.total_orders, kpis.total_units, kpis.total_gross_profit) == (370.0, 5, 13, 168.0)
    by_band = {r.income_band: r.total_orders for r in R.orders_by_income_band(layers.customer_value).collect()}
    assert by_band == {"Average": 5}
    ratios = R.headline_ratios(layers.sales_by_month, layers.return_by_product).first()
    assert (ratios.average_order_value, ratios.return_rate_pct) == (74.0, 15.38)
    top = [r.product_id for r in R.top_products_by_profit(M.as_output(layers.product_performance), k=2).collect()]
    assert top == [1, 2]


def test_source_profiles(layers):
    raw = layers.raw("sales_raw")
    assert tuple(M.order_grain_profile(raw).first()) == (10, 8, 7, 2)
    assert {tuple(r) for r in M.duplicate_line_keys(raw).collect()} == {("SO1", 1, 2, 2), ("SO7", 1, 2, 2)}


def test_category_performance(layers):
    rows = {r.category_name: r for r in M.as_output(layers.category_performance).collect()}
    assert {k: (r.revenue, r.gross_profit, r.units_sold) for k, r in rows.items()} == {
        "Gear": (340.0, 144.0, 7),
        None: (30.0, 24.0, 6),
    }


def test_return_by_category(layers):
    rows = {tuple(r) for r in layers.return_by_category.collect()}
    assert rows == {("Gear", "Bits", 7, 2, 28.57), (None, None, 6, 0, 0.0)}


def test_product_scorecard(layers):
    found = M.as_output(M.product_scorecard(layers.product_performance, layers.returns_clean))
    assert {r.product_id: tuple(r)[3:] for r in found.collect()} == {
        1: (3, 2, 300.0, 120.0, 0, 0.0, 40.0),
        2: (4, 3, 40.0, 24.0, 2, 50.0, 60.0),
        3: (6, 1, 30.0, 24.0, 0, 0.0, 80.0),
    }


def test_product_kpis(layers):
    found = R.product_kpis(layers.product_performance, layers.product_dimension).first()
    assert tuple(found) == (3, 4, 370.0, 168.0, 60.0)


def test_reconciliation_passes_and_fails(layers):
    monthly = layers.sales_by_month
    assert tuple(M.reconcile_revenue(layers.sales_clean, layers.products_clean, monthly).first()) == (370.0, 370.0, 0.0, "PASS")
    january = monthly.where("order_month = 1")
    assert tuple(M.reconcile_revenue(layers.sales_clean, layers.products_clean, january).first()) == (370.0, 230.0, 140.0, "FAIL")


def test_monthly_sales_are_the_same_with_customers_counted_apart(layers):
    lines = M.order_line_values(layers.sales_clean, layers.products_clean)
    apart = M.sales_by_month_exact(lines, layers.sales_clean)
    assert apart.dtypes == layers.sales_by_month.dtypes
    assert sorted(apart.collect()) == sorted(layers.sales_by_month.collect())


def test_order_recency(layers):
    days = {r.order_number: r.days_since_order for r in M.order_recency(layers.sales_clean, "2020-03-01").collect()}
    assert days == {"SO1": 56, "SO2": 41, "SO3": 28, "SO4": 21, "SO5": 1}


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("splits", [2, 16])
def test_dedup_limits_each_split_before_the_shuffle(spark, splits):
    from retail_marts.operators.conform import clean_sales
    from tests.shop import sales_raw

    plan = _plan(clean_sales(sales_raw(spark).repartition(splits)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_customer_kpis_mean_is_not_rounded(spark):
    rows = [(1, "Repeat", 100.0), (2, "Standard", 100.0), (3, "High Value", 100.01)]
    customers = spark.createDataFrame(rows, "customer_id long, customer_segment string, lifetime_value double")
    found = R.customer_kpis(customers).first()
    assert found.average_customer_value == pytest.approx(300.01 / 3, abs=1e-12)
    assert (found.total_customers, found.high_value_customers, found.customer_revenue) == (3, 1, 300.01)


def test_customer_cohorts(layers):
    rows = [tuple(r) for r in M.as_output(M.customer_cohort_activity(layers.lines)).orderBy("cohort_month", "months_since_first").collect()]
    jan, feb = rows[0][0], rows[2][0]
    # January cohort: customers 1 and 2; only customer 2 orders again in February.
    assert [r[1:] for r in rows] == [(0, 2, 2, 100.0, 230.0), (1, 2, 1, 50.0, 10.0), (0, 2, 2, 100.0, 130.0)]
    assert (jan.month, feb.month) == (1, 2)


def test_monthly_category_trend(layers):
    got = {(r.order_month_start.month, r.category_name): (r.revenue, r.units_sold) for r in M.as_output(M.monthly_category_trend(layers.lines, layers.product_dimension)).collect()}
    assert got == {(1, "Gear"): (230.0, 5), (2, "Gear"): (110.0, 2), (2, None): (30.0, 6)}


def test_territory_monthly_returns(layers):
    got = {
        (r.territory_id, r.month.month): (r.units_sold, r.returned_units, r.return_rate_pct)
        for r in M.territory_monthly_returns(layers.lines, layers.returns_clean).collect()
    }
    # Returns land in March, when territory 1 sold nothing.
    assert got == {(1, 1): (5, 0, 0.0), (2, 2): (8, 0, 0.0), (1, 3): (0, 3, None)}


def test_customers_safe_view_privileged_and_masked(spark):
    from retail_marts.operators.conform import customers_safe_view
    from retail_marts.sources import schemas as S

    # Customer rows made up for the test; two versions of customer 7.
    rows = [
        (7, "MS.", "ana", "LEE", None, None, None, "zed@example.com", None, None, None, None, None),
        (7, "MS.", "ana", "LEE", None, None, None, "ana.lee@example.com", None, None, None, None, None),
        (8, None, None, None, None, None, None, "abc", None, None, None, None, None),
        (9, None, "Bo", None, None, None, None, None, None, None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, S.CUSTOMERS)
    masked = {r.customer_id: tuple(r)[1:] for r in customers_safe_view(raw).collect()}
    clear = {r.customer_id: tuple(r)[1:] for r in customers_safe_view(raw, privileged=True).collect()}
    assert masked == {
        7: ("Ms. Ana Lee", "***@example.com", "***************.com"),
        8: ("", "***@", "abc"),
        9: ("Bo", None, None),
    }
    assert clear[7] == ("Ms. Ana Lee", "ana.lee@example.com", "***************.com")
