"""Each query over the smallest sample folder equals its expected-result SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import re

import duckdb
import pytest

from retail_marts.plans import analysis, bronze, checks, gold, reports, silver, upkeep

CASES = {
    "ingest_sales": (bronze.ingest_sales, bronze.INGEST_SALES_SQL),
    "write_partitioned_sales": (bronze.write_partitioned_sales, bronze.WRITE_PARTITIONED_SALES_SQL),
    "unpack_return_messages": (bronze.unpack_return_messages, bronze.UNPACK_RETURN_MESSAGES_SQL),
    "clean_sales": (silver.clean_sales, silver.CLEAN_SALES_SQL),
    "clean_customers": (silver.clean_customers, silver.CLEAN_CUSTOMERS_SQL),
    "clean_products": (silver.clean_products, silver.CLEAN_PRODUCTS_SQL),
    "clean_categories": (silver.clean_categories, silver.CLEAN_CATEGORIES_SQL),
    "clean_subcategories": (silver.clean_subcategories, silver.CLEAN_SUBCATEGORIES_SQL),
    "product_dimension": (silver.product_dimension, silver.PRODUCT_DIMENSION_SQL),
    "clean_territories": (silver.clean_territories, silver.CLEAN_TERRITORIES_SQL),
    "clean_returns": (silver.clean_returns, silver.CLEAN_RETURNS_SQL),
    "sales_line_values": (silver.sales_line_values, silver.SALES_LINE_VALUES_SQL),
    "customers_safe_view": (silver.customers_safe_view, silver.CUSTOMERS_SAFE_VIEW_SQL),
    "sales_by_month": (gold.sales_by_month, gold.SALES_BY_MONTH_SQL),
    "product_performance": (gold.product_performance, gold.PRODUCT_PERFORMANCE_SQL),
    "category_performance": (gold.category_performance, gold.CATEGORY_PERFORMANCE_SQL),
    "customer_value": (gold.customer_value, gold.CUSTOMER_VALUE_SQL),
    "customer_segments": (gold.customer_segments, gold.CUSTOMER_SEGMENTS_SQL),
    "territory_performance": (gold.territory_performance, gold.TERRITORY_PERFORMANCE_SQL),
    "return_by_product": (gold.return_by_product, gold.RETURN_BY_PRODUCT_SQL),
    "return_by_category": (gold.return_by_category, gold.RETURN_BY_CATEGORY_SQL),
    "product_scorecard": (gold.product_scorecard, gold.PRODUCT_SCORECARD_SQL),
    "order_grain_profile": (checks.order_grain_profile, checks.ORDER_GRAIN_PROFILE_SQL),
    "duplicate_line_keys": (checks.duplicate_line_keys, checks.DUPLICATE_LINE_KEYS_SQL),
    "orphan_keys": (checks.orphan_keys, checks.ORPHAN_KEYS_SQL),
    "reconcile_revenue": (checks.reconcile_revenue, checks.RECONCILE_REVENUE_SQL),
    "high_value_cutoff_interpolated": (checks.high_value_cutoff_interpolated, checks.HIGH_VALUE_CUTOFF_INTERPOLATED_SQL),
    "high_value_cutoff_exact": (checks.high_value_cutoff_exact, checks.HIGH_VALUE_CUTOFF_EXACT_SQL),
    "order_recency": (checks.order_recency, checks.ORDER_RECENCY_SQL),
    "executive_kpis": (reports.executive_kpis, reports.EXECUTIVE_KPIS_SQL),
    "monthly_trend": (reports.monthly_trend, reports.MONTHLY_TREND_SQL),
    "category_revenue": (reports.category_revenue, reports.CATEGORY_REVENUE_SQL),
    "territory_ranking": (reports.territory_ranking, reports.TERRITORY_RANKING_SQL),
    "top_products_by_profit": (reports.top_products_by_profit, reports.TOP_PRODUCTS_BY_PROFIT_SQL),
    "product_detail": (reports.product_detail, reports.PRODUCT_DETAIL_SQL),
    "segment_value": (reports.segment_value, reports.SEGMENT_VALUE_SQL),
    "top_customers": (reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    "return_hotspots": (reports.return_hotspots, reports.RETURN_HOTSPOTS_SQL),
    "return_rate_ranking": (reports.return_rate_ranking, reports.RETURN_RATE_RANKING_SQL),
    "product_return_detail": (reports.product_return_detail, reports.PRODUCT_RETURN_DETAIL_SQL),
    "customer_kpis": (reports.customer_kpis, reports.CUSTOMER_KPIS_SQL),
    "product_kpis": (reports.product_kpis, reports.PRODUCT_KPIS_SQL),
    "orders_by_category": (reports.orders_by_category, reports.ORDERS_BY_CATEGORY_SQL),
    "orders_by_subcategory": (reports.orders_by_subcategory, reports.ORDERS_BY_SUBCATEGORY_SQL),
    "orders_by_gender": (reports.orders_by_gender, reports.ORDERS_BY_GENDER_SQL),
    "orders_by_income_band": (reports.orders_by_income_band, reports.ORDERS_BY_INCOME_BAND_SQL),
    "orders_by_occupation": (reports.orders_by_occupation, reports.ORDERS_BY_OCCUPATION_SQL),
    "headline_ratios": (reports.headline_ratios, reports.HEADLINE_RATIOS_SQL),
    "monthly_category_trend": (reports.monthly_category_trend, reports.MONTHLY_CATEGORY_TREND_SQL),
    "customer_cohort_activity": (reports.customer_cohort_activity, reports.CUSTOMER_COHORT_ACTIVITY_SQL),
    "territory_monthly_returns": (reports.territory_monthly_returns, reports.TERRITORY_MONTHLY_RETURNS_SQL),
    "new_and_returning_revenue": (reports.new_and_returning_revenue, reports.NEW_AND_RETURNING_REVENUE_SQL),
    "territory_yearly_growth": (reports.territory_yearly_growth, reports.TERRITORY_YEARLY_GROWTH_SQL),
    "dropped_sales_rows": (analysis.dropped_sales_rows, analysis.DROPPED_SALES_ROWS_SQL),
    "revenue_restatements": (analysis.revenue_restatements, analysis.REVENUE_RESTATEMENTS_SQL),
    "linked_customers": (analysis.linked_customers, analysis.LINKED_CUSTOMERS_SQL),
    "products_bought_together": (analysis.products_bought_together, analysis.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "stock_holding": (analysis.stock_holding, analysis.STOCK_HOLDING_SQL),
    "product_revenue_classes": (analysis.product_revenue_classes, analysis.PRODUCT_REVENUE_CLASSES_SQL),
    "customer_rfm_scores": (analysis.customer_rfm_scores, analysis.CUSTOMER_RFM_SCORES_SQL),
    "rising_returns": (analysis.rising_returns, analysis.RISING_RETURNS_SQL),
    "customer_value_incremental": (upkeep.customer_value_incremental, upkeep.CUSTOMER_VALUE_MERGED_SQL),
    "sales_by_month_incremental": (upkeep.sales_by_month_incremental, gold.SALES_BY_MONTH_SQL),
    "expire_customer_data": (upkeep.expire_customer_data, upkeep.EXPIRE_CUSTOMER_DATA_SQL),
}


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_small, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def order_key(row):
    return [(v is None, str(v)) for v in row]


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_expected_sql(spark, duck, sf_small, name):
    fn, sql = CASES[name]
    df = fn(spark, sf_small)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    rel = duck.sql(sql)
    want = [tuple(norm(v) for v in r) for r in rel.fetchall()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    if not re.search(r"ORDER BY[^)]*$", sql.strip(), re.S):
        got, want = sorted(got, key=order_key), sorted(want, key=order_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (int, float)):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-6), (g, w)
            else:
                assert a == b, (g, w)


def test_approximate_cutoff_is_within_rank_error(spark, duck, sf_small):
    values = sorted(
        r[0]
        for r in duck.sql(f"SELECT lifetime_value FROM ({gold.CUSTOMER_VALUE_SQL})").fetchall()
        if r[0] is not None
    )
    row = checks.high_value_cutoff(spark, sf_small).first()
    n = len(values)
    assert row.customers == n
    target = math.ceil(0.75 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == row.cutoff]
    assert any(abs(p - target) <= 1e-4 * n for p in positions)


ODD_CASES = [
    "clean_sales",
    "clean_customers",
    "clean_products",
    "clean_territories",
    "clean_returns",
    "customers_safe_view",
    "sales_line_values",
    "unpack_return_messages",
    "sales_by_month",
    "territory_performance",
    "return_by_product",
    "return_by_category",
    "product_scorecard",
    "order_grain_profile",
    "duplicate_line_keys",
    "orphan_keys",
    "reconcile_revenue",
    "customer_kpis",
    "orders_by_gender",
    "orders_by_income_band",
    "customer_cohort_activity",
    "territory_monthly_returns",
    "new_and_returning_revenue",
    "territory_yearly_growth",
    "dropped_sales_rows",
    "revenue_restatements",
    "linked_customers",
    "products_bought_together",
    "stock_holding",
    "product_revenue_classes",
    "customer_rfm_scores",
    "rising_returns",
    "expire_customer_data",
]


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(odd_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_on_dirty_tables(spark, duck_odd, odd_dir, name):
    """Tables with NULLs, repeated rows and repeated keys."""
    test_query_equals_expected_sql(spark, duck_odd, odd_dir, name)
