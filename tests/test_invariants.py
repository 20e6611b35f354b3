"""Invariants over the sample tables: file round trips, totals, partition counts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_marts.operators import marts as M
from retail_marts.plans.context import Layers
from retail_marts.sources import schemas as S
from retail_marts.sources.readers import read_source
from tests.test_pipeline import sample_tables, write_sources

SPEC_OF = {
    "sales": "sales_raw",
    "customers": "customers_raw",
    "products": "products_raw",
    "categories": "categories_raw",
    "subcategories": "subcategories_raw",
    "territories": "territories_raw",
    "returns": "returns_raw",
}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_every_source_format_round_trips(spark, scratch, sf_small):
    tables = sample_tables(spark, sf_small)
    sources = write_sources(spark, f"{scratch}/files", tables)
    for source, table in SPEC_OF.items():
        spec = S.SOURCE_SPECS[source]
        path, fmt = sources[source]
        back = read_source(spark, spec, path, fmt).select(*spec.schema.fieldNames())
        want = tables[table].select(*spec.schema.fieldNames())
        # Empty text reads back as NULL from CSV; compare with that in mind.
        if fmt != "json_array":
            want = want.select(
                *[
                    F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                    for c, t in want.dtypes
                ]
            )
        assert rows(back) == rows(want), source


def test_revenue_totals_agree_across_marts(spark, sf_small):
    layers = Layers(spark, sf_small)
    totals = {}
    for name, df in {
        "monthly": layers.sales_by_month,
        "products": layers.product_performance,
        "customers": layers.customer_value.withColumnRenamed("lifetime_value", "revenue"),
        "territories": layers.territory_performance,
        "categories": layers.category_performance,
    }.items():
        totals[name] = df.agg(F.sum(F.col("revenue").cast(M.MONEY))).first()[0]
    lines = layers.lines.agg(F.sum("revenue")).first()[0]
    assert isinstance(lines, Decimal)
    assert set(totals.values()) == {lines}, totals
    units = {
        layers.sales_by_month.agg(F.sum("units_sold")).first()[0],
        layers.product_performance.agg(F.sum("units_sold")).first()[0],
        layers.customer_value.agg(F.sum("units_purchased")).first()[0],
        layers.return_by_product.agg(F.sum("sold_units")).first()[0],
    }
    assert len(units) == 1


@pytest.mark.parametrize("mart", ["sales_by_month", "customer_value", "product_performance"])
def test_results_do_not_depend_on_partition_count(spark, sf_small, mart):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            raw = {"sales_raw": spark.read.parquet(f"{sf_small}/sales_raw.parquet").repartition(int(n))}
            results.append(rows(M.as_output(getattr(Layers(spark, sf_small, raw=raw), mart))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
