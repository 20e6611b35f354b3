"""The end-to-end job from source files, its rerun, and its quality gate."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from retail_marts.operators.quality import DataQualityError
from retail_marts.plans import pipeline as P
from retail_marts.sources.store import SchemaMismatchError, TableStore
from tests import shop

GATE_CHECKS = 23


def write_sources(spark, folder: str, tables: dict) -> dict[str, tuple[str, str]]:
    """Write raw tables in the formats the sources arrive in."""
    os.makedirs(folder, exist_ok=True)
    # Keep surrounding spaces: padded values are part of the dirty input.
    opts = {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    tables["sales_raw"].drop("_source_file", "_ingestion_timestamp").write.options(**opts).csv(f"{folder}/sales")
    tables["customers_raw"].write.options(sep="|", **opts).csv(f"{folder}/customers")
    tables["products_raw"].write.options(**opts).csv(f"{folder}/products")
    tables["categories_raw"].write.options(**opts).csv(f"{folder}/categories")
    tables["subcategories_raw"].write.options(**opts).csv(f"{folder}/subcategories")
    tables["territories_raw"].write.options(sep="\t", **opts).csv(f"{folder}/territories")
    returns = [r.asDict() for r in tables["returns_raw"].collect()]  # a small test table
    with open(f"{folder}/returns.json", "w", encoding="utf-8") as f:
        json.dump(returns, f, indent=2)
    return {
        "sales": (f"{folder}/sales", "csv_folder"),
        "customers": (f"{folder}/customers", "csv_pipe"),
        "products": (f"{folder}/products", "csv"),
        "categories": (f"{folder}/categories", "csv"),
        "subcategories": (f"{folder}/subcategories", "csv"),
        "territories": (f"{folder}/territories", "tsv"),
        "returns": (f"{folder}/returns.json", "json_array"),
    }


def sample_tables(spark, folder):
    names = ["sales_raw", "customers_raw", "products_raw", "categories_raw", "subcategories_raw", "territories_raw", "returns_raw"]
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}


def contents(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_refresh_from_files_then_rerun(spark, scratch, sf_small):
    sources = write_sources(spark, f"{scratch}/files", sample_tables(spark, sf_small))
    store = TableStore(spark, f"{scratch}/store")
    report = P.refresh_marts_job(spark, sources, store)
    rows = report.collect()
    assert len(rows) == GATE_CHECKS
    assert {r.status for r in rows} == {"PASS"}, [r for r in rows if r.status != "PASS"]
    bronze_rows = store.read("bronze", "sales_raw").count()
    marts = {n: contents(store.read("gold", n)) for n in P.GOLD_TABLES + tuple(P.DERIVED_GOLD)}
    silver = contents(store.read("silver", "sales_clean"))

    P.refresh_marts_job(spark, sources, store)
    assert store.read("bronze", "sales_raw").count() == bronze_rows
    assert contents(store.read("silver", "sales_clean")) == silver
    for name, before in marts.items():
        assert contents(store.read("gold", name)) == before, name


def test_registered_refresh_over_parquet(spark, sf_small):
    rows = P.refresh_marts(spark, sf_small).collect()
    assert len(rows) == GATE_CHECKS and all(r.status == "PASS" for r in rows)


def test_failed_gate_writes_report_and_keeps_published_marts(spark, scratch):
    tables = shop.raw_tables(spark)
    store = TableStore(spark, f"{scratch}/store")
    sources = write_sources(spark, f"{scratch}/good", tables)
    P.refresh_marts_job(spark, sources, store)
    published = contents(store.read("gold", "sales_by_month"))

    # A later delivery sells a product that is not in the catalogue (made up).
    bad_row = [("SO9", 1, "3/3/2020", 99, 1, 1, 5, 1)]
    bad = dict(tables, sales_raw=shop.sales_raw(spark, shop.SALES + bad_row))
    sources = write_sources(spark, f"{scratch}/bad", bad)
    with pytest.raises(DataQualityError) as err:
        P.refresh_marts_job(spark, sources, store)
    assert "sales_products_join" in str(err.value)
    report = {r.check_name: r for r in store.read("gold", "quality_results").collect()}
    assert report["sales_products_join"].status == "FAIL" and report["sales_products_join"].detail == "1"
    assert report["gold_revenue_reconciles"].status == "PASS"
    assert contents(store.read("gold", "sales_by_month")) == published


def test_failed_table_still_leaves_a_report(spark, scratch):
    tables = shop.raw_tables(spark)
    store = TableStore(spark, f"{scratch}/store")
    twice = dict(tables, products_raw=tables["products_raw"].union(tables["products_raw"]))
    with pytest.raises(DataQualityError):
        P.stage_and_gate(spark, P.Layers(spark, raw=twice), store)
    report = {r.check_name: r for r in store.read("gold", "quality_results").collect()}
    assert len(report) == GATE_CHECKS
    assert report["products_unique_key"].status == "FAIL"
    assert report["customers_unique_key"].status == "PASS"


def test_changed_schema_of_one_mart_publishes_none(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    staged, _ = P.stage_and_gate(spark, P.Layers(spark, raw=shop.raw_tables(spark)), store)
    P.publish_gold(store, staged)
    before = {n: contents(store.read("gold", n)) for n in staged}
    changed = {n: df.limit(0) for n, df in staged.items()}
    name = next(iter(P.DERIVED_GOLD))
    changed[name] = changed[name].withColumn("extra", F.lit(1))
    with pytest.raises(SchemaMismatchError):
        P.publish_gold(store, changed)
    assert {n: contents(store.read("gold", n)) for n in staged} == before


def test_each_check_can_fail(spark, scratch):
    layers = P.Layers(spark, raw=shop.raw_tables(spark))
    store = TableStore(spark, f"{scratch}/store")
    silver = P.build_silver(layers, store)
    staged = P.stage_gold(P.silver_layers(spark, silver), store)
    assert all(r.status == "PASS" for r in P.Q.evaluate(P.gate_checks(spark, silver, staged)).collect())

    sales = silver["sales_clean"]
    broken = {
        "customers_clean": silver["customers_clean"].unionByName(silver["customers_clean"].limit(1)),
        "sales_clean": sales.unionByName(
            sales.limit(1).withColumn("order_quantity", F.lit(-1).cast("long")).withColumn("product_id", F.lit(None).cast("long"))
            .withColumn("customer_id", F.lit(77).cast("long")).withColumn("territory_id", F.lit(78).cast("long"))
        ),
        "product_dimension": silver["product_dimension"].unionByName(silver["product_dimension"].limit(1)),
        "territories_clean": silver["territories_clean"].unionByName(silver["territories_clean"].limit(1)),
        "returns_clean": silver["returns_clean"].withColumn("return_quantity", F.lit(0).cast("long")),
        "products_clean": silver["products_clean"],
    }
    gold = dict(staged)
    gold["sales_by_month"] = staged["sales_by_month"].withColumn("revenue", F.lit(-1.0))
    gold["return_by_product"] = staged["return_by_product"].withColumn("return_rate_pct", F.lit(101.0))
    failed = {r.check_name for r in P.Q.evaluate(P.gate_checks(spark, broken, gold)).collect() if r.status == "FAIL"}
    assert failed == {
        "customers_unique_key",
        "products_unique_key",
        "territories_unique_key",
        "sales_unique_order_line",
        "sales_no_null_keys",
        "sales_positive_quantity",
        "returns_positive_quantity",
        "sales_products_join",
        "sales_customers_join",
        "sales_territories_join",
        "gold_revenue_nonnegative",
        "gold_return_rate_range",
        "gold_revenue_reconciles",
    }
    missing = P.Q.evaluate(P.gate_checks(spark, {}, {})).collect()
    assert len(missing) == GATE_CHECKS and all(r.status == "FAIL" and r.detail == "table missing" for r in missing)
    empty = {n: df.limit(0) for n, df in silver.items()}
    empties = {r.check_name: r.status for r in P.Q.evaluate(P.gate_checks(spark, empty, staged)).collect()}
    assert all(empties[f"table_exists_and_nonempty:silver.{n}"] == "FAIL" for n in P.SILVER_TABLES)


def test_refresh_in_catalog_mode(spark, scratch, sf_small):
    store = TableStore(spark, f"{scratch}/store", register_in_catalog=True)
    sources = P.parquet_sources(sf_small)
    try:
        rows = P.refresh_marts_job(spark, sources, store).collect()
        assert len(rows) == GATE_CHECKS and all(r.status == "PASS" for r in rows)
        marts = {n: contents(spark.table(f"gold.{n}")) for n in P.GOLD_TABLES}
        bronze = spark.table("bronze.sales_raw").count()
        P.refresh_marts_job(spark, sources, store)
        assert spark.table("bronze.sales_raw").count() == bronze
        for name, before in marts.items():
            assert contents(spark.table(f"gold.{name}")) == before, name
    finally:
        for layer in ("bronze", "silver", "gold", P.STAGING):
            for table in spark.catalog.listTables(layer):
                spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{table.name}`")
