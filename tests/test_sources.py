"""File scans, landing jobs and the table store."""

from __future__ import annotations

import contextlib
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from retail_marts.operators.quality import DataQualityError
from retail_marts.sources import ingest as I
from retail_marts.sources import schemas as S
from retail_marts.sources.readers import read_source, scan_csv_pipe, scan_json_array, scan_tsv
from retail_marts.sources.store import SchemaMismatchError, TableStore
from tests.shop import sales_raw


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_pipe_csv_with_quotes_and_bad_integers(spark, scratch):
    # Customer rows made up for the test.
    text = (
        "CustomerKey|Prefix|FirstName|LastName|BirthDate|MaritalStatus|Gender|EmailAddress|AnnualIncome|"
        "TotalChildren|EducationLevel|Occupation|HomeOwner\r\n"
        '11000|MR.|"Jon ""JJ"""|Yang|4/8/1966|M|M|jon24@example.com|"$90,000"|2|Bachelors|Professional|Y\r\n'
        "11001|MRS.|Ana|D'Souza|2/30/1965|S|F|ana@example.com|n/a|two|Bachelors|Clerical|N\r\n"
    )
    df = scan_csv_pipe(spark, write(f"{scratch}/customers.csv", text), S.CUSTOMERS)
    rows = df.collect()
    assert [r.FirstName for r in rows] == ['Jon "JJ"', "Ana"]
    assert [r.AnnualIncome for r in rows] == ["$90,000", "n/a"]
    assert [r.TotalChildren for r in rows] == [2, None]


@pytest.mark.parametrize("fmt", ["csv_pipe", "parquet"])
@pytest.mark.parametrize("change", ["fewer", "swapped"])
def test_customer_file_with_other_columns_lands_nothing(spark, scratch, fmt, change):
    names = S.CUSTOMERS.fieldNames()
    names = names[:5] if change == "fewer" else [names[0], names[1], names[3], names[2], *names[4:]]
    rows = spark.createDataFrame([tuple("1" for _ in names)], names)  # made up
    path, store = f"{scratch}/customers", TableStore(spark, f"{scratch}/store")
    if fmt == "parquet":
        rows.withColumn("CustomerKey", F.lit(1).cast("long")).write.parquet(path)
    else:
        rows.write.options(header="true", sep="|").csv(path)
    with pytest.raises(DataQualityError):
        I.ingest_customers(spark, path, store, fmt)
    assert not store.exists("bronze", "customers_raw")


def test_tsv_pads_short_rows_and_ignores_header_names(spark, scratch):
    text = "Key\tName\tLand\tPart\tBoss\n1\tCascadia\tUnited States\tNorth America\ta@example.net\n2\tGulf\tUnited States\nx\tNowhere\tLand\n"
    rows = scan_tsv(spark, write(f"{scratch}/t.tsv", text), S.TERRITORIES).collect()
    assert len(rows) == 3
    assert tuple(rows[1]) == (2, "Gulf", "United States", None, None)
    assert rows[2].SalesTerritoryKey is None


def test_json_array_quoted_number_is_null(spark, scratch):
    data = [
        {"ReturnDate": "1/2/2021", "TerritoryKey": 1, "ProductKey": 5, "ReturnQuantity": 1},
        {"ReturnDate": "1/2/2021", "TerritoryKey": 1, "ProductKey": 5, "ReturnQuantity": 1},
        {"ReturnDate": "1/3/2021", "TerritoryKey": "2", "ProductKey": 6, "ReturnQuantity": 2},
    ]
    path = write(f"{scratch}/returns.json", json.dumps(data, indent=2))
    rows = scan_json_array(spark, path, S.RETURNS).collect()
    assert len(rows) == 3 and rows[2].TerritoryKey is None and rows[2].ProductKey == 6


def test_audit_columns_name_the_file(spark, scratch):
    path = write(f"{scratch}/cats.csv", "ProductCategoryKey,CategoryName\r\n1,Bikes\r\n2,Parts\r\n")
    df = read_source(spark, S.SOURCE_SPECS["categories"], path)
    rows = df.collect()
    assert df.columns == ["ProductCategoryKey", "CategoryName", "_source_file", "_ingestion_timestamp"]
    assert all(r._source_file.endswith("cats.csv") for r in rows)
    assert len({r._ingestion_timestamp for r in rows}) == 1


def test_ingest_sales_is_insert_only(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    folder = f"{scratch}/landing"
    src = sales_raw(spark).drop("_source_file", "_ingestion_timestamp")
    src.write.option("header", "true").csv(folder)
    first = I.ingest_sales(spark, folder, store)
    assert first.count() == src.count()
    again = I.ingest_sales(spark, folder, store)
    assert again.count() == src.count()


def test_append_new_keys_matches_null_keys(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    a = spark.createDataFrame([("SO1", None, 1), ("SO1", 1, 2), ("SO1", 1, 3)], "k string, l long, v long")
    assert store.append_new_keys(a, "bronze", "t", ["k", "l"]) == 3
    b = spark.createDataFrame([("SO1", None, 9), ("SO2", None, 4), ("SO2", None, 5)], "k string, l long, v long")
    assert store.append_new_keys(b, "bronze", "t", ["k", "l"]) == 2
    assert store.append_new_keys(b, "bronze", "t", ["k", "l"]) == 0
    assert sorted(r.v for r in store.read("bronze", "t").collect()) == [1, 2, 3, 4, 5]


def test_landing_jobs_write_nothing_when_invalid(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    path = write(f"{scratch}/p.csv", "ProductKey,x\r\n,1\r\n2,2\r\n")
    with pytest.raises(DataQualityError):
        I.ingest_products(spark, path, store)
    assert not store.exists("bronze", "products_raw")
    dup = write(f"{scratch}/c.csv", "ProductCategoryKey,CategoryName\r\n1,A\r\n1,B\r\n")
    with pytest.raises(DataQualityError):
        I.ingest_categories(spark, dup, store)
    returns = write(f"{scratch}/r.json", json.dumps([{"ReturnDate": "1/1/2021", "TerritoryKey": 1, "ProductKey": 1, "ReturnQuantity": 0}]))
    with pytest.raises(DataQualityError):
        I.ingest_returns(spark, returns, store)


def test_keep_schema_rejects_changed_columns(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.overwrite_keep_schema(spark.createDataFrame([(1, "a")], "k long, v string"), "silver", "t")
    store.overwrite_keep_schema(spark.createDataFrame([(2, "b")], "k long, v string"), "silver", "t")
    assert [r.k for r in store.read("silver", "t").collect()] == [2]
    with pytest.raises(SchemaMismatchError):
        store.overwrite_keep_schema(spark.createDataFrame([(3, 1.0)], "k long, v double"), "silver", "t")
    assert [r.k for r in store.read("silver", "t").collect()] == [2]


def test_partitioned_write_prunes_by_year(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    df = spark.createDataFrame([(1, 2021), (2, 2022), (3, None)], "id long, order_year int")
    back = store.write_partitioned(df, "bronze", "p", ["order_year"])
    assert sorted((r.id, r.order_year) for r in back.collect()) == [(1, 2021), (2, 2022), (3, None)]
    filtered = back.where(F.col("order_year") == 2022)
    assert [r.id for r in filtered.collect()] == [2]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        filtered.explain()
    assert "PartitionFilters: [isnotnull(order_year" in buf.getvalue()


def test_catalog_registration(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", register_in_catalog=True)
    store.overwrite(spark.createDataFrame([(1, "a")], "k long, v string"), "silver", "reg_test")
    assert spark.table("silver.reg_test").count() == 1
    store.overwrite(spark.createDataFrame([(2, 2.0), (3, 3.0)], "k long, w double"), "silver", "reg_test")
    assert spark.table("silver.reg_test").columns == ["k", "w"]
    store.append_new_keys(spark.createDataFrame([(3, 9.0), (4, 4.0)], "k long, w double"), "silver", "reg_test", ["k"])
    assert sorted(r.k for r in spark.sql("SELECT k FROM silver.reg_test").collect()) == [2, 3, 4]
    spark.sql("DROP TABLE silver.reg_test")


@pytest.mark.parametrize("catalog", [False, True])
def test_staged_overwrite_reads_its_own_table_and_can_be_refused(spark, scratch, catalog):
    store = TableStore(spark, f"{scratch}/store", register_in_catalog=catalog)
    table = ("silver", f"staged_test_{catalog}")
    store.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), *table)
    store.overwrite_staged(store.read(*table).withColumn("k", F.col("k") + 10), *table)
    assert sorted(r.k for r in store.read(*table).collect()) == [11, 12]

    def refuse(rows):
        raise DataQualityError([("rows", str(rows.count()))])

    with pytest.raises(DataQualityError, match="rows .1."):
        store.overwrite_staged(store.read(*table).where("k = 11"), *table, check=refuse)
    assert sorted(r.k for r in store.read(*table).collect()) == [11, 12]
    if catalog:
        spark.sql(f"DROP TABLE {'.'.join(table)}")


def test_catalog_overwrite_is_all_or_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", register_in_catalog=True)
    store.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), "gold", "swap_test")
    first = store.location("gold", "swap_test")
    # A write that fails while running (ANSI cast error) must leave the old version readable.
    bad = spark.createDataFrame([("x",)], "s string").select(F.col("s").cast("long").alias("k"), F.lit("c").alias("v"))
    with pytest.raises(Exception):
        store.overwrite(bad, "gold", "swap_test")
    assert store.location("gold", "swap_test") == first
    assert sorted(r.k for r in spark.table("gold.swap_test").collect()) == [1, 2]
    store.overwrite(spark.createDataFrame([(5, "e")], "k long, v string"), "gold", "swap_test")
    assert store.location("gold", "swap_test") != first
    assert [r.k for r in spark.table("gold.swap_test").collect()] == [5]
    replaced = store.replaced_versions("gold", "swap_test")
    assert first in replaced and store.location("gold", "swap_test") not in replaced
    spark.sql("DROP TABLE gold.swap_test")


def test_inferred_scan_and_source_dispatch(spark, scratch):
    from retail_marts.sources.readers import scan_csv_inferred

    path = write(f"{scratch}/subs.csv", "ProductSubcategoryKey,SubcategoryName,ProductCategoryKey\r\n1,Road,1\r\n2,Trail,1\r\n")
    inferred = scan_csv_inferred(spark, path)
    assert dict(inferred.dtypes)["ProductSubcategoryKey"] == "int"
    store = TableStore(spark, f"{scratch}/store")
    landed = I.ingest_source(spark, "subcategories", path, store)
    assert sorted(r.SubcategoryName for r in landed.collect()) == ["Road", "Trail"]
    with pytest.raises(ValueError):
        I.ingest_source(spark, "suppliers", path, store)


def test_a_new_table_is_written_once_and_only_if_its_check_passes(spark, scratch):
    store = TableStore(spark, scratch)

    def refuse(rows):
        raise ValueError(rows.count())

    with pytest.raises(ValueError, match="3"):
        store.overwrite_staged(spark.range(3), "silver", "numbers", refuse)
    assert not store.exists("silver", "numbers")
    seen = []
    written = store.overwrite_staged(spark.range(4), "silver", "numbers", lambda rows: seen.extend(rows.inputFiles()))
    names = lambda files: sorted(f.rsplit("/", 1)[-1] for f in files)
    assert written.count() == 4 and names(written.inputFiles()) == names(seen)
    assert store.is_whole("silver", "numbers")
