"""Landing queries keep every source row and value; the gate passes on clean samples."""

from __future__ import annotations

import pytest

from retail_marts.plans import bronze, checks, pipeline, silver
from retail_marts.sources import schemas as S

LANDINGS = {
    "customers_raw": (bronze.ingest_customers, S.CUSTOMERS),
    "products_raw": (bronze.ingest_products, S.PRODUCTS),
    "categories_raw": (bronze.ingest_categories, S.CATEGORIES),
    "subcategories_raw": (bronze.ingest_subcategories, S.SUBCATEGORIES),
    "territories_raw": (bronze.ingest_territories, S.TERRITORIES),
    "returns_raw": (bronze.ingest_returns, S.RETURNS),
}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


@pytest.mark.parametrize("table", sorted(LANDINGS))
def test_landing_keeps_rows_and_adds_audit_columns(spark, sf_small, table):
    job, schema = LANDINGS[table]
    landed = job(spark, sf_small)
    names = schema.fieldNames()
    assert landed.columns == names + ["_source_file", "_ingestion_timestamp"]
    source = spark.read.parquet(f"{sf_small}/{table}.parquet").select(*names)
    assert rows(landed.select(*names)) == rows(source)
    audit = landed.select("_source_file", "_ingestion_timestamp").distinct().collect()
    assert len(audit) == 1 and audit[0]._source_file.endswith(f"{table}.parquet")
    assert audit[0]._ingestion_timestamp is not None


def test_quality_gate_passes_on_clean_samples(spark, sf_small):
    report = pipeline.quality_gate(spark, sf_small).collect()
    assert len(report) == 23
    assert all(r.status == "PASS" and r.detail == "0" for r in report)


def test_phone_masks_and_raw_emails(spark, scratch):
    # Customers and numbers made up for the test.
    phones = ["(106) 555-0142", "1065550142", "n/a", "", "142", "1065550142 ", "555-0142 x7", None]
    spark.createDataFrame([(k, p) for k, p in enumerate(phones)], "CustomerKey long, Phone string").write.parquet(
        f"{scratch}/customer_phones_raw.parquet"
    )
    got = {r.customer_id: r.phone for r in silver.masked_phones(spark, scratch).collect()}
    assert got == dict(enumerate(["***-***-0142"] * 2 + ["***-***-"] * 5 + [None]))
    emails = [(1, "a@example.com"), (1, "nobody"), (1, "nobody"), (2, None), (3, ""), (4, "a@@example.com")]
    spark.createDataFrame(emails, "CustomerKey long, EmailAddress string").write.parquet(f"{scratch}/customers_raw.parquet")
    assert {tuple(r) for r in checks.raw_email_check(spark, scratch).collect()} == {(1, 2), (3, 1)}
