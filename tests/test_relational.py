"""Small relational helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_marts.operators import quality as Q
from retail_marts.operators import relational
from retail_marts.operators.relational import (
    attach_scalar,
    conform_columns,
    distinct_keys,
    fill_nulls,
    orphan_keys,
    sold_vs_returned,
)
from retail_marts.sources.readers import union_batches


def test_union_batches_keeps_duplicates_and_matches_by_name(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([("y", 2)], "v string, k long")
    assert sorted(tuple(r) for r in union_batches(a, b).collect()) == [(1, "x"), (1, "x"), (2, "y")]


def test_conform_columns_casts_and_nulls_bad_values(spark):
    df = spark.createDataFrame([("7", "1.5"), ("seven", "x")], "a string, b string")
    out = conform_columns(df, [("a", "id", "bigint"), ("b", "amount", "double")])
    assert out.columns == ["id", "amount"]
    assert [tuple(r) for r in out.collect()] == [(7, 1.5), (None, None)]


def test_fill_nulls_and_attach_scalar(spark):
    df = spark.createDataFrame([(None, None), ("F", 3)], "gender string, n long")
    out = attach_scalar(fill_nulls(df, {"gender": "Unknown", "n": 0}), "cutoff", 100)
    assert [tuple(r) for r in out.collect()] == [("Unknown", 0, 100), ("F", 3, 100)]


def test_distinct_and_orphan_keys_with_null(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (3,)], "k long")
    assert sorted(r.k for r in distinct_keys(child, ["k"]).collect() if r.k is not None) == [1, 2]
    assert sorted((r.key_value is None, r.key_value) for r in orphan_keys(child, parent, "k").collect()) == [
        (False, 2),
        (True, None),
    ]


def test_sold_vs_returned_null_never_matches(spark):
    sold = spark.createDataFrame([(1, 10), (None, 5)], "k long, sold long")
    returned = spark.createDataFrame([(1, 2), (None, 7), (9, 1)], "k long, returned_units long")
    got = sorted((r.k is None, r.k, r.returned_units) for r in sold_vs_returned(sold, returned, "k").collect())
    assert got == [(False, 1, 2), (True, None, 0)]


def test_check_columns_ordered_and_subset(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, c long")
    ordered_ok = Q.check_columns(df, ["a", "b"], "ordered", spark)
    ordered_bad = Q.check_columns(df, ["b", "a"], "swapped", spark)
    subset_ok = Q.check_columns(df, ["c", "a"], "subset", spark, ordered=False)
    report = {r.check_name: r.status for r in Q.evaluate([ordered_ok, ordered_bad, subset_ok]).collect()}
    assert report == {"ordered": "PASS", "swapped": "FAIL", "subset": "PASS"}


def test_latest_per_rare_key_keeps_the_same_rows_with_and_without_crowded_keys(spark):
    order = [F.col("at").desc_nulls_last(), F.col("text").asc_nulls_last()]
    rare = [(k % 900, None if k % 7 == 0 else k, f"row {k}") for k in range(1000)] + [(None, 1, "a"), (None, 2, None), (5, 5, "row 5")]
    crowded = [(3, k % 50, None) for k in range(400)] + [(None, None, "b")] * 300
    for rows in ([], rare, rare + crowded):
        df = spark.createDataFrame(rows, "key int, at int, text string")
        found = relational.latest_per_rare_key(df, ["key"], order)
        expected = relational.latest_per_key(df, ["key"], order)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_crowded_keys_are_not_dealt_to_one_task(spark):
    keys = spark.range(1000).selectExpr("id", "if(id < 200, -1, id) AS hot")
    assert relational.key_spread(keys, ["id"])[1] is None
    assert keys.where(relational.key_spread(keys, ["hot"])[1]).where("hot = -1").count() == 200
    assert relational.dealt_by_rare_key(keys, ["hot"]) is keys
