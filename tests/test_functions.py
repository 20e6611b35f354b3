"""Edge values of the column functions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from retail_marts.functions import (
    days_since,
    full_name,
    income_band,
    mask_email,
    mask_phone,
    mask_string,
    parse_currency,
    parse_date,
    ratio_pct,
    unpack_json,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_date_is_strict(spark):
    values = ["2/9/2020", "02/09/2020", "2/29/2020", "2/30/2020", "2/9/20", "2020-02-09", "2/9/2020 0:00", " 2/9/2020", "13/1/2020", "", None]
    got = [r[0] for r in one_col(spark, values).select(parse_date("x")).collect()]
    iso = [d.isoformat() if d else None for d in got]
    assert iso == ["2020-02-09", "2020-02-09", "2020-02-29", None, None, None, None, None, None, None, None]


def test_parse_currency(spark):
    values = ["$72,500 ", "-$5", "($5)", "1e3", "1.234,50", "n/a", "1.2.3", "", None, "$70,000"]
    got = [r[0] for r in one_col(spark, values).select(parse_currency("x")).collect()]
    assert got == [72500.0, -5.0, 5.0, 13.0, 1.2345, None, None, None, None, 70000.0]


def test_full_name_title_cases_after_spaces_only(spark):
    df = spark.createDataFrame(
        [(None, "MARY-JO", "O'NEIL"), ("MR.", "jean", "de  la cruz"), (None, None, None)], "p string, f string, l string"
    )
    got = [r[0] for r in df.select(full_name("p", "f", "l")).collect()]
    assert got == ["Mary-jo O'neil", "Mr. Jean De  La Cruz", ""]


def test_mask_email(spark):
    values = ["a@b.c", "a@b@c", "nope", "", None, "Sales.Lead@Example.org", "x@"]
    got = [r[0] for r in one_col(spark, values).select(mask_email("x")).collect()]
    assert got == ["***@b.c", "***@b@c", "***@", "***@", None, "***@Example.org", "***@"]


def test_mask_string_keeps_last_four(spark):
    got = [r[0] for r in one_col(spark, ["abcdefg", "abcd", "abc", "", None, "é€xyz12"]).select(mask_string("x")).collect()]
    assert got == ["***defg", "abcd", "abc", "", None, "***yz12"]


def test_mask_phone(spark):
    got = [r[0] for r in one_col(spark, ["(206) 555-0142", "555", None]).select(mask_phone("x")).collect()]
    assert got == ["***-***-0142", "***-***-", None]


def test_ratio_pct_rounds_half_up_exactly(spark):
    df = spark.createDataFrame(
        [(1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (None, 2), (1, None), (-1, 8), (1, 200000)],
        "a long, b long",
    )
    got = [r[0] for r in df.select(ratio_pct("a", "b")).collect()]
    # 12.5, 33.333.., 66.666.., 0, /0, NULL, NULL, -12.5, 0.0005 -> 0.00 (half-up at the third place gives 0.00)
    assert got == [12.5, 33.33, 66.67, 0.0, None, None, None, -12.5, 0.0]
    money = spark.createDataFrame([(Decimal("0.05"), Decimal("8.00"))], "a decimal(38,2), b decimal(38,2)")
    # 0.05 / 8 * 100 = 0.625 exactly: half-up gives 0.63
    assert money.select(ratio_pct("a", "b")).first()[0] == 0.63
    aov = spark.createDataFrame([(Decimal("140.00"), 3)], "a decimal(38,2), b long")
    assert aov.select(ratio_pct("a", "b", scale=1)).first()[0] == 46.67


def test_income_band_both_closures(spark):
    df = one_col(spark, [49999.0, 50000.0, 99999.0, 100000.0, None, -5.0], "double")
    left = [r[0] for r in df.select(income_band("x", "left")).collect()]
    right = [r[0] for r in df.select(income_band("x", "right")).collect()]
    assert left == ["Low", "Average", "Average", "High", "High", "Low"]
    assert right == ["Low", "Low", "Average", "Average", None, "Low"]


def test_days_since(spark):
    df = spark.createDataFrame([("2024-12-31",), ("2025-01-03",)], "d string").select(F.to_date("d").alias("d"))
    assert [r[0] for r in df.select(days_since("d", "2025-01-01")).collect()] == [1, -2]


BODY = StructType(
    [
        StructField("ReturnDate", StringType()),
        StructField("TerritoryKey", LongType()),
        StructField("ProductKey", LongType()),
        StructField("ReturnQuantity", LongType()),
    ]
)


def test_unpack_json_field_by_field(spark):
    # Message bodies made up for the test, including deliberately broken ones.
    bodies = [
        '{"ReturnDate": "1/2/2021", "TerritoryKey": 6, "ProductKey": 376, "ReturnQuantity": 1}',
        ' {"ProductKey": 5, "ReturnQuantity": "1", "ReturnDate": "3/4/2022", "TerritoryKey": 2, "note": "café"}\n',
        '{"ReturnDate": "3/25/2021", "TerritoryKey":',
        '{"ReturnDate": 20210101, "TerritoryKey": null, "ProductKey": 7}',
        '{"returndate": "1/1/2021", "ProductKey": 8, "ReturnQuantity": 2}',
        "[1, 2]",
        None,
        '{"ReturnDate": "5/5/2021 café", "TerritoryKey": 1, "ProductKey": 9, "ReturnQuantity": 3}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [tuple(r) for r in df.select(*unpack_json("body", BODY)).collect()]
    assert got == [
        ("1/2/2021", 6, 376, 1),
        ("3/4/2022", 2, 5, None),
        (None, None, None, None),
        (None, None, 7, None),
        (None, None, 8, 2),
        (None, None, None, None),
        (None, None, None, None),
        ("5/5/2021 café", 1, 9, 3),
    ]


def test_unpack_json_needs_one_complete_object(spark):
    # Message bodies made up for the test, most of them deliberately broken.
    good = '{"ProductKey": 5, "ReturnQuantity": 1}'
    broken = [good + " junk", good + good, good + "}", good + "]", good + "," + good, f"[{good}]", good[:-1], "", "null"]
    repeated = '{"note": 1, "ProductKey": 5, "note": 2, "ReturnQuantity": 1}'
    df = spark.createDataFrame([(b,) for b in [*broken, repeated]], "body string")
    got = [tuple(r) for r in df.select(*unpack_json("body", BODY)).collect()]
    assert got == [(None, None, None, None)] * len(broken) + [(None, None, 5, 1)]


def test_sql_functions_match_column_functions(spark):
    from retail_marts.functions.sql import register_sql_functions

    register_sql_functions(spark)
    row = spark.sql(
        "SELECT mask_string('abcdefg', 4) AS a, mask_string('abc', 4) AS b, mask_email('a@b@c') AS c, "
        "mask_email('nope') AS d, parse_source_date('2/29/2020') AS e, parse_source_date('2/30/2020') AS f"
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e.isoformat(), row.f) == ("***defg", "abc", "***@b@c", "***@", "2020-02-29", None)
