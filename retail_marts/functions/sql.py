"""The column rules as SQL functions, for analysts who query the tables in SQL.

``register_sql_functions`` defines temporary SQL functions in the session.
Their bodies are SQL expressions, so Spark inlines them into the query plan
like any built-in expression; they are not Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "mask_string": (
        "(s STRING, keep INT) RETURNS STRING RETURN "
        "CASE WHEN length(s) > keep THEN concat(repeat('*', length(s) - keep), right(s, keep)) ELSE s END"
    ),
    "mask_email": "(s STRING) RETURNS STRING RETURN concat('***@', regexp_extract(s, '(?s)^[^@]*@(.*)$', 1))",
    "parse_source_date": (
        "(s STRING) RETURNS DATE RETURN "
        "CASE WHEN s RLIKE '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' THEN try_to_date(s, 'M/d/yyyy') END"
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Define the temporary SQL functions; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
