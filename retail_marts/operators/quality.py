"""Data-quality checks and the gate that records and enforces them.

A check is a one-row DataFrame ``(check_name, violations)``: the number of
offending rows or keys, or NULL when the table it needs is missing. Checks are
lazy; several checks on one table fuse into a single aggregation, so a table
is scanned once for all of its row-level rules. ``evaluate`` turns checks
into a report ``(check_name, status, detail, checked_at)``; ``require``
raises before anything is written; ``quality_gate`` writes the report first
and raises afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

CHECK_SCHEMA = StructType(
    [StructField("check_name", StringType(), False), StructField("violations", LongType(), True)]
)


class DataQualityError(RuntimeError):
    """One or more checks failed."""

    def __init__(self, failures: list[tuple[str, str]]):
        self.failures = failures
        listed = ", ".join(f"{name} ({detail})" for name, detail in failures)
        super().__init__(f"{len(failures)} data-quality check(s) failed: {listed}")


def missing_check(spark: SparkSession, name: str) -> DataFrame:
    """A check whose table is missing: it always fails."""
    return spark.createDataFrame([(name, None)], CHECK_SCHEMA)


def row_checks(df: DataFrame, rules: dict[str, Column], nonempty: str | None = None) -> DataFrame:
    """Row-level rules on one table, fused into one aggregation.

    Each rule is a condition that is true for an offending row; NULL counts
    as passing. ``nonempty`` names one more check, that the table has a row.
    Returns one check row per rule, from a single scan.
    """
    counted = {n: F.count_if(F.coalesce(rule, F.lit(False))) for n, rule in rules.items()}
    if nonempty:
        counted[nonempty] = F.when(F.count(F.lit(1)) > 0, 0).otherwise(1)
    return _one_row_per_check(df, counted)


def _one_row_per_check(df: DataFrame, counted: dict[str, Column]) -> DataFrame:
    """Several aggregates of one table, each as a check row of its own."""
    names = list(counted)
    counts = df.agg(*[counted[n].alias(f"_c{i}") for i, n in enumerate(names)])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(f"_c{i}").cast("long").alias("violations"))
                    for i, n in enumerate(names)
                ]
            )
        ).alias("c")
    ).select("c.check_name", "c.violations")


def check_row_count(df: DataFrame | None, name: str, spark: SparkSession, min_rows: int = 1) -> DataFrame:
    """The table exists and holds at least ``min_rows`` rows; violations is 1 when short."""
    if df is None:
        return missing_check(spark, name)
    return df.agg(F.when(F.count(F.lit(1)) >= min_rows, 0).otherwise(1).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def check_columns(
    df: DataFrame | list[str], expected: list[str], name: str, spark: SparkSession, ordered: bool = True
) -> DataFrame:
    """Expected columns are present: as an ordered prefix, or as a subset."""
    columns = df if isinstance(df, list) else df.columns
    missing = len([c for c in expected if c not in columns])
    if ordered and columns[: len(expected)] != list(expected):
        missing = max(1, missing)
    return spark.createDataFrame([(name, missing)], CHECK_SCHEMA)


def not_null_rule(cols: list[str]) -> Column:
    """Offending when any of the columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def range_rule(col: str, lo=None, hi=None, strict: bool = False) -> Column:
    """Offending when outside [lo, hi] (or (lo, hi) if strict); NULL passes."""
    c = F.col(col)
    parts = []
    if lo is not None:
        parts.append(c <= lo if strict else c < lo)
    if hi is not None:
        parts.append(c >= hi if strict else c > hi)
    return reduce(lambda a, b: a | b, parts)


def contains_rule(col: str, text: str) -> Column:
    """Offending when a non-NULL value does not contain the text."""
    return F.col(col).isNotNull() & ~F.col(col).contains(text)


def check_not_null(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    return row_checks(df, {name: not_null_rule(cols)})


def check_range(df: DataFrame, col: str, name: str, lo=None, hi=None, strict: bool = False) -> DataFrame:
    return row_checks(df, {name: range_rule(col, lo, hi, strict)})


def check_contains(df: DataFrame, col: str, text: str, name: str) -> DataFrame:
    return row_checks(df, {name: contains_rule(col, text)})


def check_unique(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Keys that occur more than once; NULL counts as a value.

    A grouped count, not a distinct count, so NULL keys are grouped too. The
    partial aggregation before the shuffle keeps a hot key to one row per task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("long").alias("violations"))
        .select(F.lit(name).alias("check_name"), "violations")
    )


def check_foreign_keys(child: DataFrame, parents: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Distinct child keys without a parent row, for several parents in one scan of the child.

    ``parents`` maps a check's name to the key column, named alike on both sides,
    and the parent table; all keys have one type. A NULL child key is an orphan.
    Keys of all checks are made distinct together, on each task before the shuffle.
    """
    used = [F.struct(F.lit(name).alias("check"), F.col(key).alias("key")) for name, (key, _) in parents.items()]
    keys = child.select(F.explode(F.array(*used)).alias("k")).select("k.check", "k.key").distinct()
    known = reduce(
        DataFrame.unionAll,
        [parent.select(F.lit(name).alias("check"), F.col(key).alias("key")) for name, (key, parent) in parents.items()],
    )
    orphans = keys.join(known, ["check", "key"], "left_anti")
    return _one_row_per_check(orphans, {name: F.count_if(F.col("check") == name) for name in parents})


def check_reconciles(difference: DataFrame, name: str, tolerance: float = 0.01) -> DataFrame:
    """One row holding ``difference``: violation when it is not below the tolerance."""
    return difference.select(
        F.lit(name).alias("check_name"),
        F.when(F.col("difference") < tolerance, 0).otherwise(1).cast("long").alias("violations"),
    )


def evaluate(checks: list[DataFrame], checked_at: str | None = None) -> DataFrame:
    """The report: one row per check with PASS/FAIL and its violation count.

    ``detail`` holds the violation count, or ``table missing``; ``checked_at``
    is the ISO time of the check.
    """
    checked_at = checked_at or datetime.now(timezone.utc).isoformat(timespec="seconds")
    all_checks = reduce(lambda a, b: a.unionByName(b), checks)
    v = F.col("violations")
    return all_checks.select(
        "check_name",
        F.when(v == 0, "PASS").otherwise("FAIL").alias("status"),
        F.when(v.isNull(), "table missing").otherwise(v.cast("string")).alias("detail"),
        F.lit(checked_at).alias("checked_at"),
    )


def failures_of(report_rows) -> list[tuple[str, str]]:
    return [(r["check_name"], r["detail"]) for r in report_rows if r["status"] != "PASS"]


def require(checks: list[DataFrame]) -> None:
    """Raise ``DataQualityError`` if any check fails; used before a write."""
    rows = evaluate(checks).collect()  # one small row per check
    failed = failures_of(rows)
    if failed:
        raise DataQualityError(failed)


def quality_gate(
    checks: list[DataFrame], write_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Record the report with ``write_report``, then raise if any check failed.

    Returns the written report. The report is written before raising, so a
    failed run still leaves its findings behind.
    """
    report = evaluate(checks)
    written = write_report(report)
    failed = failures_of(written.collect())
    if failed:
        raise DataQualityError(failed)
    return written
