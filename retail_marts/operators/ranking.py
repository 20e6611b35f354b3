"""Global ranks and exact order statistics without a single-partition window.

A plain ``Window.orderBy`` with no partition key moves every row into one
task. Here the distinct values are first counted (a grouped aggregation that
pre-aggregates before its shuffle, so a value held by a third of all rows is
still one row per task). When the distinct values are few, one small task
orders them. Otherwise they are cut into ranges at approximate quantiles,
each range is ordered in its own task, and a prefix sum over the per-range
counts - one row per range - turns local positions into global ones.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target number of distinct values per range when ranges are needed.
VALUES_PER_RANGE = 500_000


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` as ``_v`` with their row counts ``_n``."""
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))


def ordered_values(
    counts: DataFrame,
    values_per_range: int = VALUES_PER_RANGE,
) -> tuple[DataFrame, int, int]:
    """Positions of the distinct values in ascending order.

    Takes the output of :func:`value_counts` and returns ``(ordered, d, n)``:
    ``ordered`` has ``_v``, ``_n``, ``_pos`` (1-based position among distinct
    values) and ``_cum`` (rows with a value at most ``_v``); ``d`` is the
    number of distinct values and ``n`` the number of rows.
    """
    stats = counts.agg(F.count(F.lit(1)).alias("d"), F.sum("_n").alias("n")).first()
    d, n = int(stats["d"]), int(stats["n"] or 0)
    ranges = max(1, math.ceil(d / values_per_range))
    probs = [i / ranges for i in range(1, ranges)]
    keyed = counts.withColumn("_vd", F.col("_v").cast("double"))
    cuts = sorted(set(keyed.approxQuantile("_vd", probs, 1.0 / (4 * ranges)))) if probs else []
    splits = [-math.inf, *([c for c in cuts if math.isfinite(c)] or [0.0]), math.inf]
    # NaN, which Spark orders above every number, gets its own last range.
    bucketed = Bucketizer(splits=splits, inputCol="_vd", outputCol="_b", handleInvalid="keep").transform(keyed)

    # One row per range: small by construction, so ordering it in one task
    # and broadcasting it is bounded by the number of ranges.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("_b")
        .agg(F.count(F.lit(1)).alias("_bd"), F.sum("_n").alias("_bn"))
        .select(
            "_b",
            F.coalesce(F.sum("_bd").over(before), F.lit(0)).alias("_pos0"),
            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_cum0"),
        )
    )
    within = Window.partitionBy("_b").orderBy("_v")
    within_upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = bucketed.join(F.broadcast(offsets), "_b").select(
        "_v",
        "_n",
        (F.col("_pos0") + F.row_number().over(within)).alias("_pos"),
        (F.col("_cum0") + F.sum("_n").over(within_upto)).alias("_cum"),
    )
    return ordered, d, n


def join_dense_rank(df: DataFrame, col: str, name: str, ordered: DataFrame, d: int) -> DataFrame:
    """Attach the descending dense rank of ``col`` from an :func:`ordered_values` result.

    NULL gets rank ``d + 1``, after every value.
    """
    ranks = ordered.select(F.col("_v").alias("_rank_v"), (F.lit(d) - F.col("_pos") + 1).cast("int").alias(name))
    joined = df.join(ranks, df[col] == F.col("_rank_v"), "left").drop("_rank_v")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(d + 1).cast("int")))


def dense_rank_desc(
    df: DataFrame,
    col: str,
    name: str,
    values_per_range: int = VALUES_PER_RANGE,
) -> DataFrame:
    """Add ``name``: the dense rank of ``col`` over the whole table, highest first.

    Equal values share a rank, ranks have no gaps, and NULL ranks after all
    values. Equals ``dense_rank().over(Window.orderBy(desc_nulls_last(col)))``
    without gathering the table into one task.
    """
    ordered, d, _ = ordered_values(value_counts(df, col), values_per_range)
    return join_dense_rank(df, col, name, ordered, d)


def values_at(ordered: DataFrame, ks: list[int]) -> list:
    """Values at 1-based positions ``ks`` of the ascending order, duplicates counted."""
    if not ks:
        return []
    row = ordered.agg(*[F.min(F.when(F.col("_cum") >= k, F.col("_v"))).alias(f"k{i}") for i, k in enumerate(ks)]).first()
    return [row[f"k{i}"] for i in range(len(ks))]


def kth_smallest(df: DataFrame, col: str, ks: list[int], **kw) -> list:
    """The k-th smallest non-NULL values of ``col`` (1-based, duplicates counted)."""
    ordered, _, _ = ordered_values(value_counts(df, col), **kw)
    return values_at(ordered, ks)


def nearest_rank(p: float, n: int) -> int:
    """1-based position of the nearest-rank p-percentile among n values: ceil(p n), at least 1."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def nearest_rank_percentile(df: DataFrame, col: str, p: float = 0.75, **kw):
    """Exact discrete percentile: the smallest value v with at least p of the values <= v.

    Returns ``(value, n)``; the value is None when there are no values.
    """
    ordered, _, n = ordered_values(value_counts(df, col), **kw)
    if n == 0:
        return None, 0
    return values_at(ordered, [nearest_rank(p, n)])[0], n


def interpolated_percentile(df: DataFrame, col: str, p: float = 0.75, **kw):
    """Percentile by linear interpolation between the two nearest positions.

    With the values sorted ascending at positions 0..n-1 and ``h = p (n-1)``,
    returns ``x[floor h] + (h - floor h) (x[ceil h] - x[floor h])`` and n.
    """
    ordered, _, n = ordered_values(value_counts(df, col), **kw)
    if n == 0:
        return None, 0
    h = p * (n - 1)
    lo, hi = math.floor(h), math.ceil(h)
    x_lo, x_hi = (float(x) for x in values_at(ordered, [lo + 1, hi + 1]))
    return x_lo + (h - lo) * (x_hi - x_lo), n


def approx_percentile(df: DataFrame, col: str, p: float = 0.75, accuracy: int = 100_000) -> DataFrame:
    """One row: an approximate percentile (a value from the data) and the count.

    ``percentile_approx`` keeps a mergeable sketch per task, so it scales to
    any row count; its rank error is at most ``n / accuracy``.
    """
    return df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col), p, accuracy).cast("double").alias("cutoff"),
        F.count(F.lit(1)).cast("long").alias("customers"),
    )


def percentile_threshold(df: DataFrame, col: str, p: float = 0.75, exact: bool = False):
    """A cutoff taken from the data: the nearest-rank value if ``exact``, else a sketch's.

    Returns ``(value, n)``. The sketch merges per task and never gathers the
    values; the exact form orders them by ranges as in :func:`kth_smallest`.
    """
    if exact:
        return nearest_rank_percentile(df, col, p)
    row = approx_percentile(df, col, p).first()
    return row["cutoff"], row["customers"]
