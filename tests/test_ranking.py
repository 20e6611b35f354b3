"""The distributed rank and order statistics equal their single-task definitions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retail_marts.operators.ranking import (
    dense_rank_desc,
    interpolated_percentile,
    kth_smallest,
    nearest_rank_percentile,
)


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        r = rng.random()
        v = None if r < 0.05 else (42.0 if r < 0.35 else round(rng.uniform(-50, 500), 1))
        rows.append((i, v))
    return spark.createDataFrame(rows, "id long, v double")


@pytest.mark.parametrize("per_range", [10**9, 50, 5])
def test_dense_rank_matches_plain_window(values, per_range):
    plain = values.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    want = {r.id: r.r for r in plain.collect()}
    got_df = dense_rank_desc(values, "v", "r", values_per_range=per_range)
    got = {r.id: r.r for r in got_df.collect()}
    assert got == want


@pytest.mark.parametrize("per_range", [10**9, 50, 5])
def test_kth_and_percentiles_match_sorting(values, per_range):
    xs = sorted(r.v for r in values.collect() if r.v is not None)
    kw = dict(values_per_range=per_range)
    ks = [1, 2, len(xs) // 3, len(xs) - 1, len(xs)]
    assert kth_smallest(values, "v", ks, **kw) == [xs[k - 1] for k in ks]
    for p in (0.0, 0.1, 0.5, 0.75, 0.9, 1.0):
        rank = max(1, math.ceil(p * len(xs) - 1e-9))
        assert nearest_rank_percentile(values, "v", p, **kw) == (xs[rank - 1], len(xs))
        h = p * (len(xs) - 1)
        lo, hi = math.floor(h), math.ceil(h)
        want = xs[lo] + (h - lo) * (xs[hi] - xs[lo])
        got, n = interpolated_percentile(values, "v", p, **kw)
        assert n == len(xs) and got == pytest.approx(want, abs=1e-9)


def test_empty_column(spark):
    empty = spark.createDataFrame([(1, None)], "id long, v double")
    assert nearest_rank_percentile(empty, "v") == (None, 0)
    assert interpolated_percentile(empty, "v") == (None, 0)
    assert [r.r for r in dense_rank_desc(empty, "v", "r").collect()] == [1]


def test_rank_with_nan_on_the_range_path(spark):
    rows = [(i, float("nan") if i % 7 == 0 else float(i % 50)) for i in range(400)] + [(1000, None)]
    df = spark.createDataFrame(rows, "id long, v double")
    plain = df.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    want = {r.id: r.r for r in plain.collect()}
    got = {r.id: r.r for r in dense_rank_desc(df, "v", "r", values_per_range=7).collect()}
    assert got == want


def test_percentile_threshold_both_ways(values):
    from retail_marts.operators.ranking import percentile_threshold

    exact = percentile_threshold(values, "v", 0.75, exact=True)
    approx = percentile_threshold(values, "v", 0.75)
    assert exact[1] == approx[1]
    xs = sorted(r.v for r in values.collect() if r.v is not None)
    assert exact[0] == xs[math.ceil(0.75 * len(xs)) - 1]
    positions = [i + 1 for i, x in enumerate(xs) if x == approx[0]]
    assert any(abs(p - math.ceil(0.75 * len(xs))) <= len(xs) / 10_000 for p in positions)
