"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are scaled to length 1, rotated at random, cut to a few dimensions and
put in order along a Hilbert curve; other rotations and shifts give other orders.
Neighbours in space are often near each other in some of them. Each order is
range-partitioned and cut into equal blocks; a query is compared with its own
block and those beside it, and the best of all orders win. The blocks that a query
meets hold a fixed share of the table, since a fixed number of rows would find
fewer and fewer true neighbours as the table grows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.operators.relational import materialize

CURVES = 32
DIMENSIONS = 8
BITS = 4
#: Share of the table that a query meets on every curve, at least.
SHARE = 0.03
#: Vectors in a block, at least and at most; a task holds one block at a time.
LEAST_ROWS = 512
MOST_ROWS = 16384


def window(n: int) -> tuple[int, int]:
    """Rows in a block, and how many blocks on each side of its own a query meets, in a table of ``n`` vectors."""
    rows = min(max(LEAST_ROWS, math.ceil(n * SHARE / 3)), MOST_ROWS)
    return rows, max(1, math.ceil((n * SHARE / rows - 1) / 2))


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of cells given by whole coordinates below ``2**bits``.

    Reflections and exchanges of axes are undone from the coarsest bit to the
    finest, then the Gray code of the interleaved bits is read as a number.
    """
    axes = list(cells.astype(np.int64).T.copy())
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            high = (axis >> bit) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn = np.where((axes[-1] >> bit) & 1 == 1, turn ^ ((1 << bit) - 1), turn)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> bit) & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of vectors of length 1 on one of the curves, each with its own rotation and shift."""
    random = np.random.default_rng([curve, vectors.shape[1]])
    n = min(DIMENSIONS, vectors.shape[1])
    turned = vectors @ np.linalg.qr(random.standard_normal((vectors.shape[1],) * 2))[0][:, :n]
    # Coordinates of random directions have a deviation of 1 / sqrt(dimensions); the grid spans six of them.
    place = turned * np.sqrt(vectors.shape[1]) / 6 + 0.5 + (random.random(n) - 0.5) / 4
    return hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1))


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, however large or small they are."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _orders(batches):
    for batch in batches:
        frame = batch.to_pandas()
        for _, same in frame.groupby(frame["embedding"].map(len)):
            vectors = unit_length(np.array(same["embedding"].tolist(), np.float64))
            for curve in range(CURVES):
                table = pa.table({"class_id": same["class_id"].to_numpy(), "key": curve_keys(vectors, curve)})
                table = table.add_column(0, "curve", pa.array(np.full(len(same), curve, np.int32)))
                yield from table.to_batches()


def _compare(k: int):
    def best(block: pd.DataFrame) -> pd.DataFrame:
        """The nearest vectors of one block for each query that meets it."""
        found = [pd.DataFrame({"query_class": np.zeros(0, np.int64), "class_id": np.zeros(0, np.int64)})]
        for _, same in block.groupby(block["embedding"].map(len)):
            ids, asks = same["class_id"].to_numpy(), same["asks"].to_numpy(bool)
            unit = unit_length(np.array(same["embedding"].tolist(), np.float64))
            others, choices = unit[~asks], ids[~asks]
            if not len(others):
                continue
            rank = min(k + 1, len(others))
            for start in range(0, int(asks.sum()), 256):
                rows = np.flatnonzero(asks)[start : start + 256]
                near = unit[rows] @ others.T
                least = np.partition(near, -rank, axis=1)[:, -rank]
                at, which = np.nonzero(near >= least[:, None] - 1e-12)
                found.append(pd.DataFrame({"query_class": ids[rows][at], "class_id": choices[which]}))
        return pd.concat(found)

    return best


def nearest(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by cosine: query_id, rank, vec_id, score.

    Takes ``vec_id`` and ``embedding``; ``is_query`` is an SQL condition on
    vec_id. Every other row is a candidate, nearest first, ties to the smaller
    vec_id. Vectors that are null, empty, zero or hold a null or non-finite
    component take no part, nor do rows without vec_id. A repeated vec_id
    counts once, with its least vector. Vectors of another length are no candidates.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound &= F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & sound)
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    # Equal vectors stand on the curves once; of each only the least ids can be among the nearest.
    classed = materialize(rows.withColumn("class_id", F.xxhash64("embedding")))
    queries = classed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("class_id").alias("query_class"))
    asking = queries.select(F.col("query_class").alias("class_id")).distinct().withColumn("asks", F.lit(True))
    classes = classed.groupBy("class_id").agg(F.min("embedding").alias("embedding")).join(asking, "class_id", "left")
    classes = materialize(classes.withColumn("asks", F.coalesce("asks", F.lit(False))))
    block_rows, reach = window(classes.count())

    keyed = classes.select("class_id", "embedding").mapInArrow(_orders, "curve int, class_id long, key long")
    ordered = keyed.repartitionByRange("curve", "key", "class_id").sortWithinPartitions("curve", "key", "class_id")
    ordered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    sizes = ordered.groupBy(part).agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = ordered.withColumn("part", part).join(F.broadcast(sizes), "part")  # a row per partition
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    blocks = ranked.select("class_id", F.floor(rank / block_rows).alias("block")).join(classes, "class_id")
    beside = F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach)).alias("block")
    meeting = blocks.where("asks").select("class_id", "embedding", "asks", beside)
    met = blocks.select("class_id", "embedding", F.lit(False).alias("asks"), "block").union(meeting)
    schema = "query_class long, class_id long"
    found = met.groupBy("block").applyInPandas(_compare(k), schema).distinct()

    exact = lambda column: F.transform(column, lambda x: x.cast("double"))
    first = Window.partitionBy("class_id").orderBy("vec_id")
    members = classed.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    members = members.select("class_id", "vec_id", exact("embedding").alias("vector"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    asked = queries.join(classed.select(F.col("vec_id").alias("query_id"), exact("embedding").alias("own")), "query_id")
    pairs = asked.join(found, "query_class").join(members, "class_id").where("query_id <> vec_id")
    scored = pairs.select(
        "query_id",
        "vec_id",
        (dot("own", "vector") / F.sqrt(dot("own", "own")) / F.sqrt(dot("vector", "vector"))).alias("score"),
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranks = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranks.select("query_id", "rank", "vec_id", "score")
