"""Relational building blocks shared by the silver and gold layers."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Select, cast and rename: ``mapping`` is ``(source, target, type)`` triples.

    Values that do not convert become NULL instead of failing the job.
    """
    return df.select(*[F.col(src).try_cast(dtype).alias(dst) for src, dst, dtype in mapping])


def filter_valid_rows(df: DataFrame, date_col: str, qty_col: str) -> DataFrame:
    """Rows with a date and a quantity of at least 1; NULL quantity is dropped."""
    return df.where(F.col(date_col).isNotNull() & (F.col(qty_col) >= 1))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under ``order``; NULL keys group together.

    ``order`` must be a total order within a key for a repeatable result.
    Spark plans ``row_number() == 1`` with a partial group limit on every
    input split before the shuffle, so each task ships at most one row per
    key: a key with a huge group of copies reaches its reducer as one row per
    task, not as the whole group. When ``df`` is already hash-partitioned
    on the keys, the window reuses that partitioning and adds no shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


#: How many rows :func:`dealt_by_key` gives to one task.
ROWS_PER_TASK = 500_000


def dealt_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows dealt over tasks by key, with as many tasks as their number asks for.

    For aggregations whose keys hardly repeat: combining rows before a shuffle
    would only fill the memory of tasks that scan many rows. After this, later
    aggregations by these keys, or by more columns, need no further shuffle.
    The rows are counted first, so ``df`` should be cheap to scan.
    """
    return df.repartition(max(1, -(-df.count() // ROWS_PER_TASK)), *keys)


#: How many buckets :func:`key_spread` counts rows in.
KEY_BUCKETS = 10_000


def key_spread(df: DataFrame, keys: list[str]) -> tuple[int, Column | None]:
    """How many tasks the rows ask for, and a condition for rows of crowded keys, if there are any.

    A key is crowded if it holds more than a hundredth of the rows or more than
    one task should get. Rows are counted by a hash of their key, so the count
    takes the same small memory for any number of keys; a few other keys that
    share the hash of a crowded one count as crowded too.
    """
    bucket = F.pmod(F.hash(*keys), F.lit(KEY_BUCKETS))
    sizes = {r.bucket: r.size for r in df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("size")).collect()}
    rows = sum(sizes.values())
    crowded = [b for b, size in sizes.items() if size > min(rows / 100, ROWS_PER_TASK)]
    return max(1, -(-rows // ROWS_PER_TASK)), bucket.isin(crowded) if crowded else None


def dealt_by_rare_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`dealt_by_key` for rows that may have a crowded key; then they stay as they are.

    A crowded key is better combined on each task before the shuffle, as Spark
    does by itself, than gathered whole in one task.
    """
    tasks, crowded = key_spread(df, keys)
    return df.repartition(tasks, *keys) if crowded is None else df


def latest_per_rare_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """:func:`latest_per_key` for keys that hardly repeat, which sorts rows after the shuffle only.

    Sorting them before it would drop few rows and hold all rows of a scan task
    in memory. Only rows of crowded keys are still limited on every split first,
    so no task gets such a key whole. ``df`` is scanned once more, for its keys.
    """
    tasks, crowded = key_spread(df, keys)
    if crowded is None:
        return latest_per_key(df.repartition(tasks, *keys), keys, order)
    rare = latest_per_key(df.where(~crowded).repartition(tasks, *keys), keys, order)
    return rare.unionAll(latest_per_key(df.where(crowded), keys, order))


def dedup_by_key(df: DataFrame, keys: list[str], first: list[Column] | None = None) -> DataFrame:
    """One row per key: the smallest by ``first``, then by every other column.

    Each column sorts ascending with NULL last, which makes the choice
    repeatable even among near-identical rows.
    """
    first = first or []
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    return latest_per_key(df, keys, first + rest)


def fill_nulls(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL with a default per column (0 for counts, ``Unknown`` for labels)."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c) for c in df.columns]
    )


def enrich(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    cols: list[str],
    dim_key: str | None = None,
) -> DataFrame:
    """Left-join dimension attributes onto already aggregated rows.

    The dimension is expected to be unique on its key, so no row fans out.
    A NULL fact key finds no match and keeps NULL attributes. Adaptive
    execution broadcasts the dimension where its measured size allows, and
    splits skewed partitions where it does not.
    """
    dim_key = dim_key or key
    side = dim.select(F.col(dim_key).alias("_dim_key"), *cols)
    joined = facts.join(side, facts[key] == F.col("_dim_key"), "left")
    return joined.drop("_dim_key")


def sold_vs_returned(
    sold: DataFrame, returned: DataFrame, key: str, returned_col: str = "returned_units"
) -> DataFrame:
    """Attach summed returns to per-key sales; a key without returns gets 0.

    Both sides are aggregated before the join, so the join never fans out.
    Returns whose key has no sales drop out, and a NULL key never matches.
    """
    r = returned.select(F.col(key).alias("_r_key"), returned_col)
    joined = sold.join(r, sold[key] == F.col("_r_key"), "left").drop("_r_key")
    return joined.withColumn(returned_col, F.coalesce(F.col(returned_col), F.lit(0).cast("long")))


def orphan_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Distinct child key values with no parent row; a NULL key is an orphan.

    Returns one column ``key_value``.
    """
    parent_key = parent_key or child_key
    keys = child.select(F.col(child_key).alias("key_value")).distinct()
    parents = parent.select(F.col(parent_key).alias("_p"))
    return keys.join(parents, keys["key_value"] == parents["_p"], "left_anti")


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct single or composite keys."""
    return df.select(*keys).distinct()


def attach_scalar(df: DataFrame, name: str, value) -> DataFrame:
    """Put one global statistic, computed beforehand, on every row as a literal."""
    return df.withColumn(name, F.lit(value))


def persisted(df: DataFrame) -> DataFrame:
    """Keep a DataFrame that several actions reuse in memory, spilling to disk.

    Lost blocks are recomputed from lineage, so a lost executor costs time,
    not correctness.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later actions, cutting its lineage.

    The rows are written as a Parquet table in a fresh folder below the
    session's shared checkpoint folder and read back: columnar and
    compressed, so later checks read only the columns they need, and the
    copy survives the loss of the executors that computed it. Without a
    checkpoint folder it falls back to :func:`persisted`, which recomputes
    lost blocks from lineage.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        return persisted(df)
    path = f"{root.rstrip('/')}/retail_marts/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    # The schema is known: reading it back needs no footer scan.
    return spark.read.schema(df.schema).parquet(path)
