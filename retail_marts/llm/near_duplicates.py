"""Near-duplicate groups by circulant MinHash, banding and exact Jaccard checks.

Two random permutations of the hash space make every signature coordinate: the
first scatters the shingles, the second gives coordinate k after all of them are
shifted by k. Texts that agree on a whole band of coordinates meet in a bucket.
A bucket never lists its pairs: each member is compared with a few hubs of the
bucket, one of them its most central text, and links are confirmed on whole
shingle sets. Linked texts form groups through connected components. Where a
bucket is left with texts of several groups, their rarest shingles find every
pair that the hubs did not join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.rows import slices, utf8
from retail_marts.operators.relational import materialize

SHINGLE_WORDS = 5
BANDS = 24
BAND_ROWS = 5
#: Hubs picked at random per bucket, besides its most central text.
RANDOM_HUBS = 2

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix64(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles.

    A shingle is five words in lower case (A-Z only); a shorter text is one
    shingle, and one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    index: dict[bytes, int] = {}
    codes = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    known = _word_hashes(list(index))[codes]
    length = min(SHINGLE_WORDS, len(words))
    rolling = np.full(len(words) - length + 1, np.uint64(length))
    for k in range(length):
        rolling = _mix64(rolling * _BASE + known[k : len(words) - length + 1 + k])
    return np.unique(rolling)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def signature(hashed: np.ndarray, coordinates: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Circulant MinHash: the least value of each shifted permutation over a set of hashes."""
    scattered = _mix64(hashed + np.uint64(0x632BE59BD9B4E019)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, np.uint32(0xFFFFFFFF))
    for start in range(0, len(scattered), 1024):
        x = scattered[None, start : start + 1024] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def bands(least: np.ndarray) -> np.ndarray:
    """One bucket key per band of a signature."""
    rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = _mix64(keys * _BASE + rows[:, k])
    return keys.view(np.int64)


def _set_id(hashed: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(hashed.tobytes()) - (1 << 63) if len(hashed) else None


def _sketch(batches):
    for batch in slices(batches):
        found = []
        for text in utf8(batch.column("text")):
            hashed = shingles(text)
            found.append((len(hashed), _set_id(hashed), bands(signature(hashed)) if len(hashed) else None))
        size, name, keys = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(size, pa.int64()),
                pa.array(name, pa.int64()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            ["doc_id", "text_key", "n_shingles", "set_id", "buckets"],
        )


def _sets(batches):
    for batch in slices(batches):
        hashed = [shingles(text) for text in utf8(batch.column("text"))]
        same = [_set_id(h) == s for h, s in zip(hashed, batch.column("set_id").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("set_id").filter(pa.array(same)),
                pa.array([h.view(np.int64) for h, s in zip(hashed, same, strict=True) if s], pa.list_(pa.int64())),
            ],
            ["set_id", "hashes"],
        )


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """``set_id`` and ``bucket`` where a bucket holds several shingle sets, with its size and random hubs."""
    members = sketches.select("set_id", F.explode("buckets").alias("bucket")).distinct()
    random = [
        F.min(F.struct(F.xxhash64("set_id", "bucket", F.lit(k)), "set_id"))["set_id"].alias(f"hub{k}")
        for k in range(RANDOM_HUBS)
    ]
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), *random).where("n > 1")
    return materialize(members.join(shared, "bucket"))


def candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of different shingle sets to compare: bucket members with the bucket's hubs.

    There are at most ``1 + RANDOM_HUBS`` pairs per text and band, however large a bucket is.
    """
    central = shared.groupBy("set_id").agg(F.sum("n").alias("central"))
    best = (
        shared.select("set_id", "bucket")
        .join(central, "set_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("central", "set_id"))["set_id"].alias("hub"))
    )
    hubs = [f"hub{k}" for k in range(RANDOM_HUBS)]
    with_random = shared.select("set_id", F.explode(F.array(*hubs)).alias("hub"))
    with_best = shared.select("set_id", "bucket").join(best, "bucket").select("set_id", "hub")
    return (
        with_random.union(with_best)
        .where("set_id <> hub")
        .select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it reaches, for every node of the links ``a``, ``b``.

    Each round gives every node the least root among its neighbours, then the root of that root, so
    that long chains shorten by half. Nothing but the number of changes reaches the driver.
    """
    both = materialize(
        links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        .select("col.*")
        .distinct()
    )
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")))
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node"))
        low = near.agg(F.min("root").alias("low"))
        step = roots.join(low, "node").select("node", "root", F.least("root", "low").alias("low"))
        jump = roots.select(F.col("node").alias("low"), F.col("root").alias("next"))
        moved = materialize(step.join(jump, "low").select("node", "root", F.least("low", "next").alias("new")))
        roots = moved.select("node", F.col("new").alias("root"))
        if moved.where("new <> root").isEmpty():
            return roots


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets have a Jaccard similarity of ``percent`` or more."""
    left = sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    found = pairs.join(left, "a").join(right, "b")
    found = found.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
    return materialize(found.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b"))


def between_groups(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose ends have different roots, with these as ``root_a`` and ``root_b``."""
    placed = pairs.join(roots.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
    placed = placed.join(roots.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
    return placed.where("root_a <> root_b")


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` once groups with a link between them are one; ``roots`` names every node."""
    ends = between_groups(links, roots).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    tops = components(ends).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return materialize(roots.join(tops, "root", "left").select("node", F.coalesce("top", "root").alias("root")))


def grouped(pairs: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``roots`` after all links among the pairs have joined their groups.

    A group needs few of its links to hold together. So each set is first compared with one other, the
    one of most pairs, and then only pairs that still lie between two groups are.
    """
    ends = pairs.select("a", "b").union(pairs.select("b", "a")).toDF("set_id", "other")
    weight = ends.groupBy(F.col("set_id").alias("other")).agg(F.count("*").alias("n"))
    most = ends.join(weight, "other").groupBy("set_id").agg(F.max(F.struct("n", "other"))["other"].alias("other"))
    first = most.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()
    roots = merged(roots, confirmed(first, sets, percent))
    rest = materialize(between_groups(pairs, roots).select("a", "b"))
    return merged(roots, confirmed(rest, sets, percent))


def unjoined(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """``set_id`` and ``root`` of the shingle sets that share a bucket with a set of another group."""
    root = F.coalesce("root", "set_id").alias("root")
    placed = shared.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "bucket", root)
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return placed.join(mixed, "bucket", "left_semi").select("set_id", "root").distinct()


def rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a < b`` of different groups that can be similar, from ``set_id``, ``root`` and ``hashes``.

    With shingles in order of rarity, two sets of such a similarity share one outside the most common
    ``percent`` of each. Texts that only have common passages alike share none, and make no pair.
    """
    each = sets.select("set_id", F.explode("hashes").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("n"), F.desc("shingle")))
    placed = each.join(common, "shingle").select("set_id", "shingle", place.alias("place"))
    sized = sets.select("set_id", "root", F.size("hashes").alias("size"))
    rare = materialize(placed.join(sized, "set_id").where(100 * F.col("place") >= percent * F.col("size")))
    # Members of a shingle's largest group are only compared with those outside it.
    groups = rare.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle")
    main = groups.agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    met = rare.join(main.select("shingle", "main"), "shingle")
    one, other = met.where("root <> main").alias("one"), met.alias("other")
    least, most = F.least("one.size", "other.size"), F.greatest("one.size", "other.size")
    alike = (F.col("one.root") != F.col("other.root")) & (100 * least >= percent * most)
    # At the rarest shingle that two sets share, neither may have fewer left than they must have in common.
    left, sizes = F.least("one.place", "other.place"), F.col("one.size") + F.col("other.size")
    alike &= (100 + percent) * left >= percent * sizes
    a, b = F.least("one.set_id", "other.set_id"), F.greatest("one.set_id", "other.set_id")
    pairs = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & alike)
    return pairs.select(a.alias("a"), b.alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; returns per row ``doc_id``, ``text_key`` (a
    hash of the text), ``n_shingles``, ``component_id`` (the least doc_id of
    its group), ``group_key`` (equal within a group; null for a text without
    words, which is linked with nothing) and ``kept`` (doc_id is the group's
    least). Rows with equal texts, repeated rows included, share a group. A
    row without doc_id can be in a group and is kept only if no row of it has one.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = "doc_id long, text_key long, n_shingles long, set_id long, buckets array<long>"
    sketches = materialize(texts.mapInArrow(_sketch, schema))
    worded = sketches.where("set_id IS NOT NULL")

    shared = shared_buckets(worded.select("set_id", "buckets"))
    pairs = materialize(candidates(shared))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sources = worded.groupBy("set_id").agg(F.min(F.struct("text_key", "doc_id")).alias("of")).join(wanted, "set_id")
    one_row = [texts["text_key"] == sources["of.text_key"], texts["doc_id"].eqNullSafe(sources["of.doc_id"])]
    found = texts.join(sources, one_row).select("set_id", "text")
    sets = materialize(found.mapInArrow(_sets, "set_id long, hashes array<long>").dropDuplicates(["set_id"]))
    alone = sets.select(F.col("set_id").alias("node"), F.col("set_id").alias("root"))
    roots = grouped(pairs, sets, alone, percent)
    more = materialize(rare_pairs(materialize(sets.join(unjoined(shared, roots), "set_id")), percent))
    if not more.isEmpty():
        roots = grouped(more, sets, roots, percent)

    classes = worded.groupBy("set_id").agg(F.min("doc_id").alias("least"))
    classes = classes.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    classes = classes.select("set_id", "least", F.coalesce("root", "set_id").alias("group_key"))
    groups = classes.groupBy("group_key").agg(F.min("least").alias("component_id"))
    named = classes.select("set_id", "group_key").join(groups, "group_key")
    joined = sketches.drop("buckets").join(named, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select(
        "doc_id",
        "text_key",
        "n_shingles",
        component.alias("component_id"),
        "group_key",
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without near copies: exactly one row of each group stays, all columns unchanged.

    Texts without words are in no group, so all of them stay.
    """
    found = near_duplicates(documents, percent)
    whole = documents.withColumn("_text_key", F.xxhash64("text"))
    first = found.where("group_key IS NOT NULL AND kept").groupBy("group_key").agg(
        F.min(F.struct("text_key", "doc_id")).alias("of")
    )
    chosen = first.select(F.col("of.text_key").alias("text_key"), F.col("of.doc_id").alias("chosen"))
    same = [whole["_text_key"] == chosen["text_key"], whole["doc_id"].eqNullSafe(chosen["chosen"])]
    one = Window.partitionBy("_text_key", "doc_id").orderBy(F.lit(0))
    rest = whole.join(chosen, same, "left_semi").withColumn("_copy", F.row_number().over(one)).where("_copy = 1")
    worded = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return rest.select(*documents.columns).union(documents.where(~worded))
