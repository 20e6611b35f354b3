"""Mix sources to target weights along a low-discrepancy schedule.

The mix is a row of slots, each taking an equal block of words from one source.
Van der Corput points spread every source evenly over the slots: slot ``t`` of
``2**m`` has the point whose binary digits are those of ``t`` in reverse, and the
cumulative weights say whose interval it falls in. The rank of a slot within its
source, by point, is the number of the source's block that it takes. Blocks are cut
from the source's documents in shuffled order, read again from the start where
the source is used more than once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a block.
BLOCK_WORDS = 4096
#: A source is read at most this many times.
MAX_PASSES = 3
#: Documents, about, whose running sizes are added up in one window.
GROUP_ROWS = 256


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: list[int], max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source`` and ``source_size``.

    Sources take the weights in turn, by code point, null last, and share the
    sum of all sizes. No target exceeds ``max_passes`` times its source; what is
    cut off goes to the others by weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # In order of limit per weight, the sources that reach their limit come first.
    weighed = weighed.withColumn("limit", max_passes * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0))
    shared = weighed.withColumn("level", left / F.sum("weight").over(rest))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    first_open = F.min(F.when(~full, F.struct(F.col("limit") / F.col("weight"), -F.col("level"))))
    level = -first_open.over(Window.partitionBy(F.lit(0)))["col2"]
    target = F.when(full, F.col("limit").cast("double")).otherwise(level * F.col("weight"))
    return shared.withColumn("target", target).select("source", "source_size", "target")


def mix(
    documents: DataFrame,
    weights: list[int],
    text: str = "text",
    source: str = "source",
    max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Say which words of every document the mix takes, and in which slots.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of the
    source), ``taken`` (words taken, repeats counted) and ``takes``, an array of
    ``slot``, ``first_word`` (from 0) and ``words``: sorted by slot, the takes of
    all documents are the mix. Each source gives its target, rounded down to a
    word. All rows and columns stay; a null text has no words, a null source is
    a source. Older columns of these names give way. Repeated rows count each. Equal input gives an equal mix.
    """
    added = ["size", "source_size", "target", "taken", "takes"]
    documents = documents.drop(*added)
    others = [c for c in documents.columns if c != text]
    spread = F.xxhash64(*others)
    groups = max(1, math.ceil(documents.count() / GROUP_ROWS))
    named = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    sized = (
        documents.withColumn("size", word_count(text))
        .withColumn("_source", named)
        .withColumn("_group", F.pmod(spread, F.lit(groups)))
    )
    parts = sized.groupBy("_source", "_group").agg(F.sum("size").alias("part"), F.first(source).alias("source"))
    totals = parts.groupBy("source").agg(F.sum("part").alias("source_size"))
    goals = targets(totals, weights, max_passes).withColumn("_words", F.floor("target"))
    slots = F.ceil(F.col("_words") / block_words)
    ahead = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    goals = goals.withColumn("_first_slot", F.coalesce(F.sum(slots).over(ahead), F.lit(0)))
    all_slots = F.sum(slots).over(Window.partitionBy(F.lit(0)))
    goals = goals.withColumn("_digits", F.greatest(F.lit(1), F.ceil(F.log2(F.greatest(all_slots, F.lit(1))))))
    goals = goals.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    running = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_source", "_group", F.coalesce(F.sum("part").over(running), F.lit(0)).alias("_start"))
    starts = starts.join(goals, "_source")

    within = Window.partitionBy("_source", "_group").orderBy(spread, *others, "size")
    placed = sized.withColumn("_end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(starts, ["_source", "_group"]).withColumn("_at", F.col("_start") + F.col("_end") - F.col("size"))

    def of_pass(number: Column) -> Column:
        """The takes of one reading of the source, a block at a time."""
        start = F.col("_at") + number * F.col("source_size")
        end = F.least(start + F.col("size"), F.col("_words"))
        blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))

        def take(block: Column) -> Column:
            low = F.greatest(start, block * block_words)
            point = F.lpad(F.bin(F.col("_first_slot") + block), F.col("_digits").cast("int"), F.lit("0"))
            return F.struct(
                F.conv(F.reverse(point), 2, 10).cast("long").alias("slot"),
                (low - start).alias("first_word"),
                (F.least(end, (block + 1) * block_words) - low).alias("words"),
            )

        return F.when(end > start, F.transform(blocks, take)).otherwise(F.array().cast(TAKES))

    takes = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), of_pass))
    words = F.aggregate("takes", F.lit(0).cast("long"), lambda total, take: total + take["words"])
    return placed.withColumn("takes", takes).withColumn("taken", words).select(*documents.columns, *added)


TAKES = "array<struct<slot:bigint,first_word:bigint,words:bigint>>"


def mixed_documents(documents: DataFrame, weights: list[int], text: str = "text", source: str = "source") -> DataFrame:
    """The mix as whole documents: each appears as often as the mix takes its first word.

    Columns stay as they are. Documents without words are not part of a mix.
    """
    starts = F.filter("takes", lambda take: take["first_word"] == 0)
    rows = documents.select(F.col(source).alias("_of"), F.struct(*documents.columns).alias("_row"))
    found = mix(rows, weights, f"_row.{text}", "_of").withColumn("_copy", F.explode(starts))
    return found.select("_row.*")
