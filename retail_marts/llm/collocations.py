"""Phrases whose words occur together more often than apart, mined by prefix-free parsing.

Texts repeat: copies, templates and common sentences hold the same word
sequences again and again. They are therefore cut wherever the next words hash to
a certain value, so that equal stretches are cut alike wherever they stand. The
chunks overlap by as many words as a phrase can reach beyond a cut. Equal chunks
form one entry of a dictionary with their frequency, and phrases are counted in
the dictionary, weighted, each one in the chunk that holds its first word.

Phrases are counted from short to long. A phrase can only be frequent if all
shorter ones inside it are, so those that a filter of fixed size rules out are
never counted. The filter lets some infrequent ones through, never the reverse,
so it changes the work and not the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.rows import slices, utf8
from retail_marts.operators.relational import materialize

#: A new chunk begins at one word in so many, and at the beginning of every piece.
PERIOD = 16
#: Bits in a filter of frequent phrases: 16 MB, at any size of the corpus.
FILTER_BITS = 1 << 27
#: Words counted together before the counts leave a task.
BATCH_WORDS = 1 << 20

#: Stands between pieces; no UTF-8 text holds this byte.
_BREAK = b"\xff"
#: A-Z to lower case, tabs to spaces, and all that ends a piece to \n.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_MIX = 0x9E3779B97F4A7C15
_BUCKET = 32768


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in the order they come, and each key's place among them."""
    places, distinct = pd.factorize(keys)
    return distinct, places


def _listed(values: pa.Array, sign: bytes) -> list[bytes]:
    """Texts without ``sign`` as a list of bytes; joining and splitting them is quicker than asking for each."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), sign)[0].as_py().split(sign)[: len(values)]


def cut_chunks(texts: list[bytes], overlap: int, period: int) -> Iterator[tuple[int, bytes, bool]]:
    """The chunks of some texts: the text's number, the chunk's words, and whether it ends a piece."""
    words, ends = [], []
    for text in texts:
        words += text.translate(_FOLD).replace(b"\n", b" \xff ").split()
        words.append(_BREAK)
        ends.append(len(words))
    numbered = pa.array(words, pa.binary()).dictionary_encode()
    distinct, codes = _listed(numbered.dictionary, b"\n"), numbered.indices.to_numpy()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[codes]
    breaks = codes == codes[ends[0] - 1]
    window, whole = hashed.copy(), ~breaks
    for ahead in range(1, overlap):  # the hash of the words that two chunks would share, all in one piece
        window[:-ahead] = window[:-ahead] * np.uint64(_MIX) + hashed[ahead:]
        whole[:-ahead] &= ~breaks[ahead:]
        whole[-ahead:] = False
    window ^= window >> np.uint64(31)
    starts = np.flatnonzero(~breaks & (np.concatenate([[True], breaks[:-1]]) | (whole & (window % np.uint64(period) == 0))))
    stops = np.flatnonzero(breaks)
    piece_end = stops[np.searchsorted(stops, starts)]
    following = np.append(starts[1:], len(words))
    last = following > piece_end
    chunk_end = np.where(last, piece_end, following + overlap)
    owner = np.searchsorted(ends, starts, side="right")
    for text, start, end, closing in zip(owner.tolist(), starts.tolist(), chunk_end.tolist(), last.tolist(), strict=True):
        yield text, b" ".join(words[start:end]), closing


def chunk_dictionary(documents: DataFrame, text: str, group: str, longest: int, period: int = PERIOD) -> DataFrame:
    """The distinct chunks of each group: ``owner``, ``chunk``, ``last`` in its piece, and ``n``, how often."""

    def run(batches):
        for batch in slices(batches):
            found = list(cut_chunks(utf8(batch.column(1)), longest - 1, period))
            if found:
                texts, chunks, last = zip(*found, strict=True)
                columns = [batch.column(0).take(pa.array(texts)), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(last)]
                yield pa.RecordBatch.from_arrays(columns, ["owner", "chunk", "last"])

    rows = documents.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("owner"), F.col(text))
    chunks = rows.mapInArrow(run, "owner string, chunk string, last boolean")
    return chunks.groupBy("owner", "chunk", "last").agg(F.count("*").alias("n"))


def _passes(filter_bits: np.ndarray, owners: pa.Array, phrases: pa.Array) -> np.ndarray:
    """Whether the filter lets each phrase through."""
    keys = _listed(pc.binary_join_element_wise(owners, phrases, b" "), _BREAK)
    place = np.fromiter(map(zlib.crc32, keys), np.int64, len(keys)) % (len(filter_bits) * 8)
    return (filter_bits[place >> 3] >> (place & 7)) & 1 == 1


def _count_batch(table: pa.Table, filters: list[np.ndarray], overlap: int) -> pa.RecordBatch:
    """Weighted counts of the phrases one word longer than the filters' last, in some distinct chunks."""
    lists = pc.split_pattern(table["chunk"].combine_chunks(), " ")
    sizes = pc.list_value_length(lists).to_numpy()
    words = lists.flatten().dictionary_encode()
    codes, vocabulary = words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.binary())
    ends = np.repeat(np.cumsum(sizes), sizes)
    place = np.arange(len(codes))
    # A phrase counts where its first word stands before the words shared with the next chunk.
    counted = place < ends - np.where(np.repeat(table["last"].to_numpy(), sizes), 0, overlap)
    owners = table["owner"].combine_chunks().cast(pa.binary()).dictionary_encode()
    owner = np.repeat(owners.indices.to_numpy().astype(np.int64), sizes)
    weight = np.repeat(table["n"].to_numpy(), sizes)

    width = len(vocabulary)
    distinct, ids = _distinct(owner * width + codes)
    named, phrases = owners.dictionary.take(pa.array(distinct // width)), vocabulary.take(pa.array(distinct % width))
    alive = np.ones(len(codes), bool)
    for length, filter_bits in enumerate(filters, 2):
        alive &= _passes(filter_bits, named, phrases)[ids]
        alive[:-1] &= alive[1:]
        alive &= place + length <= ends
        at = np.flatnonzero(alive)
        distinct, found = _distinct(ids[at] * width + codes[at + length - 1])
        before = pa.array(distinct // width)
        named = named.take(before)
        phrases = pc.binary_join_element_wise(phrases.take(before), vocabulary.take(pa.array(distinct % width)), b" ")
        ids[:] = 0
        ids[at] = found
        if not len(at):
            break
    at = np.flatnonzero(alive & counted)
    totals = np.bincount(ids[at], weight[at], minlength=len(phrases)).astype(np.int64)
    some = pa.array(np.flatnonzero(totals))
    columns = [named.take(some).cast(pa.string()), phrases.take(some).cast(pa.string()), pa.array(totals).take(some)]
    return pa.RecordBatch.from_arrays(columns, ["owner", "phrase", "n"])


def _count(filters: list[np.ndarray], overlap: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += pc.sum(pc.add(pc.count_substring(batch.column(1), " "), 1)).as_py() or 0
        if size >= BATCH_WORDS:
            yield _count_batch(pa.Table.from_batches(held), filters, overlap)
            held, size = [], 0
    if size:
        yield _count_batch(pa.Table.from_batches(held), filters, overlap)


def count_phrases(dictionary: DataFrame, filters: list[np.ndarray], longest: int) -> DataFrame:
    """``owner``, ``phrase`` and exact count ``n`` of phrases of ``len(filters) + 1`` words that the filters pass."""
    counted = dictionary.select("owner", "chunk", "last", "n").mapInArrow(
        partial(_count, filters, longest - 1), "owner string, phrase string, n long"
    )
    return counted.groupBy("owner", "phrase").agg(F.sum("n").alias("n"))


def phrase_filter(phrases: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """A bit for each hash that one of the phrases has. Its size is fixed, whatever their number."""
    place = F.crc32(F.concat_ws(" ", "owner", "phrase").cast("binary")) % size
    bits = phrases.select(F.floor(place / _BUCKET).alias("bucket"), (place % _BUCKET).alias("bit"))
    found = np.zeros((size // _BUCKET, _BUCKET // 8), np.uint8)
    for row in bits.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        found[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def _words(column: str = "phrase"):
    return F.split(column, " ")


def _inner_phrases(phrases: DataFrame) -> DataFrame:
    """The phrases of two or more words inside longer ones, with the longer one's count."""
    inner = F.expr(
        """flatten(transform(sequence(2, size(words) - 1), length ->
               transform(sequence(1, size(words) - length + 1), start -> array_join(slice(words, start, length), ' '))))"""
    )
    longer = phrases.withColumn("words", _words()).where(F.size("words") > 2)
    return longer.select("owner", F.explode(inner).alias("phrase"), F.col("n").alias("outer_n"))


def mine_collocations(
    documents: DataFrame,
    text: str = "text",
    group: str = "lang",
    longest: int = 3,
    min_count: int = 10,
    absorb_percent: int = 50,
    period: int = PERIOD,
) -> DataFrame:
    """All phrases of 2 to ``longest`` words that occur ``min_count`` times or more in their group.

    Texts are folded to lower case (A-Z), cut into pieces at ``. , ; : ! ?`` and
    line ends, and these into words at spaces and tabs. A phrase lies within one
    piece; all its occurrences count, overlapping ones too. Each phrase is cut in
    two where its parts stick together least: with ``a`` occurrences of the
    phrase, ``l`` and ``r`` of its parts, ``score`` is the least
    ``floor(1000000 a a / (l r))`` over all cuts, the earliest cut on ties.
    ``n`` is the number of words in the group. A phrase is left out if a longer
    one around it has ``absorb_percent`` per cent of its occurrences or more.

    Columns: the group's (null is ``und``), ``phrase``, ``a``, ``l``, ``r``,
    ``n``, ``score``. Null and empty texts hold no words; repeated rows count
    each; other columns are not read.
    """
    dictionary = materialize(chunk_dictionary(documents, text, group, longest, period))
    words = materialize(count_phrases(dictionary, [], longest))
    totals = words.groupBy("owner").agg(F.sum("n").alias("total"))
    levels, filters = [words.where(F.col("n") >= min_count)], []
    for _ in range(1, longest):
        filters.append(phrase_filter(levels[-1]))
        levels.append(materialize(count_phrases(dictionary, filters, longest).where(F.col("n") >= min_count)))
    phrases, parts = reduce(DataFrame.unionAll, levels[1:]), reduce(DataFrame.unionAll, levels[:-1])

    around = _inner_phrases(phrases).groupBy("owner", "phrase").agg(F.max("outer_n").alias("outer_n"))
    kept = phrases.join(around, ["owner", "phrase"], "left").where(
        F.col("outer_n").isNull() | (100 * F.col("outer_n") < absorb_percent * F.col("n"))
    )
    cuts = kept.withColumn("words", _words()).select(
        "owner", "phrase", "n", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")
    )
    cuts = cuts.select(
        "owner",
        "phrase",
        F.col("n").alias("a"),
        "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size(words) - k), ' ')").alias("rest"),
    )
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("owner", F.col("phrase").alias(side), F.col("n").alias(count)), ["owner", side])
    # Decimals of 38 digits: the products outgrow 64 bits.
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.withColumns({"aa": exact["a"] * exact["a"] * 1_000_000, "lr": exact["l"] * exact["r"]})
    scored = cuts.withColumn("score", F.expr("aa div lr"))
    best = scored.groupBy("owner", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    found = best.join(totals, "owner")
    return found.select(F.col("owner").alias(group), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def top_collocations(found: DataFrame, group: str = "lang", limit: int = 2000) -> DataFrame:
    """The ``limit`` best phrases of each group with their ``rank``: by score, occurrences, then the phrase's bytes."""
    order = Window.partitionBy(group).orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= limit)
    return ranked.select(group, "rank", "phrase", "a", "l", "r", "n", "score")
