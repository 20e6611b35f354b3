"""Documents as blocks of token codes, and lookups of their distinct tokens.

Facts about a token (its id sequence, its count in the corpus) are worked out
once for the whole corpus. Sending every token there and back would move many
times the text, so documents are first packed into blocks of a few MB: each
block lists its distinct tokens once and its documents as codes into that list.
Only the distinct tokens of a block, dealt into shards by hash, travel to where
they are looked up; the answers come back in the same order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from retail_marts.llm.rows import slices, utf8

#: Text in a block. A longer document makes a block of its own.
BLOCK_BYTES = 4 << 20

BLOCK_SCHEMA = "block long, digest long, documents binary, tokens binary"


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    """A table as compressed bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    """The table that :func:`pack` was given."""
    return pa.ipc.open_stream(data).read_all()


def hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each token, alike on all machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def n_shards(spark: SparkSession) -> int:
    """As many shards as shuffle partitions, the setting that follows the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_shards(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts hashed keys shard by shard, and where each shard begins in it."""
    shard = (keys >> np.uint64(20)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))


def pack_tokens(tokens: list[bytes]) -> bytes:
    """The distinct tokens of a block as compressed bytes."""
    return pack(pa.table({"token": pa.array(tokens, pa.large_binary())}))


def text_blocks(
    documents: DataFrame,
    text: str,
    split: Callable[[bytes], list[bytes] | list[str]],
    describe: Callable[[list[bytes]], bytes] = pack_tokens,
    tokens_only: bool = False,
) -> DataFrame:
    """Pack documents into blocks.

    ``split`` cuts a whole text into tokens. In each block ``documents`` holds
    the other columns and a list of ``_codes`` per document, ``tokens`` what
    ``describe`` makes of the distinct tokens that the codes count off, and
    ``digest`` a hash of these. Blocks are cut as the rows come: write them to a
    table before reading them twice, or compare digests. With ``tokens_only``
    the same blocks come without their documents.
    """
    kept = [name for name in documents.columns if name != text]
    arrow = to_arrow_schema(documents.select(*kept).schema)

    def run(batches):
        base, made = TaskContext.get().partitionId() << 33, 0
        rows, codes, index, size = [], [], {}, 0

        def block():
            tokens = [t if isinstance(t, bytes) else t.encode() for t in index]
            digest = xxhash.xxh3_64_intdigest(b"\0".join(tokens)) - (1 << 63)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([base + made], pa.int64()),
                    pa.array([digest], pa.int64()),
                    pa.array([None if tokens_only else pack(coded())], pa.binary()),
                    pa.array([describe(tokens)], pa.binary()),
                ],
                ["block", "digest", "documents", "tokens"],
            )

        def coded():
            offsets = np.cumsum([0, *map(len, codes)])
            flat = np.concatenate(codes) if codes else np.zeros(0, np.int32)
            lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(flat, pa.int32()))
            return pa.Table.from_batches(rows, arrow).combine_chunks().append_column("_codes", lists)

        for batch in slices(batches):
            start = 0
            for i, value in enumerate(utf8(batch.column(len(kept)))):
                found = split(value)
                if tokens_only:
                    index.update(dict.fromkeys(found))
                else:
                    codes.append(np.fromiter((index.setdefault(t, len(index)) for t in found), np.int32, len(found)))
                size += len(value)
                if size >= BLOCK_BYTES or i == batch.num_rows - 1:
                    part = batch.slice(start, i + 1 - start)
                    cells = [part.column(k).cast(arrow.field(k).type) for k in range(len(kept))]
                    rows.append(pa.RecordBatch.from_arrays(cells, schema=arrow))
                    start = i + 1
                if size >= BLOCK_BYTES:
                    yield block()
                    made, rows, codes, index, size = made + 1, [], [], {}, 0
        if rows:
            yield block()

    return documents.select(*kept, text).mapInArrow(run, BLOCK_SCHEMA)
