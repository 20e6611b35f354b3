"""Byte-level BPE: encode each distinct word of the corpus once, and decode ids.

A rank file gives every token's bytes and id. Texts are cut into words by a
fixed pattern; words are encoded apart, so equal words have equal ids anywhere.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from retail_marts.llm.blocks import hashes, in_shards, n_shards, pack, text_blocks, unpack
from retail_marts.llm.rows import slices

#: Contractions, letters, numbers and other signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to ids, from a rank file; by default the one in the folder ``TOKENIZER_DIR``.

    The file is read where the job starts. Its table has a fixed size, some 50,000 short entries.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Replace the text column by ``ids``, the token ids of the whole text.

    Documents are packed into blocks, whose distinct words are shuffled by hash
    so that each distinct word is encoded once; the ids join their block again
    and documents are put together by position. The documents are read twice and
    must come in the same order, as from files; if not, this raises. A null text counts as empty and
    has no ids. Repeated rows and all other columns are kept; an older ``ids`` gives way.
    """
    spark = documents.sparkSession
    shards = n_shards(spark)
    pattern = regex.compile(SPLIT_PATTERN)
    kept = documents.select(*[c for c in documents.columns if c not in (text, "ids")]).schema
    out = StructType([*kept.fields, StructField("ids", ArrayType(IntegerType()))])
    arrow = to_arrow_schema(out)

    def split(value: bytes) -> list[str]:
        return pattern.findall(value.decode("utf-8", "replace"))

    def deal(batches):
        """The distinct words of each block, shard by shard."""
        for batch in batches:
            for row in batch.to_pylist():
                words = unpack(row["tokens"])["token"].combine_chunks()
                order, starts = in_shards(hashes(words.to_pylist()), shards)
                words = words.take(pa.array(order))
                pieces = [
                    (s, row["block"], row["digest"], pack(pa.table({"token": words[starts[s] : starts[s + 1]]})))
                    for s in range(shards)
                    if starts[s] < starts[s + 1]
                ]
                if pieces:
                    columns = zip(*pieces, strict=True)
                    types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                        ["shard", "block", "digest", "words"],
                    )

    def encode(shard: pa.Table) -> pa.Table:
        """Encode each distinct word of one shard once, for every block that has it."""
        encoding = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        pieces = [unpack(piece)["token"].combine_chunks() for piece in shard["words"].to_pylist()]
        distinct = pc.dictionary_encode(pa.concat_arrays(pieces))
        ids = pa.array([encoding.encode_ordinary(w.decode()) for w in distinct.dictionary.to_pylist()], pa.list_(pa.int32()))
        each = ids.take(distinct.indices)
        ends = np.cumsum([0, *map(len, pieces)])
        answers = [pack(pa.table({"ids": each[a:b]})) for a, b in zip(ends, ends[1:], strict=False)]
        return shard.select(["shard", "block", "digest"]).append_column("ids", pa.array(answers, pa.binary()))

    def places(words: list[bytes]) -> bytes:
        """Where each word's ids stand once the answers of all shards are put in a row."""
        order, _ = in_shards(hashes(words), shards)
        place = np.empty(len(words), np.int32)
        place[order] = np.arange(len(words), dtype=np.int32)
        return pack(pa.table({"place": place}))

    def assemble(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        """The documents of one block, each code replaced by its word's ids."""
        if not blocks.num_rows:
            raise ValueError("the documents came in another order when read again; write them to a table first")
        table, place = unpack(blocks["documents"][0].as_py()), unpack(blocks["tokens"][0].as_py())["place"].to_numpy()
        by_shard = answers.sort_by("shard")["ids"].to_pylist()
        codes = table["_codes"].combine_chunks()
        offsets = codes.offsets.to_numpy()
        if len(place):
            ids = pa.concat_arrays([unpack(a)["ids"].combine_chunks() for a in by_shard])
            text_ids = ids.take(pa.array(place[codes.flatten().to_numpy()]))
            flat = text_ids.flatten()
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(text_ids).to_numpy(zero_copy_only=False))])
        else:
            flat, ends = pa.array([], pa.int32()), np.zeros(1, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(ends[offsets].astype(np.int32)), flat)
        columns = [table[i].combine_chunks() for i in range(len(kept))]
        return pa.Table.from_arrays([*columns, lists.cast(arrow.field("ids").type)], schema=arrow)

    # The texts are read twice, which takes less room than keeping the blocks.
    words = text_blocks(documents.drop("ids"), text, split, tokens_only=True).select("block", "digest", "tokens")
    dealt = words.mapInArrow(deal, "shard int, block long, digest long, words binary")
    encoded = dealt.groupBy("shard").applyInArrow(encode, "shard int, block long, digest long, ids binary")
    blocks = text_blocks(documents.drop("ids"), text, split, places)
    return blocks.groupBy("block", "digest").cogroup(encoded.groupBy("block", "digest")).applyInArrow(assemble, out)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, by joining the table of token bytes.

    The table has a fixed size, so every task holds it whole. Null ids give null; an id that the
    table lacks is an error.
    """
    encoded = encoded.drop("decoded")
    by_id = {rank: token for token, rank in ranks.items()}
    table = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())
    out = StructType([*encoded.schema.fields]).add("decoded", "binary")
    arrow = to_arrow_schema(out)
    at = encoded.columns.index(ids)

    def run(batches):
        for batch in slices(batches):
            lists = batch.column(at)
            pieces = table.take(lists.flatten())
            if pieces.null_count:
                raise ValueError("ids without a token")
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), b"")
            found = pc.if_else(lists.is_null(), pa.scalar(None, pa.binary()), joined)
            columns = [c.cast(arrow.field(i).type) for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, found], schema=arrow)

    return encoded.mapInArrow(run, out)
