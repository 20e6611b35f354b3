"""Score texts with a word language model kept as a weighted backoff automaton.

States are the last word read. A state has an arc for each word that followed it
in the training texts; a failure arc leads from it to the root, which has an arc
for every word. Weights are log10 probabilities smoothed by a Dirichlet prior:

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | v) = (c(v, w) + STRENGTH * P(w)) / (c(v) + STRENGTH)

for counts c, N training tokens and V distinct ones. A text is read once from
left to right, carrying the state and adding up weights.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from retail_marts.llm.blocks import hashes, in_shards, n_shards, pack, text_blocks, unpack
from retail_marts.operators.relational import materialize

#: How many observations the word frequencies are worth as a prior of what follows a word.
STRENGTH = 500.0
#: The token after the last word. No word holds a space.
END = b" "

#: What every document gets.
MEASURES = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}

_BASE = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case, then one end."""
    return [*text.lower().split(), END]


def grams(table: pa.Table, words: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """The distinct words and word pairs of one block: their hashes, training counts, and the pairs' codes."""
    codes = table["_codes"].combine_chunks()
    flat, ends = codes.flatten().to_numpy().astype(np.int64), codes.offsets.to_numpy()
    train = np.repeat(~table["held_out"].to_numpy(), np.diff(ends))
    within = np.ones(len(flat), bool)
    within[ends[1:] - 1] = False  # an end is followed by another document
    first = np.flatnonzero(within)
    pairs, which = np.unique(flat[first] * len(words) + flat[first + 1], return_inverse=True)
    hashed = hashes(words)
    joint = hashed[pairs // len(words)] * _BASE + hashed[pairs % len(words)]
    joint ^= joint >> np.uint64(29)
    counts = np.bincount(flat[train], minlength=len(words)), np.bincount(which[train[first]], minlength=len(pairs))
    return [hashed, joint], [c.astype(np.uint32) for c in counts], [np.arange(len(words)), pairs]


def _deal(shards, batches):
    """The hashed words and pairs of each block with their training counts, shard by shard."""
    for batch in batches:
        for row in batch.to_pylist():
            words = unpack(row["tokens"])["token"].to_pylist()
            keys, counts, _ = grams(unpack(row["documents"]), words)
            for length, (key, count) in enumerate(zip(keys, counts, strict=True), 1):
                order, starts = in_shards(key, shards)
                key, count = key[order], count[order]
                pieces = [
                    (length, s, row["block"], pack(pa.table({"key": key[a:b], "count": count[a:b]})))
                    for s, (a, b) in enumerate(zip(starts, starts[1:], strict=False))
                    if a < b
                ]
                types = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), types, strict=True)],
                    ["length", "shard", "block", "grams"],
                )


def _count(shard: pa.Table) -> pa.Table:
    """Corpus counts of one shard's grams, answered to each block in its own order."""
    pieces = [unpack(piece) for piece in shard["grams"].to_pylist()]
    keys = np.concatenate([p["key"].to_numpy() for p in pieces])
    _, which = np.unique(keys, return_inverse=True)
    totals = np.bincount(which, np.concatenate([p["count"].to_numpy() for p in pieces])).astype(np.int64)
    ends = np.cumsum([0, *(p.num_rows for p in pieces)])
    answers = [pack(pa.table({"count": totals[which[a:b]]})) for a, b in zip(ends, ends[1:], strict=False)]
    only_first = lambda x: pa.array([int(x), *[0] * (len(pieces) - 1)], pa.int64())
    return pa.table(
        {
            "length": shard["length"],
            "shard": shard["shard"],
            "block": shard["block"],
            "counts": pa.array(answers, pa.binary()),
            "seen": only_first((totals > 0).sum()),
            "total": only_first(totals.sum()),
        }
    )


def traverse(codes: list[int], arcs: dict[int, float], failure: list[float], root: list[float]) -> float:
    """Read one text through the automaton: the log10 probability of its tokens.

    ``arcs`` has the weights by state and word, ``failure`` what leaving a state for the root costs.
    """
    width, state, total = len(root), None, 0.0
    for code in codes:
        if state is None:
            total += root[code]
        else:
            weight = arcs.get(state * width + code)
            total += failure[state] + root[code] if weight is None else weight
        state = code
    return total


def _score(shards, train_tokens, distinct, strength, arrow, blocks, answers):
    """Score the documents of one block through the part of the automaton that its words can reach."""
    table, words = unpack(blocks["documents"][0].as_py()), unpack(blocks["tokens"][0].as_py())["token"].to_pylist()
    keys, _, codes = grams(table, words)
    counts = []
    answers = answers.sort_by([("length", "ascending"), ("shard", "ascending")])
    for length, key in enumerate(keys, 1):
        own = answers.filter(pa.compute.equal(answers["length"], length))["counts"].to_pylist()
        order, _ = in_shards(key, shards)
        found = np.zeros(len(key), np.int64)
        if own:
            found[order] = np.concatenate([unpack(a)["count"].to_numpy() for a in own])
        counts.append(found)
    single, joint = counts
    chance = (single + 1) / (train_tokens + distinct + 1)
    root = np.log10(chance)
    failure = np.log10(strength / (single + strength)).tolist()
    pairs = codes[1][joint > 0]
    state, word = pairs // len(words), pairs % len(words)
    weights = np.log10((joint[joint > 0] + strength * chance[word]) / (single[state] + strength))
    arcs, weight_list = dict(zip(pairs.tolist(), weights.tolist(), strict=True)), root.tolist()
    found = []
    for scalar in table["_codes"]:
        text = scalar.values.to_numpy()
        found.append(
            (
                len(text),
                int((single[text] > 0).sum()),
                train_tokens,
                math.fsum(root[text]),
                traverse(text.tolist(), arcs, failure, weight_list),
            )
        )
    kept = [table[i].combine_chunks() for i in range(len(arrow) - len(MEASURES))]
    derived = [pa.array(c, arrow.field(len(kept) + i).type) for i, c in enumerate(zip(*found, strict=True))]
    return pa.Table.from_arrays([*kept, *derived], schema=arrow)


def score_documents(
    documents: DataFrame, held_out: str = "held_out", text: str = "text", strength: float = STRENGTH
) -> DataFrame:
    """Score every whole text by a model learned from the rows that are not held out.

    The text column gives way to ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word frequencies alone) and
    ``score``. A null or empty text is a single end token; a null in
    ``held_out`` counts as false. With nothing to learn from, every token has
    probability 1. Repeated rows are each counted and scored, and other columns
    pass through unless they have the name of a new one. Counts cover the whole corpus; each block of documents gets
    only the states and arcs that its own words can reach.
    """
    shards = n_shards(documents.sparkSession)
    ready = documents.drop(*MEASURES).withColumn("held_out", F.coalesce(F.col(held_out), F.lit(False)))
    blocks = materialize(text_blocks(ready, text, tokens))
    dealt = blocks.mapInArrow(partial(_deal, shards), "length int, shard int, block long, grams binary")
    schema = "length int, shard int, block long, counts binary, seen long, total long"
    counted = materialize(dealt.groupBy("length", "shard").applyInArrow(_count, schema))
    size = counted.where("length = 1").agg(F.sum("seen"), F.sum("total")).first()
    out = ready.drop(text).schema
    for name, kind in MEASURES.items():
        out = out.add(name, kind)
    score = partial(_score, shards, size[1] or 0, size[0] or 0, strength, to_arrow_schema(out))
    own = counted.select("length", "shard", "block", "counts")
    return blocks.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(lambda b, a: score(b, a), out)
