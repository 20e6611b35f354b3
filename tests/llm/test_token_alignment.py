"""Token alignment against whole texts encoded by both libraries; all texts are made up for the tests."""

from __future__ import annotations

import collections
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_marts.llm import token_alignment as T

ODD = [None, "", " ", "  ", "a", " a", "a ", "\n", "x\n y", "a  b   c", "it's  '' 's", "tab\tand\x1c \x1cmore", "漢字 かな", "🙂 é é"]
ODD += ["low ▁ line", "a▁ b", "<|endoftext|> <s> </s> <0x41> <unk>", "  nbsp   wide", "nul \x00 byte", "1234567 89,0.1!? (a)[b]"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    letters = "abcdefghijklmnoprstuvwé.,'-\n 漢1"
    words = ["".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(300)]
    base = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    return [*base, *base[:9], " ".join(draw.choices(words, k=3000)), "y" * 900, *ODD, *ODD]


def encoded(text, byte_level, pieces):
    """Ids and byte ends of both tokenizers for one whole text, or None."""
    if not text:
        return None
    letters = T._byte_letters()
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    bytes_a = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    ends = []
    for parts in (bytes_a, bytes_b):
        total, own = 0, []
        for part in parts:
            total += len(part)
            own.append(total)
        ends.append(own)
    return a, b, *ends


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, T.BYTE_FILE))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, T.PIECE_FILE))
    found, counts = [], collections.Counter()
    for text in texts:
        tokens = encoded(text, byte_level, pieces)
        if tokens is None:
            found.append(None)
            continue
        a, b, ends_a, ends_b = tokens
        links = [(i, j) for i, x in zip(a, ends_a, strict=True) for j, y in zip(b, ends_b, strict=True) if x == y]
        counts.update(links)
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            sides = [[i for i, e in zip(ids, ends, strict=True) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            start = end
        found.append((";".join(groups), len(a), len(b), len(groups), links))
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = []
    for one in found:
        if one is None:
            rows.append(("", 0, 0, 0, 0, 0, 0))
        else:
            links = one[4]
            rows.append((*one[:4], len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links)))
    return rows, counts


@pytest.fixture(scope="module")
def expected(texts):
    return brute_force(texts)


@pytest.mark.parametrize(("range_chars", "memory"), [(1 << 16, 400_000), (97, 40)])
def test_groups_equal_whole_encodings_however_texts_are_cut(spark, texts, expected, monkeypatch, range_chars, memory):
    monkeypatch.setattr(T, "RANGE_CHARS", range_chars)
    monkeypatch.setattr(T, "MEMORY_WORDS", memory)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    frame = frame.withColumns({name: F.lit("x") for name in ("kept", "part", "document", "n_a", "groups")})
    found = T.align_tokens(frame, T.Tokenizers.read())
    assert found.columns == ["doc_id", "kept", "part", "document", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts) and rows[0].part == rows[0].kept == "x"
    for i, want in enumerate(expected[0]):
        assert tuple(rows[i])[4:] == want, texts[i]


def test_link_counts_and_best_partners(spark, texts, expected):
    counts = expected[1]
    found = T.link_counts(spark.createDataFrame([(t,) for t in texts], "text string"), T.Tokenizers.read()).collect()
    assert {(r.a, r.b): r.n for r in found} == counts
    assert all(r.best == (r.n == max(n for (_, b), n in counts.items() if b == r.b)) for r in found)


def test_fragments_join_in_any_order(texts):
    aligner, draw = T.Aligner(T.Tokenizers.read()), random.Random(1)
    for text in filter(None, texts[:30] + ODD):
        whole = T.Fragment.of(text, aligner).close(aligner)
        cuts = sorted(draw.choices(range(1, len(text) + 1), k=6))
        parts = [T.Fragment.of(text[a:b], aligner) for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True) if a < b]
        while len(parts) > 1:
            i = draw.randrange(len(parts) - 1)
            parts[i : i + 2] = [parts[i].join(parts[i + 1], aligner)]
        assert parts[0].close(aligner) == whole


def test_no_documents(spark):
    assert T.align_tokens(spark.createDataFrame([], "doc_id long, text string"), T.Tokenizers.read()).count() == 0
