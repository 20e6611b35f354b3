"""Align the tokens of two tokenizers: one of byte-level BPE, one of sentence pieces.

Both cut the same bytes, at different places. Where two tokens end together, they
are linked, and the tokens up to there form a group. Neither tokenizer joins
letters across a single space between two words, so words are encoded apart and
each distinct word of a task only once.

A fragment stands for any byte range of a text: an open prefix, closed groups and
an open suffix. The open ends are text whose word may go on beyond the range. Two
neighbouring fragments make one, in whatever order neighbours are joined, so a very
long document is cut anywhere, encoded by many tasks, and put together in a tree.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from retail_marts.llm.byte_pairs import SPLIT_PATTERN
from retail_marts.llm.rows import map_documents, slices, utf8
from retail_marts.operators.relational import materialize

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

#: Longer texts are cut into ranges of so many characters.
RANGE_CHARS = 1 << 16
#: Neighbouring fragments joined at a time.
FAN = 16
#: Distinct words that a task remembers.
MEMORY_WORDS = 400_000

#: What every document gets.
MEASURES = "groups string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"

_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Tokenizers:
    """The contents of the two tokenizers' files."""

    byte_file: bytes
    piece_file: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Tokenizers:
        """Both files of a folder, by default ``TOKENIZER_DIR``. They are read where the job starts."""
        contents = []
        for name in (BYTE_FILE, PIECE_FILE):
            with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
                contents.append(file.read())
        return cls(*contents)

    def byte_ranks(self) -> dict[bytes, int]:
        """Bytes and id of every ordinary token of the byte-level vocabulary."""
        held = json.loads(self.byte_file)
        special = {token["id"] for token in held["added_tokens"]}
        letters = _byte_letters()
        return {bytes(map(letters.get, t)): i for t, i in held["model"]["vocab"].items() if i not in special}


class Aligned(NamedTuple):
    """The groups of some whole words: as text, counted, and the linked id pairs as 64-bit numbers."""

    groups: bytes = b""
    n_a: int = 0
    n_b: int = 0
    n_links: int = 0
    faithful: bool = True
    links: bytes = b""


def _joined(values: pa.Array) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[0].as_py()


@dataclass
class Aligner:
    """Encodes words with both tokenizers and remembers their groups."""

    tokenizers: Tokenizers
    #: Whether groups are also wanted as text.
    writes: bool = True
    known: dict[str, Aligned] = field(default_factory=dict)
    unfaithful: set[str] = field(default_factory=set)

    @cached_property
    def encoding_a(self) -> tiktoken.Encoding:
        ranks = self.tokenizers.byte_ranks()
        return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def encoding_b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.tokenizers.piece_file)

    @cached_property
    def token_bytes(self) -> tuple[pa.Array, pa.Array]:
        """What each id of either tokenizer stands for."""
        by_id = {i: token for token, i in self.tokenizers.byte_ranks().items()}
        b = self.encoding_b
        pieces = ((i, b.id_to_piece(i)) for i in range(b.get_piece_size()))
        return (
            pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary()),
            pa.array([bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces], pa.binary()),
        )

    @cached_property
    def token_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(pc.binary_length(tokens).to_numpy() for tokens in self.token_bytes)

    @cached_property
    def written(self) -> pa.Array:
        """Each id of either tokenizer in decimals, with the sign after it inside and at the end of its side of a group."""
        sides = zip(self.token_bytes, "|;", strict=True)
        return pa.array([f"{i}{sign}".encode() for tokens, end in sides for i in range(len(tokens)) for sign in ("," + end)], pa.binary())

    def _align(self, words: list[str]) -> list[Aligned]:
        """Encode some words in one go and group their tokens at the bytes where both tokenizers end one."""
        text = f" {' '.join(words)}"
        ids = np.array(self.encoding_a.encode_ordinary(text)), np.array(self.encoding_b.encode(text[1:]))
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        ends_a, ends_b = (np.cumsum(sizes[own]) for sizes, own in zip(self.token_sizes, ids, strict=True))
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last = np.searchsorted(common, word_ends)  # each word's last group
        same = all(_joined(t.take(pa.array(own))) == text.encode() for t, own in zip(self.token_bytes, ids, strict=True))
        if not same or not np.array_equal(common[last], word_ends):
            half = len(words) // 2
            return self._align(words[:half]) + self._align(words[half:]) if half else [Aligned(faithful=False)]

        (a, b), stop_a, stop_b = ids, np.searchsorted(ends_a, common) + 1, np.searchsorted(ends_b, common) + 1
        links = a[stop_a - 1] << 32 | b[stop_b - 1]
        stops = stop_a[last], stop_b[last], last + 1
        written = self._write(ids, common, (ends_a, ends_b), (stop_a, stop_b), stops) if self.writes else [b""] * len(words)
        counts = [np.diff(stop, prepend=0).tolist() for stop in stops]
        link_ends, raw = (8 * stops[2]).tolist(), links.tobytes()
        return [
            Aligned(groups, n_a, n_b, n_links, True, raw[link_end - 8 * n_links : link_end])
            for groups, n_a, n_b, n_links, link_end in zip(written, *counts, link_ends, strict=True)
        ]

    def _write(self, ids: tuple, common: np.ndarray, ends: tuple, group_stops: tuple, word_stops: tuple) -> list[bytes]:
        """Each word's groups as text. A group's tokens of the first tokenizer come before those of the second."""
        (a, b), (stop_a, stop_b) = ids, group_stops
        place_a = np.arange(len(a)) + np.concatenate([[0], stop_b])[np.searchsorted(common, ends[0])]
        place_b = np.arange(len(b)) + stop_a[np.searchsorted(common, ends[1])]
        signs = np.empty(len(a) + len(b), np.int64)
        signs[place_a], signs[place_b] = 2 * a, 2 * (b + len(self.token_bytes[0]))
        signs[place_a[stop_a - 1]] += 1
        signs[place_b[stop_b - 1]] += 1
        pieces = self.written.take(pa.array(signs))
        text = _joined(pieces)
        text_ends = np.cumsum(pc.binary_length(pieces).to_numpy())[word_stops[0] + word_stops[1] - 1].tolist()
        return [text[start : end - 1] for start, end in zip([0, *text_ends], text_ends, strict=False)]

    def words(self, words: list[str]) -> list[Aligned]:
        """The groups of each word, given without the space before it."""
        return self.texts([words])[0]

    def learn(self, texts: list[list[str]]) -> None:
        """Encode all words of some texts that are new, in one go."""
        new = list(set().union(*texts).difference(self.known))
        if new:
            found = self._align(new)
            self.known.update(zip(new, found, strict=True))
            self.unfaithful.update(w for w, aligned in zip(new, found, strict=True) if not aligned.faithful)

    def texts(self, texts: list[list[str]]) -> list[list[Aligned]]:
        """The groups of each word of some texts."""
        self.learn(texts)
        return [[self.known[w] for w in words] for words in texts]

    @classmethod
    def of_task(cls, held: list[Aligner], tokenizers: Tokenizers) -> Aligner:
        """The one aligner in a list that lives as long as its task."""
        if not held:
            held.append(cls(tokenizers))
        held[0].forget()
        return held[0]

    def forget(self) -> None:
        """Make room once too many words are remembered."""
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
            self.unfaithful.clear()


def join_words(words: list[Aligned]) -> Aligned:
    """The groups of several stretches of words in a row."""
    if not words:
        return Aligned()
    groups, n_a, n_b, n_links, faithful, links = zip(*words, strict=True)
    return Aligned(b";".join(filter(None, groups)), sum(n_a), sum(n_b), sum(n_links), all(faithful), b"".join(links))


@dataclass(frozen=True)
class Fragment:
    """A byte range of a text. Without a word break in it, all of it is ``prefix`` and ``suffix`` is None."""

    prefix: str
    closed: Aligned = Aligned()
    suffix: str | None = None

    @classmethod
    def of(cls, text: str, aligner: Aligner) -> Fragment:
        """The fragment of a stretch of text."""
        prefix, *inner = _WORD_BREAK.split(text)
        return cls(prefix, join_words(aligner.words(inner[:-1])), inner[-1]) if inner else cls(prefix)

    def join(self, after: Fragment, aligner: Aligner) -> Fragment:
        """This fragment and the one right after it as one."""
        seam = _WORD_BREAK.split((self.prefix if self.suffix is None else self.suffix) + after.prefix)
        words = [*([] if self.suffix is None else [self.prefix]), *seam, *([] if after.suffix is None else [after.suffix])]
        if len(words) == 1:
            return Fragment(words[0])
        closed = join_words([self.closed, *aligner.words(words[1:-1]), after.closed])
        return Fragment(words[0], closed, words[-1])

    def close(self, aligner: Aligner) -> Aligned:
        """The groups of a whole text."""
        first, *last = aligner.words([self.prefix] if self.suffix is None else [self.prefix, self.suffix])
        return whole(join_words([first, self.closed, *last]))


def words_of(text: bytes) -> list[str]:
    """What both tokenizers encode apart; nothing of an empty text."""
    return _WORD_BREAK.split(text.decode()) if text else []


def whole(text: Aligned) -> Aligned:
    """A whole text's groups; none if a tokenizer does not give back its bytes."""
    return text if text.faithful else Aligned()


_CLOSED = {"groups": "binary", "n_a": "long", "n_b": "long", "n_links": "long", "faithful": "boolean", "links": "binary"}
_FRAGMENT = {"prefix": "string", "suffix": "string"} | _CLOSED


def _with_fields(schema: StructType, fields: dict[str, str | DataType]) -> StructType:
    return reduce(lambda made, field: made.add(*field), fields.items(), schema)


def _closed_row(closed: Aligned) -> dict:
    return {name: getattr(closed, name) for name in _CLOSED}


def _from_row(row: dict) -> Fragment:
    return Fragment(row["prefix"], Aligned(*(row[name] for name in _CLOSED)), row["suffix"])


def _to_row(fragment: Fragment) -> dict:
    return {"prefix": fragment.prefix, "suffix": fragment.suffix} | _closed_row(fragment.closed)


def _long_documents(documents: DataFrame, text: str, tokenizers: Tokenizers) -> DataFrame:
    """The groups of documents that are cut into ranges, with the other columns in ``kept``."""
    others = [F.col(c) for c in documents.columns if c != text]
    rows = documents.select(
        F.monotonically_increasing_id().alias("document"), F.struct(F.lit(True).alias("_row"), *others).alias("kept"), text
    )
    kinds = {"document": "long", "kept": rows.schema["kept"].dataType, "part": "long", "text": "string"}
    cut_schema = _with_fields(StructType(), kinds)
    arrow_cut = to_arrow_schema(cut_schema)

    def cut(batches):
        for batch in batches:
            for document, own, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for part, start in enumerate(range(0, len(value), RANGE_CHARS)):
                    row = {"document": document, "kept": None if part else own, "part": part, "text": value[start : start + RANGE_CHARS]}
                    yield pa.RecordBatch.from_pylist([row], schema=arrow_cut)

    ranges = materialize(rows.mapInArrow(cut, cut_schema))  # numbered once, so that a lost task cannot renumber them
    last = ranges.agg(F.max("part")).first()[0]
    schema = _with_fields(ranges.select("document", "kept", "part").schema, _FRAGMENT)
    closed_schema = _with_fields(ranges.select("kept").schema, _CLOSED)
    arrow, arrow_closed = to_arrow_schema(schema), to_arrow_schema(closed_schema)

    held: list[Aligner] = []

    def encode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                made = _to_row(Fragment.of(row.pop("text"), Aligner.of_task(held, tokenizers)))
                yield pa.RecordBatch.from_pylist([row | made], schema=arrow)

    def join(neighbours: pa.Table) -> pa.Table:
        aligner, found = Aligner.of_task(held, tokenizers), neighbours.sort_by("part").to_pylist()
        made = reduce(lambda a, b: a.join(b, aligner), map(_from_row, found))
        first = {"document": found[0]["document"], "kept": found[0]["kept"], "part": found[0]["part"] // FAN}
        return pa.Table.from_pylist([first | _to_row(made)], schema=arrow)

    def close(batches):
        for batch in batches:
            for row in batch.to_pylist():
                made = {"kept": row["kept"]} | _closed_row(_from_row(row).close(Aligner.of_task(held, tokenizers)))
                yield pa.RecordBatch.from_pylist([made], schema=arrow_closed)

    fragments = ranges.repartition("document", "part").mapInArrow(encode, schema)
    while last:
        fragments = fragments.groupBy("document", F.floor(F.col("part") / FAN)).applyInArrow(join, schema)
        last //= FAN
    return materialize(fragments.mapInArrow(close, closed_schema))


def _pair_rows(counts: Counter) -> Iterator[pa.RecordBatch]:
    if counts:
        pairs = np.fromiter(counts, np.int64, len(counts))
        columns = [pairs >> 32, pairs & 0xFFFFFFFF, np.fromiter(counts.values(), np.int64, len(counts))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n"])


def _count_short(tokenizers: Tokenizers, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aligner, seen = Aligner(tokenizers, writes=False), Counter()

    def counted():
        pairs = Counter()
        for word, n in seen.items():
            for pair in np.frombuffer(aligner.known[word].links, np.int64).tolist():
                pairs[pair] += n
        seen.clear()
        yield from _pair_rows(pairs)

    for batch in slices(batches):
        texts = list(map(words_of, utf8(batch.column(0))))
        aligner.learn(texts)
        for words in texts:
            if aligner.unfaithful.isdisjoint(words):
                seen.update(words)
        if len(aligner.known) > MEMORY_WORDS:
            yield from counted()
            aligner.forget()
    yield from counted()


def _count_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for links in batch.column(0).to_pylist():
            pairs, n = np.unique(np.frombuffer(links, np.int64), return_counts=True)
            yield from _pair_rows(Counter(dict(zip(pairs.tolist(), n.tolist(), strict=True))))


def _is_long(text: str):
    return F.coalesce(F.char_length(text) > RANGE_CHARS, F.lit(False))


def _link_counts(short: DataFrame, long: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    rows = short.mapInArrow(partial(_count_short, tokenizers), "a long, b long, n long")
    more = long.select("links").mapInArrow(_count_long, "a long, b long, n long")
    counts = rows.unionAll(more).groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def link_counts(documents: DataFrame, tokenizers: Tokenizers, text: str = "text") -> DataFrame:
    """How often each pair of ids ends together in the corpus: ``a``, ``b``, ``n`` and ``best``.

    ``best`` marks the most frequent partners of each ``b``, ties included: a
    dictionary from one vocabulary to the other. The bytes of one token of a
    pair end the other's, so there are at most as many pairs as both
    vocabularies have bytes, some hundred thousand, in a corpus of any size.
    """
    is_long = _is_long(text)
    long = _long_documents(documents.where(is_long).select(text), text, tokenizers)
    return _link_counts(documents.where(~is_long).select(text), long, tokenizers)


def align_tokens(documents: DataFrame, tokenizers: Tokenizers, text: str = "text") -> DataFrame:
    """Replace the text column by its token groups and what their links are worth in the corpus.

    ``groups`` writes the ids of a space and the text as ``a1,a2|b1;a3|b2,b3``.
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    links; ``n_best`` the links that are their b token's most frequent one in
    the corpus, and ``count_sum`` adds up the links' corpus counts. A null or
    empty text, and one whose bytes a tokenizer does not give back, has no
    groups and only zeros. Repeated rows count each; other columns stay unless
    they have the name of a new one.
    """
    made = {f.split()[0] for f in MEASURES.split(", ")}
    ready = documents.select(*[c for c in documents.columns if c not in made or c == text])
    is_long = _is_long(text)
    short, long = ready.where(~is_long), _long_documents(ready.where(is_long), text, tokenizers)
    counts = _link_counts(short.select(text), long, tokenizers).toArrow()
    pairs = (counts["a"].to_numpy() << 32) | counts["b"].to_numpy()
    order = np.argsort(pairs)
    pairs, numbers, best = pairs[order], counts["n"].to_numpy()[order], counts["best"].to_numpy()[order]

    def worth(links: bytes) -> tuple[int, int]:
        at = np.searchsorted(pairs, np.frombuffer(links, np.int64))
        return int(best[at].sum()), int(numbers[at].sum())

    held: list[Aligner] = []

    def align(texts: list[bytes]) -> list[list[Aligned]]:
        return Aligner.of_task(held, tokenizers).texts(list(map(words_of, texts)))

    def measure(words: list[Aligned]) -> tuple:
        found = whole(join_words(words))
        return found.groups.decode(), found.n_a, found.n_b, found.n_links, found.n_links, *worth(found.links)

    aligned = map_documents(short, text, measure, MEASURES, prepare=align)
    valued = map_documents(long.drop("faithful"), "links", worth, "n_best long, count_sum long")
    more = valued.select(
        *[F.col(f"kept.`{c}`") for c in aligned.columns if c not in made],
        F.col("groups").cast("string").alias("groups"),
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),
        "n_links",
        "n_best",
        "count_sum",
    )
    return aligned.unionAll(more)
