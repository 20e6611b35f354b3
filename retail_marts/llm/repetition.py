"""Quality rules on how much of a text repeats itself.

A text's words are the runs of characters other than ASCII white space. For
each n-gram length, rolling hashes find the n-grams that occurred before; the
share of word characters inside them, and inside lines seen before, decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retail_marts.llm.rows import map_documents, slices, utf8

#: Largest share of word characters that may lie inside n-grams that occurred before, by n-gram length.
#: First occurrences do not count, so that one sentence said twice passes even in a short text.
NGRAM_SHARES = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: Largest share of word characters that may lie in lines equal to an earlier line.
LINE_SHARE = 0.20
MIN_WORDS = 50
#: Largest percentage of words that may lie in three-word windows found twice or more.
REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, " + ", ".join(f"dup_{n}gram_share double" for n in NGRAM_SHARES)
)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more, and which of them are not the first of their kind."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    later = np.zeros(len(hashes), bool)
    later[order[1:][same]] = True
    every = later.copy()
    every[order[:-1][same]] = True
    return every, later


def covered(windows: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in at least one of the marked windows."""
    starts = np.flatnonzero(windows)
    steps = np.zeros(n_words + 1, np.int64)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def measure(text: bytes) -> tuple:
    """All measures of one whole UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.uint64, len(words))
    sizes = [len(w) for w in index] if text.isascii() else [len(w.decode("utf-8", "replace")) for w in index]
    chars = np.array(sizes, np.int64)[ids.astype(np.int64)]
    total = int(chars.sum())

    seen: set[bytes] = set()
    dup_lines = dup_line_chars = 0
    for line in text.split(b"\n"):
        if not line.strip():
            continue
        if line in seen:
            dup_lines += 1
            dup_line_chars += sum(len(w.decode("utf-8", "replace")) for w in line.split())
        seen.add(line)

    repeat_words, shares = 0, dict.fromkeys(NGRAM_SHARES, 0.0)
    spread = (ids + np.uint64(1)) * _SPREAD
    spread ^= spread >> np.uint64(32)
    rolling = spread
    for length in range(2, max(NGRAM_SHARES) + 1):
        if len(words) < length:
            break
        rolling = rolling[:-1] * _BASE + spread[length - 1 :]
        if length != 3 and length not in NGRAM_SHARES:
            continue
        every, later = repeats(rolling)
        if not every.any():
            break  # no longer n-gram can repeat either
        if length == 3:
            repeat_words = int(covered(every, length, len(words)).sum())
        if length in NGRAM_SHARES:
            shares[length] = float(chars[covered(later, length, len(words))].sum() / total)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), total, symbols, dup_lines, repeat_words, dup_line_chars / max(total, 1), *shares.values()


def judge(text: bytes) -> tuple:
    """The measures of one whole text, then whether the base rules fail and whether the text is kept."""
    found = measure(text)
    n_words, repeat_words, lines, shares = found[0], found[4], found[5], found[6:]
    failed = n_words < MIN_WORDS or 100 * repeat_words > REPEAT_PERCENT * n_words
    within = lines <= LINE_SHARE and all(s <= limit for s, limit in zip(shares, NGRAM_SHARES.values(), strict=True))
    return *found, failed, not failed and within


def repetition_rules(documents: DataFrame, text: str = "text") -> DataFrame:
    """Measure every document and say whether it is kept.

    The text column gives way to the measures, ``base_failed`` (too few words,
    or most words lie in repeated three-word windows) and ``kept``, false where
    the base failed or a share exceeds its limit. A null or empty text has no
    words and is not kept. Repeated rows are judged each on their own; other
    columns pass through. Each task needs memory for one long text at a time.
    """
    return map_documents(documents, text, judge, f"{MEASURES}, base_failed boolean, kept boolean")


def drop_repetitive(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the rules keep, with all columns unchanged."""
    at = documents.columns.index(text)

    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array([judge(value)[-1] for value in utf8(batch.column(at))], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
