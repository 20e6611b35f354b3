"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of signs. A three-letter sequence is the
product of its letters' vectors, each rotated by the letter's place, so that the
same letters in another order give an unrelated vector. A text is the sum over
all its sequences, a language the sum over its texts, and a text belongs to the
language at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.rows import map_documents, slices, utf8

DIMENSIONS = 512
SEED = 20_001
#: Language of texts without a letter.
UNDETERMINED = "und"

#: A text weighs this much in its language's profile, whatever its length. Whole numbers add up
#: to the same profile in any order.
_TEXT_WEIGHT = 1 << 20
#: Sequences multiplied out at a time.
_SEQUENCES = 8192
#: Profiles that a task holds before it hands them on.
_HELD = 512


class Letters:
    """The random vector of every letter met so far, in each of its three rotations."""

    def __init__(self):
        self.number = np.full(0x110000, -1, np.int32)  # by code point; 0: not a letter
        self.number[ord(" ")] = 0
        self.vectors = [self._rotations(ord(" "))]
        self.table = np.stack(self.vectors)

    @staticmethod
    def _rotations(point: int) -> np.ndarray:
        bits = np.frombuffer(np.random.default_rng([SEED, point]).bytes(DIMENSIONS // 8), np.uint8)
        signs = np.unpackbits(bits).astype(np.int8) * np.int8(2) - np.int8(1)
        return np.stack([np.roll(signs, 2), np.roll(signs, 1), signs])

    def read(self, text: str) -> np.ndarray:
        """A text in lower case as letter numbers; each run of other characters is one 0, at both ends too."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        found = self.number[points]
        if (found < 0).any():
            for point in np.unique(points[found < 0]).tolist():
                self.number[point] = len(self.vectors) if chr(point).isalpha() else 0
                if self.number[point]:
                    self.vectors.append(self._rotations(point))
            self.table = np.stack(self.vectors)
            found = self.number[points]
        return found[np.concatenate([[True], (found[1:] > 0) | (found[:-1] > 0)])]

    def bundle(self, text: str) -> np.ndarray | None:
        """The unit vector of a whole text; None without a letter."""
        letters = self.read(text).astype(np.int64)
        if len(letters) < 3:
            return None
        width = len(self.vectors)
        sequences, counts = np.unique((letters[:-2] * width + letters[1:-1]) * width + letters[2:], return_counts=True)
        total = np.zeros(DIMENSIONS)
        for start in range(0, len(sequences), _SEQUENCES):
            part = sequences[start : start + _SEQUENCES]
            bound = self.table[part // width**2, 0] * self.table[part // width % width, 1] * self.table[part % width, 2]
            total += counts[start : start + _SEQUENCES].astype(np.float32) @ bound.astype(np.float32)
        length = np.linalg.norm(total)
        return total / length if length else total


def learn_profiles(documents: DataFrame, language: str = "lang", text: str = "text") -> dict[str, np.ndarray]:
    """The profile of each language, a unit vector, from all documents with a language and a letter.

    Profiles are summed in the tasks, then in a shuffle by language and
    dimension; the driver receives ``DIMENSIONS`` numbers a language. Rows
    with a null language or text are left out, and repeated rows count each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = Letters(), {}

        def found():
            columns = [pa.array(list(sums)), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["language", "profile"])

        for batch in slices(batches):
            for name, value in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                vector = letters.bundle(value.decode())
                if vector is not None:
                    own = sums.setdefault(name, np.zeros(DIMENSIONS, np.int64))
                    own += np.rint(vector * _TEXT_WEIGHT).astype(np.int64)
            if len(sums) > _HELD:
                yield found()
                sums = {}
        if sums:
            yield found()

    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sums = known.select(F.col(language).cast("string"), text).mapInArrow(run, "language string, profile array<long>")
    rows = sums.select("language", F.posexplode("profile").alias("place", "value")).groupBy("language", "place")
    profiles: dict[str, np.ndarray] = {}
    for row in rows.agg(F.sum("value").alias("value")).collect():
        profiles.setdefault(row.language, np.zeros(DIMENSIONS))[row.place] = row.value
    return {name: p / (np.linalg.norm(p) or 1.0) for name, p in sorted(profiles.items())}


def identify_language(documents: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Replace the text column by ``lang_pred``, the language of the closest profile, and ``score``.

    The score is the cosine between the whole text and that profile, 0 where
    it is negative. Equal cosines go to the name that sorts first. A null or
    empty text, one without a letter, and every text when there are no
    profiles get ``und`` and 0. Other columns and repeated rows stay.
    """
    names, table = list(profiles), np.array(list(profiles.values()))
    held: list[Letters] = []

    def measure(value: bytes) -> tuple[str, float]:
        if not held:  # once per task
            held.append(Letters())
        vector = held[0].bundle(value.decode()) if names else None
        if vector is None:
            return UNDETERMINED, 0.0
        near = table @ vector
        best = int(near.argmax())
        return names[best], min(max(float(near[best]), 0.0), 1.0)

    return map_documents(documents, text, measure, "lang_pred string, score double")
