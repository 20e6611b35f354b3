"""Small helpers for functions that read documents inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows turned into Python objects at a time, so that a task holds few texts twice.
SLICE_ROWS = 256


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in order, a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)
    pa.default_memory_pool().release_unused()  # Python workers outlive their task


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def map_documents(
    df: DataFrame,
    text: str,
    measure: Callable[..., tuple],
    schema: str,
    prepare: Callable[[list[bytes]], list] | None = None,
) -> DataFrame:
    """Replace the text column by the columns that ``measure`` derives from each whole text.

    ``schema`` names and types those columns; they take the place of columns
    that already have such a name. All others stay, and rows neither move
    between tasks nor change their order. With ``prepare``, a few texts at a time
    are first turned into what ``measure`` takes of each.
    """
    made = {field.split()[0] for field in schema.split(",")}
    kept = [name for name in df.columns if name != text and name not in made]
    out = df.select(*kept).schema
    for field in schema.split(","):
        out = out.add(*field.split())
    arrow = to_arrow_schema(out)

    def run(batches):
        for batch in slices(batches):
            texts = utf8(batch.column(len(kept)))
            found = list(zip(*map(measure, prepare(texts) if prepare else texts), strict=True))
            columns = [batch.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
            derived = [pa.array(v, arrow.field(len(kept) + i).type) for i, v in enumerate(found)]
            yield pa.RecordBatch.from_arrays(columns + derived, schema=arrow)

    return df.select(*kept, text).mapInArrow(run, out)
