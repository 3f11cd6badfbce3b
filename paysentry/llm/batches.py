"""Run Python over batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Texts that a task holds as Python objects at a time, with what is computed from them.
BYTES_AT_ONCE = 1 << 22


def in_parts(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most `BYTES_AT_ONCE` bytes of text; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, done + BYTES_AT_ONCE, "right")))
        yield batch.slice(start, stop - start)
        start, done = stop, ends[stop - 1]


def add_struct(rows: DataFrame, text: str, into: str, fields: StructType,
               compute: Callable[[], Callable[[list], dict[str, pa.Array]]]) -> DataFrame:
    """Add the struct column `into`, computed from the column `text`; all other columns stay.

    `compute` runs once for each task and returns a function from a list of
    texts (None for null) to the arrays of the fields. It gets a few megabytes of
    text at a time, however many rows Spark sends at once. A column that is
    already called `into` is replaced.
    """
    rows = rows.drop(into)
    schema = StructType([*rows.schema.fields, StructField(into, fields, False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_texts = compute()
        for batch in (part for whole in batches for part in in_parts(whole, text)):
            new = of_texts(batch.column(text).to_pylist())
            struct = pa.StructArray.from_arrays([new[f.name] for f in fields.fields], [f.name for f in fields.fields])
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, into])

    return rows.mapInArrow(run, schema)
