"""Runs a Python function over a column of texts and leaves all other columns as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from gridledger.llm.shipping import ship_library

SLICE_ROWS = 2_000


def add_from_text(rows: DataFrame, text: str, start: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
                  added: dict[str, pa.DataType], keep_text: bool = False) -> DataFrame:
    """Adds columns made from the column `text`, which is dropped unless `keep_text`.

    `start` runs once in each task and returns the function that turns a list of
    texts (None for null) into one list for each added column. Columns already
    named like the new ones are replaced; all others pass through unchanged.
    """
    ship_library(rows.sparkSession)
    new = {name.lower() for name in added}
    clash = [name for name in rows.columns if name.lower() in new and name != text]
    rows = rows.drop(*clash)
    kept = [name for name in rows.columns if name != text or keep_text and text not in added]
    schema = rows.select(*(f"`{name}`" for name in kept)).schema
    for name, kind in added.items():
        schema = schema.add(name, from_arrow_type(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                new = make(part.column(text).to_pylist())
                arrays = [pa.array(values, kind) for values, kind in zip(new, added.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(name) for name in kept] + arrays, [*kept, *added])

    return rows.mapInArrow(run, schema)
