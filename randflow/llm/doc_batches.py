"""Applying a function of whole texts to every row of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_text_results(docs: DataFrame, text_col: str, compute: Callable[[pa.Array], dict[str, pa.Array]],
                      columns: str) -> DataFrame:
    """``doc`` (the input row as a struct) and the columns that ``compute`` makes from the texts.

    Rows keep every column they came with, whatever its name, and the text
    travels once, inside ``doc``.
    """
    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            yield pa.record_batch({"doc": rows, **compute(pc.struct_field(rows, [text_col]))})

    return whole.mapInArrow(run, f"doc {whole.schema['doc'].dataType.simpleString()}, {columns}")
