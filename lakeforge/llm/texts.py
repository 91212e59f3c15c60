"""Run a Python function over the whole texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakeforge.columns import cols, quote

ROWS = 200  # texts held as Python strings at a time

Answer = Callable[[list], tuple[Sequence[int], list[Sequence]]]


def map_texts(docs: DataFrame, answer: Answer, adds: str = "", keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and those that ``answer`` adds, described by ``adds``.

    ``answer`` takes some texts and returns which of them its rows belong to (a text may have several
    rows or none) and the values of each added column.  The kept columns never leave Arrow, so large
    whole numbers stay exact next to NULLs.
    """
    added = StructType.fromDDL(adds) if adds else StructType()
    types = [to_arrow_type(f.dataType) for f in added]
    names = [*keep, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                of, values = answer(part.column(len(keep)).to_pylist())
                rows = pa.array(of, pa.int64())
                yield pa.RecordBatch.from_arrays([*[part.column(i).take(rows) for i in range(len(keep))],
                                                  *[pa.array(v, t) for v, t in zip(values, types)]], names=names)

    schema = [f"{quote(c)} {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(*cols(keep), cols([text])[0].alias("_text")).mapInArrow(run, ", ".join([*schema, *([adds] if adds else [])]))
