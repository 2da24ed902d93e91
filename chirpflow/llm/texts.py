"""Python over whole texts in Arrow batches, and the words that the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

#: Texts turned into Python objects at a time, so that memory follows the
#: length of a few hundred texts and not Spark's batch size.
ROWS_AT_ONCE = 256


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text: what stands between spaces and the characters
    tab to carriage return.  A null text has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def values_of(column: pa.Array) -> list:
    """The Python values of a column; whole numbers in lists are read all at once."""
    if not (pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)):
        return column.to_pylist()
    numbers = column.flatten().to_numpy(zero_copy_only=False).tolist()
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    return [numbers[start:end] if valid else None for start, end, valid in zip(
        [0, *ends], ends, column.is_valid().to_pylist(), strict=False)]


def column_of(values: Sequence, kind: pa.DataType) -> pa.Array:
    """A column of Python values; lists given as NumPy arrays are copied as a whole."""
    if not (pa.types.is_list(kind) and all(isinstance(v, np.ndarray) for v in values)):
        return pa.array(values, kind)
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)).cast(
        kind.value_type)).cast(kind)


def add_columns(docs: DataFrame, column: str, fields: str,
                start: Callable[[], Callable[[list], Iterable[tuple]]],
                keep: Sequence[str] | None = None, rows: int = ROWS_AT_ONCE) -> DataFrame:
    """``docs`` with columns that Python computes from the texts in ``column``.

    ``fields`` declares the new columns.  ``start`` runs once in each task and
    returns the function that maps a list of texts (null as None) to one tuple
    per text.  A column of ``docs`` whose name a new column takes, in any case,
    is replaced.  ``keep`` names the columns to carry along, all by
    default, and ``rows`` how many texts to take at a time.
    """
    new = StructType([StructField(f.name, f.dataType, True) for f in StructType.fromDDL(fields)])
    taken = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(docs.schema)
            if f.name.lower() not in taken and (keep is None or f.name in keep)]
    at = next(i for i, f in enumerate(docs.schema) if f.name == column)
    schema = StructType([docs.schema[i] for i in kept] + list(new))
    types = [to_arrow_type(f.dataType) for f in new]
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                made = zip(*compute(values_of(part.column(at))), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept]
                    + [column_of(c, t) for c, t in zip(made, types, strict=True)], names=names)

    return docs.mapInArrow(run, schema)
