"""Run a Python worker over whole texts in Arrow batches, inside Spark tasks.

Rows stay in their partitions: nothing is shuffled, and a lost task is simply
run again on its input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Takes the texts of a batch (None for null), and the columns named in ``also``, and returns the new columns.
Worker = Callable[[list], Sequence]
#: Rows that a worker gets at once.
ROWS = 1024


#: What workers of this process share between tasks, by name, and the names that the latest task asked for.
_shared: dict = {}
_asked: set = set()


def shared(name: object, make: Callable) -> object:
    """What ``make`` returns, kept for later tasks in this process until one begins that doesn't ask for it."""
    _asked.add(name)
    if name not in _shared:
        _shared[name] = make()
    return _shared[name]


def _begin(start: Callable[[], Worker]) -> Worker:
    """A task's worker; what only earlier jobs needed is let go."""
    _asked.clear()
    worker = start()
    for name in _shared.keys() - _asked:
        del _shared[name]
    return worker


def _values(column: pa.Array) -> list:
    """The values of a column; lists of 64-bit numbers stay numpy arrays (None for null)."""
    if not (pa.types.is_list(column.type) and column.type.value_type == pa.int64()):
        return column.to_pylist()
    ends, numbers = column.offsets.to_pylist(), np.asarray(column.values)
    return [numbers[a:b] if valid else None for a, b, valid in zip(ends, ends[1:], column.is_valid().to_pylist())]


def map_texts(docs: DataFrame, keep: Sequence[str], text_col: str, new_columns: str,
              start: Callable[[], Worker], also: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns of ``docs`` plus ``new_columns`` (a DDL string) computed from the text.

    ``start`` runs once per task and returns the worker.
    """
    added = T._parse_datatype_string(new_columns)
    if text_col in keep:
        return _beside_texts(docs, keep, [text_col, *also], added, start)
    schema = T.StructType([*[docs.schema[c] for c in keep], *added.fields])
    arrow_schema = to_arrow_schema(schema)
    kept = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = _begin(start)
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            arrays = _arrays(worker(*map(_values, batch.columns[kept:])), arrow_schema.types[kept:])
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *arrays], schema=arrow_schema)

    return docs.select(*[F.col(c) for c in keep], F.col(text_col).alias("__text"),
                       *[F.col(c).alias(f"__also_{c}") for c in also]).mapInArrow(run, schema)


def _arrays(made: Sequence, types: list[pa.DataType]) -> list[pa.Array]:
    return [x if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(made, types)]


def _beside_texts(docs: DataFrame, keep: Sequence[str], sent: list[str], added: T.StructType, start: Callable[[], Worker]) -> DataFrame:
    """The same where the text is kept: rows wait in Spark, so texts are sent to Python but not back."""
    fields = list(to_arrow_schema(added))

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        worker = _begin(start)
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            parts = []
            for at in range(0, len(columns[0]), ROWS):
                made = worker(*[_values(c.slice(at, ROWS)) for c in columns])
                parts.append(pa.StructArray.from_arrays(_arrays(made, [f.type for f in fields]), fields=fields))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(fields))

    # Deterministic functions may be copied into later filters and run twice.
    made = F.arrow_udf(run, added).asNondeterministic()
    return docs.select(*keep, made(*[F.col(c) for c in sent]).alias("__made")).select(*keep, "__made.*")
