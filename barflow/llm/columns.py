"""Arrow-batch column maps: derive columns from columns, one bounded batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Rows whose derived values are built together; keeps a batch of long texts small.
SLICE_ROWS = 256
#: Whole texts are sent to Python by so many bytes, unless the session asks for another size.
BATCH_BYTES, _BATCH_KEY = "4m", "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(df: DataFrame) -> None:
    """Long texts make Spark's batches of 64 MB and several copies of each a strain on executors."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_KEY) == "67108864b":  # Spark's own default
        conf.set(_BATCH_KEY, BATCH_BYTES)


def add_columns(df: DataFrame, read: list[str], schema: str,
                start: Callable[[], Callable[..., list[tuple]]], drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns of ``schema`` derived from the columns ``read``.

    ``start()`` runs once per task and returns ``fn(*columns)``, which takes one
    Python list per column of ``read`` and returns one tuple per row. All other
    columns pass through untouched, but for those in ``drop``, which are only read;
    an input column that has the name of a new one is replaced by it.
    """
    small_batches(df)
    new = T._parse_datatype_string(schema)
    gone = {f.name.lower() for f in new} | {c.lower() for c in drop}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    # a column that is both read and kept is sent once
    sent = [f.name for f in kept]
    only_read = [c for c in read if c not in sent]
    places = [(sent + only_read).index(c) for c in read]
    source = df.select(*[df[f"`{c}`"] for c in sent],
                       *[df[f"`{c}`"].alias(f"__read_{i}") for i, c in enumerate(only_read)])
    types = [to_arrow_type(f.dataType) for f in new]
    n_kept = len(kept)
    out_names = [f.name for f in kept] + [f.name for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = fn(*[part.column(i).to_pylist() for i in places])
                made = [pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(n_kept)] + made, out_names)

    return source.mapInArrow(run, T.StructType(kept + list(new)))


def map_rows(df: DataFrame, read: list[str], schema: str,
             start: Callable[[], Callable[..., list]]) -> DataFrame:
    """New rows from the columns ``read``: ``start()`` runs once per task and
    returns ``fn(*columns)``, which takes one Arrow array per column and returns
    one list or array per column of ``schema`` (any equal length)."""
    small_batches(df)
    new = T._parse_datatype_string(schema)
    types = [to_arrow_type(f.dataType) for f in new]
    names = [f.name for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                made = fn(*[part.column(i) for i in range(len(read))])
                yield pa.RecordBatch.from_arrays([pa.array(m, type=t) for m, t in zip(made, types)], names)

    return df.select(*[df[c].alias(f"c{i}") for i, c in enumerate(read)]).mapInArrow(run, new)
