"""Apply a function over whole texts to the rows of a DataFrame, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handed to a function at once; a longer text comes alone.
RUN_BYTES = 4 << 20


def text_runs(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts in ``column`` hold about ``RUN_BYTES`` or are a single row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, done + RUN_BYTES, side="right")))
        yield batch.slice(at, end - at)
        at = end


class WorkerCache:
    """What a Python worker keeps from task to task; functions over texts that don't ask for it let it go."""

    def __init__(self):
        self.name, self.kept, self.wanted = None, None, False

    def get(self, name: str, make: Callable[[], object]):
        """The object called ``name``, made anew if the worker keeps another one."""
        if self.name != name:
            self.name = self.kept = None  # before the new one takes its memory
            self.name, self.kept = name, make()
        self.wanted = True
        return self.kept

    def start(self, function: Callable[[], Callable]) -> Callable:
        """Run ``function``, which starts a task, and drop the kept object unless it was asked for."""
        self.wanted = False
        started = function()
        if not self.wanted:
            self.name = self.kept = None
        return started


worker_cache = WorkerCache()


def text_values(texts: pa.Array) -> list[str | None]:
    """The texts as Python strings; bytes that are not UTF-8 become U+FFFD."""
    try:
        return texts.to_pylist()
    except UnicodeDecodeError:
        return [t if t is None else t.decode("utf-8", "replace") for t in texts.cast(pa.binary()).to_pylist()]


def with_text_columns(df: DataFrame, text: str, new: str, start: Callable[[], Callable[[pa.Array], Sequence]],
                      keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with columns computed from its text column.

    ``new`` declares the added columns as DDL; like ``withColumn``, they replace
    columns of the same name.  ``start`` runs once per task and returns the
    function that turns an Arrow array of texts into one sequence per new
    column, so that caches and tables live as long as the task.  ``keep`` names
    the input columns to carry along (all, if omitted).  Rows stay where they
    are: nothing is shuffled.
    """
    added = T._parse_datatype_string(new)
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in {n.lower() for n in added.names}]
    source = df.select(*(df[c] for c in kept), df[text].alias("_text_to_read"))
    schema = T.StructType([*(df.schema[c] for c in kept), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = worker_cache.start(start)
        kinds = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            for part in text_runs(batch, batch.num_columns - 1):
                made = [pa.array(v, type=k, from_pandas=False) if not isinstance(v, pa.Array) else v.cast(k)
                        for v, k in zip(compute(part.column(part.num_columns - 1)), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)

    return source.mapInArrow(run, schema)
