"""Row batches between Spark and the Python functions of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

BATCH_BYTES = 4 << 20


def map_rows(function: Callable[..., tuple], schema: pa.Schema, copied: int) -> Callable:
    """A ``mapInArrow`` function that turns each input row into one output row.

    The first ``copied`` columns pass through; the rest of the row is given to
    ``function``, whose result fills the remaining columns of ``schema``.
    Output goes out in batches of a few megabytes, so long texts never pile up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, made, size = 0, [], 0
            columns = batch.columns[copied:]
            for row in range(batch.num_rows):
                out = function(*(c[row].as_py() for c in columns))
                made.append(out)
                size += 64 + sum(len(x) for x in out if isinstance(x, (str, bytes)))
                if size >= BATCH_BYTES or row + 1 == batch.num_rows:
                    kept = [c.slice(start, len(made)) for c in batch.columns[:copied]]
                    values = [pa.array(v, f.type) for v, f in zip(zip(*made), list(schema)[copied:])]
                    kept = [c.cast(f.type) for c, f in zip(kept, schema)]
                    yield pa.RecordBatch.from_arrays([*kept, *values], schema=schema)
                    start, made, size = row + 1, [], 0

    return run
