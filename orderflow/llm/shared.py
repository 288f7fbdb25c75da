"""Tables kept in the cluster's shared folder, and groups streamed through Arrow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderflow.session import keep
from orderflow.sources.tables import read_table

__all__ = ["groups", "keep", "read_table"]


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of equal integer keys together, from batches sorted by those keys; holds one group at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows, bool)
        for c in columns:
            changes[1:] |= c[1:] != c[:-1]
        if held and any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns)):
            yield pa.concat_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(changes).tolist(), batch.num_rows]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(lo, hi - lo)
            if hi == batch.num_rows:
                held.append(part)
            elif held:
                yield pa.concat_batches([*held, part])
                held = []
            else:
                yield part
    if held:
        yield pa.concat_batches(held)
