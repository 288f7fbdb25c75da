"""Testing the orders that compete for a SKU in their service order.

Kept apart from the allocation so that the tasks that run it load nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

TESTED = "position bigint, sku {sku}, debit bigint, spare bigint, _fits int"


def pass_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tests open rows in turn; those of a SKU, or of one of its buckets, follow each other in service order.

    Only three sums are held, however many rows a SKU has.
    """
    current = None
    gone = lo = hi = 0
    for batch in batches:
        tested = []
        for position, sku, debit, spare, acc, met, last, bucket, lo_before, hi_before in zip(*[c.to_pylist() for c in batch.columns]):
            if (sku, bucket) != current:
                current = (sku, bucket)
                gone = lo = lo_before
                hi = hi_before
            if acc:
                gone, lo, hi = gone + debit, lo + debit, hi + debit
                continue
            fits = -1 if spare < lo else 1 if met or spare >= hi else 0
            tested.append((position, sku, debit, spare - gone, fits))
            if fits >= 0:
                hi += debit
            if fits == 1 and last:
                lo += debit
        columns = zip(*tested) if tested else [[]] * 5
        types = [pa.int64(), batch.column(1).type, pa.int64(), pa.int64(), pa.int32()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["position", "sku", "debit", "spare", "_fits"])
