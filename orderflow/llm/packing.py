"""Packing tokenised documents into training sequences of a fixed length.

Every document becomes its token ids plus an end-of-document id.  Documents
longer than a sequence are cut into full-length pieces, with the remainder
first; all other documents stay whole.

Pieces are placed by large-item matching.  No sequence holds more than two
pieces longer than a third of it, so those are matched greedily: the longest
with the longest that still fits beside it.  The rest go, longest first, to
the tightest gap that takes them.

Only lengths matter for that, so the plan is made on the number of pieces of
each length, which is at most one row per possible length whatever the size
of the corpus.  Each piece then finds its place from its number among the
pieces of its length.  Those numbers are counted per task and offset by the
counts of earlier tasks, so no length is ever gathered in one task.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.shared import keep, read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = "<|endoftext|>"

# How the vocabulary's byte-level encoding cuts text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
_PLAN = "length long, first_nth long, end_nth long, first_sequence long, per_sequence long, first_offset long"


def byte_encoder(path: str):
    """The byte-level encoder of a rank file; the vocabulary's special string in a text is the one id after the ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def cut(n_tokens: int, limit: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be shorter than ``limit``."""
    first = (n_tokens - 1) % limit + 1
    return [(0, first), *((start, limit) for start in range(first, n_tokens, limit))]


def _tokenise(vocabulary: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary)
        task = TaskContext.get().partitionId()
        seen = [0] * (limit + 1)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), END_OF_DOCUMENT], "<u4")
                for number, (start, length) in enumerate(cut(len(ids), limit)):
                    checksum = zlib.crc32(ids[start : start + length].tobytes())
                    rows.append((doc, number, start, length, checksum, task, seen[length]))
                    seen[length] += 1
            columns = [pa.array(c) for c in zip(*rows)] if rows else []
            if columns:
                columns[1], columns[5] = columns[1].cast(pa.int32()), columns[5].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return run


class _Sequences:
    """Runs of equally filled sequences, found by the gap they still have."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_gap: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.used = 0
        self.plan: list[tuple[int, int, int, int, int, int]] = []

    def open(self, count: int) -> int:
        self.used += count
        return self.used - count

    def put(self, length: int, first_nth: int, count: int, sequence: int, per: int, gap: int) -> None:
        self.plan.append((length, first_nth, first_nth + count, sequence, per, self.capacity - gap))

    def fill(self, length: int, nth: int, count: int) -> None:
        """Places pieces of one length, each in the tightest gap that takes it."""
        while count:
            gap = next((g for g in range(length, self.capacity) if self.by_gap[g]), self.capacity)
            per = gap // length
            if gap == self.capacity:
                self.by_gap[gap].append((self.open(-(-count // per)), -(-count // per)))
            first, free = self.by_gap[gap].pop()
            sequences = min(free, count // per)
            placed = sequences * per
            if not sequences:
                sequences, placed, per = 1, count, count
            self.put(length, nth, placed, first, per, gap)
            self.by_gap[gap - per * length].append((first, sequences))
            if free > sequences:
                self.by_gap[gap].append((first + sequences, free - sequences))
            nth, count = nth + placed, count - placed


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as rows of (length, first and end number, first sequence, pieces per sequence, offset)."""
    out = _Sequences(capacity)
    left = dict(counts)
    done = dict.fromkeys(counts, 0)

    def take(length: int, n: int) -> int:
        done[length] += n
        left[length] -= n
        return done[length] - n

    for length in sorted((x for x in counts if 3 * x > capacity), reverse=True):
        while left[length]:
            room = capacity - length
            partner = next((b for b in range(min(room, length), capacity // 3, -1) if left.get(b)), None)
            if partner == length and left[length] == 1:
                partner = next((b for b in range(length - 1, capacity // 3, -1) if left.get(b)), None)
            if partner is None:
                n = left[length]
            else:
                n = left[length] // 2 if partner == length else min(left[length], left[partner])
            first = out.open(n)
            out.put(length, take(length, n), n, first, 1, capacity)
            if partner is not None:
                out.put(partner, take(partner, n), n, first, 1, room)
            out.by_gap[room - (partner or 0)].append((first, n))
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        out.fill(length, 0, counts[length])
    return out.plan


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``documents`` needs doc_id and text; other columns are ignored.  A null
    text is an empty one, and an empty document is its end-of-document id
    alone.  ``tokenizer_dir`` (by default $TOKENIZER_DIR) has to hold the
    vocabulary file on every machine.  Offsets in a sequence start at 0 and
    leave no gap; sequence ids have no meaning beyond telling them apart.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    spark = documents.sparkSession
    pieces = keep(documents.select("doc_id", "text").mapInArrow(_tokenise(vocabulary, sequence_tokens), _PIECES), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = keep(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    # One row for each possible length at most.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, sequence_tokens), _PLAN)
    numbered = pieces.join(by_task.select("task", "length", "before"), ["task", "length"]).withColumn("number", F.col("nth") + F.col("before"))
    step = F.col("number") - F.col("first_nth")
    return (
        numbered.join(F.broadcast(plan), "length")
        .where("number >= first_nth AND number < end_nth")
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + step % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def pack_folder(spark: SparkSession, root: str) -> DataFrame:
    """Packs the ``documents`` table."""
    return pack_documents(read_table(spark, root, "documents"))
