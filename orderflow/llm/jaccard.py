"""Documents whose sets of word shingles are similar, joined with signature trees.

Two documents link when the Jaccard similarity of their distinct five-word
shingles is at least 0.8; components of the links are the near-duplicate
groups.

1. One pass over the texts hashes each document's shingles and keeps its set
   size, a digest of the set and ``MEETINGS`` minimum hashes.  Documents with
   equal sets are one from here on.
2. Documents meet where they share a minimum hash.  A pair at similarity s
   misses all meetings with probability ``(1 - s) ** MEETINGS``: below 3 in a
   million at 0.8, and less above it.  Only documents that meet another one
   have their shingles shuffled.
3. In each meeting a signature tree holds, per node, the OR of its documents'
   token bitmaps and their range of set sizes.  Node pairs are visited
   together and dropped when no pair below can reach the threshold, or when
   all their documents are connected already.  What remains is compared
   exactly, each pair in the first meeting it shares.
4. A meeting with more shingles than ``BLOCK_SHINGLES`` is cut into blocks,
   and every pair of blocks is joined in a task of its own, so no task holds
   more than two blocks however large a group of copies is.

Documents are never compared outside a shared meeting, and each meeting
returns at most one edge per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.shared import groups, keep, read_table
from orderflow.llm.words import mix, random_odd, shingle_sets, split_words, text_slices
from orderflow.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
MEETINGS = 8
BLOCK_SHINGLES = 8_000_000

LEAF = 32
FANOUT = 8
MAX_BITS = 1 << 15

_ORDERS = random_odd(MEETINGS, 811)
_SKETCH = "doc_id long, n_shingles long, digest_a long, digest_b long, meetings array<long>"
_SETS = "doc_id long, shingles binary"
_EDGES = "doc_id long, linked_to long"


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1] if values.size else 1, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets[: len(values) + 1]), pa.array(values.ravel()))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest and minimum hashes of each document."""
    for batch in batches:
        ids = batch.column("doc_id")
        for piece in text_slices(batch.column("text")):
            sets = shingle_sets(split_words(piece, lower=True), SHINGLE_WORDS)
            smallest = np.zeros((len(sets), MEETINGS), np.uint64)
            digests = np.zeros((len(sets), 2), np.uint64)
            for i, own in enumerate(sets):
                if len(own):
                    smallest[i] = (own[None, :] * _ORDERS[:, None]).min(axis=1)
                    digests[i] = own.sum(), np.bitwise_xor.reduce(mix(own))
            meetings = mix(smallest + np.arange(1, MEETINGS + 1, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(piece.first, piece.n_docs),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests[:, 0].view(np.int64)),
                    pa.array(digests[:, 1].view(np.int64)),
                    _lists(meetings),
                ],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "meetings"],
            )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set as 32-bit tokens."""
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            sets = shingle_sets(split_words(piece, lower=True), SHINGLE_WORDS)
            tokens = [(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(piece.first, piece.n_docs), pa.array(tokens, pa.binary())],
                ["doc_id", "shingles"],
            )


class SignatureTree:
    """Documents of one meeting, ordered by set size, under nodes of OR-combined bitmaps."""

    def __init__(self, sizes: np.ndarray, tokens: list[np.ndarray]):
        lengths = np.array([len(t) for t in tokens])
        values, ids, uses = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        shared = uses > 1
        ids = np.where(shared, np.cumsum(shared) - 1, -1)[ids]
        width = max(64, min(MAX_BITS, -(-int(shared.sum()) // 64) * 64))
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        self.sizes = sizes
        self.tokens = [ids[lo:hi][ids[lo:hi] >= 0] for lo, hi in zip(bounds[:-1], bounds[1:])]
        self.bits = np.zeros((len(sizes), width // 64), np.uint64)
        row = np.zeros(width, bool)
        for i, own in enumerate(self.tokens):
            row[own % width] = True
            self.bits[i] = np.packbits(row).view(np.uint64)
            row[own % width] = False
        # Tokens that fell on a bit already set: the overlap may be larger by so many.
        self.folded = np.array([len(t) for t in self.tokens]) - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.levels = [self._leaves()]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([self._join(below[i : i + FANOUT], i) for i in range(0, len(below), FANOUT)])
        self.component = np.arange(len(sizes))

    def _leaves(self) -> list[tuple]:
        n = len(self.sizes)
        return [self._node(lo, min(lo + LEAF, n), np.bitwise_or.reduce(self.bits[lo : lo + LEAF], axis=0), None) for lo in range(0, n, LEAF)]

    def _node(self, lo: int, hi: int, bits: np.ndarray, children: tuple | None) -> tuple:
        return lo, hi, bits, int(self.folded[lo:hi].max()), children

    def _join(self, nodes: list[tuple], first: int) -> tuple:
        bits = np.bitwise_or.reduce([n[2] for n in nodes], axis=0)
        return self._node(nodes[0][0], nodes[-1][1], bits, (first, first + len(nodes)))

    def _may_link(self, a: tuple, b: tuple) -> bool:
        """Whether any document of ``a`` could link with one of ``b``, and is not connected to all of them yet."""
        (a_lo, a_hi, a_bits, a_folded, _), (b_lo, b_hi, b_bits, b_folded, _) = a, b
        if 100 * self.sizes[a_hi - 1] < MIN_PERCENT * self.sizes[b_lo]:
            return False
        root = self.component[a_lo]
        if (self.component[a_lo:a_hi] == root).all() and (self.component[b_lo:b_hi] == root).all():
            return False
        overlap = int(np.bitwise_count(a_bits & b_bits).sum()) + min(a_folded, b_folded)
        return (100 + MIN_PERCENT) * overlap >= MIN_PERCENT * int(self.sizes[a_lo] + self.sizes[b_lo])

    def _compare(self, a: tuple, b: tuple, allowed) -> None:
        rows, columns = np.arange(a[0], a[1]), np.arange(b[0], b[1])
        i, j = (x.ravel() for x in np.meshgrid(rows, columns, indexing="ij"))
        open_pairs = (i < j) & (self.component[i] != self.component[j])
        i, j = i[open_pairs], j[open_pairs]
        fresh = allowed(i, j)
        i, j = i[fresh], j[fresh]
        if not len(i):
            return
        overlap = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=1, dtype=np.int64)
        doubt = np.minimum(self.folded[i], self.folded[j])
        needed = MIN_PERCENT * (self.sizes[i] + self.sizes[j])
        for k in np.flatnonzero((100 + MIN_PERCENT) * (overlap + doubt) >= needed):
            x, y = int(i[k]), int(j[k])
            if self.component[x] == self.component[y]:
                continue
            exact = overlap[k]
            if doubt[k]:
                exact = len(np.intersect1d(self.tokens[x], self.tokens[y]))
            if (100 + MIN_PERCENT) * exact >= needed[k]:
                old, new = self.component[y], self.component[x]
                self.component[self.component == old] = new

    def link(self, allowed) -> np.ndarray:
        """Component of each document; ``allowed`` says which pairs this tree has to compare."""
        top = len(self.levels) - 1
        pending = [(top, 0, 0)]
        while pending:
            level, i, j = pending.pop()
            a, b = self.levels[level][i], self.levels[level][j]
            if not self._may_link(a, b):
                continue
            if level == 0:
                self._compare(a, b, allowed)
                continue
            for x in range(*a[4]):
                for y in range(max(x, b[4][0]), b[4][1]):
                    pending.append((level - 1, x, y))
        return self.component


def _link_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each document to the smallest document of its component within the meeting."""
    sources, targets = [], []
    for group in groups(batches, ["meeting", "block_a", "block_b"]):
        n = group.num_rows
        if n == 1:
            continue
        sizes = group.column("n_shingles").to_numpy()
        order = np.argsort(sizes, kind="stable")
        ids = group.column("doc_id").to_numpy()[order]
        keys = group.column("meetings").flatten().to_numpy().reshape(n, MEETINGS)[order]
        earlier = int(np.argmax(keys[0] == group.column("meeting")[0].as_py()))
        blocks = group.column("block").to_numpy()[order]
        across = group.column("block_a")[0].as_py() != group.column("block_b")[0].as_py()
        packed = group.column("shingles")
        tokens = [np.frombuffer(packed[int(i)].as_buffer(), np.uint32) for i in order]

        def allowed(i, j):
            first_shared = ~(keys[i, :earlier] == keys[j, :earlier]).any(axis=1)
            return first_shared & (blocks[i] != blocks[j]) if across else first_shared

        component = SignatureTree(sizes[order], tokens).link(allowed)
        roots = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(roots, component, ids)
        linked = roots[component] != ids
        sources.append(ids[linked])
        targets.append(roots[component][linked])
        if len(sources) >= 1000:
            yield _edge_batch(sources, targets)
            sources, targets = [], []
    if sources:
        yield _edge_batch(sources, targets)


def _edge_batch(sources: list[np.ndarray], targets: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(sources)), pa.array(np.concatenate(targets))], ["doc_id", "linked_to"])


def near_duplicate_groups(documents: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Columns doc_id, n_shingles and component_id, one row per document.

    ``documents`` needs doc_id (unique) and text; other columns are ignored.
    Null texts and texts without a word have no shingles and link with
    nothing; a text of fewer than five words is one shingle.
    """
    texts = documents.select("doc_id", "text")
    sketches = keep(texts.mapInArrow(_sketches, _SKETCH), "shingle-sketches")
    filled = sketches.where("n_shingles > 0")
    same = ["n_shingles", "digest_a", "digest_b"]
    distinct = filled.groupBy(*same).agg(F.min("doc_id").alias("keeper"), F.min("meetings").alias("meetings"))
    distinct = keep(distinct.select("keeper", "n_shingles", "digest_a", "digest_b", "meetings"), "distinct-sets")

    attending = distinct.select(F.col("keeper").alias("doc_id"), "n_shingles", F.explode("meetings").alias("meeting"))
    shared = (
        attending.groupBy("meeting")
        .agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"))
        .where("docs > 1")
        .select("meeting", F.ceil(F.col("shingles") / block_shingles).cast("int").alias("blocks"))
    )
    places = attending.join(shared, "meeting").groupBy("doc_id").agg(F.collect_list(F.struct("meeting", "blocks")).alias("places"))
    places = keep(places.join(distinct.select(F.col("keeper").alias("doc_id"), "n_shingles", "meetings"), "doc_id"), "meeting-places")

    sets = places.join(texts, "doc_id").select("doc_id", "text").mapInArrow(_shingles, _SETS)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    visits = (
        sets.join(places, "doc_id")
        .select("doc_id", "n_shingles", "meetings", "shingles", F.explode("places").alias("place"))
        .select("doc_id", "n_shingles", "meetings", "shingles", "place.*")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .withColumn("block_a", F.least("block", "other"))
        .withColumn("block_b", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    keys = ["meeting", "block_a", "block_b"]
    edges = visits.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_link_meetings, _EDGES)
    linked = connected_components(edges, "doc_id", "linked_to")

    classes = distinct.join(linked, distinct.keeper == linked.node, "left").select(
        *same, F.coalesce("component", "keeper").alias("component_id")
    )
    return sketches.join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups_of_folder(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document in the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without near copies: each group keeps its smallest doc_id."""
    kept = near_duplicate_groups(documents).where("doc_id = component_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")
