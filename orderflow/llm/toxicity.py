"""Toxicity of a text from its nearest labelled examples.

A bounded sample of labelled documents is the index: per term the examples
that hold it and their TF-IDF weights, examples in blocks, and for each
(term, block) the largest weight.  For a text, the block maxima bound the
cosine of every example in a block; blocks are scored exactly from the
highest bound down, and those that cannot reach the nearest examples found
so far are never opened.  The neighbours returned are the exact ones.

The share of toxic neighbours, weighted by cosine, is turned into a
probability by a logistic curve fitted on labelled documents outside the
index.  The neighbours themselves are the evidence for a score.

Terms are words in lower case without punctuation.  The vocabulary is the
terms that occur with one label more often than chance allows (a chi-square
test on the examples): nearness then means sharing words that tell the labels
apart, not sharing a topic.  One more coordinate of fixed weight stands for all
other words: it sets a text with a single telling word, which may be there by
chance, closer to texts with none than to those with many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.calibration import fit_curve
from orderflow.llm.shared import read_table
from orderflow.llm.words import slice_terms, small_slices

EXAMPLES_PER_CLASS = 3000
CALIBRATION_PER_CLASS = 500
NEIGHBOURS = 15
MIN_CHI_SQUARE = 30.0
EVEN_WEIGHT = 0.5
OTHER_WORDS = 12.0
BLOCK = 64
FOLDS = 5
THRESHOLD = 0.5

_DOCS_AT_ONCE = 64
_TERMS = "doc_id long, toxic int, terms binary, counts binary"
_SCORES = "doc_id long, score double, predicted int, evidence array<struct<doc_id: long, toxic: int, cosine: double>>"


def held_out(doc_id: Column | str) -> Column:
    """Documents whose labels are never learned from: a fifth, by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % FOLDS == 0


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in small_slices(batch.column("text")):
            bounds, terms, counts = slice_terms(piece)
            spans = list(zip(bounds[:-1], bounds[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(piece.first, piece.n_docs),
                    batch.column("toxic").slice(piece.first, piece.n_docs),
                    pa.array([terms[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
                ],
                ["doc_id", "toxic", "terms", "counts"],
            )


def _spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of many ranges in one array, and which range each belongs to."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    before = np.cumsum(lengths) - lengths
    return np.arange(len(owner)) + (starts - before)[owner], owner


def _chi_square(toxic_with, with_term, toxic, n) -> np.ndarray:
    """Chi-square statistic of each term's presence against the label."""
    n = max(n, 1)
    expected = with_term * (toxic / n)
    spread = expected * (1 - with_term / n) * (1 - toxic / n)
    return np.divide((toxic_with - expected) ** 2, spread, out=np.zeros(len(expected)), where=spread > 0)


@dataclass
class BlockMaxIndex:
    """Labelled examples by term, in blocks with the largest weight of each term."""

    doc_ids: np.ndarray
    toxic: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    term_blocks: np.ndarray
    blocks: np.ndarray
    block_max: np.ndarray
    block_postings: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    other_words: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def build(cls, doc_ids, toxic, terms: list[np.ndarray], counts: list[np.ndarray]) -> "BlockMaxIndex":
        n = len(doc_ids)
        lengths = np.array([len(t) for t in terms], np.int64)
        vocabulary, ids, seen = np.unique(np.concatenate([*terms, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(n), lengths)
        telling = _chi_square(np.bincount(ids, toxic[owner], len(vocabulary)), seen, toxic.sum(), n) >= MIN_CHI_SQUARE
        kept = telling[ids]
        ids, owner = (np.cumsum(telling) - 1)[ids[kept]], owner[kept]
        vocabulary, seen, lengths = vocabulary[telling], seen[telling], np.bincount(owner, minlength=n)
        idf = np.log((1 + n) / seen)
        raw = (1 + np.log(np.concatenate([*counts, np.ones(0)])[kept])) * idf[ids]
        norms = np.sqrt(np.bincount(owner, raw * raw, n) + OTHER_WORDS**2)
        # Examples with the same strongest term share blocks, which keeps the bounds tight.
        strongest = np.full(n, -1)
        by_weight = np.lexsort((raw * np.sqrt(seen[ids]), owner))
        last = np.cumsum(lengths)[lengths > 0] - 1
        strongest[lengths > 0] = ids[by_weight[last]]
        place = np.empty(n, np.int64)
        order = np.lexsort((doc_ids, strongest))
        place[order] = np.arange(n)
        used = raw > 0
        ids, examples, weights = ids[used], place[owner[used]], (raw / norms[owner])[used]
        other_words = np.zeros(-(-n // BLOCK) * BLOCK)
        other_words[place] = OTHER_WORDS / norms
        by_term = np.lexsort((examples, ids))
        ids, examples, weights = ids[by_term], examples[by_term], weights[by_term]
        keys = ids * (n // BLOCK + 1) + examples // BLOCK
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        return cls(
            doc_ids=doc_ids[order],
            toxic=toxic[order],
            terms=vocabulary,
            idf=idf,
            term_blocks=np.searchsorted(ids[first], np.arange(len(vocabulary) + 1)),
            blocks=examples[first] // BLOCK,
            block_max=np.maximum.reduceat(weights, first) if len(first) else weights,
            block_postings=np.append(first, len(keys)),
            examples=examples,
            weights=weights,
            other_words=other_words,
        )

    def nearest(self, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples of each text, nearest first."""
        n_docs, n = len(bounds) - 1, len(self.doc_ids)
        n_blocks, k = -(-n // BLOCK), min(NEIGHBOURS, n)
        at = np.searchsorted(self.terms, terms)
        known = np.append(self.terms, 0)[at] == terms
        owner, at = np.repeat(np.arange(n_docs), np.diff(bounds))[known], at[known]
        weight = (1 + np.log(counts[known])) * self.idf[at]
        norms = np.sqrt(np.bincount(owner, weight * weight, n_docs) + OTHER_WORDS**2)
        weight = weight / norms[owner]
        entry, source = _spread(self.term_blocks[at], self.term_blocks[at + 1] - self.term_blocks[at])
        owner, weight, block = owner[source], weight[source], self.blocks[entry]
        cell = owner * n_blocks + block
        limits = np.bincount(cell, weight * self.block_max[entry], n_docs * n_blocks).reshape(n_docs, n_blocks)
        limits = limits + np.outer(OTHER_WORDS / norms, self.other_words.reshape(n_blocks, BLOCK).max(axis=1))
        # Until its block is opened an example has the part of its cosine that every text shares.
        scores = np.outer(OTHER_WORDS / norms, self.other_words)
        wanted = limits >= np.partition(limits, -min(2, n_blocks), axis=1)[:, [-min(2, n_blocks)]]
        done = np.zeros_like(wanted)
        while wanted.any():
            open_now = wanted.ravel()[cell]
            e = entry[open_now]
            posting, source = _spread(self.block_postings[e], self.block_postings[e + 1] - self.block_postings[e])
            spot = owner[open_now][source] * scores.shape[1] + self.examples[posting]
            scores += np.bincount(spot, weight[open_now][source] * self.weights[posting], scores.size).reshape(scores.shape)
            done |= wanted
            worst = np.partition(scores, -k, axis=1)[:, [-k]]
            wanted = ~done & (limits > worst)
        # Equal cosines go to the smaller position: the stable sort keeps them in order.
        best = np.argsort(-scores[:, :n], axis=1, kind="stable")[:, :k]
        return best, np.take_along_axis(scores, best, axis=1)

    def votes(self, best: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Log odds of the toxic neighbours' weight against the others'; 0 where there are none."""
        weight, toxic = cosines * cosines, self.toxic[best]
        return np.log(((weight * toxic).sum(axis=1) + EVEN_WEIGHT) / ((weight * (1 - toxic)).sum(axis=1) + EVEN_WEIGHT))

    def probability(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * votes + self.shift)))


def fit_index(documents: DataFrame, labels: DataFrame) -> BlockMaxIndex:
    """The index over a bounded sample of labelled documents that are not held out.

    At most ``EXAMPLES_PER_CLASS`` examples and ``CALIBRATION_PER_CLASS``
    documents for the curve are taken of either label, in the order of a hash
    of their ids.  Their terms and counts, not their texts, reach the driver.
    """
    usable = labels.where("toxic IN (0, 1)").where(~held_out("doc_id")).select("doc_id", "toxic")
    share = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    per_class = EXAMPLES_PER_CLASS + CALIBRATION_PER_CLASS
    picked = None
    for label in (0, 1):
        part = usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    # At most 2 * per_class rows of two numbers.
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").mapInArrow(_example_terms, _TERMS).toArrow()
    ids, toxic = sample["doc_id"].to_numpy(), sample["toxic"].to_numpy()
    terms = [np.frombuffer(x.as_buffer(), np.uint64) for x in sample["terms"]]
    counts = [np.frombuffer(x.as_buffer(), np.uint32) for x in sample["counts"]]
    order = np.lexsort((ids, toxic))
    examples, calibration = [], []
    for label in (0, 1):
        own = [int(i) for i in order if toxic[i] == label]
        n_examples = max(1, len(own) * EXAMPLES_PER_CLASS // per_class)
        # Every fourth or so, so that copies with neighbouring ids fall on both sides.
        spread = sorted(own, key=lambda i: hash((int(ids[i]) * 0x9E3779B1) & 0xFFFFFFFF))
        examples += spread[:n_examples]
        calibration += spread[n_examples:]
    index = BlockMaxIndex.build(ids[examples], toxic[examples], [terms[i] for i in examples], [counts[i] for i in examples])
    # Until the curve is fitted, an even vote has the odds of the labels at large.
    index.slope, index.shift = 1.0, float(np.log((share.get(1, 0) + 0.5) / (share.get(0, 0) + 0.5)))
    if len({int(toxic[i]) for i in calibration}) == 2:
        bounds = np.concatenate(([0], np.cumsum([len(terms[i]) for i in calibration])))
        votes = []
        for lo in range(0, len(calibration), _DOCS_AT_ONCE):
            hi = min(lo + _DOCS_AT_ONCE, len(calibration))
            a, b = bounds[lo], bounds[hi]
            own = calibration[lo:hi]
            votes.append(index.votes(*index.nearest(bounds[lo : hi + 1] - a, np.concatenate([terms[i] for i in own]), np.concatenate([counts[i] for i in own]))))
        y = toxic[calibration]
        taken = np.bincount(y, minlength=2)
        weight = np.array([share[int(v)] / taken[v] for v in y])
        index.slope, index.shift = fit_curve(np.concatenate(votes), y, weight * len(y) / weight.sum())
    return index


def _score(index: BlockMaxIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in small_slices(batch.column("text")):
                bounds, terms, counts = slice_terms(piece)
                for lo in range(0, piece.n_docs, _DOCS_AT_ONCE):
                    hi = min(lo + _DOCS_AT_ONCE, piece.n_docs)
                    a, b = bounds[lo], bounds[hi]
                    best, cosines = index.nearest(bounds[lo : hi + 1] - a, terms[a:b], counts[a:b])
                    score = index.probability(index.votes(best, cosines))
                    found = cosines > 0
                    evidence = pa.StructArray.from_arrays(
                        [pa.array(index.doc_ids[best[found]]), pa.array(index.toxic[best[found]].astype(np.int32)), pa.array(cosines[found])],
                        ["doc_id", "toxic", "cosine"],
                    )
                    offsets = np.concatenate(([0], np.cumsum(found.sum(axis=1)))).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(piece.first + lo, hi - lo),
                            pa.array(score),
                            pa.array((score >= THRESHOLD).astype(np.int32)),
                            pa.ListArray.from_arrays(pa.array(offsets), evidence),
                        ],
                        ["doc_id", "score", "predicted", "evidence"],
                    )

    return run


def score_toxicity(documents: DataFrame, examples: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted and evidence.

    ``examples`` holds the texts of the labelled documents (it may be
    ``documents`` itself), ``labels`` their doc_id and toxic.  A null or empty
    text scores as one without any telling word.  Without any usable label
    every score is 0.
    """
    if labels.where("toxic IN (0, 1)").where(~held_out("doc_id")).isEmpty():
        scored = documents.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), F.lit(None).cast("array<struct<doc_id: long, toxic: int, cosine: double>>").alias("evidence"))
    else:
        scored = documents.select("doc_id", "text").mapInArrow(_score(fit_index(examples, labels)), _SCORES)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "evidence")


def score_folder(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document in the ``documents`` table, learned from ``labels``."""
    documents = read_table(spark, root, "documents")
    return score_toxicity(documents, documents, read_table(spark, root, "labels"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text is not predicted toxic."""
    scores = score_toxicity(documents, documents, labels)
    return documents.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti")
