"""Quality rules: fixed counts over a text, and a trained quality model.

The model is a logistic regression on hashed word and character n-grams,
trained on labelled documents and calibrated on others.  A text's score is
the mean weight of its words and word pairs plus the mean weight of its
character trigrams, so scoring is a table lookup per position, done for many
documents of an Arrow batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.calibration import fit_curve
from orderflow.llm.shared import read_table
from orderflow.llm.words import IS_SPACE, TextSlice, Words, mix, span_hashes, split_words, text_slices, windows

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_QUALITY = 0.5

TRAINING_ROWS = 2000
CALIBRATION_SHARE = 4
BITS = 12
PENALTY = 0.01

_SIZE = 1 << BITS
_SCALE = 10.0
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_RULES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality double"


def _per_doc(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_lines(piece: TextSlice, words: Words) -> np.ndarray:
    """Per document, lines with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(piece.data == 10)
    starts = np.union1d(piece.offsets[:-1], breaks + 1)
    starts = starts[starts < len(piece.data)]
    ends = np.append(starts[1:], len(piece.data))
    ends = ends - (piece.data[ends - 1] == 10) if len(ends) else ends
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    docs = np.searchsorted(piece.offsets, starts, side="right") - 1
    keys = span_hashes(piece.data, starts, ends) ^ mix(docs.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(docs, minlength=piece.n_docs) - np.bincount(docs[first], minlength=piece.n_docs)


def _repeated_words(words: Words) -> np.ndarray:
    """Per document, words inside windows that occur in it more than once."""
    first, hashes = windows(words, REPEAT_WINDOW)
    _, place, seen = np.unique(hashes ^ mix(words.docs[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    first = first[seen[place] > 1]
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + REPEAT_WINDOW, -1)
    return _per_doc(np.cumsum(edge[:-1]) > 0, words.bounds)


def _features(piece: TextSlice, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of a slice: for each group, the feature and the document of every occurrence."""
    shift = np.uint64(64 - BITS)
    first, pairs = windows(words, 2)
    word = np.concatenate([words.hashes >> shift, pairs >> shift]).astype(np.int64)
    word_docs = np.concatenate([words.docs, words.docs[first]])
    data = piece.data.astype(np.uint64)
    trigrams = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    docs = np.repeat(np.arange(piece.n_docs), np.diff(piece.offsets))
    within = docs[:-2] == docs[2:]
    trigram = ((trigrams[within] * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)
    return [(word, word_docs), (trigram + _SIZE, docs[:-2][within])]


@dataclass
class QualityModel:
    """Weights per hashed feature and the curve that turns a score into the probability of good quality."""

    weights: np.ndarray
    slope: float
    shift: float

    def quality(self, piece: TextSlice, words: Words) -> np.ndarray:
        score = np.zeros(piece.n_docs)
        for feature, docs in _features(piece, words):
            count = np.bincount(docs, minlength=piece.n_docs)
            score += np.bincount(docs, self.weights[feature], piece.n_docs) / np.maximum(count, 1)
        return 1 / (1 + np.exp(-(self.slope * _SCALE * score + self.shift)))


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The feature frequencies of each labelled text, as half-precision numbers."""
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            words = split_words(piece, lower=False)
            rows = np.zeros((piece.n_docs, 2 * _SIZE), np.float32)
            for feature, docs in _features(piece, words):
                count = np.maximum(np.bincount(docs, minlength=piece.n_docs), 1)
                np.add.at(rows, (docs, feature), (_SCALE / count[docs]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(piece.first, piece.n_docs),
                    batch.column("quality").slice(piece.first, piece.n_docs),
                    pa.array([r.astype(np.float16).tobytes() for r in rows], pa.binary()),
                ],
                ["doc_id", "quality", "features"],
            )


def _regression(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with an L2 penalty, by Newton steps on one coefficient per row."""
    kernel = (rows @ rows.T).astype(np.float64) + 1
    a = np.zeros(len(rows))
    for _ in range(12):
        f = kernel @ a
        p = 1 / (1 + np.exp(-f))
        spread = np.maximum(p * (1 - p), 1e-5)
        a = np.linalg.solve(kernel + np.diag(PENALTY * len(rows) / 100 / spread), f + (good - p) / spread)
    return rows.T @ a.astype(np.float32)


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the model on at most ``TRAINING_ROWS`` labelled documents, taken in the order of a hash of their ids.

    One in ``CALIBRATION_SHARE`` of them fits the probability curve instead of
    the weights.  Without both labels in the sample every text counts as good.
    """
    picked = labels.where("quality IN (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").mapInArrow(_example_features, "doc_id long, quality int, features binary").toArrow()
    order = np.argsort(sample["doc_id"].to_numpy())
    good = sample["quality"].to_numpy()[order]
    rows = np.zeros((len(good), 2 * _SIZE), np.float32)
    for i, packed in enumerate(sample["features"]):
        rows[i] = np.frombuffer(packed.as_buffer(), np.float16)
    rows = rows[order]
    held = np.arange(len(good)) % CALIBRATION_SHARE == 0
    if len(set(good[~held])) < 2 or len(set(good[held])) < 2:
        return QualityModel(np.zeros(2 * _SIZE), 0.0, 10.0)
    weights = _regression(rows[~held], good[~held])
    slope, shift = fit_curve(rows[held] @ weights, good[held], np.ones(held.sum()))
    return QualityModel(weights.astype(np.float64), slope, shift)


def _apply_rules(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                words = split_words(piece)
                in_word = ~IS_SPACE[piece.data] & ((piece.data & 0xC0) != 0x80)
                columns = [
                    words.counts,
                    _per_doc(in_word, piece.offsets),
                    _per_doc(_SYMBOLS[piece.data], piece.offsets),
                    _repeated_lines(piece, words),
                    _repeated_words(words),
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(piece.first, piece.n_docs), *(pa.array(c, pa.int64()) for c in columns), pa.array(model.quality(piece, words))],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality"],
                )

    return run


def apply_quality_rules(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document with its counts, the model's quality, base_failed and kept.

    ``documents`` needs doc_id and text; other columns are ignored.  A null
    or empty text has no words and fails the fixed rules, as does any text of
    fewer than ``MIN_WORDS`` words or with more than ``MAX_REPEAT_PERCENT`` %
    of its words inside repeated windows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rated = documents.select("doc_id", "text").mapInArrow(_apply_rules(model), _RULES).withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (F.col("quality") >= MIN_QUALITY)
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "quality")


def rate_folder(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document in the ``documents`` table, learned from ``labels``."""
    documents = read_table(spark, root, "documents")
    return apply_quality_rules(documents, train_quality_model(documents, read_table(spark, root, "labels")))
