"""Encoding and decoding with a merge-type (BPE) sentence-piece vocabulary.

Encoding does not merge step by step.  An Aho-Corasick automaton gives every
piece that starts at each position; the encoder walks on with the longest one
whose neighbour it is compatible with, takes shorter ones where it is not,
and steps back where none is left, marking that position as failed so that it
is never tried again.  Two adjacent pieces are compatible when merging their
characters anew gives the same two pieces; a sequence of compatible
neighbours is the one result of merging the whole text.

Text is cut into units where no piece can span the cut: before spaces, around
line breaks, and between letters and other characters.  Each worker remembers
the ids of units it has seen.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.shared import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
REMEMBERED_UNITS = 600_000

_DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        surface = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                surface.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                surface.append(b"")
            else:
                self.scores[piece], self.ids[piece] = model.get_score(i), i
                self.automaton.add_word(piece, len(piece))
                surface.append(piece.replace(SPACE, " ").encode())
        self.automaton.make_automaton()
        self.cut = self._unit_pattern()
        self.lengths = np.array([len(s) for s in surface])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.compatible: dict[tuple[str, str], bool] = {}
        self.units: dict[str, bytes] = {}

    def _unit_pattern(self) -> re.Pattern:
        """Cuts text into units; letters that pieces join with other characters do not count as letters."""
        letter = re.compile(r"[^\W\d_]")
        joined = {"_"}
        for piece in self.ids:
            for a, b in zip(piece.lstrip(SPACE), piece.lstrip(SPACE)[1:]):
                if bool(letter.match(a)) != bool(letter.match(b)):
                    joined.add(a if letter.match(a) else b)
        joined = re.escape("".join(sorted(joined)))
        return re.compile(rf" *[^\W\d{joined}]+| *(?:[^\w \n]|[\d{joined}])+| +|\n+")

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best-scored adjacent pair first, the left one of equals."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        fits = self.compatible[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return fits

    def _encode_unit(self, unit: str) -> list[int]:
        """Ids of a unit, with spaces already written as the vocabulary does."""
        matches: list[list[int]] = [[] for _ in unit]
        for last, length in self.automaton.iter(unit):
            matches[last - length + 1].append(last + 1)
        # Longer matches end later, so each list of ends is in ascending order.
        size, compatible = len(unit), self.compatible
        failed = bytearray(size + 1)
        taken: list[tuple[int, str, list[int]]] = []
        at, left, ends = 0, "", matches[0].copy()
        while at < size:
            if not matches[at]:
                # A character outside the vocabulary stands alone and is spelled in bytes.
                taken.append((at, left, []))
                at, left = at + 1, ""
            else:
                while ends:
                    stop = ends.pop()
                    if not failed[stop]:
                        piece = unit[at:stop]
                        fits = compatible.get((left, piece))
                        if fits or fits is None and self._fits(left, piece):
                            taken.append((at, left, ends))
                            at, left = stop, piece
                            break
                else:
                    failed[at] = 1
                    at, left, ends = taken.pop()
                    continue
            if at < size:
                ends = matches[at].copy()
        ids: list[int] = []
        for (start, _, _), stop in zip(taken, [*(t[0] for t in taken[1:]), size]):
            piece = unit[start:stop]
            ids.extend([self.ids[piece]] if matches[start] else [self.bytes[b] for b in piece.encode()])
        return ids

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text, the begin and end ids included."""
        found = self.cut.findall(" " + text.replace(SPACE, " ")) if text else []
        if len(self.units) > REMEMBERED_UNITS:
            self.units.clear()
        units = self.units
        for unit in set(found).difference(units):
            units[unit] = np.array(self._encode_unit(unit.replace(" ", SPACE)), "<u4").tobytes()
        inner = np.frombuffer(b"".join([units[u] for u in found]), "<u4")
        return np.concatenate([[self.begin], inner, [self.end]]).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; the space put before the first word is taken off."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.surface[places].tobytes().decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of a vocabulary file, built once per worker."""
    return PieceCodec(path)


def _digest(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(path)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for value in batch.column("text"):
                ids = pieces.encode(value.as_py() or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(pieces.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def _ids(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(path)
        for batch in batches:
            ids = [pieces.encode(v.as_py() or "").astype(np.int32) for v in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return run


def _model_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Columns doc_id and ids.  A null text is an empty one: its begin and end ids alone.

    ``tokenizer_dir`` (by default $TOKENIZER_DIR) has to hold the model file
    on every machine.  Columns other than doc_id and text are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(_ids(_model_path(tokenizer_dir)), "doc_id long, ids array<int>")


def round_trip_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of ids, their digest, and the digest of the text decoded from them."""
    return documents.select("doc_id", "text").mapInArrow(_digest(_model_path(tokenizer_dir)), _DIGESTS)


def round_trip_folder(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes every text of the ``documents`` table."""
    return round_trip_digests(read_table(spark, root, "documents"))
