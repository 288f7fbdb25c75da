"""Token counts of texts without their token ids.

A byte-level vocabulary first splits a text into pre-tokens, roughly its words,
and no token spans two of them.  So the pieces of each distinct pre-token are
counted once for the whole corpus, and a document's count is the sum of those
over its pre-tokens, times how often each stands in it.

Most of that sum comes from the corpus's frequent pre-tokens.  At most
``COMMON_WORDS`` of them can stand in more than one in ``COMMON_WORDS`` of all
(document, pre-token) pairs, so those are handed to every task; only the rare
pre-tokens of each document are shuffled and joined to their counts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.shared import keep, read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
COMMON_WORDS = 200_000
# Longer pre-tokens are never handed to every task, which bounds the memory they take there.
COMMON_LENGTH = 40
WORDS_HELD = 100_000
_NAMES = ["row", "word", "n", "n_bytes", "doc_id"]

# How the vocabulary splits text into pre-tokens.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts in Latin script, three times as fast: their letters, numbers and white space written out.
_LATIN = "\x00-\u024f\u2010-\u2027"
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-\u024f", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
_LATIN_SPLIT = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)


class PreTokens:
    """Splits texts as a vocabulary file's tokenizer does, and counts the pieces of what it split."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.split_any = regex.compile(_SPLIT).findall
        self.split_latin = re.compile(_LATIN_SPLIT).findall
        self.beyond_latin = re.compile(f"[^{_LATIN}]").search
        # Special strings are cut out of a text before it is split, and are one token each.
        special = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile(f"({'|'.join(special)})") if special else None

    def split(self, text: str) -> list[str]:
        findall = self.split_any if self.beyond_latin(text) else self.split_latin
        if self.special is None or not self.special.search(text):
            return findall(text)
        parts = self.special.split(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else findall(part))]

    def pieces(self, words: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


@lru_cache(maxsize=2)
def pre_tokens(path: str) -> PreTokens:
    """The splitter of a vocabulary file, built once per worker."""
    return PreTokens(path)


def _distinct_words(path: str):
    """Each pre-token of a task with the number of its documents, in parts of bounded size."""

    def rows(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, held = pre_tokens(path), Counter()
        for batch in batches:
            for text in batch.column("text"):
                held.update(set(splitter.split(text.as_py() or "")))
                if len(held) > WORDS_HELD:
                    yield rows(held)
                    held = Counter()
        yield rows(held)

    return run


def _count_pieces(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokens(path)
        for batch in batches:
            pieces = splitter.pieces(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], [*batch.schema.names, "pieces"])

    return run


def _sum_common(path: str, common):
    """A row for each document with the sum over its common pre-tokens, and one for each of its rare ones with how often it stands there.

    A document's own row has a line break and its number for a word, which no pre-token looks like.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, known = pre_tokens(path), common.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, words, counts, own = [], [], [], []
            for value in batch.column("text"):
                text, total = value.as_py() or "", 0
                for word, n in Counter(splitter.split(text)).items():
                    if word in known:
                        total += n * known[word]
                    else:
                        rows.append(row)
                        words.append(word)
                        counts.append(n)
                own.append((row, f"\n{row}", total, len(text.encode())))
                row += 1
            rare = [pa.array(rows, pa.int64()), pa.array(words, pa.string()), pa.array(counts, pa.int64())]
            none = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([*rare, none, none], _NAMES)
            columns = [pa.array(c) for c in zip(*own)]
            if columns:
                yield pa.RecordBatch.from_arrays([*columns, batch.column("doc_id")], _NAMES)

    return run


def count_tokens(documents: DataFrame, tokenizer_dir: str | None = None, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and whether those are over ``token_limit``.

    ``documents`` needs doc_id and text; other columns are ignored.  A null
    text is an empty one and has no tokens.  Rows that share a doc_id or have
    none are counted each for itself.  ``tokenizer_dir`` (by default
    $TOKENIZER_DIR) has to hold the vocabulary file on every machine.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = documents.select("doc_id", "text")
    words = texts.select("text").mapInArrow(_distinct_words(path), "word string, documents long")
    words = words.groupBy("word").agg(F.sum("documents").alias("documents"))
    words = keep(words.mapInArrow(_count_pieces(path), "word string, documents long, pieces long"), "pre-tokens")

    pairs = words.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    is_common = (F.col("documents") > pairs / COMMON_WORDS) & (F.char_length("word") <= COMMON_LENGTH)
    common = documents.sparkSession.sparkContext.broadcast(dict(words.where(is_common).select("word", "pieces").toArrow().to_pandas().itertuples(index=False)))

    parts = texts.mapInArrow(_sum_common(path, common), "row long, word string, n long, n_bytes long, doc_id long")
    sums = parts.join(words.where(~is_common).select("word", "pieces").hint("shuffle_hash"), "word", "left").withColumn(
        "n", F.col("n") * F.coalesce("pieces", F.lit(1))
    )
    counted = sums.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit"))


def count_folder(spark: SparkSession, root: str) -> DataFrame:
    """Counts the tokens of every text of the ``documents`` table."""
    return count_tokens(read_table(spark, root, "documents"))
