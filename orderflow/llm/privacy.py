"""Finding and removing personal data, and the words that give it away.

Emails, IP addresses, payment cards and phone numbers are found by their
form.  Each value found is a protected entity, and the corpus says which
terms reveal it: for a term t in the documents of entity e,

    disclosure = PMI(t; e) / IC(e)

with the pointwise mutual information of their document counts over the
information content of the entity.  It is 1 for a term that occurs with this
entity only and 0 for one that occurs independently of it.  Terms at or above
``MIN_DISCLOSURE`` are spans of their own wherever they stand in a document that
holds the entity.  A term has to share ``MIN_CONTEXTS`` documents with it that
are no near copies of each other, so that copies of one text are no evidence.

Term counts cover every document.  They are summed per task before the
shuffle; entities and terms are joined as tables, never gathered.  Only texts
that hold an entity can disclose one, so the first scan sets them aside and
no join moves the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.jaccard import near_duplicate_groups
from orderflow.llm.shared import keep, read_table
from orderflow.llm.words import slice_terms, small_slices

KINDS = ["email", "ip", "card", "phone", "term"]
MIN_CONTEXTS = 3
MIN_DISCLOSURE = 0.75
MIN_TERM_CHARS = 3

_FLUSH_TERMS = 1_000_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_TERM = re.compile(r"[^\s!-/:-@\[-`{-~]+")

_SPANS = "array<struct<start: int, kind: int, end: int>>"
_FOUND = f"doc_id long, spans {_SPANS}, entities array<string>, text string"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                free = domain.end()
                yield start, free
        at = text.find("@", max(at + 1, free))


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str, start: int, end: int) -> str:
    return "".join(_DIGITS.findall(text, start, end))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of personal data by form, in order; code points, end exclusive."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(text, m.start(), m.end())
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(text, m.start(), m.end())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _entity(text: str, start: int, kind: int, end: int) -> str:
    return text[start:end].lower() if kind < 2 else _digits(text, start, end)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans by form, the distinct entities they name, and the text where there are any."""
    for batch in batches:
        spans, entities, texts = [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            own = base_spans(text)
            spans.append([{"start": a, "kind": k, "end": b} for a, k, b in own])
            entities.append(sorted({_entity(text, *s) for s in own}))
            texts.append(text if own else None)
        columns = [batch.column("doc_id"), pa.array(spans, _ARROW_SPANS), pa.array(entities, pa.list_(pa.string())), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "entities", "text"])


def _terms(text: str, spans: list[dict]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Places and hashes of the terms outside the spans."""
    parts, free = [], 0
    for s in spans:
        parts += [text[free : s["start"]], " " * (s["end"] - max(free, s["start"]))]
        free = max(free, s["end"])
    found = [m for m in _TERM.finditer("".join([*parts, text[free:]])) if m.end() - m.start() >= MIN_TERM_CHARS]
    return [m.span() for m in found], _term_hashes([m[0] for m in found]).astype(np.int64)


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, spans in zip(batch.column("doc_id"), batch.column("text"), batch.column("spans")):
            terms = np.unique(_terms(text.as_py(), spans.as_py())[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), doc.as_py(), np.int64)), pa.array(terms)], ["doc_id", "term"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every place of a document's disclosing terms."""
    kind = KINDS.index("term")
    for batch in batches:
        marked = []
        for text, spans, wanted in zip(batch.column("text"), batch.column("spans"), batch.column("wanted")):
            places, terms = _terms(text.as_py(), spans.as_py())
            marked.append([{"start": a, "kind": kind, "end": b} for (a, b), hit in zip(places, np.isin(terms, wanted.as_py())) if hit])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marked, _ARROW_SPANS)], ["doc_id", "terms"])


def _term_hashes(terms: list[str]) -> np.ndarray:
    """The hash of each term, as ``slice_terms`` gives it."""
    out = []
    for piece in small_slices(pa.array(terms, pa.string())):
        out.append(slice_terms(piece)[1])
    return np.concatenate([*out, np.zeros(0, np.uint64)])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per term, summed within the task as far as memory allows."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def summed() -> tuple[np.ndarray, np.ndarray]:
        terms, place = np.unique(np.concatenate([t for t, _ in held]), return_inverse=True)
        return terms, np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)

    def batch_of(terms: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int64)), pa.array(docs)], ["term", "docs"])

    for batch in batches:
        for piece in small_slices(batch.column("text")):
            _, terms, _ = slice_terms(piece)
            held.append(np.unique(terms, return_counts=True))
            size += len(held[-1][0])
            if size > _FLUSH_TERMS:
                held = [summed()]
                size = len(held[0][0])
                if size > _FLUSH_TERMS // 2:
                    yield batch_of(*held[0])
                    held, size = [], 0
    if held:
        yield batch_of(*summed())


def _disclosing_terms(documents: DataFrame, found: DataFrame, holders: DataFrame) -> DataFrame:
    """Pairs (entity, term) where the term reveals the entity."""
    entities = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")).where(F.col("with_entity") >= MIN_CONTEXTS)
    often = holders.join(entities.select("entity"), "entity")
    holding = found.where("text IS NOT NULL").select("doc_id", "text", "spans")
    texts = holding.join(often.select("doc_id").distinct(), "doc_id", "left_semi")
    # Near copies are one context.
    contexts = near_duplicate_groups(texts).select("doc_id", F.col("component_id").alias("context"))
    often = keep(often.join(contexts, "doc_id"), "entity-contexts")
    seen = often.groupBy("entity").agg(F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= MIN_CONTEXTS).select("entity")
    often = often.join(seen, "entity")
    own = holding.join(often.select("doc_id").distinct(), "doc_id", "left_semi")
    together = (
        often.join(own.select("doc_id", "text", "spans").mapInArrow(_distinct_terms, "doc_id long, term long"), "doc_id")
        .groupBy("entity", "term")
        .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("doc_id").alias("both"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
    )
    terms = documents.select("text").mapInArrow(_count_terms, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("with_term"))
    n = found.count()
    information = F.log(F.lit(n) / F.col("with_entity"))
    mutual = F.log(F.col("both") * n / (F.col("with_entity") * F.col("with_term")))
    return together.join(entities, "entity").join(terms, "term").where(mutual >= MIN_DISCLOSURE * information).where(information > 0).select("entity", "term")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, kind, end) in order.

    ``documents`` needs doc_id (unique) and text; other columns are ignored.
    ``kind`` is a position in ``KINDS``; offsets are code points, the end
    exclusive.  Null and empty texts have no spans.
    """
    found = keep(documents.select("doc_id", "text").mapInArrow(_find, _FOUND), "personal-data")
    holders = found.select("doc_id", F.explode("entities").alias("entity"))
    wanted = holders.join(_disclosing_terms(documents, found, holders), "entity").groupBy("doc_id").agg(F.collect_set("term").alias("wanted"))
    texts = found.where("text IS NOT NULL").select("doc_id", "text", "spans").join(wanted, "doc_id")
    revealed = texts.select("doc_id", "text", "spans", "wanted").mapInArrow(_mark, f"doc_id long, terms {_SPANS}")
    spans = F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(_SPANS))))
    return found.select("doc_id", "spans").join(revealed, "doc_id", "left").select("doc_id", spans.alias("spans"))


def _joined(spans: Column) -> Column:
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_of_folder(spark: SparkSession, root: str) -> DataFrame:
    """Counts by kind, a digest of the spans found by form, and all spans of each document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    by_form = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    counts = [_count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:-1])]
    return found.select("doc_id", *counts, F.sha2(_joined(by_form), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for value, spans in zip(batch.column("text"), batch.column("_spans")):
            text, found = value.as_py(), spans.as_py()
            if found:
                parts, free = [], 0
                for s in found:
                    if s["start"] >= free:
                        parts += [text[free : s["start"]], f"<{KINDS[s['kind']].upper()}>"]
                    free = max(free, s["end"])
                text = "".join([*parts, text[free:]])
            texts.append(text)
        columns = {name: batch.column(name) for name in batch.schema.names if name != "_spans"}
        columns["text"] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def remove_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, as in ``<EMAIL>``; other columns pass through."""
    spans = find_personal_data(documents).select(F.col("doc_id").alias("_doc_id"), F.col("spans").alias("_spans"))
    joined = documents.join(spans, F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")
    return joined.mapInArrow(_replace, documents.schema)
