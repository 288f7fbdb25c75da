"""What each text filter removes, depending on the filters that ran before it.

Five filters are audited in all 120 orders.  Every document is described once
by a set of bits, one for each filter that it fails; all figures follow from
how many documents of each language have which set.

Four filters look at one text alone.  The fifth fails copies of an earlier
document: the texts whose hash occurs more than once are compared in full with
the smallest doc_id that holds the same text.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.shared import keep, read_table

FILTERS = {"too_short": "A", "repetitive": "B", "capitals": "C", "symbols": "D", "copy": "E"}
BITS = {letter: 1 << i for i, letter in enumerate(FILTERS.values())}

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"


def _steps() -> list[dict]:
    """Every step of every order: its filter's bit and the bits of those before it."""
    return [
        {"filter_order": "".join(order), "step": i + 1, "own": BITS[letter], "before": sum(BITS[x] for x in order[:i])}
        for order in permutations(BITS)
        for i, letter in enumerate(order)
    ]


def text_failures(text: Column) -> Column:
    """The bits of the filters that a text fails by itself. Words are split at spaces and the control characters 9 to 13."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", F.lit("")))
    fails = {
        "too_short": F.size(words) < MIN_WORDS,
        "repetitive": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "capitals": 100 * capitals > MAX_CAPITALS_PERCENT * F.char_length(text),
        "symbols": text.rlike(SYMBOLS),
    }
    bits = [F.when(failed, BITS[FILTERS[name]]).otherwise(0) for name, failed in fails.items()]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def copies(texts: DataFrame) -> DataFrame:
    """The doc_id of every row of (doc_id, text) whose text a smaller doc_id has too.

    The earlier document of each text is found by aggregation, so a text that a
    large share of the rows hold meets the join as one row on that side.
    """
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    repeated = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    candidates = keep(hashed.join(repeated, "hash", "left_semi"), "copy-candidates")
    earlier = candidates.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"))
    c, e = candidates.alias("c"), earlier.alias("e")
    same = (F.col("c.hash") == F.col("e.hash")) & (F.col("c.text") == F.col("e.text")) & (F.col("e.first_id") < F.col("c.doc_id"))
    return c.join(e, same, "left_semi").select("doc_id")


def failure_sets(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, those of good quality and toxic ones, per language (``part``) and set of failed filters (``failed``)."""
    texts = documents.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    alone = texts.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(F.col("text")).alias("failed"))
    copied = copies(texts.select("doc_id", "text")).select("doc_id", F.lit(BITS[FILTERS["copy"]]).alias("failed"))
    marked = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    facts = alone.unionByName(copied, allowMissingColumns=True).unionByName(marked, allowMissingColumns=True)
    per_document = facts.groupBy("doc_id").agg(
        F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"), F.max("toxic").alias("toxic")
    )
    return (
        per_document.where(F.col("part").isNotNull())
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the filters and step in it.

    ``documents`` needs doc_id, lang and text, ``labels`` doc_id, quality and
    toxic; other columns are ignored.  Counts are of the part's documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (its filter fails
    them, but an earlier one removed them), ``unique_fails`` (no other filter
    fails them), ``good_lost`` and ``toxic_lost`` of those removed, and
    ``shapley``, what the step's filter removes over all orders together.

    A null text is empty and a null language is the part ''.  Rows that share a
    doc_id are one document, which fails what any of them fails; rows without
    one are likewise one document.  Documents without labels are neither good
    nor toxic.  An empty table gives no rows.
    """
    schema = "array<struct<filter_order: string, step: int, own: int, before: int>>"
    steps = failure_sets(documents, labels).select("*", F.inline(F.from_json(F.lit(json.dumps(_steps())), schema)))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        steps.groupBy("part", "filter_order", "step", "own")
        .agg(
            total("n", ~fails & ~gone).alias("kept"),
            total("n", fails & ~gone).alias("removed"),
            total("n", fails & gone).alias("redundant"),
            total("n", F.col("failed") == F.col("own")).alias("unique_fails"),
            total("good", fails & ~gone).alias("good_lost"),
            total("toxic", fails & ~gone).alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own")))
        .drop("own")
    )


def audit_folder(spark: SparkSession, root: str) -> DataFrame:
    """Audits the ``documents`` table with its ``labels``."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
