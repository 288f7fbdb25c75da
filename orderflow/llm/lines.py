"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Built from Spark's own expressions only; no Python runs on the executors.

1. Every line of at least ``MIN_CHARS`` characters gets a number, two 64-bit
   hashes of its text and the smallest hashes of its character shingles.  A
   shingle is ``SHINGLE_CHARS`` characters from any position on.  Shorter lines
   are headings, bullets and the like, and are always kept.
2. Lines with equal text are one from here on.
3. Each two of a line's first four minima are a band.  Two lines at similarity s
   keep each minimum with probability s, so they share a band with 97 % at 0.8
   and with more above it.  In each band every line is paired with the first one.
4. Pairs are verified by the exact Jaccard similarity of their full shingle
   sets.  Lines that differ from the first line of a band may still resemble
   each other: they meet again in narrower bands, of three and then four minima,
   with another first line each.  So the pairs grow with the lines, not with the
   square of a band.
5. Connected components of the verified pairs keep the line that comes first
   in the table.

Equal and connected lines are only ever reduced to a minimum or joined with one
row per key, so a line that a third of all documents repeat is combined before
the shuffle.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.shared import keep, read_table
from orderflow.operators.components import connected_components

MIN_CHARS = 20
SHINGLE_CHARS = 12
MIN_PERCENT = 80
MINIMA = 6
# Of how many minima each band takes how many, from the first meeting to the last.
MEETINGS = [(4, 2), (6, 3), (6, 4)]


def _shingles(line: Column) -> Column:
    """Hashes of the characters from each position on, while enough are left.

    Positions are those of UTF-16, where a slice of bytes is found without
    reading the line from its start.  The array around the encoded line keeps
    it from being encoded again for each slice.
    """
    size = 2 * SHINGLE_CHARS

    def hashes(encoded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(encoded) - (size - 1), F.lit(2))
        return F.transform(starts, lambda i: F.xxhash64(F.substring(encoded, i, F.lit(size))))

    return F.flatten(F.transform(F.array(F.encode(line, "UTF-16LE")), hashes))


def _number_lines(documents: DataFrame) -> DataFrame:
    line = F.col("line")

    def signature(shingles: Column) -> Column:
        return F.struct(F.size(shingles).alias("size"), F.slice(F.sort_array(shingles), 1, MINIMA).alias("minima"))

    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.length("line") >= MIN_CHARS)
    lines = lines.select(
        "doc_id",
        "line_no",
        F.xxhash64(line).alias("hash_a"),
        F.xxhash64(line, F.lit(1)).alias("hash_b"),
        # In an array of one, so that the shingles are made once for both parts.
        F.get(F.transform(F.array(F.array_distinct(_shingles(line))), signature), F.lit(0)).alias("own"),
    )
    minima = [F.get("own.minima", F.lit(i)).alias(f"m{i}") for i in range(MINIMA)]
    return lines.select(F.monotonically_increasing_id().alias("line"), "doc_id", "line_no", "hash_a", "hash_b", "own.size", *minima)


def _bands(distinct: DataFrame, minima: int, taken: int) -> DataFrame:
    """Each line with its bands; one with too few shingles has a single band of all of them."""
    first, *others = [[f"m{i}" for i in chosen] for chosen in combinations(range(minima), taken)]
    keys = [F.when(F.col("m0").isNotNull(), F.xxhash64(*first)), *[F.when(F.col(c[-1]).isNotNull(), F.xxhash64(*c)) for c in others]]
    return distinct.select("line", F.explode(F.array_compact(F.array(*keys))).alias("band"))


def _candidates(bands: DataFrame) -> DataFrame:
    """Each line of a band with the band's first line."""
    first = bands.groupBy("band").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "first")
    return bands.join(first, "band").where("line != first").select("line", "first").distinct()


def _texts(documents: DataFrame, lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Text and number of distinct shingles of each line that shares a band."""
    wanted = candidates.select("line").unionByName(candidates.select(F.col("first").alias("line"))).distinct()
    places = lines.select("line", "doc_id", "line_no", "size").join(wanted, "line").groupBy("doc_id").agg(F.collect_list(F.struct("line", "line_no", "size")).alias("places"))
    texts = documents.select("doc_id", F.split("text", "\n").alias("all_lines")).join(places, "doc_id")
    chosen = F.transform("places", lambda p: F.struct(p["line"].alias("line"), F.get("all_lines", p["line_no"]).alias("text"), p["size"].alias("size")))
    return texts.select(F.inline(chosen))


def _compared(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidate pairs, and whether their full shingle sets are similar enough."""
    a = texts.select("line", F.col("text").alias("a"), F.col("size").alias("size_a"))
    b = texts.select(F.col("line").alias("first"), F.col("text").alias("b"), F.col("size").alias("size_b"))
    shared = F.size(F.array_intersect(_shingles(F.col("a")), _shingles(F.col("b"))))
    # Sets of too different sizes cannot be similar, whatever they hold.
    sizes = 100 * F.least("size_a", "size_b") >= MIN_PERCENT * F.greatest("size_a", "size_b")
    alike = (100 + MIN_PERCENT) * shared >= MIN_PERCENT * (F.col("size_a") + F.col("size_b"))
    return candidates.join(a, "line").join(b, "first").select("line", "first", F.when(sizes, alike).otherwise(False).alias("alike"))


def _links(documents: DataFrame, lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Pairs of similar lines that connect each line with those it resembles."""
    meeting, texts, links = distinct, None, []
    for minima, taken in MEETINGS:
        candidates = keep(_candidates(_bands(meeting, minima, taken)), "line-pairs")
        if texts is None:
            texts = keep(_texts(documents, lines, candidates), "line-texts")
        compared = keep(_compared(candidates, texts), "compared-lines")
        links.append(compared.where("alike").select("line", "first"))
        meeting = distinct.join(compared.where("NOT alike").select("line").distinct(), "line", "left_semi")
    return reduce(DataFrame.unionByName, links)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Columns doc_id and dropped: the 0-based numbers of the lines to remove, for documents that have any."""
    lines = keep(_number_lines(documents), "lines")
    minima = [F.min(f"m{i}").alias(f"m{i}") for i in range(MINIMA)]
    distinct = keep(lines.groupBy("hash_a", "hash_b").agg(F.min("line").alias("line"), F.count(F.lit(1)).alias("uses"), *minima), "distinct-lines")
    linked = connected_components(_links(documents, lines, distinct), "line", "first")
    keepers = (
        distinct.join(linked.withColumnRenamed("node", "line"), "line", "left")
        .where("uses > 1 OR component != line")
        .select("hash_a", "hash_b", F.coalesce("component", "line").alias("kept"))
    )
    return (
        lines.select("line", "doc_id", "line_no", "hash_a", "hash_b")
        .join(keepers, ["hash_a", "hash_b"])
        .where("line != kept")
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("dropped"))
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines, with n_lines_dropped added.

    ``documents`` needs doc_id (unique) and text; other columns pass through
    unchanged, but for an earlier n_lines_dropped, which is replaced.  Null and empty texts stay as they are.  A document keeps its
    row even when all its lines are repeated; its text is then empty.
    """
    repeated = repeated_lines(documents).alias("repeated")
    numbers = F.col("repeated.dropped")
    rest = F.filter(F.split("own.text", "\n"), lambda line, i: ~F.array_contains(numbers, i))
    text = F.when(numbers.isNull(), F.col("own.text")).otherwise(F.array_join(rest, "\n")).alias("text")
    columns = [text if c == "text" else F.col(f"own.`{c}`") for c in documents.columns if c != "n_lines_dropped"]
    joined = documents.alias("own").join(repeated, F.col("own.doc_id") == F.col("repeated.doc_id"), "left")
    return joined.select(*columns, F.coalesce(F.size(numbers), F.lit(0)).alias("n_lines_dropped"))


def drop_emptied(documents: DataFrame) -> DataFrame:
    """Result of ``drop_repeated_lines`` without the documents that have nothing of their own left.

    Those have lost every line that was compared, and each short line they
    still hold also stands in a document that has not.  A document with short
    lines found nowhere else, such as a poem above a licence, stays.
    """
    parts = F.split("text", "\n")
    compared = F.exists(parts, lambda line: (F.length(line) >= MIN_CHARS) & (F.trim(line) != ""))
    emptied = (F.col("n_lines_dropped") > 0) & ~F.coalesce(compared, F.lit(False))
    short = F.explode(F.filter(parts, lambda line: (F.trim(line) != "") & (F.length(line) < MIN_CHARS))).alias("short")
    left = keep(documents.where(emptied).select("doc_id", short).distinct(), "short-lines")
    elsewhere = documents.where(~emptied).select(short).join(left.select("short").distinct(), "short", "left_semi").distinct()
    own = left.join(elsewhere, "short", "left_anti").select("doc_id").distinct().withColumnRenamed("doc_id", "_own")
    return documents.join(own, F.col("doc_id") == F.col("_own"), "left").where(~emptied | F.col("_own").isNotNull()).drop("_own")


def clean_folder(spark: SparkSession, root: str) -> DataFrame:
    """Each document of the ``documents`` table with its remaining text and the number of lines removed."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
