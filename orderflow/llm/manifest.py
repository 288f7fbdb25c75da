"""Merkle manifest of a document table, and proofs that documents are unchanged.

Every document is a leaf.  The leaves of one language, in order of doc_id, are
hashed in runs of eight until one hash is left, its subroot, and the subroots
are joined the same way into one root, which stands for the whole table.

The built levels are kept as rows: a run holds the hashes it was made from and
names the run that it became part of.  A recursive query climbs from the leaves
to the root, with the hash of each document as it is now in the leaf's place,
and collects the other hashes on the way, which are the leaf's proof.  The
leaves of one run share that way, so they climb as one row.

All leaves pass the same few runs near the root.  Those are stored in one copy
for each block of leaves below them, so no more than a block meets on one key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.shared import keep, read_table
from orderflow.operators.keys import assign_ids

RUN = 8
LEAVES_PER_COPY = RUN**4
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

# A run's id is its place in its level, with the level's number in the upper bits.
_LEVEL = 1 << 56
# The first level that joins subroots; no language has this many levels of its own.
_JOINING = 40
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_BEFORE, _AFTER = f"array_join(slice({{0}}, 1, {{1}}), '')", f"array_join(slice({{0}}, {{1}} + 2, {RUN}), '')"
_CLIMB = f"""
WITH RECURSIVE climb (run, hashes, others, subroot, root, parent, nth, copies) AS (
  SELECT run, hashes, X'', subroot, hash, parent, nth, copies FROM {{starts}}
  UNION ALL
  SELECT run, transform(hashes, h -> unhex(sha2(concat(before, lower(hex(h)), after), 256))), concat(others, unhex(concat(before, after))),
         subroot, root, parent, nth, copies
  FROM (
    SELECT c.run, c.hashes, c.others, coalesce(c.subroot, r.subroot) AS subroot,
           r.hash AS root, r.parent, r.nth, r.copies,
           {_BEFORE.format("r.members.hash", "c.nth")} AS before, {_AFTER.format("r.members.hash", "c.nth")} AS after
    FROM climb c JOIN {{runs}} r ON r.run = c.parent AND r.copy = c.run % c.copies
  )
)
SELECT run, hashes, lower(hex(others)) AS others, subroot, root FROM climb WHERE parent IS NULL
"""
_RESULT = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_hash(text: Column) -> Column:
    """SHA-256 over a document's fields: each as its length in bytes, a colon and its value, or ``-`` for a null."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _copies(level: int, total: int) -> int:
    """How often a run is stored: once for each block of leaves that can lie below it."""
    return max(1, min(RUN**level, total) // LEAVES_PER_COPY)


def _level(nodes: DataFrame, level: int, total: int, n_trees: int) -> DataFrame:
    """The runs over ``nodes``: tree, first, size, number, hash, doc_id, now.

    ``size`` is how many nodes a tree has on their level, ``number`` counts
    them from 0, and ``first`` sets the ids of trees apart.  A tree's only
    leaf is its subroot as it stands.  The last run of a language belongs to
    the joining levels, where there is more than one language.
    """
    members = F.sort_array(F.collect_list(F.struct("number", "hash", "doc_id", "now")))
    runs = nodes.groupBy("tree", "first", "size", F.expr(f"number div {RUN}").alias("place")).agg(members.alias("members"))
    joined = F.when(F.col("size") == 1, F.col("members.hash")[0]).otherwise(F.sha2(F.array_join("members.hash", ""), 256))
    is_last = F.col("size") <= RUN
    languages = level < _JOINING
    up, step = F.expr(f"place div {RUN}"), F.col("place") % RUN
    if languages and n_trees > 1:
        above = F.when(is_last, F.lit(_JOINING * _LEVEL) + F.expr(f"tree div {RUN}")).otherwise(F.lit((level + 1) * _LEVEL) + F.col("first") + up)
        nth = F.when(is_last, F.col("tree") % RUN).otherwise(step)
        copies = F.when(is_last, F.lit(_copies(_JOINING, total))).otherwise(F.lit(_copies(level + 1, total)))
    else:
        above = F.when(~is_last, F.lit((level + 1) * _LEVEL) + F.col("first") + up)
        nth, copies = step, F.lit(_copies(level + 1, total))
    return runs.select(
        "tree",
        "first",
        F.ceil(F.col("size") / RUN).alias("size"),
        F.col("place").alias("number"),
        joined.alias("hash"),
        F.lit(None).cast("long").alias("doc_id"),
        F.lit(None).cast("string").alias("now"),
        "members",
        (F.lit(level * _LEVEL) + F.col("first") + F.col("place")).alias("run"),
        above.alias("parent"),
        nth.cast("int").alias("nth"),
        copies.alias("copies"),
        F.when(is_last & F.lit(languages), joined).alias("subroot"),
    )


def _levels(nodes: DataFrame, largest: int, first_level: int, total: int, n_trees: int) -> list[DataFrame]:
    """All levels of runs above ``nodes``, lowest first, each kept as a table."""
    levels: list[DataFrame] = []
    while not levels or largest > 1:
        levels.append(keep(_level(nodes, first_level + len(levels), total, n_trees), "manifest-level"))
        nodes, largest = levels[-1].where("size > 1"), -(-largest // RUN)
    return levels


def _stored(runs: DataFrame, level: int, total: int) -> DataFrame:
    copy = F.explode(F.sequence(F.lit(0), F.lit(_copies(level, total) - 1)))
    return runs.select("run", copy.alias("copy"), "members", "hash", "parent", "nth", "copies", "subroot")


def _climb(starts: DataFrame, runs: DataFrame) -> DataFrame:
    """The way of every start to the root; the session's limit on rows of a recursive query is lifted for this query alone."""
    spark = starts.sparkSession
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        return keep(spark.sql(_CLIMB, starts=starts, runs=runs), "manifest-proofs")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)


def verify_documents(documents: DataFrame, current_text: Column | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    The manifest is built from ``documents``, which needs doc_id, source,
    lang, n_chars and text; other columns are ignored.  ``current_text`` is
    the text that a document is said to have now, by default its own; it is
    verified when that text, with the document's proof, leads to the same root.

    A null is a value of its own, in every field; null languages come first.
    Rows that share a doc_id or have none are separate leaves in the order of
    their hashes.  An empty table gives no rows.
    """
    now = F.col("text") if current_text is None else current_text
    leaves = documents.select("lang", "doc_id", leaf_hash(F.col("text")).alias("hash"), leaf_hash(now).alias("now"))
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("hash"), F.col("now")]
    placed = assign_ids(leaves, order, start=0, id_col="place")
    trees = placed.groupBy(F.col("lang").alias("_lang")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = keep(assign_ids(trees, ["first"], start=0, id_col="tree"), "manifest-trees")
    total, largest, n_trees = trees.agg(F.sum("size"), F.max("size"), F.count(F.lit(1))).first()
    if not total:
        return documents.sparkSession.createDataFrame([], _RESULT)

    nodes = placed.join(trees, F.col("lang").eqNullSafe(F.col("_lang"))).withColumn("number", F.col("place") - F.col("first"))
    levels = dict(enumerate(_levels(nodes, largest, 1, total, n_trees), 1))
    if n_trees > 1:
        subroots = reduce(DataFrame.unionByName, levels.values()).where("size = 1")
        columns = {"number": F.col("tree"), "tree": F.lit(-1), "first": F.lit(0), "size": F.lit(n_trees)}
        levels |= dict(enumerate(_levels(subroots.withColumns(columns), n_trees, _JOINING, total, n_trees), _JOINING))

    before, after = _BEFORE.format("members.hash", "i"), _AFTER.format("members.hash", "i")
    # Only a leaf that is alone in its language is its own run's hash.
    hashes = f"transform(members, (m, i) -> unhex(IF(hash = m.hash, m.now, sha2(concat({before}, m.now, {after}), 256))))"
    starts = levels[1].withColumn("hashes", F.expr(hashes))
    runs = reduce(DataFrame.unionByName, [_stored(r, level, total) for level, r in levels.items()])
    climbed = levels[1].select("run", "members").join(_climb(starts, runs), "run")
    folded = F.lower(F.hex(F.col("hashes")[F.col("i")]))
    return climbed.select("*", F.posexplode("members").alias("i", "own")).select(
        F.col("own.doc_id").alias("doc_id"),
        F.col("own.hash").alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.concat(F.expr(before), F.expr(after), "others"), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )


def lower_cased_third() -> Column:
    """The text as a careless copy leaves it: A to Z in lower case where 3 divides the checksum of the doc_id."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))


def verify_folder(spark: SparkSession, root: str) -> DataFrame:
    """Proofs of the ``documents`` table against a copy in which a third of the texts were lower-cased."""
    return verify_documents(read_table(spark, root, "documents"), lower_cased_third())
