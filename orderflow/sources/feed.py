"""Parsing and validating raw order files.

A raw file arrives as rows (file_name, line_no, line).  Line 1 is the header;
data lines split on ';' (quotes are data) into 25 fields bound by position,
an empty field is null, and a trailing CR is dropped.  A line is valid when
it has 25 fields, every typed field parses, the quantity is at least one and
no text exceeds its limit.  Every non-empty data line lands in exactly one
of ``read_feed`` (typed lines) and ``validate_feed`` (rejects with the first
failing check).  Parsing is a per-row projection of built-in expressions, so
it runs inside whole-stage code generation and scales with the files.

For files still on disk, ``read_raw_files`` turns them into the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.schemas import FEED_COLUMNS, FEED_TYPES, TEXT_COLUMNS, text_limit

SEPARATOR = ";"
HEADER = SEPARATOR.join(FEED_COLUMNS)
ID_FIELDS = ["source_product_id", "source_order_id", "source_item_id"]
DATE_FIELDS = ["purchase_date", "payment_date"]

_WHOLE = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A decimal with a point that fits decimal(10,2): up to 8 integer and 2 fraction digits.
_PRICE = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def read_raw_files(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Text files as (file_name, line_no, line) rows, however large a file is.

    Spark reads a large file in blocks, in as many tasks.  A line's number is
    its place in its block plus the lines of the file's earlier blocks.  The
    lines are checkpointed as they are read, so that their places stay the same
    when a task is repeated.  Lines end with LF; a CR before it stays.
    """
    place = F.monotonically_increasing_id()
    text = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            place.alias("_place"),
            text.alias("line"),
        )
        .checkpoint(eager=True)
    )
    # One row per block of a file.
    blocks = lines.groupBy("_file", "_block").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return lines.join(blocks, ["_file", "_block"]).select("file_name", number.cast("int").alias("line_no"), "line")


def _clean(line: Column) -> Column:
    """The line without one trailing CR."""
    return F.regexp_replace(line, r"\r\z", "")


def _field(c: str) -> Column:
    v = F.col(f"_raw_{c}")
    return F.when(v != "", v)


def _typed(c: str) -> Column:
    v = _field(c)
    t = FEED_TYPES.get(c)
    if c in ID_FIELDS:
        return F.when(v.rlike(_WHOLE), v.try_cast("bigint"))
    if c in DATE_FIELDS:
        return F.when(v.rlike(_DATE), v.try_cast("date"))
    if c == "quantity":
        return F.when(v.rlike(_WHOLE), v.try_cast("int"))
    if c == "price":
        return F.when(v.rlike(_PRICE), v.try_cast("decimal(10,2)"))
    assert t is None
    return v


def parse_lines(raw: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Every non-empty data line with its fields typed and its first fault.

    Adds ``reason`` (null for a valid line), the cleaned ``line``, and the 25
    typed columns.  Header lines are dropped here; see ``header_faults``.
    """
    data = (
        raw.withColumn("line", _clean(F.col("line")))
        .where((F.col("line_no") > 1) & (F.col("line") != ""))
        .withColumn("_fields", F.split(F.col("line"), re.escape(sep), -1))
    )
    # The split fields go through a generator, which Catalyst does not fold
    # into the expressions above it: each line is split once, not once per
    # field reference.
    split = F.struct(
        F.size("_fields").alias("_n"),
        *[F.try_element_at(F.col("_fields"), F.lit(i + 1)).alias(f"_raw_{c}") for i, c in enumerate(FEED_COLUMNS)],
    )
    fields = data.select("file_name", "line_no", "line", F.inline(F.array(split)))
    typed = fields.select(
        "file_name", "line_no", "line", "_n", *[f"_raw_{c}" for c in FEED_COLUMNS], *[_typed(c).alias(c) for c in FEED_COLUMNS]
    )
    # A typed field fails when it is present but did not parse.
    type_fault = F.lit(False)
    for c in FEED_TYPES:
        type_fault = type_fault | (_field(c).isNotNull() & F.col(c).isNull())
    length_fault = F.lit(False)
    for c in TEXT_COLUMNS:
        length_fault = length_fault | F.coalesce(F.char_length(c) > text_limit(c), F.lit(False))
    reason = (
        F.when(F.col("_n") != len(FEED_COLUMNS), F.lit("field_count"))
        .when(type_fault, F.lit("type"))
        .when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("quantity"))
        .when(length_fault, F.lit("length"))
    )
    return typed.withColumn("reason", reason).drop("_n", *[f"_raw_{c}" for c in FEED_COLUMNS])


def read_feed(raw: DataFrame) -> DataFrame:
    """Valid lines, typed, keyed by file and line number."""
    return parse_lines(raw).where(F.col("reason").isNull()).select("file_name", "line_no", *FEED_COLUMNS)


def header_faults(raw: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Files whose first line is not the expected header."""
    return (
        raw.where(F.col("line_no") == 1)
        .withColumn("_clean", _clean(F.col("line")))
        .where(F.col("_clean") != F.lit(sep.join(FEED_COLUMNS)))
        .select("file_name", "line_no", F.lit("header").alias("reason"), F.col("_clean").alias("line"))
    )


def validate_feed(raw: DataFrame) -> DataFrame:
    """Rejected lines with the first failing check, and wrong headers."""
    rejects = parse_lines(raw).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    return rejects.unionByName(header_faults(raw))


def split_feed(raw: DataFrame, sep: str = SEPARATOR) -> tuple[DataFrame, DataFrame]:
    """Typed valid lines and rejects from one parse of the raw rows.

    The parsed rows are checkpointed once, so both outputs read the same
    parse instead of splitting every line twice.
    """
    parsed = parse_lines(raw, sep).checkpoint(eager=True)
    valid = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *FEED_COLUMNS)
    rejects = (
        parsed.where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", "line")
        .unionByName(header_faults(raw, sep))
    )
    return valid, rejects


def file_load_manifest(raw: DataFrame) -> DataFrame:
    """One row per file: line counts, header check, and an identical file.

    Two files are identical when their cleaned line sequences (final empty
    lines ignored) match.  Each file's sequence is fingerprinted by its line
    count and two 64-bit hashes summed over (line number, line), so no file is
    ever gathered into one row.
    """
    cleaned = raw.withColumn("line", _clean(F.col("line")))
    parsed = parse_lines(raw)
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.sum(F.col("reason").isNull().cast("bigint")).alias("valid_lines"),
        F.sum(F.col("reason").isNotNull().cast("bigint")).alias("rejected_lines"),
    )
    files = cleaned.groupBy("file_name").agg(
        F.max(F.when(F.col("line") != "", F.col("line_no"))).alias("_end"),
        F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(HEADER))).alias("_header_ok"),
    )
    content = cleaned.join(files, "file_name").where(F.col("line_no") <= F.col("_end"))
    mod = F.lit(1 << 62)
    prints = content.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.pmod(F.xxhash64("line_no", "line", F.lit("seq-a")), mod).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.pmod(F.xxhash64("line_no", "line", F.lit("seq-b")), mod).cast("decimal(38,0)")).alias("_h2"),
    )
    # The two smallest names of each content are enough to name another file.
    content_key = ["_n", "_h1", "_h2"]
    first = prints.groupBy(*content_key).agg(F.min("file_name").alias("_first"))
    named = prints.join(first, content_key)
    second = named.where(F.col("file_name") != F.col("_first")).groupBy(*content_key).agg(F.min("file_name").alias("_second"))
    ranked = named.join(second, content_key, "left")
    same_as = F.when(F.col("file_name") == F.col("_first"), F.col("_second")).otherwise(F.col("_first"))
    return (
        files.join(ranked, "file_name", "left")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
            F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
            F.coalesce("_header_ok", F.lit(False)).alias("header_ok"),
            same_as.alias("same_as"),
        )
    )


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/feed_files.parquet")


def read_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid lines of the raw order files of a workload folder."""
    return read_feed(_raw(spark, root))


def file_load_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return file_load_manifest(_raw(spark, root))
