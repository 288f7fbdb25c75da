"""Runs that start as order files arrive, the history they leave, and a file taken back."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from orderflow.plans.etl import SCHEMAS, EtlRun, merge_runs
from orderflow.plans.withdraw import changed_outcomes, repeat_without
from orderflow.sources.feed import read_feed, read_raw_files
from orderflow.sources.tables import read_table

from datadir import data_root

ROOT = "sf0.001"
DAYS = ["20241210", "20241211", "20241213"]


def order_files(spark, folder, days):
    """Writes the files of some days as they came."""
    texts = defaultdict(list)
    for r in read_table(spark, data_root(ROOT), "feed_files").orderBy("file_name", "line_no").collect():
        if any(day in r["file_name"] for day in days):
            texts[r["file_name"]].append(r["line"])
    for name, lines in texts.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())


def test_lines_of_large_files_are_numbered_across_blocks(spark, tmp_path):
    lines = {"a.csv": [f"line {i} é" for i in range(1, 900)] + ["", "x\r"], "b.csv": ["only"], "c.csv": [""]}
    for name, own in lines.items():
        (tmp_path / name).write_bytes("".join(f"{x}\n" for x in own).encode("latin-1"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        raw = read_raw_files(spark, str(tmp_path), encoding="ISO-8859-1")
        assert raw.rdd.getNumPartitions() > 1
        got = sorted(tuple(r) for r in raw.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == sorted((name, i, x) for name, own in lines.items() for i, x in enumerate(own, 1))


def contents(wh, run_id, table):
    return sorted(map(str, wh.read(wh.tables_of(run_id).get(table, []), SCHEMAS[table]).collect()))


def test_a_withdrawn_file_leaves_no_trace(spark, tmp_path):
    root = data_root(ROOT)
    run = EtlRun(spark, root, str(tmp_path / "w"), "run-1")
    first = run.results(run.run())
    name = read_feed(read_table(spark, root, "feed_files")).agg(F.min("file_name")).first()[0]
    again = repeat_without(run, name)
    rows = {r["source_order_id"]: r for r in changed_outcomes(first, again.results(again.wh.published())).collect()}
    lines = read_feed(read_table(spark, root, "feed_files"))
    others = {r[0] for r in lines.where(F.col("file_name") != name).select("source_order_id").collect()}
    others |= {r[0] for r in read_table(spark, root, "feed_lines").select("source_order_id").collect()}
    gone = {r[0] for r in lines.where(F.col("file_name") == name).select("source_order_id").collect()} - others
    visited = {r["source_order_id"] for r in first.collect()}
    assert gone & visited and all(rows[o]["status_after"] is None for o in gone & visited)
    assert run.results(again.wh.tables_of("run-1")).count() == first.count()
    batch = name.removesuffix(".csv")
    later = EtlRun(spark, root, run.wh.root, "run-2")
    loaded = later.load_feed_files(later.create_tables(None))
    assert later._read(loaded, "staging").where(F.col("batch_id") == batch).count() == 0
