"""Taking back an order file that was loaded by mistake.

The run that loaded it is repeated from the tables before it, with every other
file.  The repeated run's tables become the published ones; the first run stays
readable by its id, and the withdrawn file counts as loaded, so no later run
takes it up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.plans.etl import LOADS_SCHEMA, EtlRun
from orderflow.session import scratch_path
from orderflow.sources.feed import read_feed

ORDER = "source_order_id"


def repeat_without(run: EtlRun, file_name: str) -> EtlRun:
    """Repeat a published run without one of its files, and publish the result."""
    runs = run.wh.published_runs()
    place = runs.index(run.run_id)
    files = run._input("feed_files") if run.order_files is None else run.order_files
    again = EtlRun(
        run.spark,
        run.inputs_root,
        run.wh.root,
        run_id=f"{run.run_id}-without-{file_name}",
        as_of=run.as_of,
        apply_moves=run.apply_moves,
        order_files=files.where(F.col("file_name") != file_name),
        sep=run.sep,
        top_ups=run.top_ups,
        priority=run.priority,
        check=run.check,
        start=run.wh.tables_of(runs[place - 1]) if place else {},
    )
    withdrawn = run.spark.createDataFrame([(file_name.removesuffix(".csv"),)], LOADS_SCHEMA)
    again.start = again._append(again.create_tables(None), "loads", withdrawn, "withdraw")
    again.run()
    return again


def changed_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose status or amount differs between two runs; a run that doesn't visit an order gives it neither."""
    first = before.select(ORDER, F.col("status").alias("status_before"), F.col("amount").alias("amount_before"))
    second = after.select(ORDER, F.col("status").alias("status_after"), F.col("amount").alias("amount_after"))
    same = F.col("status_before").eqNullSafe(F.col("status_after")) & F.col("amount_before").eqNullSafe(F.col("amount_after"))
    return first.join(second, ORDER, "full").where(~same)


def withdraw_order_file_job(spark: SparkSession, root: str, file_name: str | None = None) -> DataFrame:
    """A whole run, then the same without one file (by default the first with a valid line): orders that fare differently."""
    run = EtlRun(spark, root, scratch_path(spark, "warehouse"), run_id="run-1")
    first = run.results(run.run())
    if file_name is None:
        file_name = read_feed(run._input("feed_files")).agg(F.min("file_name")).first()[0]
    if file_name is None:
        return changed_outcomes(first, first)
    again = repeat_without(run, file_name)
    return changed_outcomes(first, again.results(again.wh.published()))
