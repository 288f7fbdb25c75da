"""Streaming jobs: deduplicated staging, daily demand, stock balances and an
order-status feed.

Every stream reads files as they land in a folder (Spark's file source),
keeps its progress in a checkpoint folder, and writes through sinks that
are safe to replay: a micro-batch writes a new attempt of its own epoch and
readers keep one attempt per epoch, so a restart that repeats an epoch
leaves the same result and nothing is overwritten.  Tables that already
exist are back-filled through the same streaming code: a month lands, the
stream takes it and stops, and the next month lands.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.columns import is_filled, norm_code, status_norm
from orderflow.operators.stock import MOVE_FIELDS, opening_balances
from orderflow.plans.fulfilment import DEFAULT_AS_OF, FulfilmentInputs, FulfilmentRun, upsert_stock
from orderflow.schemas import FEED_COLUMNS, STAGING_SCHEMA, STOCK_MOVES_SCHEMA, STOCK_SCHEMA
from orderflow.session import scratch_path
from orderflow.sources.tables import Workload, read_table
from orderflow.sources.warehouse import Warehouse, list_names, move_into, path_exists

WATERMARK_DAYS = 7


def replay_by_month(df: DataFrame, time_col: str, landing: str, take: Callable[[], None]) -> None:
    """Land ``df`` one month of ``time_col`` at a time, calling ``take`` after each.

    ``take`` runs a stream over what has landed, so a month is one micro-batch
    however many files its rows are written in, and the stream is resumed from
    its checkpoint every month.  The rows are read once and written by month
    beside ``landing``; a month lands when its folder is moved there.
    """
    day = F.to_date(F.col(time_col))
    # Rows without a time come first.
    month = F.coalesce(12 * F.year(day) + F.month(day), F.lit(0))
    waiting = f"{landing}-months"
    df.withColumn("part", month).write.partitionBy("part").parquet(waiting)
    for name in sorted(list_names(df.sparkSession, f"{waiting}/part=*"), key=lambda n: int(n.removeprefix("part="))):
        move_into(df.sparkSession, f"{waiting}/{name}", landing)
        take()


def _source(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def _run_stream(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    """Write one micro-batch's output as a new attempt of its epoch.

    A replayed epoch writes another attempt rather than overwriting; readers
    keep one attempt per epoch, and every attempt of an epoch holds the same
    rows because a micro-batch is deterministic.
    """
    attempt = uuid.uuid4().hex
    (
        df.withColumn("epoch", F.lit(epoch).cast("bigint"))
        .withColumn("attempt", F.lit(attempt))
        .write.parquet(f"{folder}/epoch={epoch:08d}/attempt={attempt}")
    )


def _epoch_schema(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name not in ("epoch", "attempt")]
    return T.StructType(fields + [T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])


def _read_epoch(spark: SparkSession, folder: str, schema: T.StructType, epoch: int) -> DataFrame:
    """What one epoch wrote; empty for an epoch that never ran."""
    return _read_epochs(spark, f"{folder}/epoch={epoch:08d}", schema)


def _read_epochs(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All epochs written under ``folder``, one attempt of each."""
    full = _epoch_schema(schema)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).option("recursiveFileLookup", True).parquet(folder)
    chosen = rows.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["epoch", "attempt"])


# Deduplicated staging ------------------------------------------------------------

DEDUP_SCHEMA = T.StructType(
    [f for f in STAGING_SCHEMA.fields if f.name in FEED_COLUMNS]
    + [
        T.StructField("first_loaded_at", T.TimestampNTZType()),
        T.StructField("first_batch_id", T.StringType()),
        T.StructField("copies", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct feed line once: its earliest arrival and the sum of its copies."""
    return (
        lines.groupBy(*FEED_COLUMNS)
        .agg(F.min(F.struct("first_loaded_at", "first_batch_id")).alias("_first"), F.sum("copies").alias("copies"))
        .select(*FEED_COLUMNS, "_first.*", "copies")
    )


def dedup_staging_stream(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Count each distinct feed line and remember where it first arrived.

    Every epoch writes its own distinct lines to its own folder.  Earliest
    arrivals and counts of several epochs combine, so the stream keeps no line
    of earlier epochs, and an epoch costs what its own rows cost.
    """

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        arrived = batch.withColumnsRenamed({"loaded_at": "first_loaded_at", "batch_id": "first_batch_id"})
        _write_epoch(_distinct_lines(arrived.withColumn("copies", F.lit(1))), out, epoch)

    _run_stream(_source(spark, landing, STAGING_SCHEMA).writeStream.foreachBatch(write_epoch), checkpoint)


def dedup_staging_result(spark: SparkSession, out: str) -> DataFrame:
    """Every distinct line of all epochs."""
    return _distinct_lines(_read_epochs(spark, out, DEDUP_SCHEMA)).select(
        "source_order_id", "source_item_id", "sku", "quantity", "first_batch_id", "first_loaded_at", "copies"
    )


def stream_staging_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging replayed as a stream that is resumed every month; distinct lines."""
    work = scratch_path(spark, "dedup")
    landing, out = f"{work}/landing", f"{work}/out"
    staging = read_table(spark, root, "feed_lines").select(*STAGING_SCHEMA.names)
    replay_by_month(
        staging, "loaded_at", landing, lambda: dedup_staging_stream(spark, landing, out, f"{work}/checkpoint")
    )
    return dedup_staging_result(spark, out)


# Daily demand with a watermark ------------------------------------------------------

DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("units", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("max_date", T.DateType()),
        T.StructField("max_date_before", T.DateType()),
    ]
)
LATE_SCHEMA = T.StructType([f for f in STAGING_SCHEMA.fields] + [T.StructField("watermark", T.DateType())])


def daily_demand_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, days: int = WATERMARK_DAYS) -> None:
    """Units per SKU and purchase day, dropping lines older than the watermark.

    Rows arrive in groups of equal ``loaded_at``.  A group's watermark is the
    latest purchase date among all rows that arrived before it, minus
    ``days``; rows older than it are dropped and reported.  The watermark
    follows each arrival group exactly, whether a micro-batch holds many
    groups or a group spreads over several: each epoch leaves one row with
    its latest group's own date and the latest date before that group, and
    the next epoch's running maximum over arrival groups starts from both.
    """
    lines = _source(spark, landing, STAGING_SCHEMA)

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        last = _read_epoch(spark, f"{out}/progress", PROGRESS_SCHEMA, epoch - 1)
        # Whatever arrived before the latest group stands one microsecond earlier.
        earlier = last.select((F.col("loaded_at") - F.expr("INTERVAL 1 MICROSECOND")).alias("loaded_at"), "max_date_before")
        arrived = (
            batch.select("loaded_at", "purchase_date").union(last.select("loaded_at", "max_date")).union(earlier)
        )
        # Latest purchase date of the groups that arrived earlier: a running
        # maximum over arrival groups, two-level by hour so no window has to
        # hold a whole micro-batch's groups in one task.
        groups = arrived.groupBy("loaded_at").agg(F.max("purchase_date").alias("_g")).withColumn(
            "_hour", F.date_trunc("hour", F.col("loaded_at").cast("timestamp"))
        )
        hours = groups.groupBy("_hour").agg(F.max("_g").alias("_h"))
        earlier_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
        hours = hours.select("_hour", F.max("_h").over(earlier_hours).alias("_before_hour"))
        earlier_in_hour = Window.partitionBy("_hour").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        groups = (
            groups.withColumn("_in_hour", F.max("_g").over(earlier_in_hour))
            .join(hours, "_hour")
            .select("loaded_at", "_g", F.greatest("_in_hour", "_before_hour").alias("_prior"))
            .checkpoint(eager=True)
        )
        marks = groups.select("loaded_at", F.date_sub("_prior", days).alias("watermark"))
        rows = batch.join(marks, "loaded_at").checkpoint(eager=True)
        late = F.coalesce(F.col("purchase_date") < F.col("watermark"), F.lit(False))
        valid = is_filled("sku") & F.col("purchase_date").isNotNull() & (F.col("quantity") >= 1)
        _write_epoch(rows.where(late), f"{out}/late", epoch)
        demand = (
            rows.where(~late & valid)
            .groupBy(norm_code("sku").alias("sku"), "purchase_date")
            .agg(F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("lines"))
        )
        _write_epoch(demand, f"{out}/demand", epoch)
        # Written last: an epoch's progress marks its outputs as complete.
        latest = groups.agg(F.max(F.struct("loaded_at", F.col("_g").alias("max_date"), F.col("_prior").alias("max_date_before"))).alias("_l"))
        _write_epoch(latest.select("_l.*"), f"{out}/progress", epoch)

    _run_stream(lines.writeStream.foreachBatch(write_epoch), checkpoint)


def daily_demand_result(spark: SparkSession, out: str) -> DataFrame:
    parts = _read_epochs(spark, f"{out}/demand", DEMAND_SCHEMA)
    return parts.groupBy("sku", "purchase_date").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("lines").cast("bigint").alias("lines")
    )


def dropped_late_lines(spark: SparkSession, out: str) -> DataFrame:
    """Rows the watermark dropped, with the watermark they missed."""
    return _read_epochs(spark, f"{out}/late", LATE_SCHEMA)


def stream_daily_demand_job(spark: SparkSession, root: str) -> DataFrame:
    """Units per SKU and purchase day from staging replayed month by month."""
    work = scratch_path(spark, "demand")
    landing, out = f"{work}/landing", f"{work}/out"
    staging = read_table(spark, root, "feed_lines").select(*STAGING_SCHEMA.names)
    replay_by_month(
        staging, "loaded_at", landing, lambda: daily_demand_stream(spark, landing, out, f"{work}/checkpoint")
    )
    return daily_demand_result(spark, out)


# Stock balances ------------------------------------------------------------------------

def stock_balance_stream(
    spark: SparkSession, landing: str, stock: DataFrame, products: DataFrame, warehouse: str, checkpoint: str
) -> None:
    """Upsert stock moves into the warehouse's stock table as they stream in.

    Moves equal in every field but the id are dropped by streaming
    deduplication.  It has no watermark: a move that arrives weeks late still
    counts, at the price of one state row per distinct move.  Each micro-batch
    publishes the table once, so one that is repeated after a failure changes
    nothing.  ``stock`` is the table before the first move.
    """
    moves = _source(spark, landing, STOCK_MOVES_SCHEMA).where(is_filled("sku")).dropDuplicates(MOVE_FIELDS)

    def upsert(batch: DataFrame, epoch: int) -> None:
        wh = Warehouse(spark, warehouse)
        run_id = f"stock-moves-{epoch}"
        if wh.is_published(run_id):
            return
        state = wh.published()
        current = wh.read(state["stock"], STOCK_SCHEMA) if "stock" in state else stock
        quantity = F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))
        deltas = batch.groupBy(norm_code("sku").alias("sku")).agg(F.sum(quantity).alias("delta")).checkpoint(eager=True)
        path = wh.write(upsert_stock(current, deltas, products), "stock", run_id, "upsert")
        wh.publish(run_id, {**state, "stock": [path]})

    _run_stream(moves.writeStream.foreachBatch(upsert), checkpoint)


def stock_balance_result(spark: SparkSession, warehouse: str, stock: DataFrame) -> DataFrame:
    """Per SKU, the balance before the first move, what moved, and the published balance."""
    wh = Warehouse(spark, warehouse)
    state = wh.published()
    current = wh.read(state["stock"], STOCK_SCHEMA) if "stock" in state else stock
    closing = opening_balances(current).withColumnRenamed("opening", "closing")
    opening = F.coalesce("opening", F.lit(0)).cast("bigint")
    return closing.join(opening_balances(stock), "sku", "left").select(
        "sku", opening.alias("opening"), (F.col("closing") - opening).alias("moved"), "closing"
    )


def stream_stock_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Balances per SKU after all recorded moves streamed into the stock table."""
    work = scratch_path(spark, "stock")
    landing, warehouse = f"{work}/landing", f"{work}/warehouse"
    w = Workload.load(spark, root)
    moves = w.moves.select(*STOCK_MOVES_SCHEMA.names)
    replay_by_month(
        moves,
        "recorded_at",
        landing,
        lambda: stock_balance_stream(spark, landing, w.stock, w.products, warehouse, f"{work}/checkpoint"),
    )
    return stock_balance_result(spark, warehouse, w.stock)


# Order status feed -------------------------------------------------------------------------

STATUS_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("source_order_id", T.LongType()),
        T.StructField("status_before", T.StringType()),
        T.StructField("status_after", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("decided_at", T.TimestampNTZType()),
    ]
)


def status_events(run: FulfilmentRun, run_id: str) -> DataFrame:
    """The status changes one run decides (stored status -> run status)."""
    stored = (
        run.inputs.headers.where(F.col("source_order_id").isNotNull())
        .groupBy("source_order_id")
        .agg(F.min(F.struct("order_id", status_norm("status").alias("s"))).alias("_h"))
        .select("source_order_id", F.col("_h.s").alias("status_before"))
    )
    return (
        run.decisions.join(stored, "source_order_id", "left")
        .select(
            "source_order_id",
            F.coalesce("status_before", F.lit("none")).alias("status_before"),
            F.col("status").alias("status_after"),
            F.lit(run_id).alias("run_id"),
            F.lit(run.as_of.isoformat(sep=" ")).cast("timestamp_ntz").alias("decided_at"),
        )
        .where(F.col("status_before") != F.col("status_after"))
    )


def status_feed_stream(spark: SparkSession, events_folder: str, sink: str, checkpoint: str) -> None:
    """Publish status events once each to a file sink for downstream readers.

    A run may emit its events again after a retry; deduplication on (order,
    run) keeps each change once, however late a run's events arrive, and the
    file sink commits each micro-batch exactly once.
    """
    events = (
        spark.readStream.schema(STATUS_EVENT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(events_folder)
        .dropDuplicates(["source_order_id", "run_id"])
    )
    writer = events.writeStream.format("parquet").outputMode("append").option("path", sink)
    _run_stream(writer, checkpoint)


def stream_order_status_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Two daily runs publish their status changes; the published feed."""
    work = scratch_path(spark, "status-feed")
    w = Workload.load(spark, root)
    inputs = FulfilmentInputs.from_workload(w)
    first = FulfilmentRun(inputs, as_of=DEFAULT_AS_OF)
    status_events(first, "day-1").write.parquet(f"{work}/events/run=day-1")
    status_feed_stream(spark, f"{work}/events", f"{work}/feed", f"{work}/checkpoint")
    # The next day starts from the first day's closing stock and statuses.
    closing = first.closing_stock().select(F.lit(None).cast("bigint").alias("stock_id"), F.lit(None).cast("bigint").alias("product_id"), "sku", F.col("closing").alias("quantity"))
    headers = first.order_statuses()
    second = FulfilmentRun(
        FulfilmentInputs(w.staging, w.products, closing, headers, w.customers, None),
        as_of=DEFAULT_AS_OF + dt.timedelta(days=1),
    )
    status_events(second, "day-2").write.parquet(f"{work}/events/run=day-2")
    status_feed_stream(spark, f"{work}/events", f"{work}/feed", f"{work}/checkpoint")
    return spark.read.schema(STATUS_EVENT_SCHEMA).parquet(f"{work}/feed")
