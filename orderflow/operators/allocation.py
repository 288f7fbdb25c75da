"""All-or-nothing allocation of limited stock to orders.

Orders are served one at a time in a service sequence, keeping a balance per
SKU.  An order whose every SKU has balance >= need is processed and debits
all its SKUs; any other order is pending and changes nothing, so a later
order may still fit.  Because a rejected order consumes nothing, the balance
an order meets is not a running sum of the demand before it, and each
decision depends on the earlier ones.

The sequential answer is computed exactly, in parallel, by tightening two
bounds in rounds.  For an undecided row (order, SKU) let

* ``lo`` = debits of earlier orders already accepted on that SKU, and
* ``hi`` = debits of earlier orders accepted or still undecided.

With non-negative debits the true consumption before the order lies in
``[lo, hi]``.  So an order is accepted when ``stock - hi >= need`` on all its
rows, and rejected when ``stock - lo < need`` on any row; both decisions equal
the sequential one.  The first undecided order in the sequence has
``lo == hi``, so every round decides at least one order, and in practice a
large share of them.  Rejected rows leave at once; accepted rows stay one
round so later rows see their debit, then are folded into those rows' stock
and leave too.  Each round shuffles the rows still open twice, by SKU for
the running sums and by order for the decision, and ends in stored rows, so
lineage stays short and only a count reaches the driver.

The first round, which sees all rows, takes both bounds from window sums.
Later rounds see the few rows that compete for the last units of a SKU.  They
pass through them in service order, so that a row already counts what was
settled just before it: a rejected row consumes nothing, and a row that fits
consumes for certain when its order waits for no other SKU.  A chain of orders
that compete for one SKU is thus settled in one round, not in one round for each.

Running sums over a SKU with more than ``ORDERS_PER_BUCKET`` rows are two-level:
its rows are cut into buckets of so many service positions, each bucket sums its
own rows, and a small per-(SKU, bucket) table carries the offsets.  A SKU that holds a third of all
lines is therefore spread over many tasks instead of one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderflow.operators.pricing import order_queue, order_totals
from orderflow.operators.turns import TESTED, pass_through
from orderflow.session import in_parallel, keep

ORDER = "source_order_id"
ORDERS_PER_BUCKET = 100_000
log = logging.getLogger(__name__)


class AllocationDidNotConverge(RuntimeError):
    """Raised when a round decides no order, which only negative debits can cause."""


def order_demand(lines: DataFrame, check: str = "summed") -> DataFrame:
    """One row per (order, SKU) with what the order needs and what it debits.

    ``summed`` needs the total of the order's lines for the SKU.
    ``per_line`` checks each line alone against the balance, so the need is
    the largest line while the debit is still the total and a balance can go
    below zero.
    """
    if check not in ("summed", "per_line"):
        raise ValueError(f"unknown check {check!r}; use 'summed' or 'per_line'")
    grouped = lines.groupBy(ORDER, "sku").agg(
        F.sum("quantity").cast("bigint").alias("debit"),
        F.max("quantity").cast("bigint").alias("_largest"),
    )
    need = F.col("debit") if check == "summed" else F.col("_largest")
    return grouped.select(ORDER, "sku", need.alias("need"), "debit")


def check_availability(demand: DataFrame, balances: DataFrame) -> DataFrame:
    """Each order tested alone against one stock snapshot (``sku, opening``)."""
    rows = demand.join(balances.select("sku", "opening"), "sku", "left").withColumn(
        "_short", F.coalesce("opening", F.lit(0)) < F.col("need")
    )
    return rows.groupBy(ORDER).agg(
        (~F.bool_or("_short")).alias("fits"),
        F.sum(F.col("_short").cast("int")).cast("int").alias("short_skus"),
    )


def _large_skus(rows: DataFrame, orders_per_bucket: int) -> DataFrame | None:
    """The SKUs with more rows than a bucket holds; None when there are none."""
    large = rows.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > orders_per_bucket)
    large = large.select("sku", F.lit(True).alias("_large")).checkpoint(eager=True)
    return None if large.isEmpty() else large


def _buckets(rows: DataFrame, values: dict[str, Column], large: DataFrame, orders_per_bucket: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their ``bucket`` (null but for ``large`` SKUs), and per (SKU, bucket) what its earlier buckets hold, as ``_o_`` columns."""
    # A SKU has at most one row per order, so a bucket never holds more rows than orders.
    bucket = F.floor((F.col("position") - 1) / F.lit(orders_per_bucket)).cast("bigint")
    before = Window.partitionBy("sku").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each full bucket's worth of rows at most.
    large = F.broadcast(large)
    totals = rows.join(large, "sku").groupBy("sku", bucket.alias("bucket")).agg(*[F.sum(src).alias(name) for name, src in values.items()])
    offsets = totals.select("sku", "bucket", *[F.sum(name).over(before).alias(f"_o_{name}") for name in values])
    return rows.join(large, "sku", "left").withColumn("bucket", F.when(F.col("_large"), bucket)).drop("_large"), offsets


def _prefix_sums(rows: DataFrame, values: dict[str, Column], large: DataFrame | None, orders_per_bucket: int) -> DataFrame:
    """Add, per row, the sums of ``values`` over earlier rows of its SKU.

    Rows carry ``sku`` and a ``position`` that is unique within it.  A window
    sums the earlier rows of a SKU, or of a bucket of one of the ``large``
    SKUs; what its earlier buckets hold comes from a small per-(SKU, bucket) table.
    Rows are dealt out by themselves first, so that no value is worked out
    before the shuffle and carried through it.
    """
    if large is None:
        within = Window.partitionBy("sku").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
        return rows.repartition("sku").withColumns({name: F.coalesce(F.sum(src).over(within), F.lit(0)) for name, src in values.items()})
    within = Window.partitionBy("sku", "bucket").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    bucketed, offsets = _buckets(rows, values, large, orders_per_bucket)
    dealt = bucketed.repartition("sku", "bucket")
    summed = dealt.withColumns({f"_w_{name}": F.sum(src).over(within) for name, src in values.items()}).join(offsets, ["sku", "bucket"], "left")
    both = {name: F.coalesce(f"_w_{name}", F.lit(0)) + F.coalesce(f"_o_{name}", F.lit(0)) for name in values}
    return summed.withColumns(both).drop("bucket", *[f"{part}{name}" for name in values for part in ("_w_", "_o_")])


def _fits(spare: Column, lo: Column, hi: Column) -> Column:
    """1: fits whatever the open orders before it become; -1: cannot fit."""
    return F.when(spare >= hi, 1).when(spare < lo, -1).otherwise(0)


def _tested_in_turn(state: DataFrame, values: dict[str, Column], large: DataFrame | None, orders_per_bucket: int) -> DataFrame:
    """The open rows of ``state``, tested with what is settled before them in the same pass."""
    if large is None:
        rows, none = state.withColumn("bucket", F.lit(None).cast("bigint")), F.lit(0).cast("bigint")
        before = [none.alias("_o_lo"), none.alias("_o_hi")]
    else:
        rows, offsets = _buckets(state, values, large, orders_per_bucket)
        rows = rows.join(offsets, ["sku", "bucket"], "left")
        before = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("_o_lo", "_o_hi")]
    keys = ["sku"] if large is None else ["sku", "bucket"]
    dealt = rows.select("position", "sku", "debit", "spare", "acc", "met", "last", "bucket", *before)
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "position").mapInArrow(pass_through, TESTED.format(sku=rows.schema["sku"].dataType.simpleString()))


@dataclass
class Allocation:
    decisions: DataFrame  # source_order_id, status
    rounds: int


def allocate_demand(
    demand: DataFrame,
    positions: DataFrame,
    balances: DataFrame,
    orders_per_bucket: int = ORDERS_PER_BUCKET,
) -> Allocation:
    """Decide every order of ``positions`` (source_order_id, position).

    ``demand``: source_order_id, sku, need, debit (need >= 1, debit >= 0).
    ``balances``: sku, opening; a SKU without a row has nothing on hand.
    """
    orders = positions.select(ORDER, "position")
    # What is on hand is a negative debit ahead of all orders, so it reaches a
    # SKU's rows with the running sums and needs no join of its own.
    on_hand = balances.where(F.col("sku").isNotNull()).select(
        F.lit(0).cast("bigint").alias("position"),
        "sku",
        (-F.coalesce("opening", F.lit(0))).cast("bigint").alias("debit"),
        F.lit(0).cast("bigint").alias("spare"),
        F.lit(True).alias("acc"),
    )
    # A row's position stands for its order; ``spare`` is the stock it met less its need.
    needs = demand.join(orders, ORDER).select("position", "sku", "debit", (-F.col("need")).alias("spare"), F.lit(False).alias("acc"))
    n_orders, state = in_parallel(demand.sparkSession, positions.count, lambda: keep(needs.unionByName(on_hand), "allocation-rows"))
    # A SKU has a row for each order at most, and one for what is on hand.
    large = _large_skus(state, orders_per_bucket) if n_orders >= orders_per_bucket else None

    decided: list[DataFrame] = []
    rounds = 0
    undecided = n_orders
    while undecided > 0:
        rounds += 1
        bounds = {"lo": F.when(F.col("acc"), F.col("debit")).otherwise(F.lit(0)), "hi": F.col("debit")}
        if rounds == 1:
            fits = _fits(F.col("spare"), F.col("lo"), F.col("hi")).alias("_fits")
            sums = _prefix_sums(state, bounds, large, orders_per_bucket).where(~F.col("acc"))
            open_rows = sums.select("position", "sku", "debit", (F.col("spare") - F.col("lo")).alias("spare"), fits)
        else:
            open_rows = _tested_in_turn(state, bounds, large, orders_per_bucket)
        # An order's rows are its distinct SKUs, so a window per order stays
        # small even for an order with a large share of the feed's lines.
        by_order = Window.partitionBy("position")
        worst = F.min("_fits").over(by_order)
        unmet = (F.col("_fits") != 1).cast("int")
        seen = Observation()
        verdicts = (
            open_rows.select(
                "position",
                "sku",
                "debit",
                "spare",
                (F.col("_fits") == 1).alias("met"),
                # Whether the order waits for no other SKU than this row's.
                (F.sum(unmet).over(by_order) == unmet).alias("last"),
                F.when(worst == 1, True).when(worst == -1, False).alias("accepted"),
                (F.col("sku") == F.min("sku").over(by_order)).alias("_first"),
            )
            # Of a rejected order one row is enough to tell.
            .where(F.col("_first") | F.coalesce("accepted", F.lit(True)))
            # Counted by the job that writes the rows.
            .observe(seen, F.count_if(F.col("accepted").isNull() & F.col("_first")).alias("undecided"))
        )
        marked = keep(verdicts, "allocation-round")
        status = F.when(F.col("accepted"), "processed").otherwise("pending")
        decided.append(marked.where(F.col("_first") & F.col("accepted").isNotNull()).select("position", status.alias("status")))
        state = marked.where(F.coalesce("accepted", F.lit(True))).select(
            "position", "sku", "debit", "spare", F.col("accepted").isNotNull().alias("acc"), "met", "last"
        )
        still_open = seen.get["undecided"]
        if still_open >= undecided:
            raise AllocationDidNotConverge("a round decided no order")
        log.info("allocation round %d: %d of %d orders undecided", rounds, still_open, n_orders)
        undecided = still_open

    if decided:
        decisions = reduce(DataFrame.unionByName, decided).join(orders, "position").select(ORDER, "status")
    else:
        decisions = demand.sparkSession.createDataFrame([], f"{ORDER} bigint, status string")
    return Allocation(decisions=decisions, rounds=rounds)


def balances_at_turn(
    demand: DataFrame,
    positions: DataFrame,
    balances: DataFrame,
    decisions: DataFrame,
    orders_per_bucket: int = ORDERS_PER_BUCKET,
) -> DataFrame:
    """Each (order, SKU) row with the balance it met at its turn.

    Given the final decisions this is an exclusive running sum of processed
    debits per SKU in service order, bucketed like the allocation rounds.
    """
    rows = (
        demand.join(positions.select(ORDER, "position"), ORDER)
        .join(decisions, ORDER)
        .join(balances.select("sku", "opening"), "sku", "left")
        .withColumn("opening", F.coalesce("opening", F.lit(0)).cast("bigint"))
        .checkpoint(eager=True)
    )
    debited = F.when(F.col("status") == "processed", F.col("debit")).otherwise(F.lit(0))
    out = _prefix_sums(rows, {"_consumed": debited}, _large_skus(rows, orders_per_bucket), orders_per_bucket)
    return out.withColumn("balance", F.col("opening") - F.col("_consumed")).drop("_consumed")


def allocate(
    lines: DataFrame,
    balances: DataFrame,
    priority: str = "customer",
    check: str = "summed",
    orders_per_bucket: int = ORDERS_PER_BUCKET,
) -> tuple[DataFrame, int]:
    """Serve the priced orders of ``lines`` against ``balances``.

    Returns one row per order (source_order_id, customer_code, position,
    amount, status) and the number of rounds taken.
    """
    queue = order_queue(order_totals(lines), priority)
    demand = order_demand(lines, check)
    result = allocate_demand(demand, queue, balances, orders_per_bucket)
    out = queue.join(result.decisions, ORDER).select(ORDER, "customer_code", "position", "amount", "status")
    return out, result.rounds
