"""Deduct order lines from inventory.

Each line subtracts its quantity and the result is floored at 0. Quantities may be negative, so the
order of the lines matters: stock 1 ends at 2 after lines of 5 and -2. The result still has a closed
form. If the running total of a product's lines has maximum `peak` and final value `units`, a level
ends at `max(level, peak) - units`, since flooring discards exactly the shortfall at the peak.

The ids of deducted lines are tracked in `APPLIED_LINES_TABLE`, so no line is applied twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.clock import timestamp_or_now
from tillworks.functions.numbers import zero_if_null
from tillworks.operators.ordering import range_partition
from tillworks.schema import Tables
from tillworks.sources.changes import Change, Changes

LEVEL_COLUMNS = ("stock", "reserved")
LOW_STOCK_THRESHOLD = 10
MAX_LEVEL = 2**31 - 1

APPLIED_LINES_TABLE = "applied_order_items"
OPENING_STOCK_TABLE = "opening_stock"

# Number of ids per bucket when pre-aggregating a product's lines.
STRETCH = 1 << 20


def available() -> Column:
    """Return stock minus reserved units. The result may be negative, and is null if stock is null."""
    return F.col("stock").cast("long") - zero_if_null("reserved")


def aggregate_demand(
    lines: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute the total quantity (`units`) and maximum running total (`peak`) for each key.

    The first column of `order_by` must be an id. To handle skew, lines are pre-aggregated in range
    buckets of that id, so they are shuffled once and only a hot key's partial aggregates are
    combined in a single task.
    """
    within_bucket = Window.partitionBy(*keys, "stretch").orderBy(*order_by)
    running_total = F.sum("qty").over(
        within_bucket.rowsBetween(Window.unboundedPreceding, 0)
    )
    across_buckets = Window.partitionBy(*keys).orderBy("stretch")
    units_before = F.sum("units").over(across_buckets) - F.col("units")
    return (
        lines.selectExpr(
            *keys, *order_by, "qty", f"{order_by[0]} div {STRETCH} AS stretch"
        )
        .withColumn("running", running_total)
        .groupBy(*keys, "stretch")
        .agg(F.sum("qty").alias("units"), F.max("running").alias("peak"))
        .withColumn("peak", units_before + F.col("peak"))
        .groupBy(*keys)
        .agg(F.sum("units").alias("units"), F.max("peak").alias("peak"))
    )


def level_after_demand(
    level_col: str, units: Column | str = "units", peak: Column | str = "peak"
) -> Column:
    """Return the stock level after deducting demand. A null level stays null; null demand is a no-op.

    The result is capped at `MAX_LEVEL`, since negative quantities could overflow the column.
    """
    uncapped_level = F.greatest(level_col, peak).cast("long") - zero_if_null(units)
    return F.when(
        F.isnotnull(level_col), F.least(uncapped_level, F.lit(MAX_LEVEL))
    ).cast("int")


def inventory_change(
    inventory: DataFrame,
    lines: DataFrame,
    as_of: datetime | None,
    order_by: Sequence[str] = ("order_item_id",),
) -> Change:
    """Build the change that deducts lines (product_id, qty) from stock and reservations.

    Sets `last_updated` on the affected products. Lines without a matching inventory row are ignored.
    """
    has_demand = F.isnotnull("units")
    flagged_df = inventory.join(
        aggregate_demand(lines, ["product_id"], order_by), "product_id", "left"
    ).select(
        "product_id",
        *(
            level_after_demand(level_col).alias(level_col)
            for level_col in LEVEL_COLUMNS
        ),
        F.when(has_demand, timestamp_or_now(as_of))
        .otherwise(F.col("last_updated"))
        .alias("last_updated"),
        has_demand.alias("touched"),
    )
    return Change.from_marked(flagged_df, "product_id", "touched")


def deplete_inventory(
    inventory: DataFrame,
    lines: DataFrame,
    as_of: datetime | None,
    order_by: Sequence[str] = ("order_item_id",),
) -> DataFrame:
    """Return the full inventory with `inventory_change` applied."""
    return inventory_change(inventory, lines, as_of, order_by).applied_to(inventory)


def mark_applied(lines: DataFrame) -> Changes:
    """Record that order lines have been deducted from stock."""
    return {APPLIED_LINES_TABLE: Change(lines.select("order_item_id"))}


def deduct_stock(tables: Tables, lines: DataFrame, as_of: datetime | None) -> Changes:
    """Deduct order lines from the inventory and mark them as applied."""
    return {
        "inventory": inventory_change(tables["inventory"], lines, as_of),
        **mark_applied(lines),
    }


def unapplied_lines(tables: Tables) -> DataFrame:
    """Return the stored order lines that have not been deducted from stock yet."""
    if APPLIED_LINES_TABLE not in tables:
        return tables["order_items"]
    return tables["order_items"].join(
        tables[APPLIED_LINES_TABLE], "order_item_id", "left_anti"
    )


def deduct_unapplied_lines(tables: Tables, as_of: datetime | None) -> Changes:
    """Deduct the `unapplied_lines`. The first deduction also snapshots the opening stock."""
    changes = deduct_stock(tables, unapplied_lines(tables), as_of)
    if APPLIED_LINES_TABLE not in tables:
        changes[OPENING_STOCK_TABLE] = Change(
            tables["inventory"].select("product_id", "stock")
        )
    return changes


def stock_movements(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the stock before and after each order line, for products with non-null stock."""
    known_stock = inventory.where("stock IS NOT NULL").select("product_id", "stock")
    lines = lines.select("order_item_id", "product_id", "qty").join(
        known_stock, "product_id"
    )
    return (
        range_partition(lines, ["product_id"], ["order_item_id"])
        .preceding(sums={"units": F.col("qty")})
        .preceding(maxima={"peak": zero_if_null("units") + F.col("qty")})
        .rows.withColumn("stock_before", level_after_demand("stock"))
        .withColumn(
            "stock_after",
            level_after_demand("stock_before", F.col("qty").cast("long"), "qty"),
        )
        .select("order_item_id", "product_id", "stock_before", "stock_after")
    )


def stock_alerts(
    inventory: DataFrame, lines: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return the order lines that sell out a product or take its stock below the threshold."""
    before = F.col("stock_before")
    after = F.col("stock_after")
    alert = F.when((before > 0) & (after == 0), "sold_out").when(
        (before >= threshold) & (after < threshold), "low"
    )
    return (
        stock_movements(inventory, lines)
        .select("order_item_id", "product_id", alert.alias("alert"), before, after)
        .where("alert IS NOT NULL")
    )
