"""Fulfilment analytics: payment outcomes, delivery times and order backlog."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.clock import format_month, seconds_between, utc_day, utc_month
from tillworks.functions.numbers import money, money_sum
from tillworks.functions.text import match_canonical_value, is_one_of
from tillworks.operators.children import (
    count_where,
    highest,
    lowest,
    summarize_children,
    with_parent,
)
from tillworks.operators.quantiles import exact_quantiles
from tillworks.operators.sales import is_counted
from tillworks.schema import PAYMENT_METHODS, Tables
from tillworks.sources.dataset import select_columns


def _has_payment_status(status: str) -> Column:
    return is_one_of("payment_status", [status])


def payment_method_outcomes(tables: Tables) -> DataFrame:
    """Aggregate payment attempts and outcomes by order month and payment method."""
    columns = ["payment_method", "payment_status", "amount"]
    method = match_canonical_value("payment_method", PAYMENT_METHODS)
    return (
        with_parent(tables, "payments", columns, "order_date")
        .withColumn("year_month", utc_month("order_date"))
        .groupBy(
            "year_month", F.coalesce(method, F.lit("other")).alias("payment_method")
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(_has_payment_status("SUCCESS")).alias("succeeded"),
            F.count_if(_has_payment_status("FAILED")).alias("failed"),
            F.count_if(_has_payment_status("REFUNDED")).alias("refunded"),
            money_sum(F.when(_has_payment_status("SUCCESS"), F.col("amount"))).alias(
                "collected"
            ),
        )
        .withColumn("year_month", format_month("year_month"))
    )


def carrier_delivery_times(tables: Tables) -> DataFrame:
    """Return shipment counts and exact median and p90 transit times per carrier and ship month."""
    has_valid_delivery = F.col("delivered_at") >= F.col("shipped_at")
    shipments = (
        select_columns(tables, "shipments", "carrier", "shipped_at", "delivered_at")
        .where("shipped_at IS NOT NULL")
        .select(
            F.lower("carrier").alias("carrier"),
            utc_month("shipped_at").alias("month"),
            F.when(
                has_valid_delivery, seconds_between("shipped_at", "delivered_at")
            ).alias("transit"),
        )
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    return exact_quantiles(
        shipments, ["carrier", "month"], "transit", quantiles
    ).select(
        "carrier",
        format_month("month").alias("year_month"),
        F.col("row_count").alias("parcels"),
        F.col("value_count").alias("delivered"),
        *quantiles,
    )


def get_order_milestones(tables: Tables) -> DataFrame:
    """Return the `placed`, `shipped` and `delivered` dates of each dated, counted order.

    An order is shipped with its first shipment and delivered once all shipments have arrived. Each
    date is clamped to be no earlier than the previous stage. If the shipment records don't support
    the order's status, only the `untracked` date is set.
    """
    orders = summarize_children(
        tables,
        "shipments",
        ["shipped_at", "delivered_at"],
        first_out=lowest(lambda shipment: shipment["shipped_at"]),
        last_in=highest(lambda shipment: shipment["delivered_at"]),
        still_out=count_where(
            lambda shipment: shipment.isNotNull() & shipment["delivered_at"].isNull()
        ),
    ).where(is_counted() & F.isnotnull("order_date"))
    placed_date = utc_day("order_date")
    is_shipped = F.isnotnull("first_out")
    is_delivered = is_shipped & (F.col("still_out") == 0)
    shipped_date = F.when(is_shipped, F.greatest(placed_date, utc_day("first_out")))
    delivered_date = F.when(is_delivered, F.greatest(shipped_date, utc_day("last_in")))
    is_tracked = (
        F.when(is_one_of("status", ["Shipped"]), is_shipped)
        .when(is_one_of("status", ["Delivered"]), is_delivered)
        .otherwise(True)
    )
    return orders.select(
        "order_id",
        "total_amount",
        F.when(is_tracked, placed_date).alias("placed"),
        F.when(is_tracked, shipped_date).alias("shipped"),
        F.when(is_tracked, delivered_date).alias("delivered"),
        F.when(~is_tracked, placed_date).alias("untracked"),
    )


def fulfilment_backlog(tables: Tables) -> DataFrame:
    """Count orders reaching each stage per day, with end-of-day unshipped and in-transit backlogs.

    Each backlog is a running total of daily net changes, so the window runs over one row per
    calendar day, regardless of order volume or how long orders stay open.
    """
    stages = ["placed", "shipped", "delivered", "untracked"]
    value_change = (
        "total_amount * CASE stage WHEN 'placed' THEN 1 WHEN 'shipped' THEN -1 END"
    )
    cumulative_window = Window.orderBy("backlog_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        get_order_milestones(tables)
        .unpivot("total_amount", stages, "stage", "backlog_day")
        .where("backlog_day IS NOT NULL")
        .groupBy("backlog_day")
        .agg(
            *(F.count_if(F.col("stage") == stage).alias(stage) for stage in stages),
            F.sum(F.expr(value_change)).alias("value_change"),
        )
        .select(
            "backlog_day",
            "placed",
            "shipped",
            "delivered",
            F.sum(F.expr("placed - shipped")).over(cumulative_window).alias("awaiting"),
            money(F.sum("value_change").over(cumulative_window)).alias(
                "awaiting_value"
            ),
            F.sum(F.expr("shipped - delivered"))
            .over(cumulative_window)
            .alias("in_transit"),
            "untracked",
        )
    )
