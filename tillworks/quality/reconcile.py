"""Reconcile orders against their order lines, payments and shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import money, zero_if_null
from tillworks.functions.text import is_one_of
from tillworks.operators.children import count_where, money_total, summarize_children
from tillworks.schema import Tables


def _has_status(*statuses: str) -> Column:
    return is_one_of("status", statuses)


def _is_successful_payment(payment: Column) -> Column:
    return is_one_of(payment.payment_status, ["SUCCESS"])


def reconcile_order_totals(tables: Tables) -> DataFrame:
    """Find orders with no lines, a total that differs from the sum of lines, or a mispriced line."""
    is_mispriced = F.col("total_price") != F.col("qty") * F.col("unit_price")
    line_totals = (
        tables["order_items"]
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("total_price").alias("lines_total"),
            F.count_if(is_mispriced).alias("mispriced_lines"),
        )
    )
    return (
        tables["shop_orders"]
        .join(line_totals, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            zero_if_null("line_count").alias("line_count"),
            money("lines_total").alias("lines_total"),
            money(F.col("total_amount") - money("lines_total")).alias("difference"),
            zero_if_null("mispriced_lines").alias("mispriced_lines"),
        )
        .where("line_count = 0 OR difference != 0 OR mispriced_lines > 0")
    )


def reconcile_payments(tables: Tables) -> DataFrame:
    """Find closed orders whose successful payments do not sum to the amount due.

    The amount due is the total plus shipping if delivered, and zero if cancelled or refunded.
    """
    total_with_shipping = F.col("total_amount") + zero_if_null("shipping_amount")
    orders = summarize_children(
        tables,
        "payments",
        ["payment_status", "amount"],
        paid=money_total(
            lambda payment: F.when(_is_successful_payment(payment), payment.amount)
        ),
        successful_payments=count_where(_is_successful_payment),
    )
    discrepancy = (
        F.when(F.col("paid") > F.col("due"), "overpaid")
        .when(F.col("successful_payments") == 0, "unpaid")
        .otherwise("underpaid")
    )
    return (
        orders.where(_has_status("Delivered", "Cancelled", "Refunded"))
        .select(
            "order_id",
            money(F.when(_has_status("Delivered"), total_with_shipping)).alias("due"),
            money("paid").alias("paid"),
            zero_if_null("successful_payments").alias("successful_payments"),
        )
        .where("paid != due")
        .withColumn("finding", discrepancy)
    )


def reconcile_shipments(tables: Tables) -> DataFrame:
    """Find orders with inconsistent status or shipment times. `finding` is the first failed rule.

    Shipment status is free text, so only `shipped_at` and `delivered_at` are used.
    """
    counts = {
        "parcels": count_where(lambda shipment: shipment.isNotNull()),
        "shipped": count_where(lambda shipment: shipment.shipped_at.isNotNull()),
        "delivered": count_where(lambda shipment: shipment.delivered_at.isNotNull()),
        "backwards": count_where(
            lambda shipment: shipment.delivered_at < shipment.shipped_at
        ),
    }
    discrepancy = (
        F.when(F.expr("backwards > 0"), "delivered_before_shipped")
        .when(
            _has_status("Pending", "Cancelled") & F.expr("shipped > 0"),
            "shipped_unexpectedly",
        )
        .when(
            _has_status("Shipped", "Delivered") & F.expr("shipped = 0"), "never_shipped"
        )
        .when(
            _has_status("Delivered") & F.expr("delivered < parcels"),
            "delivery_unconfirmed",
        )
    )
    return (
        summarize_children(
            tables, "shipments", ["shipped_at", "delivered_at"], **counts
        )
        .fillna(0, list(counts))
        .select(
            "order_id", "parcels", "shipped", "delivered", discrepancy.alias("finding")
        )
        .where("finding IS NOT NULL")
    )
