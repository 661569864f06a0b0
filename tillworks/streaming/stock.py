"""Update inventory from order lines that arrive in batches of ascending order_item_id.

Duplicate lines are skipped. Late lines are applied on arrival.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.stock import (
    APPLIED_LINES_TABLE,
    LOW_STOCK_THRESHOLD,
    stock_alerts,
    deduct_stock,
)
from tillworks.schema import Tables
from tillworks.sources.changes import Change, Changes
from tillworks.streaming.runner import Sink, unseen

ALERTS_TABLE = "stock_alerts"


def _get_unprocessed_lines(tables: Tables, batch: DataFrame) -> DataFrame:
    lines = batch.select("order_item_id", "product_id", "qty")
    return unseen(lines, tables, APPLIED_LINES_TABLE, "order_item_id")


def stream_inventory(
    lines: DataFrame, sink: Sink, as_of: datetime | None = None
) -> StreamingQuery:
    """Deduct each incoming order line's quantity from the sink's `inventory`."""

    def process_batch(tables: Tables, batch: DataFrame) -> Changes:
        return deduct_stock(tables, _get_unprocessed_lines(tables, batch), as_of)

    return sink.start("inventory", process_batch, lines)


def stream_stock_alerts(
    lines: DataFrame,
    sink: Sink,
    as_of: datetime | None = None,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> StreamingQuery:
    """Like `stream_inventory`, but also append low-stock and sold-out alerts to `stock_alerts`."""

    def process_batch(tables: Tables, batch: DataFrame) -> Changes:
        new_lines = _get_unprocessed_lines(tables, batch)
        alerts = stock_alerts(tables["inventory"], new_lines, threshold)
        return {ALERTS_TABLE: Change(alerts), **deduct_stock(tables, new_lines, as_of)}

    return sink.start("stock_alerts", process_batch, lines)
