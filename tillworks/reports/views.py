"""Register tables and reports as Spark SQL temporary views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillworks.reports.standard import best_selling_30d, category_revenue_orders
from tillworks.schema import Tables

BEST_SELLING_VIEW = "vw_best_selling_30d"
CATEGORY_REVENUE_VIEW = "vw_revenue_per_category"


def publish_view(report_df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view for a report and return the view as a DataFrame."""
    report_df.createOrReplaceTempView(name)
    return report_df.sparkSession.table(name)


def register_views(tables: Tables, as_of: datetime | None = None) -> None:
    """Register both report views. Without `as_of`, the current time is evaluated per query."""
    publish_view(best_selling_30d(tables, as_of), BEST_SELLING_VIEW)
    publish_view(category_revenue_orders(tables), CATEGORY_REVENUE_VIEW)


def register_tables(tables: Tables) -> None:
    """Register each table as a temporary view of the same name, for ad hoc SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
