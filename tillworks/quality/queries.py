"""Entry points that run the quality checks on a landing copy or dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.quality import audits, checks, reconcile
from tillworks.sources.dataset import open_dataset


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in all fifteen entities."""
    return checks.check_primary_keys(open_dataset(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique constraint violations, ignoring case and accents."""
    return checks.check_unique(open_dataset(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns."""
    return checks.check_not_null(open_dataset(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings outside the range 1 to 5."""
    return checks.check_ranges(open_dataset(spark, data_dir))


def check_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid address types, order statuses, payment methods and payment statuses."""
    return checks.check_enums(open_dataset(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length."""
    return checks.check_types(open_dataset(spark, data_dir))


def check_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gateway responses that are not valid JSON."""
    return checks.check_json(open_dataset(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose foreign key has no matching parent row."""
    return checks.check_foreign_keys(open_dataset(spark, data_dir))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total does not reconcile with their order lines."""
    return reconcile.reconcile_order_totals(open_dataset(spark, data_dir))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed orders that are unpaid, underpaid or overpaid."""
    return reconcile.reconcile_payments(open_dataset(spark, data_dir))


def reconcile_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose shipments conflict with the order status or show delivery before shipping."""
    return reconcile.reconcile_shipments(open_dataset(spark, data_dir))


def oversold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose ordered quantity exceeds their stock, with the shortfall in units."""
    return audits.oversold_products(open_dataset(spark, data_dir))


def misaddressed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose address belongs to another user."""
    return audits.misaddressed_orders(open_dataset(spark, data_dir))


def ambiguous_main_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that have images but not exactly one primary image."""
    return audits.ambiguous_main_images(open_dataset(spark, data_dir))


def resubmitted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that exactly duplicate an earlier review for the same user and product."""
    return audits.resubmitted_reviews(open_dataset(spark, data_dir))
