"""Entry points for the jobs that load and publish data from an input folder.

Each job writes its tables to `output_dir`. If it is omitted, they are written to a temporary
folder in the cluster's shared checkpoint directory, which is kept until the application ends.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import (
    csv_export,
    csv_import,
    csv_load,
    extract,
    monthly_load,
    removal,
    report_run,
)
from tillwise.plans.database import describe_database, publish_database
from tillwise.quality.findings import publish_findings
from tillwise.schemas import CUSTOMER, CUSTOMER_UPDATES, ORDER_ITEMS, ORDERS, PRODUCTS
from tillwise.shop import Shop
from tillwise.sources.csv_lines import open_lines
from tillwise.sources.store import TableStore
from tillwise.sources.tables import read_feed


def load_and_clean_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the CSV files, quarantine invalid lines, deduplicate, drop orphans, validate keys and publish."""
    return csv_load.load_and_clean(
        TableStore.open(spark, output_dir), open_lines(spark, data_dir)
    )


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: report_run.ReportParameters | None = None,
) -> DataFrame:
    """Run all standard reports against a shared clean layer and store the results."""
    reports = report_run.resolve_reports(report_run.REPORTS, parameters)
    return report_run.publish_reports(
        TableStore.open(spark, output_dir), Shop.open(spark, data_dir), reports
    )


def audit_csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV files, then check nulls, keys and references before and after cleaning and store the findings."""
    store = TableStore.open(spark, output_dir)
    csv_load.load_and_clean(store, open_lines(spark, data_dir))
    return publish_findings(store)


def csv_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: report_run.ReportParameters | None = None,
) -> DataFrame:
    """Load a franchise chain's CSV files, publish eight reports, and return their combined results."""
    reports = report_run.resolve_reports(
        list(report_run.DIGEST_COLUMNS), report_run.FRANCHISE_PARAMETERS, parameters
    )
    store = TableStore.open(spark, output_dir)
    csv_load.load_and_clean(store, open_lines(spark, data_dir))
    report_run.publish_reports(store, Shop.open(spark, store.folder), reports)
    return report_run.digest(store)


def resume_stopped_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish clean orders and items by month in two runs: stop halfway, then resume from the saved progress."""
    shop = Shop.open(spark, data_dir)
    store = TableStore.open(spark, output_dir)
    monthly_load.load_by_month(
        store, shop, stop_after=len(monthly_load.list_pending_months(store, shop)) // 2
    )
    reopened_store = TableStore(spark, store.folder)
    monthly_load.load_by_month(reopened_store, shop)
    return monthly_load.summarize_published_months(reopened_store)


def import_product_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the product files into a typed raw table, distinguishing empty strings from nulls."""
    return csv_import.import_delivery(
        TableStore.open(spark, output_dir), open_lines(spark, data_dir), PRODUCTS
    )


def import_customer_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the customer files into a typed raw table, preserving quoted, long and non-Latin text."""
    return csv_import.import_delivery(
        TableStore.open(spark, output_dir), open_lines(spark, data_dir), CUSTOMER
    )


def import_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the order files into a typed raw table with strict date and boolean parsing."""
    return csv_import.import_delivery(
        TableStore.open(spark, output_dir), open_lines(spark, data_dir), ORDERS
    )


def import_order_items_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the order item files in batches, loading each file exactly once."""
    return csv_import.import_backlog(
        TableStore.open(spark, output_dir), open_lines(spark, data_dir), ORDER_ITEMS
    )


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every CSV line that cannot be imported, and return its location and rejection reason."""
    rejected = csv_import.rejected_lines(open_lines(spark, data_dir))
    return (
        TableStore.open(spark, output_dir)
        .save("rejected_lines", rejected)
        .drop("kind", "content")
    )


def csv_delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header check and the accepted and rejected line counts for each CSV file."""
    return csv_import.delivery_receipts(open_lines(spark, data_dir))


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw tables as CSV, reload them, verify every value and return the reloaded customers."""
    store = TableStore.open(spark, output_dir)
    csv_export.export_and_reload(store, Shop.open(spark, data_dir))
    return store.read(CUSTOMER.raw_name)


def deduplicate_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate products, keeping the most expensive row per id and leaving the raw table unchanged."""
    products = Shop.open(spark, data_dir).products(*PRODUCTS.attributes)
    return TableStore.open(spark, output_dir).save(PRODUCTS.name, products)


def remove_orphan_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete orders with no matching customer, along with their items, and return the deleted orders."""
    return removal.remove_orphan_orders(
        TableStore.open(spark, output_dir), Shop.open(spark, data_dir)
    )


def erase_closed_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete closed accounts with their orders and items, without creating dangling references."""
    updates = read_feed(spark, data_dir, CUSTOMER_UPDATES)
    return removal.erase_closed_customers(
        TableStore.open(spark, output_dir), Shop.open(spark, data_dir), updates
    )


def stratified_customer_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample 10% of the customers in each industry and segment, with all their orders and items."""
    return extract.publish_extract(
        TableStore.open(spark, output_dir), Shop.open(spark, data_dir)
    )
