"""Batch execution of standard reports against a shared clean layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import union_labelled
from tillwise.reports.standard import (
    Parameters,
    UnknownParameterError,
    check_parameters,
    run_report,
)
from tillwise.schemas import MONEY_TOTAL, TEXT
from tillwise.shop import Shop
from tillwise.sources.store import TableStore

ReportParameters = Mapping[str, Parameters]

REPORTS = (
    "high_cost_brands",
    "high_cost_products",
    "daily_online_orders",
    "role_ages_today",
    "exclusive_brands",
    "above_average_buyers",
    "offline_car_owners",
    "top_road_buyers_exactly_two",
    "high_value_customers",
)

# No report reads these columns unless a caller-supplied predicate references them.
UNREPORTED_COLUMNS = ("address", "recorded_at")

# Maps each report in the digest to its (subject column, measure column).
DIGEST_COLUMNS = {
    "high_cost_brands": ("brand", "units"),
    "daily_online_orders": ("order_date", "n_orders"),
    "role_ages_at_date": ("customer_id", "age"),
    "exclusive_brands": ("brand", None),
    "above_average_buyers": ("customer_id", "n_orders"),
    "offline_car_owners": ("customer_id", None),
    "top_road_buyers_exactly_two": ("customer_id", "n_products"),
    "high_value_customers": ("customer_id", "revenue"),
}

# Thresholds for a franchise chain, which has much lower sales volume than the main shop.
FRANCHISE_PARAMETERS = {
    "high_cost_brands": {"min_cost": 1000, "min_units": 20},
    "above_average_buyers": {"n_brands": 5},
    "high_value_customers": {"min_orders": 3, "min_revenue": 10_000},
}


def resolve_reports(
    names: Sequence[str], *overrides: ReportParameters | None
) -> dict[str, Parameters]:
    """Merge the parameters for each report in `names`, with later overrides taking precedence.

    Fails fast on unknown report or parameter names.
    """
    resolved = {name: {} for name in names}
    for override in filter(None, overrides):
        for name, parameters in override.items():
            if name not in resolved:
                raise UnknownParameterError(f"this run has no report {name}")
            resolved[name].update(parameters)
    for name, parameters in resolved.items():
        check_parameters(name, parameters)
    return resolved


def publish_reports(
    store: TableStore, shop: Shop, reports: ReportParameters
) -> DataFrame:
    """Publish each report to a table of the same name and return the row counts.

    The report tables are replaced atomically, and other tables are left unchanged.
    `reports` maps report names to keyword arguments, such as `{"high_cost_brands": {"min_units": 50}}`.
    Raw tables are cleaned once for all reports; a published clean layer is read directly.
    """
    reports = resolve_reports(list(reports), reports)
    has_predicates = any(
        isinstance(value, Column)
        for parameters in reports.values()
        for value in parameters.values()
    )
    clean_shop = (
        shop if has_predicates else shop.without(*UNREPORTED_COLUMNS)
    ).cleaned_once()
    store.publish(
        {
            name: run_report(name, clean_shop, parameters)
            for name, parameters in reports.items()
        }
    )
    return union_labelled(
        "report",
        {name: store.read(name).agg(F.count("*").alias("n_rows")) for name in reports},
    )


def digest(store: TableStore) -> DataFrame:
    """Union the stored reports in `DIGEST_COLUMNS` into one DataFrame of `report`, `subject` and `measure`."""
    dfs_by_report = {
        name: store.read(name).select(
            F.col(subject).cast(TEXT).alias("subject"),
            (F.col(measure) if measure else F.lit(None))
            .cast(MONEY_TOTAL)
            .alias("measure"),
        )
        for name, (subject, measure) in DIGEST_COLUMNS.items()
    }
    return union_labelled("report", dfs_by_report)
