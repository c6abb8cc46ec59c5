"""Registry of the standard reports by name, with support for parameter overrides."""

from __future__ import annotations

import inspect
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tillwise.reports import brands, customers, orders
from tillwise.shop import Shop

Parameters = Mapping[str, Any]


class UnknownParameterError(ValueError):
    """Raised when a report name or parameter name is not recognized."""


def _roles_at_date(
    shop: Shop,
    roles: Sequence[Sequence[str]] = customers.SENIOR_ROLES,
    as_of: date | str = date(customers.REPORTING_YEAR, 1, 1),
    min_age: int | None = None,
) -> DataFrame:
    return customers.customers_by_role(shop, roles, as_of, min_age).drop("as_of")


REPORTS = {
    "high_cost_brands": brands.high_cost_brands,
    "high_cost_products": brands.high_cost_products,
    "daily_online_orders": orders.daily_online_orders,
    "role_ages_today": customers.customers_by_role,
    "role_ages_at_date": _roles_at_date,
    "exclusive_brands": brands.exclusive_brands,
    "above_average_buyers": customers.above_average_buyers,
    "offline_car_owners": customers.offline_car_owners,
    "offline_car_owners_rolling": partial(customers.offline_car_owners, year=None),
    "top_road_buyers_exactly_two": customers.top_product_buyers,
    "top_road_buyers_at_least_two": partial(customers.top_product_buyers, exact=False),
    "high_value_customers": customers.high_value_customers,
}


def run_report(
    name: str, shop: Shop, parameters: Parameters | None = None
) -> DataFrame:
    """Run a report by name, e.g. `run_report("high_cost_brands", shop, {"min_units": 50})`."""
    check_parameters(name, parameters or {})
    return REPORTS[name](shop, **(parameters or {}))


def check_parameters(name: str, parameters: Parameters) -> None:
    """Raise `UnknownParameterError` for an unknown report or parameter name."""
    if name not in REPORTS:
        raise UnknownParameterError(f"there is no report {name}")
    _, *valid_parameters = inspect.signature(REPORTS[name]).parameters
    for parameter in parameters:
        if parameter not in valid_parameters:
            raise UnknownParameterError(
                f"{name} takes {', '.join(valid_parameters)}, but not {parameter}"
            )
