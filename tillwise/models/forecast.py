"""Forecast daily approved online orders by state."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import coalesce_zero
from tillwise.functions.sales import is_approved_online, is_dated
from tillwise.shop import Shop
from tillwise.sources.scratch import materialize

FORECAST_START = date(2018, 1, 1)

# Exponential decay half-lives in days: short for the shop-wide level, long for slowly changing components.
LEVEL_HALF_LIFE = 14
SHARE_HALF_LIFE = 120
WEEKDAY_HALF_LIFE = 364
# A whole number of weeks, so that weekdays align across years.
SEASON_LENGTH_DAYS = 364
# Pseudocounts added to the numerator and denominator, which shrink low-volume ratios towards 1.
WEEKDAY_SMOOTHING = 5
SEASON_SMOOTHING = 500


def forecast_daily_orders(
    shop: Shop, start: date = FORECAST_START, n_days: int = 28
) -> DataFrame:
    """Return forecast and actual order counts for `n_days` from `start`, for each state with order history.

    The forecast is the product of the shop's recent daily level, a weekday factor, a seasonal
    factor from the same weeks in previous years, and the state's share. All but the share are pooled,
    giving small states the precision of the whole shop. Training uses all days before `start` and no others.
    """
    customers = shop.customers("state", where=F.isnotnull("state"))
    orders = shop.orders(
        "order_date", where=is_approved_online() & is_dated(), customers=customers
    )
    daily_counts = materialize(
        orders.groupBy("state", "order_date").agg(F.count("*").alias("n_orders"))
    )
    history = daily_counts.filter(F.col("order_date") < start).withColumn(
        "age", F.datediff(F.lit(start), "order_date")
    )

    weighted_orders = F.sum(
        F.col("n_orders") * F.pow(0.5, F.col("age") / SHARE_HALF_LIFE)
    )
    state_weights = history.groupBy("state").agg(weighted_orders.alias("weight"))
    date_spine = state_weights.select(
        "state",
        coalesce_zero(
            F.try_divide("weight", history.agg(weighted_orders).scalar())
        ).alias("share"),
        F.explode(F.sequence(F.lit(start), F.date_add(F.lit(start), n_days - 1))).alias(
            "order_date"
        ),
    )
    forecast = F.col("share") * F.get(
        F.lit(_forecast_weekday_orders(history, start, n_days)), F.weekday("order_date")
    )
    return date_spine.join(daily_counts, ["state", "order_date"], "left").select(
        "state",
        "order_date",
        coalesce_zero("n_orders").alias("n_orders"),
        forecast.alias("forecast"),
    )


def _forecast_weekday_orders(
    history: DataFrame, start: date, n_days: int
) -> list[float]:
    """Forecast shop-wide orders for each day of the week, Monday first."""
    # Safe to collect: there is at most one row per calendar day.
    daily_totals = history.groupBy("age").sum("n_orders").toArrow()
    if not daily_totals.num_rows:
        return [0.0] * 7
    daily_orders = np.bincount(daily_totals[0].to_numpy(), daily_totals[1].to_numpy())[
        1:
    ]
    days_ago = np.arange(1, len(daily_orders) + 1)
    weekdays = (start.weekday() - days_ago) % 7

    weights = 0.5 ** ((days_ago - 1) / WEEKDAY_HALF_LIFE)
    expected = np.bincount(weekdays, weights, 7) * np.average(
        daily_orders, weights=weights
    )
    factors = (np.bincount(weekdays, weights * daily_orders, 7) + WEEKDAY_SMOOTHING) / (
        expected + WEEKDAY_SMOOTHING
    )
    level_weights = 0.5 ** (days_ago / LEVEL_HALF_LIFE)
    level = (level_weights @ daily_orders) / (level_weights @ factors[weekdays])
    return (
        level
        * _estimate_seasonal_factor(daily_orders, min(n_days, SEASON_LENGTH_DAYS))
        * factors
    ).tolist()


def _estimate_seasonal_factor(daily_orders: np.ndarray, n_days: int) -> float:
    """Estimate the ratio of orders in the `n_days` after the start date to those before it in previous years.

    `daily_orders` is sorted newest first. Each year is weighted by the smaller of its two windows'
    counts of days with orders, so the factor is phased in as history grows and outlier dates have
    little effect.
    """
    weighted_sums, n_observed = np.zeros(2), 0
    for lag in range(SEASON_LENGTH_DAYS, len(daily_orders), SEASON_LENGTH_DAYS):
        windows = daily_orders[lag - n_days : lag], daily_orders[lag : lag + n_days]
        if n_active_days := min(map(np.count_nonzero, windows)):
            weighted_sums += [
                n_active_days * window.sum() / np.count_nonzero(window)
                for window in windows
            ]
            n_observed += n_active_days
    after, before = weighted_sums + SEASON_SMOOTHING
    return (after / before) ** min(n_observed / n_days, 1)
