"""Estimate customer lifetime value.

Time is divided into periods of about two weeks. A customer may churn permanently before each period,
and otherwise purchases in it with some probability. Both probabilities vary by customer, and churn is
never observed, only inactivity. This is the discrete-time model of Fader, Hardie and Shang (2010), with
the mixing distribution of the two probabilities estimated on a grid instead of assumed to be beta.

Historical periods contain equal order volumes rather than equal numbers of days, so a low season
produces a longer period instead of being mistaken for churn. This suits a shop whose volume is
driven more by seasonality than by growth.

Three counts are sufficient statistics for a customer's history, so Spark first aggregates customers
into a histogram of those counts. It stays distributed: each iteration of the fit is one aggregation over it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.logic import all_of
from tillwise.functions.numbers import total
from tillwise.functions.sales import is_approved, is_dated, margin, sum_money
from tillwise.models.costs import impute_standard_cost
from tillwise.models.forecast import SEASON_LENGTH_DAYS
from tillwise.operators.batches import Batches, map_batches, sum_vectors
from tillwise.operators.joins import find_hot_keys, lookup
from tillwise.schemas import ORDERS
from tillwise.shop import Shop
from tillwise.sources.scratch import ScratchTable, materialize

PERIOD_DAYS = 14
# The order rate is measured between these quantiles of the order dates, so that outlier dates cannot distort it.
TRADING_QUANTILES = (0.002, 0.998)
HISTORY_COLUMNS = ("n_periods", "n_repeats", "last_repeat")

PURCHASE_PROB_GRID = 1 / (1 + np.exp(-np.linspace(-4.5, 4, 18)))
CHURN_PROB_GRID = np.geomspace(0.0025, 0.8, 12)
BUY, LEAVE = (grid.ravel() for grid in np.meshgrid(PURCHASE_PROB_GRID, CHURN_PROB_GRID))
# Pseudocount of customers at each grid point, which gives the fit a unique optimum.
PRIOR_CUSTOMERS = 0.1
# The fit has converged when another step would improve the log-likelihood by less than this.
FIT_TOLERANCE = 1e-3

# Prior weight, in orders, of the shop-wide average when smoothing a customer's margin per order.
PRIOR_ORDERS = 5


class OrderVolumeClock:
    """Measures time in order volume, using daily order counts. The reference date is `as_of` or the latest date."""

    def __init__(self, daily_orders: pa.Table, as_of: date | None):
        self._dates, counts = daily_orders.sort_by(
            [("order_date", "descending")]
        ).columns
        ordinals = np.array([day.toordinal() for day in self._dates.to_pylist()], int)
        self._orders = counts.to_numpy()
        self._ages = (
            as_of.toordinal() if as_of else ordinals.max(initial=0)
        ) - ordinals
        self._trading, self._orders_per_day = (1, 0), 1.0
        if len(ordinals):
            self._trading = self._ages[
                np.searchsorted(
                    self._orders.cumsum() / self._orders.sum(), TRADING_QUANTILES
                )
            ]
            self._orders_per_day = self._orders[self._is_trading(self._ages)].sum() / (
                np.ptp(self._trading) + 1
            )

    def periods(self) -> pa.Table:
        """Map each `order_date` to its period, `periods_ago`, where 0 is the most recent."""
        later_orders = self._orders.cumsum() - self._orders
        periods_ago = (later_orders / (PERIOD_DAYS * self._orders_per_day)).astype(
            np.int64
        )
        return pa.table({"order_date": self._dates, "periods_ago": periods_ago})

    def periods_ahead(self, n_days: int) -> float:
        """Convert the next `n_days` to periods, using the previous year's volume on the same days where available."""
        days_ago = -np.arange(1, n_days + 1) % SEASON_LENGTH_DAYS
        observed_days = days_ago[self._is_trading(days_ago)]
        last_year_orders = np.bincount(self._ages, self._orders)[observed_days].sum()
        return (
            last_year_orders / self._orders_per_day + n_days - len(observed_days)
        ) / PERIOD_DAYS

    def _is_trading(self, days_ago: np.ndarray) -> np.ndarray:
        return (self._trading[0] <= days_ago) & (days_ago <= self._trading[1])


def customer_lifetime_value(
    shop: Shop,
    as_of: date | None = None,
    yearly_discount: float = 0.1,
    horizon_days: int | None = None,
) -> DataFrame:
    """Estimate the present value of each customer's future margin from their approved orders.

    `p_active` is the probability that the customer has not churned by `as_of`, which defaults to the
    latest order date. `expected_orders` is discounted like a cash flow and covers the next
    `horizon_days`, unbounded by default. Customers with no purchases provide no evidence and are
    valued at 0. Missing product costs are imputed.
    """
    order_filter = all_of(
        [
            is_approved(),
            is_dated(),
            None if as_of is None else F.col("order_date") <= as_of,
        ]
    )
    daily_counts = materialize(
        shop.orders("order_date", where=order_filter)
        .groupBy("customer_id", "order_date")
        .count()
    )
    # Safe to collect and broadcast: there is at most one row per calendar day.
    clock = OrderVolumeClock(
        daily_counts.groupBy("order_date").sum("count").toArrow(), as_of
    )
    with_periods = daily_counts.join(
        F.broadcast(shop.spark.createDataFrame(clock.periods())), "order_date"
    )

    buyers = ScratchTable(
        _build_purchase_histories(with_periods).join(
            _sum_customer_margins(shop, order_filter), "customer_id", "left"
        ),
        margin=sum_money("past_margin"),
        n_orders=total("n_orders"),
    )
    histogram = materialize(buyers.rows.groupBy("history", *HISTORY_COLUMNS).count())
    horizon = np.inf if horizon_days is None else clock.periods_ahead(horizon_days)
    predictions = materialize(
        _predict_activity(
            histogram, _fit_mixture_weights(histogram), yearly_discount, horizon
        )
    )
    scored = lookup(
        buyers.rows, predictions, "history", find_hot_keys(buyers.rows, "history")
    )
    scored = scored.withColumn(
        "expected_orders", F.col("expected_periods") * F.col("orders_per_period")
    )

    mean_margin = float(buyers.metrics["margin"]) / max(buyers.metrics["n_orders"], 1)
    margin_per_order = (F.col("past_margin") + PRIOR_ORDERS * mean_margin) / (
        F.col("n_orders") + PRIOR_ORDERS
    )
    all_customers = shop.customers().join(scored, "customer_id", "left").fillna(0)
    return all_customers.select(
        "customer_id",
        "n_orders",
        "past_margin",
        "p_active",
        "expected_orders",
        margin_per_order.alias("margin_per_order"),
        (F.col("expected_orders") * margin_per_order).alias("lifetime_value"),
    )


def _build_purchase_histories(daily_counts: DataFrame) -> DataFrame:
    """Compute each buyer's periods since first purchase, number of repeat-purchase periods and last such period."""
    return (
        daily_counts.groupBy("customer_id", "periods_ago")
        .agg(F.sum("count").alias("n_orders"))
        .groupBy("customer_id")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.avg("n_orders").alias("orders_per_period"),
            F.max("periods_ago").alias("n_periods"),
            (F.count("periods_ago") - 1).alias("n_repeats"),
            (F.max("periods_ago") - F.min("periods_ago")).alias("last_repeat"),
        )
        .withColumn("history", F.concat_ws("/", *HISTORY_COLUMNS))
    )


def _sum_customer_margins(shop: Shop, order_filter: Column) -> DataFrame:
    imputed_costs = impute_standard_cost(shop).select("product_id", "filled_cost")
    products = shop.products("list_price", "standard_cost").join(
        imputed_costs, "product_id", "left"
    )
    products = products.withColumn(
        "standard_cost", F.coalesce("standard_cost", "filled_cost")
    ).drop("filled_cost")
    items = shop.items(
        "quantity",
        orders=shop.unique(ORDERS, "customer_id", where=order_filter),
        products=products,
    )
    return items.groupBy("customer_id").agg(sum_money(margin()).alias("past_margin"))


def _compute_likelihoods(histories: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the still-active component of the likelihood and the total likelihood, per history and grid point.

    Each row is rescaled by a constant, which preserves ratios and avoids underflow on long histories.
    """
    n_periods, n_repeats, last_repeat = (
        histories[name].to_numpy()[:, None] for name in HISTORY_COLUMNS
    )
    prefix_log_likelihood = n_repeats * np.log(BUY / (1 - BUY)) + last_repeat * np.log(
        (1 - BUY) * (1 - LEAVE)
    )
    prefix_likelihood = np.exp(
        prefix_log_likelihood - prefix_log_likelihood.max(axis=1, keepdims=True)
    )
    p_idle_period = (1 - LEAVE) * (1 - BUY)
    active_term = p_idle_period ** (n_periods - last_repeat)
    churned_term = LEAVE * (1 - active_term) / (1 - p_idle_period)
    return prefix_likelihood * active_term, prefix_likelihood * (
        active_term + churned_term
    )


def _fit_mixture_weights(histogram: DataFrame) -> np.ndarray:
    """Fit the mixture weights, the most likely share of customers at each grid point.

    Uses a primal-dual interior-point method: Newton steps with a prior that starts strong and decays
    to `PRIOR_CUSTOMERS`. It converges in about a dozen passes, where expectation-maximisation needs hundreds.
    """
    n_customers = histogram.agg(total("count")).first()[0] + PRIOR_CUSTOMERS * BUY.size
    weights = np.full(BUY.size, 1 / BUY.size)
    slack = np.full(BUY.size, n_customers)
    while True:
        log_likelihood_gradient, neg_hessian = _compute_derivatives(histogram, weights)
        prior = max(0.1 * np.mean(weights * slack), PRIOR_CUSTOMERS)
        gradient = log_likelihood_gradient + prior / weights - n_customers
        step = np.linalg.solve(neg_hessian + np.diag(slack / weights), gradient)
        if not (prior > PRIOR_CUSTOMERS or step @ gradient > FIT_TOLERANCE):
            return weights / weights.sum()
        weights, slack = _take_feasible_step(weights, step), _take_feasible_step(
            slack, (prior - slack * (weights + step)) / weights
        )


def _take_feasible_step(values: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Apply `step`, scaling it down if needed to keep all values positive."""
    return values + step / max(1.05 * (-step / values).max(), 1)


def _compute_derivatives(
    histogram: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and negative Hessian of the log-likelihood over all histories."""
    grid_size = len(weights)

    def sum_derivatives(batches: Batches) -> np.ndarray:
        sums = np.zeros((grid_size + 1, grid_size))
        for batch in batches:
            likelihood = _compute_likelihoods(batch)[1]
            counts = batch["count"].to_numpy()
            ratios = likelihood / (likelihood @ weights)[:, None]
            sums += np.vstack([counts @ ratios, (ratios.T * counts) @ ratios])
        return sums.ravel()

    sums = sum_vectors(histogram, sum_derivatives, (grid_size + 1) * grid_size).reshape(
        grid_size + 1, grid_size
    )
    return sums[0], sums[1:]


def _predict_activity(
    histogram: DataFrame, weights: np.ndarray, yearly_discount: float, horizon: float
) -> DataFrame:
    """Predict `p_active` and `expected_periods` for each purchase history."""
    discounted_retention = (1 - LEAVE) / (1 + yearly_discount) ** (PERIOD_DAYS / 365)
    future_periods = (
        BUY
        * discounted_retention
        * (1 - discounted_retention**horizon)
        / (1 - discounted_retention)
    )

    def predict_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            active_likelihood, likelihood = _compute_likelihoods(batch)
            active_posterior = (
                active_likelihood * weights / (likelihood @ weights)[:, None]
            )
            yield batch["history"], np.minimum(
                active_posterior.sum(axis=1), 1.0
            ), active_posterior @ future_periods

    return map_batches(
        histogram,
        predict_batches,
        "history string, p_active double, expected_periods double",
    )
