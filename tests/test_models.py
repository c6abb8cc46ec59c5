"""Test the models for holdout accuracy, data leakage and edge-case handling."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests.brute_force import roc_auc
from tests.support import (
    assert_same_rows,
    read_tables,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)
from tillwise import Shop, TableStore
from tillwise.models import lifetime, queries
from tillwise.models.propensity import CUT_OFF
from tillwise.models.registry import load_model

# Query name -> (label column, minimum ROC AUC, reference SQL for the leading output columns).
CLASSIFIERS = {
    "predict_repeat_purchase": (
        "bought_again",
        0.70,
        """SELECT customer_id, count(*) FILTER (order_date < '2017-11-01') AS n,
        count(*) FILTER (order_date BETWEEN '2017-11-01' AND '2018-01-31') > 0
        FROM clean_orders WHERE status = 'Approved' GROUP BY customer_id HAVING n > 0""",
    ),
    "predict_cancellation": (
        "cancelled",
        0.68,
        """SELECT order_id, status = 'Cancelled' FROM clean_orders
        WHERE status IN ('Approved', 'Cancelled') AND order_date >= '2017-11-01'""",
    ),
    "impute_online_flag": (
        "is_online",
        0.75,
        """SELECT order_id, is_online FROM clean_orders
        WHERE is_online IS NULL OR order_date IS NULL OR order_date >= '2017-11-01'""",
    ),
}


def to_pandas_df(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_purchases(folder: str, condition: str = "true") -> dict[int, set[int]]:
    sql = f"""SELECT customer_id, list(product_id) FROM clean_lines
        WHERE status = 'Approved' AND {condition} GROUP BY customer_id"""
    return {
        customer: set(products) for customer, products in fetch_sql_rows(folder, sql)
    }


def copy_with_modified_future_orders(
    folder: str, target, cutoff: date, **replacements: dict
) -> str:
    """Copy the tables, remapping `status` and `is_online` for orders that are undated or on or after `cutoff`."""
    tables = read_tables(folder)
    status_map, online_map = (
        replacements.get(name, {}) for name in ("status", "is_online")
    )
    for index, (*ids, order_date, old_status, old_flag, recorded_at) in enumerate(
        tables["raw_orders"]
    ):
        if order_date is None or order_date >= cutoff:
            new_values = (
                status_map.get(old_status, old_status),
                online_map.get(old_flag, old_flag),
            )
            tables["raw_orders"][index] = (*ids, order_date, *new_values, recorded_at)
    return write_tables(target, **tables)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_meets_holdout_auc_and_is_calibrated(spark, medium_dir, name):
    label_col, min_auc, _ = CLASSIFIERS[name]
    labelled_pdf = to_pandas_df(getattr(queries, name)(spark, medium_dir)).dropna(
        subset=label_col
    )
    labels = labelled_pdf[label_col].to_numpy(bool)
    assert roc_auc(labelled_pdf.score.to_numpy(), labels) >= min_auc
    assert labelled_pdf.score.mean() == pytest.approx(labels.mean(), abs=0.05)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_scores_edge_case_rows_without_label_leakage(
    spark, odd_dir, tmp_path, name
):
    flipped = {"is_online": {True: False, False: True}}
    cancelled = {"status": {"Approved": "Cancelled"}}
    replacements = flipped if name == "impute_online_flag" else cancelled
    folders = (
        odd_dir,
        copy_with_modified_future_orders(odd_dir, tmp_path, CUT_OFF, **replacements),
    )
    result_df, modified_df = (
        getattr(queries, name)(spark, folder) for folder in folders
    )
    assert_same_rows(
        result_df.drop("score", "filled_online"),
        fetch_sql_rows(odd_dir, CLASSIFIERS[name][2]),
    )
    scores, modified_scores = (
        dict(collect_rows(df.select(df.columns[0], "score")))
        for df in (result_df, modified_df)
    )
    assert all(0 < score < 1 for score in scores.values())
    assert modified_scores == pytest.approx(scores, abs=1e-6)


def test_clusters_are_compact_and_model_is_saved(spark, medium_dir, store):
    buyers_pdf = to_pandas_df(
        queries.customer_clusters(spark, medium_dir, store.folder)
    )
    features = np.log1p(
        buyers_pdf[["recency_days", "n_orders", "revenue"]].to_numpy(float).clip(0)
    )
    features /= features.std(axis=0)
    cluster_ids = buyers_pdf.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).mean() >= 0.95
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.35 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    scaler, k_means = load_model(
        TableStore(spark, store.folder), "customer_clusters"
    ).stages
    assert (len(scaler.std), len(k_means.clusterCenters())) == (3, 5)


@pytest.mark.parametrize("days", [[1], [1, 1], [1, 1, 2], [1, 2, 3, 3]])
def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, tmp_path, days):
    orders = [
        (key, key, date(2017, 1, day), "Approved") for key, day in enumerate(days)
    ]
    folder = write_tables(
        tmp_path, raw_customer=zip(range(len(days))), raw_orders=orders
    )
    cluster_sizes = Counter(
        row.cluster_id
        for row in queries.customer_clusters(spark, folder, f"{folder}/out").collect()
    )
    assert load_model(TableStore(spark, f"{folder}/out"), "customer_clusters").stages
    assert sorted(cluster_sizes.values()) == sorted(Counter(days).values())


def test_estimated_costs_are_close_to_known_costs(spark, medium_dir):
    costs_pdf = to_pandas_df(
        queries.impute_standard_cost(spark, medium_dir).where("standard_cost > 0")
    )
    assert (
        costs_pdf.estimated_cost / costs_pdf.standard_cost.astype(float) - 1
    ).abs().median() <= 0.07
    assert (costs_pdf.filled_cost == costs_pdf.standard_cost).all()


def test_cost_estimate_has_no_target_leakage(spark_at_scale, odd_dir, tmp_path):
    estimates = []
    for cost in ("1", "5000"):
        new_rows = [
            (-7, None, None, "new", None, Decimal(10), Decimal(cost)),
            (-8, None, None, "new", None, Decimal(10)),
        ]
        folder = write_tables(
            tmp_path / cost, raw_product=read_tables(odd_dir)["raw_product"] + new_rows
        )
        products = queries.impute_standard_cost(spark_at_scale, folder).collect()
        assert all(
            row.estimated_cost > 0 and row.filled_cost is not None for row in products
        )
        estimates.append({row.product_id: row.estimated_cost for row in products})
    assert estimates[0][-7] == estimates[1][-7]
    assert estimates[0][-8] < estimates[1][-8]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    last_week = fetch_sql_rows(
        medium_dir,
        """SELECT state, isodow(order_date), count(*) FROM clean_orders JOIN clean_customer USING (customer_id)
        WHERE status = 'Approved' AND is_online AND order_date BETWEEN '2017-12-25' AND '2017-12-31' GROUP BY ALL""",
    )
    baseline = Counter({(state, weekday): n for state, weekday, n in last_week})
    forecast_rows = collect_rows(queries.forecast_daily_orders(spark, medium_dir))
    baseline_error = sum(
        (n - baseline[state, day.isoweekday()]) ** 2
        for state, day, n, _ in forecast_rows
    )
    assert (
        sum((n - forecast) ** 2 for *_, n, forecast in forecast_rows) < baseline_error
    )


def test_forecast_covers_every_state_without_data_leakage(spark, odd_dir, tmp_path):
    modified_dir = copy_with_modified_future_orders(
        odd_dir, tmp_path, date(2018, 1, 1), status={"Approved": "Pending"}
    )
    forecast_df, modified_df = (
        queries.forecast_daily_orders(spark, folder)
        for folder in (odd_dir, modified_dir)
    )
    expected_sql = """WITH online AS (
        SELECT * FROM clean_orders JOIN clean_customer USING (customer_id) WHERE status = 'Approved' AND is_online)
        SELECT state, order_date, count(order_id)
        FROM (SELECT DISTINCT state, DATE '2018-01-01' + unnest(range(28))::INT AS order_date
              FROM online WHERE online.order_date < '2018-01-01' AND state IS NOT NULL)
        LEFT JOIN online USING (state, order_date) GROUP BY ALL"""
    assert_same_rows(
        forecast_df.where("forecast >= 0").drop("forecast"),
        fetch_sql_rows(odd_dir, expected_sql),
    )
    assert_same_rows(forecast_df.drop("n_orders"), modified_df.drop("n_orders"))


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    train, holdout = (
        read_purchases(medium_dir, f"order_date {operator} '{CUT_OFF}'")
        for operator in ("<", ">=")
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = [
        (buyer, candidate)
        for buyer, purchased in train.items()
        for candidate in islice(
            (product for product in ranking if product not in purchased), 10
        )
    ]

    def count_hits(recommendations: list[tuple]) -> int:
        return sum(
            product in holdout.get(buyer, ()) for buyer, product in recommendations
        )

    assert count_hits(
        collect_rows(queries.recommend_products(spark, medium_dir).drop("place"))
    ) > 1.2 * count_hits(baseline)


def test_recommendations_fill_top_k_with_unpurchased_products_without_leakage(
    spark, spark_at_scale, odd_dir, tmp_path
):
    train = read_purchases(odd_dir, f"order_date < '{CUT_OFF}'")
    candidates = set().union(*train.values())
    recs_by_buyer = defaultdict(dict)
    recommendations = collect_rows(queries.recommend_products(spark_at_scale, odd_dir))
    for buyer, rank, product in recommendations:
        recs_by_buyer[buyer][rank] = product
    assert set(recs_by_buyer) <= set(train)
    for buyer, purchased in train.items():
        n_expected = min(10, len(candidates - purchased))
        assert sorted(recs_by_buyer[buyer]) == list(range(1, n_expected + 1))
        assert (
            len(set(recs_by_buyer[buyer].values()) & candidates - purchased)
            == n_expected
        )

    modified_dir = copy_with_modified_future_orders(
        odd_dir, tmp_path, CUT_OFF, status={"Approved": "Pending"}
    )
    assert_same_rows(queries.recommend_products(spark, modified_dir), recommendations)


@pytest.mark.parametrize(
    ("tables", "least_modularity"), [("medium_dir", 0.3), ("odd_dir", 0.15)]
)
def test_communities_cover_all_products_and_meet_min_modularity(
    request, spark, tables, least_modularity
):
    folder = request.getfixturevalue(tables)
    products = queries.product_communities(spark, folder).collect()
    labels = {row.product_id: row.family_id for row in products}
    assert_same_rows(
        [row[:1] for row in products],
        fetch_sql_rows(folder, "SELECT product_id FROM clean_products"),
    )
    sizes = Counter(labels.values())
    assert all(
        row.family_size == sizes[row.family_id]
        and labels[row.family_id] == row.family_id
        for row in products
    )

    counts_per_buyer = [
        Counter(labels[product] for product in purchased)
        for purchased in read_purchases(folder).values()
    ]
    volumes = sum(counts_per_buyer, Counter())
    excess_edges = sum(
        max(
            n - counts.total() * volumes[label] / volumes.total()
            for label, n in counts.items()
        )
        for counts in counts_per_buyer
    )
    assert excess_edges / volumes.total() >= least_modularity


def test_lifetime_value_predicts_margin_over_next_180_days(spark, medium_dir):
    shop = Shop.open(spark, medium_dir)
    clv_df = lifetime.customer_lifetime_value(
        shop, date(2017, 8, 4), yearly_discount=0, horizon_days=180
    )
    customers_pdf = to_pandas_df(clv_df)
    sql = """SELECT customer_id, sum(line_margin)::DOUBLE FROM clean_lines
        WHERE status = 'Approved' AND order_date > '2017-08-04' GROUP BY customer_id"""
    buyers_pdf = customers_pdf[customers_pdf.n_orders > 0]
    actual_margin = buyers_pdf.customer_id.map(
        dict(fetch_sql_rows(medium_dir, sql))
    ).fillna(0)
    run_rate = (
        buyers_pdf.past_margin.astype(float)
        * 180
        / (date(2017, 8, 4) - date(2016, 12, 1)).days
    )

    assert buyers_pdf.lifetime_value.sum() == pytest.approx(
        actual_margin.sum(), rel=0.25
    )
    assert (buyers_pdf.lifetime_value - actual_margin).abs().sum() < (
        run_rate - actual_margin
    ).abs().sum()
    assert (
        roc_auc(buyers_pdf.expected_orders.to_numpy(), actual_margin.to_numpy() != 0)
        >= 0.75
    )


def test_lifetime_value_is_finite_for_edge_case_customers(spark, odd_dir):
    customers_pdf = to_pandas_df(queries.customer_lifetime_value(spark, odd_dir))
    assert_same_rows(
        zip(customers_pdf.customer_id),
        fetch_sql_rows(odd_dir, "SELECT customer_id FROM clean_customer"),
    )
    assert np.isfinite(customers_pdf.to_numpy(float)).all()
    assert customers_pdf.p_active.between(0, 1).all()
    assert (customers_pdf.lifetime_value[customers_pdf.n_orders == 0] == 0).all()


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("customer_lifetime_value", "lifetime_value"),
        ("forecast_daily_orders", "forecast"),
    ],
)
def test_predicted_total_is_robust_to_outlier_order_date(
    spark, medium_dir, tmp_path, name, column
):
    tables = read_tables(medium_dir)
    orders = [row for row in tables["raw_orders"] if row[2] and row[2].year >= 2017]
    customer_id = next(row[0] for row in tables["raw_customer"] if row[6])

    def predict_total(*outlier_years: int) -> float:
        outliers = [
            (-1, customer_id, date(year, 6, 1), "Approved", True)
            for year in outlier_years
        ]
        folder = write_tables(
            tmp_path / str(sum(outlier_years)),
            **{**tables, "raw_orders": orders + outliers},
        )
        return getattr(queries, name)(spark, folder).groupBy().sum(column).first()[0]

    assert [predict_total(2007), predict_total(2027)] == pytest.approx(
        [predict_total()] * 2, rel=0.05
    )


def test_lifetime_value_handles_long_order_history(spark, tmp_path):
    # Over 30 years, customer 1 orders monthly and customer 2 orders once every four years.
    purchases = [
        (1, date(year, month, 1))
        for year in range(1990, 2020)
        for month in range(1, 13)
    ]
    purchases += [(2, date(year, 1, 9)) for year in range(1993, 2020, 4)]
    orders = [
        (order_id, customer_id, day, "Approved")
        for order_id, (customer_id, day) in enumerate(purchases)
    ]
    folder = write_tables(tmp_path, raw_customer=[(1,), (2,)], raw_orders=orders)
    clv_df = queries.customer_lifetime_value(spark, folder)
    expected_orders = dict(
        collect_rows(clv_df.select("customer_id", "expected_orders"))
    )
    assert expected_orders[1] > expected_orders[2] > 0


def test_recommendations_rank_niche_products_first_for_niche_buyer(spark, tmp_path):
    baskets = [
        range(community * 20, community * 20 + 20)
        for community in range(5)
        for _ in range(10)
    ]
    baskets += [[900, 901, 902], [901, 902, 903], [900, 902, 903], [900, 901]]
    folder = write_tables(
        tmp_path,
        raw_customer=zip(range(len(baskets))),
        raw_product=zip(range(1000)),
        raw_orders=[
            (buyer, buyer, date(2017, 1, 1), "Approved")
            for buyer in range(len(baskets))
        ],
        raw_order_items=[
            (buyer, product, product)
            for buyer, basket in enumerate(baskets)
            for product in basket
        ],
    )
    recs_df = queries.recommend_products(spark, folder).where(
        f"customer_id = {len(baskets) - 1} AND place <= 2"
    )
    assert_same_rows(recs_df.drop("customer_id"), [(1, 902), (2, 903)])
