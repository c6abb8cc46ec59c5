"""Propensity models for repeat purchases, order cancellations and order channel.

Each job trains only on outcomes before its cutoff, publishes the model, and scores with the
published model. The output includes the actual outcome alongside the score where it is known.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import completed_years
from tillwise.functions.logic import is_true
from tillwise.functions.numbers import total
from tillwise.functions.sales import APPROVED, CANCELLED, is_approved, is_dated
from tillwise.models.registry import load_model, publish_model
from tillwise.operators.joins import lookup
from tillwise.schemas import ORDER_CUSTOMER, TEXT
from tillwise.shop import Shop
from tillwise.sources.scratch import ScratchTable, materialize
from tillwise.sources.store import TableStore

CUT_OFF = date(2017, 11, 1)

# Feature hashing keeps the model size fixed regardless of category cardinality, and ignores null features.
N_HASHED_FEATURES = 2048
# Prior weight, in orders, of the shop-wide base rate when smoothing a customer's leave-one-out rate.
PRIOR_ORDERS = 5
ADULT_AGE_RANGE = (16, 100)
RECENT_DAYS = (30, 90)


def predict_repeat_purchase(
    store: TableStore, shop: Shop, cutoff: date = CUT_OFF, months: int = 3
) -> DataFrame:
    """Predict each existing buyer's probability of placing an approved order within `months` of the cutoff.

    The model is trained on a snapshot taken `months` earlier, so its entire label window falls
    before the cutoff.
    """
    purchases = shop.orders("order_date", where=is_approved() & is_dated())
    daily_counts = materialize(
        purchases.groupBy("customer_id", "order_date").agg(
            F.count("*").alias("n_orders")
        )
    )
    # Use fixed lookback windows: all-time counts would grow between training and scoring and inflate the scores.
    features = {
        "recency": F.col("recency"),
        **{f"last_{n}": F.log1p(f"n_last_{n}") for n in RECENT_DAYS},
    }
    training = _build_buyer_snapshot(
        daily_counts, F.add_months(F.lit(cutoff), -months), F.lit(cutoff)
    )
    train_classifier(
        store, "repeat_purchase", training, F.col("bought_again"), features
    )
    buyers = _build_buyer_snapshot(
        daily_counts, F.lit(cutoff), F.add_months(F.lit(cutoff), months)
    )
    return score(store, "repeat_purchase", buyers, features).select(
        "customer_id", "n_earlier", "bought_again", "score"
    )


def predict_cancellation(
    store: TableStore, shop: Shop, cutoff: date = CUT_OFF
) -> DataFrame:
    """Predict the cancellation probability of each approved or cancelled order on or after the cutoff."""
    orders = _orders_with_customer(
        shop, F.col("status").isin(APPROVED, CANCELLED) & is_dated()
    )
    is_cancelled = F.col("status") == CANCELLED
    scored = _score_orders(
        store, shop, "cancellation", orders, is_cancelled, cutoff, clue="is_online"
    )
    return scored.select("order_id", is_cancelled.alias("cancelled"), "score")


def impute_online_flag(
    store: TableStore, shop: Shop, cutoff: date = CUT_OFF
) -> DataFrame:
    """Impute missing `is_online` flags from the predicted probability that an order was placed online.

    Undated orders and orders on or after the cutoff are also scored, as a holdout set.
    """
    orders = _orders_with_customer(shop)
    scored = _score_orders(
        store, shop, "channel", orders, F.col("is_online"), cutoff, clue="status"
    )
    imputed_flag = F.coalesce("is_online", F.col("score") >= 0.5)
    return scored.select(
        "order_id", "is_online", "score", imputed_flag.alias("filled_online")
    )


def train_classifier(
    store: TableStore,
    model_name: str,
    df: DataFrame,
    label: Column,
    features: Mapping[str, Column],
) -> None:
    """Fit a logistic regression on numeric and categorical `features` and publish the model.

    Identical examples are aggregated into one weighted row, so each training iteration scans only
    the distinct combinations of label and features rather than all rows.
    """
    feature_columns = _feature_columns(features)
    examples = (
        df.withColumns(feature_columns)
        .groupBy(label.cast("long").alias("label"), *feature_columns)
        .count()
    )
    # Add one featureless example per class, so that the fit is defined even if a class is missing from the data.
    smoothing = (
        store.spark.range(2, numPartitions=1)
        .toDF("label")
        .withColumn("count", F.lit(1))
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(feature_columns),
                outputCol="features",
                numFeatures=N_HASHED_FEATURES,
            ),
            LogisticRegression(weightCol="count", regParam=1e-3, maxIter=40, tol=1e-4),
        ]
    )
    publish_model(
        store,
        model_name,
        pipeline.fit(
            materialize(examples.unionByName(smoothing, allowMissingColumns=True))
        ),
    )


def score(
    store: TableStore, model_name: str, df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Add a `score` column to `df` with the published model's positive-class probability."""
    scored = load_model(store, model_name).transform(
        df.withColumns(_feature_columns(features))
    )
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def _feature_columns(features: Mapping[str, Column]) -> dict[str, Column]:
    return {f"feature_{name}": value for name, value in features.items()}


def _build_buyer_snapshot(
    daily_counts: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Build each buyer's features from orders before `start`, labelled by whether they purchased in [start, end)."""
    days_ago = F.datediff(start, "order_date")
    past_order_age = F.when(days_ago > 0, days_ago)
    snapshot = daily_counts.groupBy("customer_id").agg(
        total(F.when(days_ago > 0, F.col("n_orders"))).alias("n_earlier"),
        F.min(past_order_age).alias("recency"),
        *(
            total(F.when(past_order_age <= n, F.col("n_orders"))).alias(f"n_last_{n}")
            for n in RECENT_DAYS
        ),
        F.bool_or((days_ago <= 0) & (F.col("order_date") < end)).alias("bought_again"),
    )
    return snapshot.filter(F.col("n_earlier") > 0)


def _orders_with_customer(shop: Shop, where: Column | None = None) -> DataFrame:
    customers = shop.customers("dob", "segment", "industry")
    return shop.orders(
        "order_date", "status", "is_online", where=where, customers=customers
    )


def _score_orders(
    store: TableStore,
    shop: Shop,
    model_name: str,
    orders: DataFrame,
    target: Column,
    cutoff: date,
    clue: str,
) -> DataFrame:
    """Train on orders before the cutoff with a known `target`, and score all other orders.

    `clue` names an additional column to use as a categorical feature.
    """
    label = F.when(F.col("order_date") < cutoff, target.cast("int"))
    staged = ScratchTable(
        orders.withColumn("label", label), n=F.count("label"), n_positive=total("label")
    )
    base_rate = (staged.metrics["n_positive"] + 1) / (staged.metrics["n"] + 2)

    customer_stats = staged.rows.groupBy("customer_id").agg(
        F.count("label").alias("n_known"), total("label").alias("n_positive")
    )
    enriched = lookup(
        staged.rows, customer_stats, "customer_id", shop.hot_keys(ORDER_CUSTOMER)
    )
    # Leave-one-out encoding: exclude an order's own label from its customer's rate to avoid target leakage.
    n_other_orders = F.col("n_known") - F.isnotnull("label").cast("int")
    n_other_positives = F.col("n_positive") - is_true(F.col("label") == 1).cast("int")
    customer_rate = (n_other_positives + PRIOR_ORDERS * base_rate) / (
        n_other_orders + PRIOR_ORDERS
    )
    age = completed_years(F.col("dob"), F.lit(cutoff))
    features = {
        "own_rate": F.round(
            F.log(customer_rate / (1 - customer_rate) * (1 - base_rate) / base_rate), 1
        ),
        "age_band": F.when(age.between(*ADULT_AGE_RANGE), age - age % 5).cast(TEXT),
        "weekday": F.weekday("order_date").cast(TEXT),
        **{
            column: F.col(column).cast(TEXT) for column in ("segment", "industry", clue)
        },
    }
    train_classifier(
        store,
        model_name,
        enriched.filter(F.isnotnull("label")),
        F.col("label"),
        features,
    )
    return score(store, model_name, enriched.filter(F.isnull("label")), features)
