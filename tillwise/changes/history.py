"""Customer history: SCD Type 2 versions, as-of joins and snapshot diffs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.changes.feed import is_delete, latest_changes
from tillwise.functions.logic import is_true
from tillwise.operators.joins import find_hot_keys
from tillwise.operators.ordered import first_after, last_before, scan_by_key, sum_before
from tillwise.schemas import CUSTOMER_UPDATES, INSTANT, INT, ORDER_CUSTOMER, ORDERS
from tillwise.shop import Shop

TRACKED_COLUMNS = ("industry", "segment", "state")
ORDER_PROFILE_COLUMNS = ("industry", "segment")


def build_customer_scd2(
    shop: Shop, updates: DataFrame, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 table with one row per customer and version of the tracked `columns`.

    The initially registered version has a null `valid_from`, and the current one a null `valid_to`.
    A delete closes a version, and an update that changes none of the tracked columns is ignored.
    """
    hot_keys = find_hot_keys(updates, "customer_id")
    events = scan_by_key(
        _build_profile_history(shop, updates, columns),
        "customer_id",
        ["at"],
        hot_keys,
        before=last_before("profile"),
    )
    changes = events.filter(~F.col("profile").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions = scan_by_key(
        changes,
        "customer_id",
        ["at"],
        hot_keys,
        n_earlier=sum_before(F.col("profile.exists").cast(INT)),
        valid_to=first_after("at"),
    )
    return versions.filter(F.col("profile.exists")).select(
        "customer_id",
        (F.col("n_earlier") + 1).cast(INT).alias("version_no"),
        *(f"profile.{name}" for name in columns),
        F.col("at").alias("valid_from"),
        "valid_to",
    )


def join_profiles_as_of(
    shop: Shop, updates: DataFrame, columns: Sequence[str] = ORDER_PROFILE_COLUMNS
) -> DataFrame:
    """Enrich each order with its customer's `columns` as of the time the order was recorded.

    This as-of join unions orders with profile changes, sorts by time and forward-fills the profile.
    Its cost scales with the sum of the two input sizes, whereas a range join scales with their product.
    """
    orders = shop.unique(ORDERS, "customer_id", "recorded_at").withColumnRenamed(
        "recorded_at", "at"
    )
    profile_history = _build_profile_history(shop, updates, columns)
    events = profile_history.unionByName(
        orders.filter(F.isnotnull("customer_id")), allowMissingColumns=True
    )
    hot_keys = shop.hot_keys(ORDER_CUSTOMER) | find_hot_keys(updates, "customer_id")
    # Profile changes have a null order id, so they sort before orders with the same timestamp.
    filled_events = scan_by_key(
        events,
        "customer_id",
        ["at", "order_id"],
        hot_keys,
        current=last_before("profile"),
    )
    anonymous_orders = orders.filter(F.isnull("customer_id"))
    return (
        filled_events.filter(F.isnotnull("order_id"))
        .unionByName(anonymous_orders, allowMissingColumns=True)
        .select(
            "order_id",
            "customer_id",
            is_true(F.col("current.exists")).alias("has_profile"),
            *(f"current.{name}" for name in columns),
        )
    )


def diff_snapshots(shop: Shop, updates: DataFrame, cutoff: datetime) -> DataFrame:
    """Return customers added, removed or changed by updates before `cutoff`, with the columns that changed."""
    columns = CUSTOMER_UPDATES.values
    latest_updates = latest_changes(
        updates.filter(F.col("changed_at") < cutoff), CUSTOMER_UPDATES
    )
    baseline = shop.customers(*columns).select(
        "customer_id", F.struct(*columns).alias("old")
    )
    existed, exists = F.isnotnull("old"), ~is_delete()
    diff_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(F.col("old")[name]), name)
            for name in columns
        ),
    )
    change_type = (
        F.when(exists & ~existed, "added")
        .when(existed & ~exists, "removed")
        .when(F.col("changed_columns") != "", "changed")
    )
    return (
        latest_updates.join(baseline, "customer_id", "left")
        .withColumn("changed_columns", F.when(existed & exists, diff_columns))
        .select("customer_id", change_type.alias("change_type"), "changed_columns")
        .filter(F.isnotnull("change_type"))
    )


def _build_profile_history(
    shop: Shop, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each customer's `profile` per effective timestamp `at`, which is null for the initial profile.

    For updates with the same timestamp, the highest `update_id` (last received) is kept. A delete
    produces a profile with `exists` false and null attributes.
    """
    initial_profiles = shop.customers(*columns).select(
        "customer_id",
        F.lit(None).cast(INSTANT).alias("at"),
        F.struct(F.lit(True).alias("exists"), *columns).alias("profile"),
    )
    exists = ~is_delete()
    profile = F.struct(
        exists.alias("exists"),
        *(F.when(exists, F.col(name)).alias(name) for name in columns),
    )
    updated_profiles = updates.groupBy(
        "customer_id", F.col("changed_at").alias("at")
    ).agg(F.max_by(profile, "update_id").alias("profile"))
    return initial_profiles.unionByName(updated_profiles)
