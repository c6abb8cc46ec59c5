"""Customer behaviour: summaries, RFM scores, retention and audiences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import completed_years, in_year, month_start, months_apart
from tillwise.functions.numbers import total
from tillwise.functions.sales import is_approved, is_dated, sum_money, revenue
from tillwise.operators.ordered import scan_in_order, sum_before, sum_overall
from tillwise.reports.customers import REPORTING_YEAR
from tillwise.schemas import INT, ORDERS
from tillwise.shop import Shop
from tillwise.sources.scratch import ScratchTable

N_SCORES = 5


def customer_summary(shop: Shop) -> DataFrame:
    """Summarize approved orders, revenue and top brand by units for every customer, including non-buyers."""
    order_stats = (
        shop.unique(
            ORDERS, "customer_id", "order_date", "is_online", where=is_approved()
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if("is_online").alias("n_online"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    brand_sort_key = F.when(F.isnotnull("brand"), F.struct(-F.col("units"), "brand"))
    spending = (
        _get_priced_items(shop, is_approved(), "brand")
        .groupBy("customer_id", "brand")
        .agg(total("quantity").alias("units"), F.sum(revenue()).alias("revenue"))
        .groupBy("customer_id")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.min_by("brand", brand_sort_key).alias("top_brand"),
        )
    )
    return (
        shop.customers()
        .join(order_stats, "customer_id", "left")
        .join(spending, "customer_id", "left")
        .fillna(0, ["n_orders", "n_online", "revenue"])
        .select(
            "customer_id",
            "n_orders",
            "n_online",
            "revenue",
            "first_order",
            "last_order",
            "top_brand",
        )
    )


def compute_rfm_metrics(shop: Shop) -> DataFrame:
    """Compute each buyer's `recency_days`, `n_orders` and `revenue` over dated approved orders, materializing once."""
    order_filter = is_approved() & is_dated()
    order_stats = (
        shop.unique(ORDERS, "customer_id", "order_date", where=order_filter)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order"), F.count("*").alias("n_orders"))
        .join(shop.customers(), "customer_id", "left_semi")
    )
    spending = (
        _get_priced_items(shop, order_filter)
        .groupBy("customer_id")
        .agg(sum_money(revenue()).alias("revenue"))
    )
    buyer_stats = order_stats.join(spending, "customer_id", "left").fillna(
        0, ["revenue"]
    )
    buyers = ScratchTable(buyer_stats, latest=F.max("last_order"))
    recency = F.datediff(F.lit(buyers.metrics["latest"]), "last_order")
    return buyers.rows.select(
        "customer_id", recency.alias("recency_days"), "n_orders", "revenue"
    )


def rfm_scores(shop: Shop) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and revenue by the fraction of buyers who rank lower.

    To avoid sorting the buyers, the exact threshold for each score is computed from a histogram
    of each metric. Buyers are then compared with the twelve thresholds without a shuffle.
    """
    buyers = compute_rfm_metrics(shop)
    rfm = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("n_orders"),
        "m_score": F.col("revenue"),
    }
    histogram = (
        buyers.withColumns(rfm)
        .unpivot([], list(rfm), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = scan_in_order(
        histogram,
        ["score"],
        ["merit"],
        n_worse=sum_before("count"),
        n_all=sum_overall("count"),
    )
    threshold_exprs = [
        F.min(
            F.when(
                F.col("n_worse") * N_SCORES >= F.col("n_all") * quintile, F.col("merit")
            )
        )
        for quintile in range(1, N_SCORES)
    ]
    thresholds = dict(
        ranked.groupBy("score")
        .agg(F.array_compact(F.array(*threshold_exprs)))
        .collect()
    )
    scores = {
        name: F.lit(1)
        + sum((metric >= threshold).cast(INT) for threshold in thresholds.get(name, []))
        for name, metric in rfm.items()
    }
    return buyers.withColumns(scores)


def cohort_retention(shop: Shop) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    cohort_activity = ScratchTable(
        _get_order_periods(shop, month_start("order_date"))
        .select(
            F.array_min("calendar").alias("cohort_month"),
            F.explode("calendar").alias("month"),
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("n_active")),
        latest=F.max("month"),
    )
    cohort_age = months_apart("cohort_month", F.lit(cohort_activity.metrics["latest"]))
    cohort_spine = cohort_activity.rows.filter(
        F.col("month") == F.col("cohort_month")
    ).select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0), cohort_age)).alias("months_since"),
        F.col("n_active").alias("cohort_size"),
    )
    active_counts = cohort_activity.rows.withColumn(
        "months_since", months_apart("cohort_month", "month")
    ).drop("month")
    filled = cohort_spine.join(
        active_counts, ["cohort_month", "months_since"], "left"
    ).fillna(0, ["n_active"])
    return filled.withColumn("retention", F.col("n_active") / F.col("cohort_size"))


def reorder_gaps(shop: Shop) -> DataFrame:
    """Summarize days between order dates per repeat buyer, flagging those inactive beyond their longest gap."""
    n_gaps = F.size("calendar") - 1
    gaps = F.zip_with(
        F.slice("calendar", 2, n_gaps), F.slice("calendar", 1, n_gaps), F.datediff
    )
    buyers = ScratchTable(
        _get_order_periods(shop, F.col("order_date")).select(
            "customer_id",
            F.array_max("calendar").alias("last_order"),
            F.sort_array(gaps).alias("gaps"),
        ),
        latest=F.max("last_order"),
    )
    median_low, median_high = (
        F.get("gaps", ((F.size("gaps") - offset) / 2).cast(INT)) for offset in (1, 0)
    )
    return buyers.rows.filter(F.size("gaps") > 0).select(
        "customer_id",
        F.size("gaps").cast("long").alias("n_gaps"),
        ((median_low + median_high) / 2).alias("median_gap"),
        F.array_max("gaps").alias("longest_gap"),
        (
            F.datediff(F.lit(buyers.metrics["latest"]), "last_order")
            > F.array_max("gaps")
        ).alias("overdue"),
    )


def state_valuation_profile(shop: Shop) -> DataFrame:
    """Compute the mean, exact median and population standard deviation of valuations per state.

    The statistics come from a range-partitioned scan of a valuation histogram, so the largest state is
    neither sorted in one task nor held in one aggregation buffer.
    """
    valuation = F.col("valuation")
    n_customers = F.col("n_customers")
    n_valued = F.col("n_valued")
    histogram = (
        shop.customers("state", "valuation")
        .groupBy("state", "valuation")
        .agg(F.count("*").alias("n_customers"), F.count("valuation").alias("weight"))
    )
    cumulative = scan_in_order(
        histogram,
        ["state"],
        ["valuation"],
        n_lower=sum_before("weight"),
        n_valued=sum_overall("weight"),
        state_total=sum_overall(valuation * n_customers),
    )

    def get_value_at(index: Column) -> Column:
        return F.max(F.when(F.col("n_lower") <= index, valuation)).cast("double")

    # Scale the deviation from the mean by `n_valued` to keep the decimal arithmetic exact.
    scaled_deviation = valuation * n_valued - F.col("state_total")
    deviation = F.try_divide(scaled_deviation.cast("double"), n_valued)
    return cumulative.groupBy("state").agg(
        F.sum(n_customers).alias("n_customers"),
        F.sum("weight").alias("n_valued"),
        F.try_divide(F.max("state_total").cast("double"), F.sum("weight")).alias(
            "mean_valuation"
        ),
        ((get_value_at((n_valued - 1) / 2) + get_value_at(n_valued / 2)) / 2).alias(
            "median_valuation"
        ),
        F.sqrt(
            F.try_divide(F.sum(deviation * deviation * n_customers), F.sum("weight"))
        ).alias("spread"),
        total(F.when(scaled_deviation > 0, n_customers)).alias("n_above_mean"),
    )


def audience_cube(shop: Shop, year: int = REPORTING_YEAR) -> DataFrame:
    """Count customers, buyers and online buyers in `year` by age band, segment and car ownership, with all subtotals.

    `totalled` is the grouping ID, a bitmask of rolled-up dimensions: 4 for age band, 2 for segment, 1 for ownership.
    """
    year_start = F.lit(date(year, 1, 1))
    age = completed_years(F.col("dob"), year_start)
    buyers = (
        shop.stored(ORDERS)
        .filter(is_approved() & in_year("order_date", year))
        .groupBy("customer_id")
        .agg(F.count_if("is_online").alias("n_online"))
    )
    dimensions = ["age_band", "segment", "owns_car"]
    measures = ["n_customers", "n_buyers", "n_online_buyers"]
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    base_counts = (
        shop.customers("dob", "segment", "owns_car")
        .withColumn("age_band", F.when(F.col("dob") <= year_start, age - age % 10))
        .join(buyers, "customer_id", "left")
        .groupBy(*dimensions)
        .agg(F.count("*"), F.count("n_online"), F.count_if(F.col("n_online") > 0))
        .toDF(*dimensions, *measures)
    )
    cube = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast(INT).alias("totalled"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.select("totalled", *dimensions, *measures)


def _get_priced_items(
    shop: Shop, order_filter: Column, *product_columns: str
) -> DataFrame:
    """Return items with their customer id and price. Callers filter out unknown customers after aggregating."""
    orders = shop.unique(ORDERS, "customer_id", where=order_filter)
    return shop.items(
        "quantity",
        orders=orders,
        products=shop.products("list_price", *product_columns),
    )


def _get_order_periods(shop: Shop, period: Column) -> DataFrame:
    """Collect each buyer's sorted, distinct periods with an approved order. The date range bounds the array size."""
    return (
        shop.stored(ORDERS)
        .filter(is_approved() & is_dated())
        .select("customer_id", period.alias("period"))
        .distinct()
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("period")).alias("calendar"))
        .join(shop.customers(), "customer_id", "left_semi")
    )
