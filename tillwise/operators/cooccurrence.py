"""Exact co-occurrence counts that avoid enumerating all pairs in very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.groups import Groups, symmetrize_pairs
from tillwise.operators.joins import find_hot_keys, lookup, union_all
from tillwise.operators.partitions import repartition_by_key, estimate_partitions
from tillwise.operators.ranking import top_per_group
from tillwise.sources.scratch import ScratchTable, materialize


def find_frequent_pairs(groups: Groups, min_count: int) -> DataFrame:
    """Return the pairs `a` < `b` that co-occur in at least `min_count` groups, with the count as `n_groups`.

    Uses prefix filtering. Each member's `min_count - 1` largest groups (its suffix) are excluded
    from candidate generation, since a frequent pair must still co-occur in a remaining group.
    The suffix groups are then probed only for the candidate pairs.
    """
    if groups.large is None:
        return count_small_group_pairs(groups).filter(F.col("n_groups") >= min_count)

    largest = top_per_group(
        groups.large, ["member"], [F.desc("size"), "group"], min_count - 1
    )
    suffix = materialize(largest.select("group", "member"))
    prefix = Groups(
        groups.rows.join(suffix, ["group", "member"], "left_anti"), groups.max_small
    )
    candidates = materialize(_count_pairs_salted(prefix.pairs(), groups))

    def probe_suffix(side: str, other_side: str) -> DataFrame:
        probes = lookup(
            candidates, suffix.withColumnRenamed("member", side), side, hot_keys[side]
        )
        members = groups.large.withColumnRenamed("member", other_side)
        return lookup(
            probes,
            members,
            other_side,
            hot_keys[other_side],
            "left_semi",
            also=["group"],
        ).select("group", "a", "b")

    hot_keys = {side: find_hot_keys(candidates, side) for side in ("a", "b")}
    suffix_counts = _count_pairs(
        probe_suffix("a", "b").union(probe_suffix("b", "a")).distinct()
    )
    totals = (
        candidates.union(suffix_counts)
        .groupBy("a", "b")
        .agg(F.sum("n_groups").alias("n_groups"))
    )
    return totals.filter(F.col("n_groups") >= min_count)


def frequent_sets(groups: Groups, min_count: int) -> DataFrame:
    """Return the itemsets found in at least `min_count` groups, as sorted `members` arrays with `n_groups`.

    Each pass extends only the frequent itemsets by one member (Apriori). Groups are first pruned
    to their frequent members, at most total rows / `min_count` regardless of group size, and
    identical groups are merged. Counts are partially aggregated within each task.
    """
    counts = groups.rows.groupBy("member").agg(F.count("*").alias("n_groups"))
    frequent_items = materialize(counts.filter(F.col("n_groups") >= min_count))
    transactions = materialize(
        repartition_by_key(
            lookup(
                groups.rows, frequent_items, "member", groups.hot_members, "left_semi"
            ),
            "group",
        )
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("member")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("n_groups"))
    )
    levels = [frequent_items.select(F.array("member").alias("members"), "n_groups")]
    occurrences = _extend_itemsets(
        transactions.withColumn("members", F.slice("rest", 1, 0))
    )
    while True:
        occurrences = _extend_itemsets(occurrences)
        support_counts = occurrences.groupBy("members").agg(
            F.sum("n_groups").alias("n_groups")
        )
        level = ScratchTable(
            support_counts.filter(F.col("n_groups") >= min_count), n=F.count("*")
        )
        levels.append(level.rows)
        # A frequent (k + 1)-itemset needs k + 1 frequent k-subsets, so stop if there are too few.
        if level.metrics["n"] <= len(levels):
            return union_all(levels)
        occurrences = materialize(
            occurrences.filter(F.size("rest") > 0).join(
                level.rows, "members", "left_semi"
            )
        )


def count_small_group_pairs(groups: Groups) -> DataFrame:
    """Return the pairs `a` < `b` that co-occur in small groups, with the number of those groups as `n_groups`."""
    return _count_pairs_salted(groups.small_pairs(), groups)


def build_small_group_edges(groups: Groups) -> DataFrame:
    """Build (`member`, `neighbour`, `weight`) edges in both directions, weighted by shared small group count."""
    return symmetrize_pairs(
        count_small_group_pairs(groups), "member", "neighbour"
    ).withColumnRenamed("n_groups", "weight")


def count_neighbours(groups: Groups, edges: DataFrame) -> DataFrame:
    """Count the distinct members that share a group with each `member`, as `n_neighbours`.

    `edges` is the materialized output of `build_small_group_edges`. Members of exactly the same
    large groups reach the same members through them, so they are counted as one equivalence
    class. A very large group then reduces to a class and its size instead of O(n^2) pairs.
    """
    if groups.large is None:
        return edges.groupBy("member").agg(F.count("*").alias("n_neighbours"))

    # A 128-bit fingerprint identifies a member's set of large groups without collecting it.
    fingerprint = F.concat_ws(
        ":", *(F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2))
    )
    classes = materialize(
        groups.large.groupBy("member").agg(fingerprint.alias("class"))
    )
    memberships = (
        lookup(groups.large, classes, "member", groups.hot_members)
        .select("group", "class")
        .distinct()
    )
    class_groups = Groups(
        memberships.withColumnRenamed("class", "member"), groups.max_small
    )
    class_pairs = class_groups.pairs().select("a", "b").distinct()
    sizes = classes.groupBy(F.col("class").alias("reached")).agg(
        F.count("*").alias("size")
    )
    class_edges = materialize(
        symmetrize_pairs(class_pairs, "class", "reached").union(
            sizes.select("reached", "reached")
        )
    )
    degree_by_class = (
        lookup(class_edges, sizes, "reached", find_hot_keys(class_edges, "reached"))
        .groupBy("class")
        .agg((F.sum("size") - 1).alias("n_neighbours"))
    )
    large_group_counts = lookup(
        classes, degree_by_class, "class", find_hot_keys(classes, "class")
    ).drop("class")

    hot_members = find_hot_keys(edges, "member")
    labelled_edges = lookup(edges, classes, "member", hot_members, "left")
    labelled_edges = lookup(
        labelled_edges,
        classes.toDF("neighbour", "reached"),
        "neighbour",
        hot_members,
        "left",
    )
    edge_counts = materialize(
        labelled_edges.groupBy("member", "class", "reached").agg(
            F.count("*").alias("n_neighbours")
        )
    )
    small_only_counts = lookup(
        edge_counts,
        class_edges,
        "class",
        find_hot_keys(edge_counts, "class"),
        "left_anti",
        also=["reached"],
    )
    all_counts = large_group_counts.unionByName(
        small_only_counts.select("member", "n_neighbours")
    )
    return all_counts.groupBy("member").agg(F.sum("n_neighbours").alias("n_neighbours"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n_groups"))


def _count_pairs_salted(pairs: DataFrame, groups: Groups) -> DataFrame:
    """Count pairs with bounded task size. Only pairs of two hot members can be hot, so only those are salted."""
    if estimate_partitions(pairs) == 1:
        return _count_pairs(pairs)
    hot_members = groups.hot_members
    n_salts = F.least(hot_members.lane_count("a"), hot_members.lane_count("b"))
    salt = F.when(n_salts > 1, F.pmod(F.hash("group"), n_salts)).alias("lane")
    salted = repartition_by_key(pairs.select("a", "b", salt), "a", "b", "lane")
    counts = materialize(
        salted.groupBy("a", "b", "lane").agg(F.count("*").alias("n_groups"))
    )
    hot_totals = (
        counts.filter(F.isnotnull("lane"))
        .groupBy("a", "b")
        .agg(F.sum("n_groups").alias("n_groups"))
    )
    return counts.filter(F.isnull("lane")).drop("lane").union(hot_totals)


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset occurrence with each subsequent member of its group."""
    exploded = occurrences.select("*", F.posexplode("rest").alias("index", "added"))
    return exploded.select(
        F.array_append("members", F.col("added")).alias("members"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "n_groups",
    )
