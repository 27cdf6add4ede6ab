"""Level-wise (Apriori) frequent itemset mining with a maximum itemset size.

An itemset can be frequent only if both its parents are: the subsets without its last item and
without its second-to-last item. Each level therefore joins frequent itemsets in the same basket
that differ only in the last item. MLlib's FP-growth has no size limit, so five identical baskets
of 60 items would produce 2**60 itemsets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from saleday.operators.baskets import Baskets
from saleday.operators.joins import lookup
from saleday.operators.ordered import top_n_per_group
from saleday.sources.scratch import materialize

_PREFIX = "slice(items, 1, size(items) - 1)"
_LAST = "element_at(items, -1)"
_PARENTS = (_PREFIX, f"array_append(slice(items, 1, size(items) - 2), {_LAST})")

# Itemsets in more large baskets than this are never rare, which bounds the collected basket lists.
MAX_RARE_BASKETS = 256


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return sorted `items` arrays of size 1 to `max_size` found in at least `min_support` baskets."""
    small_occurrences = baskets.small.selectExpr("basket", "explode(items) AS item")
    small_occurrences = small_occurrences.selectExpr("basket", "array(item) AS items")
    large_occurrences = None
    if baskets.large is not None:
        large_occurrences = baskets.large.selectExpr(
            "basket", "size", "array(item) AS items"
        )
    levels = [
        _count_frequent_itemsets(small_occurrences, large_occurrences, min_support)
    ]

    while len(levels) < max_size:
        if len(levels) == 1:
            prefix_groups = baskets.small.selectExpr(
                "basket", "array() AS prefix", "items AS lasts"
            )
        else:
            prefix_groups = (
                _filter_to_frequent(small_occurrences, levels[-1])
                .groupBy("basket", expr(f"{_PREFIX} AS prefix"))
                .agg(expr(f"collect_list({_LAST}) AS lasts"))
            )
        small_occurrences = (
            prefix_groups.selectExpr("*", "explode(lasts) AS a")
            .selectExpr("basket", "prefix", "a", "explode(lasts) AS b")
            .filter("a < b")
            .selectExpr("basket", "concat(prefix, array(a, b)) AS items")
        )
        if large_occurrences is not None:
            parents = materialize(_filter_to_frequent(large_occurrences, levels[-1]))
            large_occurrences = materialize(
                _extend_itemsets(
                    parents, small_occurrences.select("items"), min_support
                )
            )
        levels.append(
            _count_frequent_itemsets(small_occurrences, large_occurrences, min_support)
        )
    return reduce(DataFrame.union, levels)


def _count_frequent_itemsets(
    small: DataFrame, large: DataFrame | None, min_support: int
) -> DataFrame:
    occurrences = small if large is None else small.union(large.select(small.columns))
    support_counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
    return materialize(support_counts.filter(col("baskets") >= min_support))


def _filter_to_frequent(occurrences: DataFrame, frequent: DataFrame) -> DataFrame:
    return lookup(
        occurrences, frequent, ["items"], spread_by=["basket"], how="left_semi"
    )


def _extend_itemsets(
    parents: DataFrame, small_candidates: DataFrame, min_support: int
) -> DataFrame:
    """Find occurrences of the next level's candidate itemsets in the large baskets.

    Each parent's `min_support - 1` largest baskets are excluded from the self-join. They cannot
    reach minimum support on their own, so every frequent itemset is still generated elsewhere and
    then verified against only those baskets. This is the prefix filter of set-similarity joins.

    A parent is rare if it has fewer basket pairs than its baskets have items. Rare parents are
    joined only within the intersection of two baskets (Deng, Tao and Li, SIGMOD 2018), and their
    candidates are verified against all their baskets.
    """
    count = F.count("*")
    is_rare = (
        (count <= MAX_RARE_BASKETS) & (count**2 <= F.sum("size")) & lit(min_support > 1)
    )
    rare_flags = parents.groupBy("items").agg(is_rare.alias("is_rare"))
    flagged = materialize(lookup(parents, rare_flags, ["items"], spread_by=["basket"]))
    rare, common = (
        flagged.filter(condition).drop("is_rare")
        for condition in ("is_rare", "NOT is_rare")
    )

    largest_first = [desc("size"), desc("basket")]
    largest = top_n_per_group(common, ["items"], largest_first, min_support - 1).drop(
        "place"
    )
    excluded = materialize(largest.unionByName(rare))
    joinable = materialize(common.join(excluded, ["basket", "items"], "left_anti"))
    generated = materialize(
        _join_on_prefix(joinable, joinable, ["basket", "size"], "a < b")
    )

    rare_candidates = _rare_candidates(rare, joinable, min_support)
    parent_a, parent_b = _PARENTS
    parent_pairs = (
        f"stack(2, {parent_a}, {parent_b}, {parent_b}, {parent_a}) AS (items, sibling)"
    )
    candidates = (
        small_candidates.union(generated.select("items"))
        .union(rare_candidates)
        .distinct()
    )
    probes = candidates.selectExpr("items AS candidate", parent_pairs)
    verified = (
        lookup(probes, excluded, ["items"], spread_by=["sibling"], how="inner")
        .join(
            parents.withColumnRenamed("items", "sibling"), ["basket", "sibling"], "semi"
        )
        .selectExpr("basket", "size", "candidate AS items")
    )
    return generated.union(verified.distinct())


def _rare_candidates(
    rare: DataFrame, joinable: DataFrame, min_support: int
) -> DataFrame:
    """Generate candidates with a rare parent that could be frequent in large baskets alone.

    With basket lists sorted by size, the smallest basket two parents share must be followed by at
    least `min_support - 1` more in both lists, and the second smallest by `min_support - 2`.
    """
    smallest_first = sort_array(collect_list(struct("size", "basket")))["basket"]
    basket_lists = materialize(
        rare.groupBy("items").agg(smallest_first.alias("baskets"))
    )
    first_baskets = basket_lists.selectExpr(
        "*", "posexplode(baskets) AS (place, basket)"
    )
    first_baskets = first_baskets.withColumn(
        "choices", size("baskets") - col("place") - (min_support - 1)
    )
    first_baskets = first_baskets.filter("choices > 0")
    basket_pairs = first_baskets.selectExpr(
        "*", "explode(slice(baskets, place + 2, choices)) AS second"
    )
    with_rare = _join_on_prefix(
        basket_pairs, basket_pairs, ["basket", "second"], "a < b"
    )
    with_common = _join_on_prefix(first_baskets, joinable, ["basket"], "a != b")
    return with_rare.select("items").union(with_common.select("items"))


def _join_on_prefix(
    left: DataFrame, right: DataFrame, key_cols: list[str], condition: str
) -> DataFrame:
    """Join itemsets on `key_cols` and prefix, merging those whose last items a, b meet `condition`."""

    def split_last_item(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(*key_cols, f"{_PREFIX} AS prefix", f"{_LAST} AS {alias}")

    join_keys = [*key_cols, "prefix"]
    return (
        lookup(
            split_last_item(left, "a"),
            split_last_item(right, "b"),
            join_keys,
            spread_by=["a"],
            how="inner",
        )
        .filter(condition)
        .selectExpr(*key_cols, "concat(prefix, sort_array(array(a, b))) AS items")
    )
