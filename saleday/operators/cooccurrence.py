"""Item co-occurrence graph, weighted by the number of baskets that contain both items.

Small baskets are expanded into weighted edges. Each large basket is stored as a single hub
(hyperedge) connecting its items, so it needs only one row per item.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from saleday.operators.baskets import Baskets
from saleday.operators.joins import (
    lookup,
    repeated_lookup,
    salted_join,
    salt_count_by_frequency,
)
from saleday.sources.scratch import (
    materialize,
    drop_scratch_tables,
    write_scratch_table,
)


class CooccurrenceGraph:
    def __init__(self, baskets: Baskets):
        self._hubs = None if baskets.large is None else baskets.large.filter("size > 1")
        self._edges = materialize(
            baskets.small.filter("size(items) > 1")
            .select(explode("items").alias("item"), "items")
            .select("item", explode("items").alias("neighbour"))
            .filter("item != neighbour")
            .groupBy("item", "neighbour")
            .agg(count("*").alias("weight"))
        )

    def neighbour_counts(self) -> DataFrame:
        """Return the exact number of distinct `neighbours` per `item`, omitting isolated items."""
        if self._hubs is None:
            return self._edges.groupBy("item").agg(count("*").alias("neighbours"))

        # Count an item's largest hub (`main`) by its size and enumerate only the neighbours that its
        # other hubs add. Items in the same hubs share that list, keyed by `circle`, a 128-bit hash
        # of the set of hubs.
        hub_set_hash = struct(
            *[bit_xor(xxhash64("basket", lit(seed))) for seed in (0, 1)]
        )
        largest_hub = F.max(struct("size", col("basket").alias("main"))).alias(
            "largest"
        )
        main_hubs = self._hubs.groupBy("item").agg(
            hub_set_hash.alias("circle"), largest_hub
        )
        main_hubs = materialize(main_hubs.select("item", "circle", "largest.*"))
        extra_neighbours = materialize(self._added_by_other_hubs(main_hubs))

        extra_counts = extra_neighbours.groupBy("circle").agg(count("*").alias("extra"))
        hub_counts = lookup(main_hubs, extra_counts, ["circle"], spread_by=["item"])
        hub_counts = hub_counts.selectExpr(
            "item", "size - 1 + coalesce(extra, 0) AS neighbours"
        )
        edge_counts = (
            self._outside_main(
                lookup(self._edges, main_hubs, ["item"], spread_by=["neighbour"])
            )
            .join(extra_neighbours, ["circle", "neighbour"], "left_anti")
            .selectExpr("item", "1 AS neighbours")
        )
        return (
            hub_counts.unionByName(edge_counts)
            .groupBy("item")
            .agg(expr("sum(neighbours) neighbours"))
        )

    def _added_by_other_hubs(self, main_hubs: DataFrame) -> DataFrame:
        """Return each hub set's neighbours outside its main hub, comparing each hub pair once."""
        item_hubs = lookup(
            self._hubs.drop("size"), main_hubs, ["item"], spread_by=["basket"]
        )
        other_hubs = materialize(
            item_hubs.filter("basket != main").drop("item", "size").distinct()
        )
        hub_members = self._hubs.selectExpr("basket", "item AS neighbour")
        hub_pairs = other_hubs.select("main", "basket").distinct()
        candidates = lookup(
            hub_members, hub_pairs, ["basket"], spread_by=["neighbour"], how="inner"
        )
        extra_neighbours = self._outside_main(candidates)
        joined = lookup(
            extra_neighbours,
            other_hubs,
            ["main", "basket"],
            spread_by=["neighbour"],
            how="inner",
        )
        return joined.select("circle", "neighbour").distinct()

    def _outside_main(self, df: DataFrame) -> DataFrame:
        hub_members = self._hubs.selectExpr("basket AS main", "item AS neighbour")
        return df.join(hub_members, ["main", "neighbour"], "left_anti")

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute each linked `item`'s PageRank `score` and `total_weight` from a uniform start."""
        links = self._edges.select("item", "weight")
        if self._hubs is not None:
            links = links.union(self._hubs.selectExpr("item", "size - 1 AS weight"))
        weights = materialize(
            links.groupBy("item").agg(F.sum("weight").alias("total_weight"))
        )
        uniform_score = 1 / max(weights.count(), 1)

        scores = weights.withColumn("score", lit(uniform_score))
        score = (1 - damping) * uniform_score + damping * F.sum("inflow")
        aggregates = [F.sum("weight").alias("total_weight"), score.alias("score")]
        stale_tables = []
        with self._flow() as propagate:
            for _ in range(iterations):
                inflows = propagate(
                    scores.selectExpr("item", "score / total_weight AS share")
                )
                scores = write_scratch_table(inflows.groupBy("item").agg(*aggregates))
                drop_scratch_tables(*stale_tables)
                stale_tables = [scores]
        return scores

    @contextmanager
    def _flow(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that computes each item's incoming PageRank contributions (`inflow`).

        It takes each item's `share`, the score per unit of weight. The graph is reused across calls.
        """

        def propagate_via_edges(shares: DataFrame) -> DataFrame:
            inflow = "weight * share AS inflow"
            return join_edges(shares).selectExpr("neighbour AS item", "weight", inflow)

        def propagate_via_edges_and_hubs(shares: DataFrame) -> DataFrame:
            hub_shares = join_hubs(shares)
            hub_totals = hub_shares.groupBy("basket").agg(F.sum("share").alias("pot"))
            joined = salted_join(
                hub_shares, hub_totals, ["basket"], spread_by=["item"], salts=salts
            )
            hub_inflows = joined.selectExpr(
                "item", "size - 1 AS weight", "pot - share AS inflow"
            )
            return propagate_via_edges(shares).union(hub_inflows)

        with repeated_lookup(
            self._edges, ["item"], spread_by=["neighbour"]
        ) as join_edges:
            if self._hubs is None:
                yield propagate_via_edges
                return
            salts = salt_count_by_frequency(self._hubs, self._hubs, ["basket"])
            with repeated_lookup(
                self._hubs, ["item"], spread_by=["basket"]
            ) as join_hubs:
                yield propagate_via_edges_and_hubs
