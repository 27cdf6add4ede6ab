"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the minimum-hash node among itself and its neighbours. This
shrinks the graph by a constant factor regardless of topology, so a path of n nodes takes about
log n iterations, and the edge count never grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, min_by, when, xxhash64

from saleday.operators.joins import lookup
from saleday.sources.scratch import (
    drop_scratch_tables,
    scratch_scope,
    write_scratch_table,
)

# Reuse each hash seed for two iterations: the centre of a star graph takes the minimum label in the
# first and propagates it to all its leaves in the second.
_STEPS_PER_HASH = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with a representative of its `component`.

    Nodes with only self-loops are omitted. All scratch tables except the result are dropped.
    """
    mappings = []
    edges = write_scratch_table(edges.filter("a != b"))
    while not edges.isEmpty():
        mappings.append(
            write_scratch_table(
                _min_neighbour_labels(edges, seed=len(mappings) // _STEPS_PER_HASH)
            )
        )
        with scratch_scope() as keep:
            previous, edges = edges, keep(_contract_edges(edges, mappings[-1]))
        drop_scratch_tables(previous)
    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")
    drop_scratch_tables(edges)

    # Later mappings are smaller, so composing them in reverse order keeps every join small.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        with scratch_scope() as keep:
            previous, labels = labels, keep(relabel_components(mapping, labels))
        drop_scratch_tables(mapping, previous)
    return labels


def relabel_components(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap each node's component using `merges`, leaving unmatched components unchanged."""
    mapping = merges.selectExpr("node AS component", "component AS final")
    return lookup(labels, mapping, ["component"], spread_by=["node"]).selectExpr(
        "node", "coalesce(final, component) AS component"
    )


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(explode(array("a", "b")).alias("node"), min_endpoint.alias("name"))
        .groupBy("node")
        .agg(min_by("name", hash_node("name")).alias("component"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges
    for end, other_end in ("ab", "ba"):
        mapping = labels.selectExpr(f"node AS {end}", f"component AS new_{end}")
        relabelled = lookup(
            relabelled,
            mapping,
            [end],
            spread_by=[other_end],
            how="inner",
            keys_in=edges,
        )
    return (
        relabelled.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
