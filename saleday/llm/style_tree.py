"""Site template detection with site style trees (Yi, Liu and Li, KDD 2003).

The DOMs of a host's pages are merged into one tree. A node with identical layout and text on all
of its pages has zero entropy and is part of the template. Nodes are keyed by a hash of their path,
so the merge is a count aggregation and no task has to hold all the pages of a host.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, log, when

from saleday.llm.batches import slice_text_batches
from saleday.llm.dom import PROSE, Page
from saleday.operators.joins import lookup
from saleday.sources.scratch import drop_scratch_tables, write_scratch_table

# Weight of a node's children relative to its own layout, raised to the power of its layout count.
ATTENUATION = 0.9

_NUMBER = re.compile("[0-9]+")
_SHORT_TEXT = 100
_OBSERVATION_SCHEMA = (
    "host string, node long, parent long, feature long, pages long, chars long"
)


def node_keys(host: str, page: Page) -> tuple[list[int], list[int]]:
    """Return each element's style tree node key and its layout (a hash of its child labels).

    A child is identified by its label: tag, classes and id. When siblings share a label, layout
    elements are keyed by their position in the parent's layout, while paragraphs share one node.
    """
    labels = [
        f"{e.tag} {_NUMBER.sub('', e.names)}" if e.names else e.tag
        for e in page.elements
    ]
    children = [[] for _ in labels]
    for child, element in enumerate(page.elements[1:], start=1):
        children[element.parent].append(child)

    keys = [_hash(host)] * len(labels)
    layouts = [0] * len(labels)
    for parent, child_indices in enumerate(children):
        if not child_indices:
            continue
        child_labels = [labels[child] for child in child_indices]
        layouts[parent], label_counts = _hash(">".join(child_labels)), Counter(
            child_labels
        )
        for position, (child, label) in enumerate(
            zip(child_indices, child_labels, strict=True)
        ):
            if label_counts[label] > 1 and page.elements[child].tag not in PROSE:
                label = f"{layouts[parent]} {position}"
            keys[child] = _hash(label, keys[parent])
    return keys, layouts


def detect_site_templates(
    pages: DataFrame, *, max_importance: float, min_pages: int
) -> DataFrame:
    """Return each (host, node) whose entire subtree scores below `max_importance`.

    Takes (host, html) rows. Nodes on at least `min_pages` pages are kept, regardless of host size.
    """
    features = (
        pages.mapInArrow(_count_node_features, _OBSERVATION_SCHEMA)
        .groupBy("host", "node", "parent", "feature")
        .agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"))
    )
    layout_pages = when(col("chars") == 0, col("pages"))
    nodes = features.groupBy("host", "node", "parent").agg(
        F.sum(layout_pages).alias("pages"),
        count(layout_pages).alias("layouts"),
        F.sum(layout_pages * log("pages")).alias("layout_sameness"),
        F.sum("chars").alias("chars"),
        F.sum(col("chars") * log("pages")).alias("text_sameness"),
    )
    nodes = write_scratch_table(nodes.filter(col("pages") >= max(min_pages, 2)))
    return (
        peak_importances(nodes)
        .filter(col("peak") < max_importance)
        .select("host", "node")
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _count_node_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count `pages` per node and feature (a layout or a text), plus total `chars` for texts."""
    for batch in slice_text_batches(batches, "html"):
        page_counts, char_counts = Counter(), Counter()
        for host, html in zip(
            batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
        ):
            page = Page(html)
            keys, layouts = node_keys(host, page)
            nodes = [(host, key, keys[e.parent]) for key, e in zip(keys, page.elements)]
            nodes[0] = (host, keys[0], None)
            node_texts: dict[tuple, list[str]] = {}
            for block in page.blocks:
                node_texts.setdefault(nodes[block.element], []).append(block.text)

            page_counts.update(
                (*node, layout) for node, layout in dict(zip(nodes, layouts)).items()
            )
            for node, block_texts in node_texts.items():
                text = "\n".join(block_texts)
                feature = (*node, _hash(_normalize_numbers(text)))
                page_counts[feature] += 1
                char_counts[feature] += len(text)
        columns = [
            *zip(*page_counts),
            list(page_counts.values()),
            [char_counts[feature] for feature in page_counts],
        ]
        arrays = [
            pa.array(columns[0]),
            *(pa.array(column, pa.int64()) for column in columns[1:]),
        ]
        yield pa.record_batch(
            arrays, ["host", "node", "parent", "feature", "pages", "chars"]
        )


def _normalize_numbers(text: str) -> str:
    """Mask numbers in short sentences so those differing only in a date or count compare equal."""
    return (
        _NUMBER.sub("0", text)
        if len(text) <= _SHORT_TEXT and text.count(" ") > 1
        else text
    )


def peak_importances(nodes: DataFrame) -> DataFrame:
    """Return the maximum composite importance (0 to 1) in each (host, node) subtree as `peak`.

    Composite importance is a weighted sum over the subtree, so it can be computed by pointer
    jumping: values propagate to ancestors 1, 2, 4, ... levels up, first as sums and then as maxima.
    The number of iterations is logarithmic in the depth, and no task holds a whole tree.
    """
    terms = write_scratch_table(_composite_terms(nodes))
    jumps = list(_iter_ancestor_jumps(terms))
    values = write_scratch_table(terms.select("host", "node", "value"))
    for agg_func, contribution in [
        (F.sum, col("value") * col("share")),
        (F.max, col("value")),
    ]:
        for jump in jumps:
            contributions = values.join(jump, ["host", "node"]).select(
                "host", "ancestor", contribution
            )
            grouped = values.union(contributions).groupBy("host", "node")
            previous = values
            values = write_scratch_table(grouped.agg(agg_func("value").alias("value")))
            drop_scratch_tables(previous)
    return values.withColumnRenamed("value", "peak")


def _composite_terms(nodes: DataFrame) -> DataFrame:
    """Compute each node's own importance term (`value`) and its weight in its parent (`share`).

    Presentation importance is the entropy of a node's layouts and content importance the entropy
    of its texts, both with its page count as the log base. Composite importance combines
    presentation with the page-weighted mean over the node's own content and its children.
    """
    pages = col("pages")
    has_text = col("chars") > 0
    child_totals = nodes.groupBy("host", col("parent").alias("node")).agg(
        F.sum("pages").alias("child_pages")
    )
    layout_entropy = 1 - col("layout_sameness") / (pages * log(pages))
    text_entropy = when(
        has_text, 1 - col("text_sameness") / (col("chars") * log(pages))
    )
    total_pages = coalesce("child_pages", lit(0)) + when(has_text, pages).otherwise(0)
    weight = when(total_pages > 0, F.pow(lit(ATTENUATION), "layouts")).otherwise(0)
    page_weight = weight / greatest(total_pages, lit(1))
    value = (
        1 - weight
    ) * layout_entropy + page_weight * pages * text_entropy.otherwise(0)
    terms = write_scratch_table(
        nodes.join(child_totals, ["host", "node"], "left").select(
            "host",
            "node",
            "parent",
            "pages",
            value.alias("value"),
            page_weight.alias("per_page"),
        )
    )
    parents = terms.select("host", col("node").alias("parent"), "per_page")
    return lookup(
        terms.drop("per_page"), parents, ["host", "parent"], spread_by=["node"]
    ).select(
        "host", "node", "parent", "value", (pages * col("per_page")).alias("share")
    )


def _iter_ancestor_jumps(terms: DataFrame) -> Iterator[DataFrame]:
    """Yield each node's `ancestor` 1, 2, 4, ... levels up and its weight (`share`) in it."""
    jump = terms.filter("parent IS NOT NULL").select(
        "host", "node", col("parent").alias("ancestor"), "share"
    )
    while not jump.isEmpty():
        yield jump
        next_hop = jump.toDF("host", "ancestor", "next", "next_share")
        two_hops = lookup(
            jump, next_hop, ["host", "ancestor"], spread_by=["node"], how="inner"
        )
        share = (col("share") * col("next_share")).alias("share")
        jump = write_scratch_table(
            two_hops.select("host", "node", col("next").alias("ancestor"), share)
        )
