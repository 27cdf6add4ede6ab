"""Main text extraction from web pages using site style trees.

The first pass merges each host's pages into a style tree and finds its low-importance subtrees.
The second removes them from every page. Entropy alone is not enough: reader comments and rotating
ads vary like articles do, and a host may have only one page. Boilerplate identified by its markup
is therefore also removed, along with link-heavy blocks and blocks outside the article's subtree.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, collect_set, explode, xxhash64

from saleday.llm.batches import slice_text_batches
from saleday.llm.dom import HEADINGS, PROSE, Block, Element, Page
from saleday.llm.style_tree import node_keys, detect_site_templates
from saleday.llm.text import text_or_empty
from saleday.llm.urls import url_host
from saleday.operators.joins import lookup
from saleday.sources.scratch import scratch_scope, write_scratch_table

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination paywall popup promo recommended related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_TABLE_PARTS = frozenset("table tbody td tfoot th thead tr".split())
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MAX_LINK_DENSITY = 0.6
_MIN_ARTICLE_SHARE = 0.25
# Templates with up to this many nodes are joined to each page in full. For larger templates, each
# page gets only the nodes it contains.
_SMALL_TEMPLATE_THRESHOLD = 1024


def extract_main_text(
    pages: DataFrame, *, max_importance: float = 0.5, min_pages: int = 3
) -> DataFrame:
    """Return `page_id`, `url` and the article's `text` for each (page_id, url, html) row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. See `detect_site_templates` for the parameters. Null HTML
    yields empty text. Pages without a host have no site template, so only their markup is used.
    All rows are preserved, including duplicates and null ids. Other columns are ignored.
    """
    host = url_host(text_or_empty("url")).alias("host")
    html = text_or_empty("html").alias("html")
    with_host_df = pages.select("page_id", "url", host, html)
    site_pages_df = with_host_df.select("host", "html").filter("host != ''")
    with scratch_scope() as keep:
        nodes_df = keep(
            detect_site_templates(
                site_pages_df, max_importance=max_importance, min_pages=min_pages
            )
        )
    schema = with_host_df.select("page_id", "url", col("html").alias("text")).schema
    return _with_templates(with_host_df, nodes_df).mapInArrow(
        _extract_text_batches, schema
    )


def _with_templates(pages: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add a `template` column with at least the nodes in `nodes_df` that occur on each page."""
    node_counts_df = nodes_df.groupBy("host").count()
    large_hosts_df = write_scratch_table(
        node_counts_df.filter(col("count") > _SMALL_TEMPLATE_THRESHOLD).select("host")
    )
    small_host_nodes_df = lookup(
        nodes_df, large_hosts_df, ["host"], spread_by=["node"], how="left_anti"
    )
    host_templates_df = write_scratch_table(
        small_host_nodes_df.groupBy("host").agg(collect_list("node").alias("template"))
    )
    join = partial(lookup, spread_by=["page_id"])
    if large_hosts_df.isEmpty():
        return join(pages, host_templates_df, ["host"])

    small_host_pages_df = join(pages, large_hosts_df, ["host"], how="left_anti")
    large_host_pages_df = join(pages, large_hosts_df, ["host"], how="left_semi")
    large_host_pages_df = large_host_pages_df.withColumn(
        "page_hash", xxhash64("host", "html")
    )
    page_templates_df = write_scratch_table(
        _match_page_templates(large_host_pages_df, nodes_df)
    )
    return join(
        small_host_pages_df, host_templates_df, ["host"], keys_in=small_host_pages_df
    ).unionByName(
        join(
            large_host_pages_df,
            page_templates_df,
            ["page_hash"],
            keys_in=large_host_pages_df,
        ).drop("page_hash")
    )


def _match_page_templates(pages: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """For each `page_hash`, collect the template nodes that occur on the page into `template`."""
    page_nodes_df = pages.select("page_hash", "host", "html").mapInArrow(
        _extract_page_nodes, "page_hash long, host string, nodes array<long>"
    )
    page_nodes_df = page_nodes_df.select(
        "page_hash", "host", explode("nodes").alias("node")
    )
    matched_df = lookup(
        page_nodes_df,
        nodes_df,
        ["host", "node"],
        spread_by=["page_hash"],
        how="left_semi",
    )
    return matched_df.groupBy("page_hash").agg(collect_set("node").alias("template"))


def _extract_page_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html"):
        pages = zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True)
        keys = [list(set(node_keys(host, Page(html))[0])) for host, html in pages]
        nodes = pa.array(keys, pa.list_(pa.int64()))
        yield batch.select(["page_hash", "host"]).append_column("nodes", nodes)


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "html"):
        texts = []
        for row, nodes in zip(
            batch.select(["host", "html"]).to_pylist(), batch["template"]
        ):
            page = Page(row["html"])
            template_keys = (
                set(nodes.values.to_numpy().tolist()) if nodes.is_valid else set()
            )
            keys = (
                node_keys(row["host"], page)[0]
                if template_keys
                else [0] * len(page.elements)
            )
            texts.append(
                extract_article_text(page, [key in template_keys for key in keys])
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_article_text(page: Page, is_template: Sequence[bool]) -> str:
    """Extract a page's article text, given which elements belong to the site template.

    Plain prose in the same container as non-template text is always kept, even a heading that
    every article shares. An article flagged entirely as template is also kept, since that only
    means its host has many duplicates of it.
    """
    is_boilerplate = _flag_boilerplate(page)
    blocks = [block for block in page.blocks if not is_boilerplate[block.element]]
    non_template_blocks = [block for block in blocks if not is_template[block.element]]
    article_idx = _find_article_element(page, blocks) or _find_titled_subtree(
        page, non_template_blocks
    )
    in_article = _propagate_to_descendants(
        page, [idx == article_idx for idx in range(len(page.elements))]
    )
    titles = {
        block.element for block in blocks if page.elements[block.element].tag == "h1"
    }
    article_titles = {idx for idx in titles if in_article[idx]}
    blocks = [
        b
        for b in blocks
        if in_article[b.element] or (b.element in titles and not article_titles)
    ]

    def is_link_block(block: Block) -> bool:
        is_link_dense = block.link_chars > _MAX_LINK_DENSITY * len(block.text)
        return is_link_dense and block.element not in article_titles

    containers = _find_prose_containers(
        page, PROSE | _TABLE_PARTS if article_idx else PROSE
    )
    text_elements = [block.element for block in blocks if not is_link_block(block)]
    content_containers = {
        containers[idx] for idx in text_elements if not is_template[idx]
    }
    if is_template[article_idx] or (article_idx and not content_containers):
        content_containers = {containers[idx] for idx in text_elements}
    return "\n".join(
        block.text
        for block in blocks
        if containers[block.element] in content_containers
        and (article_idx or not is_link_block(block))
    )


def _find_prose_containers(page: Page, prose_tags: frozenset[str]) -> list[int]:
    """Return the index of each element's nearest ancestor-or-self that is not plain prose."""
    containers = []
    for idx, element in enumerate(page.elements):
        is_plain_prose = element.tag in prose_tags and not element.names
        containers.append(containers[element.parent] if is_plain_prose else idx)
    return containers


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag each element that is in a subtree whose markup identifies it as boilerplate.

    A form or class name match is ignored if it wraps the titled subtree with the most text.
    """
    elements = page.elements
    in_article = _propagate_to_descendants(
        page, [_is_article(element) for element in elements]
    )
    explicit_flags = list(map(_is_explicit_boilerplate, elements, in_article))
    flags = [
        is_explicit
        or e.tag == "form"
        or (bool(e.names) and _has_boilerplate_name(e, is_in_article))
        for e, is_in_article, is_explicit in zip(
            elements, in_article, explicit_flags, strict=True
        )
    ]

    body_blocks = [
        block for block in page.blocks if elements[block.element].tag not in HEADINGS
    ]
    char_counts = _count_subtree_chars(page, body_blocks, apart=flags)
    has_title = _has_title(page)
    is_excluded = _propagate_to_descendants(page, explicit_flags)
    wrappers = [
        i
        for i in range(len(elements))
        if flags[i] and has_title[i] and not is_excluded[i]
    ]
    wrapper_idx = max([0, *wrappers], key=char_counts.__getitem__)
    while wrapper_idx > 0:
        flags[wrapper_idx], wrapper_idx = False, elements[wrapper_idx].parent
    return _propagate_to_descendants(page, flags)


def _is_explicit_boilerplate(element: Element, in_article: bool) -> bool:
    has_boilerplate_tag = element.tag in BOILERPLATE_TAGS or (
        element.tag == "header" and not in_article
    )
    return has_boilerplate_tag or element.hidden or element.role in BOILERPLATE_ROLES


def _has_boilerplate_name(element: Element, in_article: bool) -> bool:
    if in_article and element.tag in HEADINGS:
        return False
    words = {
        word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", element.names))
    }
    return not BOILERPLATE_WORDS.isdisjoint(words) or (
        "header" in words and not in_article
    )


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or element.role in ("article", "main")


def _find_article_element(page: Page, blocks: list[Block]) -> int:
    """Find the largest <article>, else <main>, ignoring teasers. Fall back to the root."""
    char_counts = _count_subtree_chars(page, blocks)
    has_title = _has_title(page)
    candidates = [
        (element.tag == "article", has_title[idx], char_counts[idx], idx)
        for idx, element in enumerate(page.elements)
        if _is_article(element) and char_counts[idx]
        if has_title[idx] or char_counts[idx] >= _MIN_ARTICLE_SHARE * char_counts[0]
    ]
    return max(candidates)[-1] if candidates else 0


def _find_titled_subtree(page: Page, blocks: list[Block]) -> int:
    """Find the smallest subtree with a title and the largest prose container, or else the root.

    Repeated sections and same-named siblings are skipped, as each is only part of the article.
    """
    elements = page.elements
    containers = _find_prose_containers(page, PROSE)
    char_counts = Counter({0: 0})
    for block in blocks:
        if elements[block.element].tag not in HEADINGS:
            char_counts[containers[block.element]] += len(block.text) - block.link_chars
    sibling_counts = Counter(
        (e.parent, e.names) for e in elements if e.names or e.tag == "section"
    )
    has_title = _has_title(page)
    idx = max(char_counts, key=char_counts.get)
    while idx and (
        not has_title[idx]
        or sibling_counts[elements[idx].parent, elements[idx].names] > 1
    ):
        idx = elements[idx].parent
    return idx


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    """Return whether each element or any of its ancestors is flagged."""
    flags = flags.copy()
    for idx in range(1, len(flags)):
        flags[idx] = flags[idx] or flags[page.elements[idx].parent]
    return flags


def _has_title(page: Page) -> list[bool]:
    has_title = [element.tag in ("h1", "main") for element in page.elements]
    for idx in range(len(has_title) - 1, 0, -1):
        has_title[page.elements[idx].parent] |= has_title[idx]
    return has_title


def _count_subtree_chars(
    page: Page, blocks: list[Block], apart: Sequence[bool] = ()
) -> list[int]:
    """Count non-link characters per subtree. Subtrees flagged in `apart` are not rolled up."""
    char_counts = [0] * len(page.elements)
    for block in blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    for idx in range(len(char_counts) - 1, 0, -1):
        if not (apart and apart[idx]):
            char_counts[page.elements[idx].parent] += char_counts[idx]
    return char_counts
