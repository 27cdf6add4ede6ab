import html
import random
import re
from math import log
from statistics import fmean

import pytest

from saleday.llm.dom import Page
from saleday.llm.main_text import extract_main_text, extract_article_text
from saleday.llm.queries import page_texts
from saleday.llm.style_tree import ATTENUATION, peak_importances
from saleday.sources.small import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import pages, generate_prose


def generate_sentence(seed: int) -> str:
    return " ".join(generate_prose(seed, 20).split())


def make_non_semantic_page(page_id: int, article: list[str]) -> str:
    """Build an HTML page with no semantic markup to identify its boilerplate."""
    banner = "<div>Our summer sale ends soon, so hurry.</div>" * (page_id % 2)
    return f"""<body>{banner}<div><div>The Daily Example</div><p>News that matters.</p></div>
        <div><h1>{article[0]}</h1><div class=x1>Read {page_id} times so far</div>
        <h2>{article[1]}</h2>{"".join(f"<p>{text}" for text in article[2:])}</div>
        <div>We are a small team who write about examples, and have done so for years.</div>"""


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain  text\n here", "plain text here"),
        (
            "<p>a<b>b</b> &amp;lt; &#233;&eacute; 1 < 2<p> c <br>d<br> <br>e",
            "ab &lt; éé 1 < 2\nc d\ne",
        ),
        (
            "<div>a<div>b</div>c</div><ul><li>d<li>e</ul><table><tr><td>f<td>g",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><STYLE>p{}</STYLE><!-- <p>c -->a",
            "a",
        ),
        ("<p title='a > b'>a</p></span></div><svg/><p>b<script>never closed", "a\nb"),
        (
            "<p hidden>x<p>a<span style='display: none'>x<span>y</span>z</span> b<button>Go",
            "a b",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><form>f</form><aside>s</aside><footer>f",
            "a",
        ),
        (
            "<div class=cookieNotice>c</div><p>a</p><div id=comments><article>a long reply",
            "a",
        ),
        (
            "<ul><li><a href=/>Home</a></ul><p>See <a href=/x>this</a> for more.",
            "See this for more.",
        ),
        (
            "x<article><header><h1>T</h1></header><p><a href=/>a</a><p>b<footer>f",
            "T\na\nb",
        ),
        (
            "<form><div class=sidebar-layout><h1>T</h1><p>story<div class=sidebar>s",
            "T\nstory",
        ),
        (
            "<div><h1>T</h1><p>A story that is long enough.</div><article>More</article>",
            "T\nA story that is long enough.",
        ),
        (
            "<h1>Site</h1><div><h1>T</h1><div><p>the story</div></div><div>reply",
            "T\nthe story",
        ),
        ("<section><h1>T</h1><p>part one</section><section><p>two", "T\npart one\ntwo"),
        ("<table><tr><td>side<td><h1>T</h1><p>story<tr><td>foot</table>", "T\nstory"),
        (
            "<article><h1>T</h1><p>a</article><article>a much longer reply</article>",
            "T\na",
        ),
        ("<nav>n</nav><article></article><footer>f</footer>", ""),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd", id="long references"
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep nesting"),
        pytest.param("<p>a" + "<a b='" * 20_000, "a", id="unclosed tags"),
    ],
)
def test_extracts_text_without_site_template(markup, text):
    page = Page(markup)
    assert extract_article_text(page, [False] * len(page.elements)) == text


def test_keeps_article_when_all_blocks_are_flagged_as_template():
    page = Page("<div>site</div><article><h1>T</h1><p>story</article>")
    assert (
        extract_article_text(page, [e.tag in ("div", "h1", "p") for e in page.elements])
        == "T\nstory"
    )


def test_extracts_articles_from_sample_corpus(spark, corpus_dir):
    expected = []
    for page in spark.read.parquet(f"{corpus_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_texts(spark, corpus_dir), expected)


def test_style_tree_detects_template_without_semantic_markup(spark, no_broadcast):
    rows, expected = [], []
    for page_id in range(30):
        # About a third of the pages contain the same article.
        seed = 100 * max(page_id, 10)
        article = [
            generate_sentence(seed),
            "Summary",
            *[generate_sentence(seed + n) for n in range(1, 2 + seed % 3)],
        ]
        rows.append(
            (
                page_id,
                f"http://News.example/{page_id}",
                make_non_semantic_page(page_id, article),
            )
        )
        expected.append((*rows[-1][:2], "\n".join(article)))
        untitled_html = rows[-1][2].replace("h1>", "h3>")
        rows.append(
            (100 + page_id, f"http://untitled.example/{page_id}", untitled_html)
        )
        expected.append((*rows[-1][:2], "\n".join(article)))
    single_page_host_row = (99, "http://other.example/", rows[0][2])

    extracted_rows = extract_main_text(
        pages(spark, [*rows, single_page_host_row])
    ).collect()
    assert_same_rows([row for row in extracted_rows if row.page_id != 99], expected)
    assert [
        "Read 0 times" in row.text for row in extracted_rows if row.page_id == 99
    ] == [True]


def test_removes_template_from_rare_layout_on_large_host(spark):
    rows, expected = [], []
    for page_id in range(1000):
        article = [generate_sentence(10 * page_id + n) for n in range(3)]
        common_markup = (
            f"<article><h1>{article[0]}</h1><p>{article[1]}<p>{article[2]}</article>"
        )
        markup = (
            make_non_semantic_page(page_id, article) if page_id < 8 else common_markup
        )
        rows.append((page_id, f"http://large.example/{page_id}", markup))
        expected.append((*rows[-1][:2], "\n".join(article)))
    assert_same_rows(extract_main_text(pages(spark, rows)), expected)


def test_removes_all_template_nodes_when_host_has_thousands(spark):
    rows = [(None, None, "<p>no site")]
    expected = [(None, None, "no site")]
    for page_id in range(1803):
        section = str(page_id // 3).translate(str.maketrans("0123456789", "klmnopqrst"))
        boilerplate = "".join(
            f"<div class=x{section}{suffix}>About {section}</div>" for suffix in "uvw"
        )
        title = generate_sentence(2 * page_id)
        body = generate_sentence(2 * page_id + 1)
        url = f"http://{'large' if page_id < 1800 else 'small'}.example/{page_id}"
        rows.append(
            (page_id, url, f"<article><h1>{title}</h1>{boilerplate}<p>{body}</article>")
        )
        expected.append((page_id, url, f"{title}\n{body}"))
    rows += [rows[1], (None, "http://large.example/", None)]
    expected += [expected[1], (None, "http://large.example/", "")]
    assert_same_rows(extract_main_text(pages(spark, rows)), expected)


def test_peak_importances_match_bottom_up_traversal(spark):
    rng, nodes = random.Random(1), []
    for node in range(60):
        parent = rng.randrange(max(node - 5, 0), node) if node else None
        n_pages, chars = 100 - node, rng.choice([0, 500])
        sameness = [rng.random() * total * log(n_pages) for total in (n_pages, chars)]
        nodes.append(("h", node, parent, n_pages, rng.randint(1, 3), chars, *sameness))

    composite_scores, expected_peaks = {}, {}
    for _, node, _, n_pages, layouts, chars, layout_sameness, text_sameness in reversed(
        nodes
    ):
        children = {child[1]: child[3] for child in nodes if child[2] == node}
        weighted_scores = [
            (composite_scores[child], child_pages)
            for child, child_pages in children.items()
        ]
        weighted_scores += (
            [(1 - text_sameness / (chars * log(n_pages)), n_pages)] if chars else []
        )
        presentation_score = 1 - layout_sameness / (n_pages * log(n_pages))
        weight = ATTENUATION**layouts
        content_score = (
            fmean(*zip(*weighted_scores)) if weighted_scores else presentation_score
        )
        composite_scores[node] = (
            1 - weight
        ) * presentation_score + weight * content_score
        expected_peaks[node] = max(
            [composite_scores[node], *map(expected_peaks.get, children)]
        )

    schema = """host string, node long, parent long, pages long, layouts long, chars long,
        layout_sameness double, text_sameness double"""
    result_df = peak_importances(create_local_df(spark, nodes, schema))
    assert dict(result_df.select("node", "peak").collect()) == pytest.approx(
        expected_peaks
    )


def test_preserves_edge_case_rows(spark):
    long_text = " ".join(generate_prose(1, 400_000).split())
    duplicate_html = "<nav>n</nav><article><h1>T</h1><p>Same story</article>"
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, None, "<p>no url", "no url"),
        (None, "nonsense", "<p>no id", "no id"),
        (4, "http://b.example/", f"<p>{long_text}", long_text),
        *[(5, "http://copies.example/", duplicate_html, "T\nSame story")] * 5,
    ]
    texts_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_same_rows(texts_df, [(*case[:2], case[3]) for case in cases])
    assert extract_main_text(pages(spark, [])).collect() == []
