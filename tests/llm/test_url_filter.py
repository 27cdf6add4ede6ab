import re

from pyspark.sql.functions import col, lit

from saleday.llm.queries import URL_RULES, url_verdicts
from saleday.llm.url_filter import evaluate_urls, create_rule_table
from saleday.llm.urls import resolve_link
from tests.comparison import assert_same_rows
from tests.llm.corpus import pages, table

COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def expected_verdict(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, URL_RULES.get(rule, "allow")


def test_sample_url_verdicts_match_brute_force(spark, corpus_dir):
    urls = (
        spark.read.parquet(f"{corpus_dir}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    expected = [(page_id, *expected_verdict(url)) for page_id, url in urls]
    assert_same_rows(url_verdicts(spark, corpus_dir).select(COLUMNS), expected)


def test_edge_case_url_verdicts_match_brute_force(spark, no_broadcast):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://EXAMPLE.org/es/x?y#z",
        "http://example.org",
        "http://example.org?/es/",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://a.b.example.org/en/17",
        "http://example.org:80/es/",
        "http://É.com/de/#a\nb",
        "x://com/fr/?to=http://example.org/es/",
        "http://" + "a." * 300 + "com/de/" + "x" * 50_000,
    ]
    rows = [
        (n, url, None) for n, url in [*enumerate(urls), (4, urls[4]), (None, urls[9])]
    ]
    verdicts_df = evaluate_urls(pages(spark, rows), create_rule_table(spark, URL_RULES))
    assert_same_rows(
        verdicts_df.select(COLUMNS), [(n, *expected_verdict(url)) for n, url, _ in rows]
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    def canonical(target: str) -> str:
        return f"<head><LINK href='{target}' rel=canonical></head>"

    rules = {"bad.example/": "block", "good.example/": "allow"}
    refresh = '<meta http-equiv="refresh" content="0; url=//hop.example/0">'
    cases = [
        (
            "http://a.example/1",
            canonical("https://bad.example/x#top"),
            "block",
            "bad.example/",
        ),
        ("http://a.example/d/2", canonical("../1"), "block", "bad.example/"),
        ("http://b.example/", refresh, "block", "bad.example/"),
        (
            "http://c.example/",
            f"<!-- {canonical('http://bad.example/x')} -->",
            "allow",
            None,
        ),
        ("http://good.example/", canonical("http://bad.example/y"), "allow", None),
        ("http://bad.example/y", "", "block", None),
        (
            "http://d.example/",
            canonical("http://bad.example/y"),
            "allow",
            "good.example/",
        ),
        (None, canonical("http://bad.example/x"), "allow", None),
    ]
    hops = [*[f"http://hop.example/{n}" for n in range(6)], "http://bad.example/z"]
    redirects_df = table(
        spark, [*zip(hops, hops[1:]), (None, None)], "url string, target string"
    )
    pages_df = pages(spark, [(n, *case[:2]) for n, case in enumerate(cases)])
    verdicts_df = evaluate_urls(pages_df, create_rule_table(spark, rules), redirects_df)
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert_same_rows(verdicts_df.select("page_id", "verdict", "alias_rule"), expected)


def test_block_propagates_through_every_canonical_and_refresh_link(spark):
    canonical = "<link rel=canonical href='{}'>".format
    refresh = "<meta http-equiv=refresh content='30{}'>".format
    blocked_url = "http://bad.example/"
    cases = [
        (canonical("/x") + canonical(blocked_url) + canonical("/4"), "block"),
        (refresh("") + refresh(f"; url={blocked_url}"), "block"),
        (refresh("; url=/y") + refresh(f"; url={blocked_url}"), "block"),
        (canonical("/z") + refresh("") + f"<!-- {canonical(blocked_url)} -->", "allow"),
        (None, "block"),
    ]
    pages_df = pages(
        spark, [(n, f"http://a.example/{n}", case[0]) for n, case in enumerate(cases)]
    )
    verdicts_df = evaluate_urls(
        pages_df, create_rule_table(spark, {"bad.example/": "block"})
    )
    expected = [(n, verdict) for n, (_, verdict) in enumerate(cases)]
    assert_same_rows(verdicts_df.select("page_id", "verdict"), expected)


def test_empty_tables(spark):
    assert (
        evaluate_urls(pages(spark, []), create_rule_table(spark, URL_RULES)).collect()
        == []
    )
    pages_df = pages(spark, [(1, "http://a.example/", "")])
    assert (
        evaluate_urls(pages_df, create_rule_table(spark, {}), default="block")
        .first()
        .verdict
        == "block"
    )


def test_relative_links_resolve_against_page_url(spark):
    expected = {
        "g": "://h/b/c/g",
        "./g/": "://h/b/c/g/",
        "..": "://h/b/",
        "../../../g?x": "://h/g?x",
        "?y": "://h/b/c/d?y",
        "#s": "://h/b/c/d?q",
        "//OTHER/g": "://other/g",
    }
    links_df = table(spark, [(link,) for link in expected], "link string")
    resolved_df = links_df.select(
        "link", resolve_link(lit("http://h/b/c/d?q"), col("link"))
    )
    assert_same_rows(resolved_df, expected.items())
