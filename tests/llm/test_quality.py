from saleday.llm.quality import QualityRule, filter_quality, evaluate_quality
from saleday.llm.queries import quality_verdicts
from saleday.llm.text import WORD
from tests.comparison import assert_same_rows
from tests.llm.brute_force import quality_counts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_prose,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_edge_case_counts_match_brute_force(spark):
    counts_df = evaluate_quality(documents(spark, EDGE_CASE_DOCUMENTS)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        counts_df,
        [(doc_id, *quality_counts(text)) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )


def test_sample_corpus_results_match_brute_force_and_labels(spark, corpus_dir, corpus):
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, corpus_dir).collect()
    }
    for document in corpus:
        row, counts = results_by_id[document.doc_id], quality_counts(document.text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    for label in spark.read.parquet(f"{corpus_dir}/labels.parquet").collect():
        row = results_by_id[label.doc_id]
        assert row.kept == (label.quality == 1 and not row.base_failed)


def test_each_rule_fails_just_beyond_its_threshold(spark):
    def generate_words(count: int) -> str:
        return " ".join(f"word{n}" for n in range(count))

    cases = [
        (f"the {generate_words(49)}", []),
        (f"the {generate_words(48)}", ["too_short"]),
        (f"The {generate_words(50)}", ["stop_words"]),
        ("the " * 25 + generate_words(25), []),
        ("the " * 26 + generate_words(24), ["repeated_phrases"]),
        (f"the {generate_words(49)}#####", []),
        (f"the {generate_words(49)}######", ["symbols"]),
        (f"the {generate_words(49)}" + "e" * 300, ["word_length"]),
        (f"the {generate_words(49)}".replace(" ", "\n"), ["short_lines"]),
        ("of it\n" * 3 + generate_words(50), []),
        ("of it\n" * 4 + generate_words(50), ["repeated_lines"]),
        (None, ["too_short"]),
    ]
    result_df = evaluate_quality(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    expected = [
        (n, failed_rules, not failed_rules) for n, (_, failed_rules) in enumerate(cases)
    ]
    assert_same_rows(result_df.select("doc_id", "failed_rules", "kept"), expected)


def test_filter_accepts_custom_rules_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(1, generate_prose(1, 80)), (2, "too short"), (3, None)]
    )
    assert_same_rows(filter_quality(docs_df), docs_df.filter("doc_id = 1"))
    custom_rules = [QualityRule("too_long", "n_words", at_most=2)]
    assert_same_rows(
        filter_quality(docs_df, custom_rules), docs_df.filter("doc_id > 1")
    )
    assert_same_rows(filter_quality(docs_df, []), docs_df)
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_rules_run_in_single_pass_without_shuffle_or_python_udfs(spark, corpus_dir):
    plan = get_executed_plan(
        quality_verdicts(spark, corpus_dir).filter("kept AND n_repeat_words > 3")
    )
    assert plan.count(f"{WORD}, 0)") == 1, "the words are extracted more than once"
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
