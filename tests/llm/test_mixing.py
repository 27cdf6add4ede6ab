from collections import Counter, defaultdict
from itertools import cycle
from statistics import fmean

import pytest

from saleday.llm.mixing import (
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from saleday.llm.queries import source_mix
from tests.comparison import assert_same_rows
from tests.llm.brute_force import compute_source_targets, split_words
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table

SCHEMA = "doc_id long, text string, source string"
LIMITS = {"scale": 1.5, "max_copies": 2}


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    expected = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert_same_rows([(row.doc_id, row.source, row.size) for row in plan], expected)
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    for source, target in compute_source_targets(sizes, weights, **LIMITS).items():
        source_rows = rows_by_source[source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            row.source_size == sizes[source] and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert all(
            abs(row.copies * sizes[source] - target) <= sizes[source]
            for row in source_rows
        )
        target_error = abs(sum(row.taken for row in source_rows) - target)
        assert target_error <= max(row.size for row in source_rows) / 2 + 1e-6


def test_sample_corpus_meets_source_targets(spark, corpus_dir, corpus):
    rows = [(row.doc_id, row.text, row.source) for row in corpus]
    assert_meets_targets(source_mix(spark, corpus_dir).collect(), rows)


def test_mix_is_partition_independent_with_edge_cases_and_deep_tree(spark):
    sources = cycle(["Z", "é", None, "", "😀", "\uffff"])
    rows = [(*row, source) for row, source in zip(EDGE_CASE_DOCUMENTS, sources)]
    rows += [(100 + n, "w " * (1 + n % 9), "hot") for n in range(9000)]
    rows += [(50, None, "wordless"), (51, "twice over", "Z"), (51, "twice over", "Z")]
    docs_df = table(spark, rows, SCHEMA)
    weights = round_robin_weights([3, 1, 2])

    plan = plan_mix(docs_df, weights, **LIMITS).collect()
    assert_meets_targets(plan, rows)
    mixed_df = mix_sources(docs_df.repartition(5, "text"), weights, **LIMITS)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "source").collect())) == expected
    )


def test_rounds_copy_counts_separately_for_duplicate_rows(spark):
    rows = [(7, "all the same", "a")] * 1000 + [(None, "no id", "b")] * 1001
    rows += [(n % 5, "w " * (1 + n % 5), "c") for n in range(903)] + [(9, "alone", "c")]
    indexed_rows = [(*row, n) for n, row in enumerate(rows)]
    docs_df = table(spark, indexed_rows, f"{SCHEMA}, serial long")
    weights = round_robin_weights([3, 1, 2])

    plan = plan_mix(docs_df, weights, **LIMITS).collect()
    assert_meets_targets(plan, rows)
    mixed_rows = mix_sources(docs_df, weights, **LIMITS).collect()
    expected = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_rows) == expected
    assert_same_rows(
        mix_sources(docs_df.repartition(5, "serial"), weights, **LIMITS), mixed_rows
    )


def test_skewed_source_mix_is_unchanged_without_broadcast(spark, setting):
    rows = [
        (n, "w " * (1 + n % 7), f"site {n % 40}" if n % 3 else "hot")
        for n in range(150)
    ]
    docs_df = table(spark, rows, SCHEMA)
    weights = round_robin_weights([3, 1, 2])
    expected = mix_sources(docs_df, weights, **LIMITS).collect()
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(mix_sources(docs_df, weights, **LIMITS), expected)


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = [(n, "w " * (1, 40)[n % 2], "web") for n in range(6000)] + [
        (-1, "left out", None)
    ]
    weights = weights_by_name({"web": 1})
    plan_df = plan_mix(table(spark, rows, SCHEMA), weights, scale=0.3, max_copies=1)
    copies_by_size = defaultdict(list)
    for row in plan_df.collect():
        copies_by_size[row.size].append(row.copies)
    assert [fmean(copies_by_size[size]) for size in (1, 40, 2)] == pytest.approx(
        [0.3, 0.3, 0], abs=0.025
    )


def test_empty_input_returns_empty_mix_plan(spark):
    assert (
        plan_mix(table(spark, [], SCHEMA), round_robin_weights([1]), **LIMITS).collect()
        == []
    )
