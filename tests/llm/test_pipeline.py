from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from saleday.sources.scratch import write_scratch_table
from tests.llm.brute_force import find_duplicate_groups, split_words
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, replace_words, generate_prose, table

SCHEMA = "doc_id long, text string, source string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, encode):
    clean_rows = [
        (100 + n, generate_prose(100 + n, 200), ("web", "books", None)[n % 3])
        for n in range(60)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1], "web"),
        (201, replace_words(clean_rows[1][1], 0, 2), "books"),
        clean_rows[2],
    ]
    low_quality_rows = [
        (doc_id, text, "web")
        for doc_id, text in EDGE_CASE_DOCUMENTS
        if len(text or "") < 10_000
    ]
    table(
        spark, [*clean_rows, *duplicate_rows, *low_quality_rows], SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")

    stage_dfs = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(
            write_scratch_table(stage(spark, stage_dfs[-1], str(tmp_path)))
        )
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    filtered_rows, deduplicated_rows, mixed_rows = (
        [row[:3] for row in df.collect()] for df in stage_dfs[1:]
    )

    assert Counter(filtered_rows) == Counter([*clean_rows, *duplicate_rows])
    groups = find_duplicate_groups([row[:2] for row in filtered_rows], 5, "0.8")
    assert {row[2] for row in groups} == {row[0] for row in clean_rows}
    assert Counter(deduplicated_rows) == Counter(clean_rows)
    assert set(mixed_rows) <= set(clean_rows) and max(Counter(mixed_rows).values()) == 2
    assert sum(len(split_words(row[1])) for row in mixed_rows) == pytest.approx(
        1.5 * 60 * 200, abs=300
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed_counts = Counter(
        (chunk.doc_id, *np.frombuffer(chunk.ids, "<u4").tolist()) for chunk in chunks
    )
    assert packed_counts == Counter(
        (doc_id, *encode(text), 0) for doc_id, text, _ in mixed_rows
    )


def test_low_quality_corpus_produces_no_sequences(spark, tmp_path):
    low_quality_df = table(spark, [(1, None, None), (2, "", "web")], SCHEMA)
    low_quality_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
