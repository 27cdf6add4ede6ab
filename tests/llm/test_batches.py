import pyarrow as pa

from saleday.llm.batches import SLICE_BYTES, small_batches


def test_batch_size_limit_applies_only_inside_context_manager(spark):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [batch.num_rows]})

    def collect_batch_sizes() -> list[int]:
        texts_df = spark.range(0, 1000, 1, 1).selectExpr(
            "rpad(string(id), 10000, 'x') AS text"
        )
        return [
            n_rows
            for (n_rows,) in texts_df.mapInArrow(
                count_batch_rows, "n_rows long"
            ).collect()
        ]

    with small_batches(spark):
        limited_sizes = collect_batch_sizes()
    assert (
        sum(limited_sizes) == 1000 and max(limited_sizes) <= SLICE_BYTES // 10_000 + 1
    )
    assert collect_batch_sizes() == [1000]
