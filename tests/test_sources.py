"""Tests for input tables, file I/O, scratch space and stored tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saleday.operators.components import connected_components
from saleday.sources import stored
from saleday.sources.files import read_csv, write_csv
from saleday.sources.scratch import materialize, scratch_scope, get_shared_root
from saleday.sources.sizes import estimated_bytes, fits_broadcast
from saleday.sources.small import collect_small, create_local_df
from saleday.sources.stored import (
    BatchId,
    BucketedTable,
    DatePartitionedTable,
    PlainTable,
)
from saleday.sources.tables import SchemaMismatchError, Tables
from tests.comparison import assert_same_rows
from tests.marketplace import EDGE_CASE_NAMES, LOADED_AT, PREVIOUS_LOADED_AT

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 10, day) for day in (7, 8, 9))


def test_latest_load_uses_microsecond_precision(spark, make_tables):
    rows = [("old", PREVIOUS_LOADED_AT), ("new", LOADED_AT), ("new", LOADED_AT)]
    tables = Tables(spark, make_tables(exclusive_promo=rows))
    assert tables.latest_load("exclusive_promo").collect() == rows[1:]
    assert tables.latest_load("seller_tier").isEmpty()


def test_schema_mismatch_error_lists_invalid_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"shopid": ["1"], "end_date": [""]}), tmp_path / "shop_penalty.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="shopid is string.*start_date is missing"
    ):
        Tables(spark, str(tmp_path)).verify("shop_penalty")


def test_schema_is_validated_on_first_access_and_narrow_types_are_upcast(
    spark, tmp_path
):
    columns = {"order_id": pa.array([1], pa.int32()), "note": ["extra"]}
    pq.write_table(pa.table(columns), tmp_path / "order_buyer.parquet")
    with pytest.raises(SchemaMismatchError, match="^order_buyer.buyer_id is missing"):
        Tables(spark, str(tmp_path))["order_buyer"]
    pq.write_table(
        pa.table(columns | {"buyer_id": [2]}), tmp_path / "order_buyer.parquet"
    )
    buyers = Tables(spark, str(tmp_path))["order_buyer"]
    assert (dict(buyers.dtypes)["order_id"], buyers.collect()) == ("bigint", [(1, 2)])


def test_collect_small_raises_above_row_limit(spark):
    assert len(collect_small(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3"):
        collect_small(spark.range(4), limit=3)


def test_small_file_with_high_row_count_is_not_broadcast(spark, setting):
    small, large = (
        materialize(spark.range(0, n, 1, 8).selectExpr("0 AS x")) for n in (8, 10**6)
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", "20k"):
        assert estimated_bytes(large) < 20_000
        assert fits_broadcast(small) and not fits_broadcast(large)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [*EDGE_CASE_NAMES, "a", "\n", "\r", "\t", "nul\0", '""', ","]
    rows = [(text, n, text) for n, text in enumerate(texts)]
    schema = "a string, n int, b string"
    write_csv(create_local_df(spark, rows, schema), f"{tmp_path}/out")
    assert_same_rows(read_csv(spark, [f"{tmp_path}/out"], schema), rows)


def test_scratch_tables_use_configured_directory_and_are_deleted_on_scope_exit(spark):
    root = spark.conf.get("spark.checkpoint.dir", None) or get_shared_root(spark)
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file, *_ = materialize(outer_df.limit(1)).inputFiles()
        assert root.removeprefix("file:") in file
    assert not Path(file.removeprefix("file:")).exists()
    assert outer_df.count() == 3


def test_connected_components_cleans_up_intermediate_scratch_tables(
    spark, no_broadcast
):
    root = Path(get_shared_root(spark).removeprefix("file:"))
    existing_dirs = set(root.glob("scratch-*"))
    labels = connected_components(spark.range(12).selectExpr("id AS a", "id + 1 AS b"))
    assert labels.count() == 13
    assert len(set(root.glob("scratch-*")) - existing_dirs) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_append_is_idempotent_and_visible_only_after_commit(
    spark, tmp_path, stopped_at
):
    table = PlainTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), BatchId("feed", 0))
    with stopped_at(1):
        table.append(spark.range(3), BatchId("feed", 1))
    assert table.read().count() == 2
    for batch_number in (1, 1, 0):
        table.append(spark.range(3), BatchId("feed", batch_number))
    assert table.read().count() == 5
    assert len(table.unused_folders()) == 1


def test_replace_days_does_not_rewrite_other_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), "day date, x int", "day")
    table.append(
        create_local_df(
            spark, [(MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)], table.schema
        )
    )
    snapshot = table.read()
    monday_files = table.read([MONDAY]).inputFiles()

    table.replace_days(
        [TUESDAY, WEDNESDAY], create_local_df(spark, [(TUESDAY, 20)], table.schema)
    )

    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 20)])
    assert table.days() == [MONDAY, TUESDAY]
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert snapshot.count() == 3


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "k int, v string", ["k"], "k % 2")
    upserts = [
        ([(1, "a"), (1, "a"), (2, "b"), (-1, "n")], []),
        ([(1, "c"), (3, "d")], []),
        ([], [2, 9]),
        ([(3, "e"), (3, "f")], [3]),
        ([(-1, "m")], [1]),
        ([(2, "back")], []),
    ]
    expected = []
    for rows, deleted_keys in upserts:
        affected_keys = [*deleted_keys, *[key for key, _ in rows]]
        keys_df = create_local_df(spark, [(key,) for key in affected_keys], "k int")
        table.upsert(
            create_local_df(spark, rows, table.schema),
            keys_df if deleted_keys else None,
        )
        expected = [row for row in expected if row[0] not in affected_keys] + rows
        assert_same_rows(table.read(), expected)
    with pytest.raises(ValueError, match="bucketed by k % 2"):
        BucketedTable(spark, str(tmp_path), table.schema, ["k"], "k % 3")


def test_upsert_reads_and_writes_only_affected_bucket(spark, tmp_path, capsys):
    table = BucketedTable(spark, str(tmp_path), "id bigint, v int", ["id"], "id % 8")
    table.upsert(spark.range(80).selectExpr("id", "0 AS v"))
    other_bucket_files = set(table.read().inputFiles()) - set(
        table.read([3]).inputFiles()
    )
    # Corrupt the other buckets so that any attempt to read them fails.
    for file in other_bucket_files:
        Path(file.removeprefix("file:")).write_text("not Parquet")

    updates = create_local_df(spark, [(11, 1)], table.schema)
    table.upsert(updates)
    assert table.rows_of(updates).collect() == [(11, 1)]
    assert table.read([3]).count() == 10
    assert len(other_bucket_files) == 7 and other_bucket_files < set(
        table.read().inputFiles()
    )
    table.read().explain()
    assert not {"Window", "Exchange"} & set(capsys.readouterr().out.split())


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    schema = "day date, x int"
    rows = [(MONDAY, x) for x in range(5)]
    plain_table = PlainTable(spark, f"{tmp_path}/plain", schema)
    for table in (
        plain_table,
        DatePartitionedTable(spark, f"{tmp_path}/dated", schema, "day"),
    ):
        for row in rows:
            table.append(create_local_df(spark, [row], schema))
        assert_same_rows(table.read(), rows)
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
