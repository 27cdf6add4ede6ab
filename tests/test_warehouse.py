"""Tests for the report's warehouse tables: reruns, failure recovery, and late or invalid input."""

import json
from datetime import date, datetime

import pytest

from saleday.definitions import definition
from saleday.plans.warehouse.arrivals import iter_arrival_batches
from saleday.plans.warehouse.current_lines import (
    BATCH_CUTOFFS,
    get_latest_lines,
    open_current_lines_table,
    upsert_deliveries,
    order_lines_upsert,
)
from saleday.plans.warehouse.daily_sales import (
    open_daily_sales_table,
    variant_daily_sales_incremental,
)
from saleday.plans.warehouse.ingest import OrderLineLoader
from saleday.plans.warehouse.price_history import (
    catalogue_price_history,
    open_price_history_table,
)
from saleday.sources.files import read_landing_stream, write_json
from saleday.sources.tables import Tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.marketplace import DDAY, MIDMONTH, make_edge_case_tables, line


def test_ingest_accepts_or_quarantines_lines_exactly_once(
    spark, make_tables, tmp_path, stopped_at
):
    def write_landing_file(name: str, rows: list[dict], *raw_lines: str) -> None:
        json_lines = [json.dumps(row, default=datetime.isoformat) for row in rows]
        (tmp_path / "landing" / name).write_text("\n".join([*json_lines, *raw_lines]))

    def run_loader() -> OrderLineLoader:
        loader = OrderLineLoader(Tables(spark, make_tables()), f"{tmp_path}/out")
        loader.catch_up(
            read_landing_stream(spark, "order_item_fact", tmp_path / "landing", "json")
        )
        return loader

    valid = line(
        arrived_at=datetime(2024, 10, 7, 2, 0, 0, 123456), gmv_usd="99999999999999.9999"
    )
    invalid = [
        ("bad_quantity", line(item_amount=0, item_price_pp=None)),
        ("bad_price", line(item_price_pp=0)),
        ("bad_value", line(gmv=None)),
        ("bad_fraction", line(order_fraction=float("nan"))),
        ("bad_datetime", line(create_datetime="")),
        ("bad_datetime", line(create_datetime=None)),
        ("malformed", line(create_timestamp=None)),
    ]
    # Deliberately truncated JSON record.
    truncated = '{"order_id": 7, "line_'
    (tmp_path / "landing").mkdir()
    write_landing_file(
        "first.json", [valid, valid, *[row for _, row in invalid]], truncated
    )

    with stopped_at(2):
        run_loader()
    run_loader()
    write_landing_file("second.json", [valid])
    loader = run_loader()

    expected = Tables(spark, make_tables(order_item_fact=[valid] * 3))[
        "order_item_fact"
    ]
    assert_same_rows(loader.accepted.read().drop("business_day"), expected)
    assert_same_rows(
        loader.quarantine.read().select("outcome", "create_datetime", "unparsed_line"),
        [
            *[(reason, row["create_datetime"], None) for reason, row in invalid],
            ("malformed", None, truncated),
        ],
    )
    assert sum(row.lines for row in loader.result().collect()) == 3 + len(invalid) + 1


def test_compressed_json_is_smaller_and_round_trips(spark, awkward_dir, tmp_path):
    def get_size_bytes(subdir: str) -> int:
        return sum(file.stat().st_size for file in tmp_path.glob(f"{subdir}/part-*"))

    tables = Tables(spark, awkward_dir)
    orders = tables["order_item_fact"]
    write_json(orders, f"{tmp_path}/plain")
    write_json(orders, f"{tmp_path}/landing", compressed=True)
    assert 4 * get_size_bytes("landing") < get_size_bytes("plain")

    loader = OrderLineLoader(tables, f"{tmp_path}/out")
    loader.catch_up(
        read_landing_stream(spark, "order_item_fact", tmp_path / "landing", "json")
    )
    accepted = loader.accepted.read().select(orders.columns)
    assert_same_rows(
        accepted.union(loader.quarantine.read().select(orders.columns)), orders
    )


def test_upsert_keeps_latest_delivery_across_business_days(
    spark, make_tables, tmp_path
):
    def make_orders_df(*rows):
        return Tables(spark, make_tables(order_item_fact=list(rows)))["order_item_fact"]

    original = line(order_id=1)
    other = line(DDAY, order_id=2)
    updated = line(MIDMONTH, order_id=1, gmv=None)
    table = open_current_lines_table(spark, str(tmp_path))
    for batch in ([original, original, other], [updated], [original], [updated], []):
        upsert_deliveries(table, make_orders_df(*batch))
    assert_same_rows(table.read().drop("business_day"), make_orders_df(updated, other))


def test_upsert_resumes_after_failure(spark, make_tables, tmp_path, stopped_at):
    lines = [
        line(day, order_id=n % 2)
        for n, day in enumerate(["2024-08-01", "2024-09-01", DDAY])
    ]
    data_dir = make_tables(order_item_fact=lines)
    with stopped_at(2):
        order_lines_upsert(spark, data_dir, str(tmp_path))
    resumed = order_lines_upsert(spark, data_dir, str(tmp_path))
    assert_matches_sql(resumed, definition("order_lines_upsert"), data_dir)


def test_late_lines_restate_only_affected_partitions(
    spark, make_tables, tmp_path, stopped_at
):
    lines = [line(), line(DDAY)]
    variant_daily_sales_incremental(
        spark, make_tables(order_item_fact=lines), str(tmp_path)
    )
    table = open_daily_sales_table(spark, str(tmp_path))
    unaffected_day = date(2024, 10, 7)
    unaffected_files = table.read([unaffected_day]).inputFiles()

    data_dir = make_tables(
        order_item_fact=[*lines, line(DDAY, arrived_at=datetime(2024, 10, 20))]
    )
    with stopped_at(1):
        variant_daily_sales_incremental(spark, data_dir, str(tmp_path))
    for _ in range(2):
        summary = variant_daily_sales_incremental(spark, data_dir, str(tmp_path))

    expected = [(unaffected_day, 1, False), (date(2024, 10, 10), 2, True)]
    assert_same_rows(summary.select("business_day", "lines", "is_restated"), expected)
    assert table.read([unaffected_day]).inputFiles() == unaffected_files


def test_daily_sales_resume_after_failure_between_steps(
    spark, awkward_dir, tmp_path, stopped_at
):
    with stopped_at(2):
        variant_daily_sales_incremental(spark, awkward_dir, str(tmp_path))
    resumed = variant_daily_sales_incremental(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        resumed, definition("variant_daily_sales_incremental"), awkward_dir
    )


def test_incremental_price_history_matches_full_rebuild(
    spark, make_tables, awkward_dir, tmp_path
):
    initial = [
        row
        for row in make_edge_case_tables(seed=1)["model_dim"]
        if row["grass_date"].day == 25
    ]
    catalogue_price_history(spark, make_tables(model_dim=initial), str(tmp_path))
    for _ in range(2):
        history = catalogue_price_history(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(history, definition("catalogue_price_history"), awkward_dir)


def test_upsert_handles_batches_in_reverse_order(spark, awkward_dir, tmp_path):
    orders = Tables(spark, awkward_dir)["order_item_fact"]
    table = open_current_lines_table(spark, str(tmp_path))
    batches = list(iter_arrival_batches(orders, BATCH_CUTOFFS, table))
    assert len(batches) == 4
    for metadata, deliveries in reversed(batches):
        upsert_deliveries(table, deliveries, metadata)
    assert_same_rows(table.read().drop("business_day"), get_latest_lines(orders))
    assert list(iter_arrival_batches(orders, BATCH_CUTOFFS, table)) == []


@pytest.mark.parametrize("job", [order_lines_upsert, variant_daily_sales_incremental])
def test_ingests_new_rows_with_older_or_equal_arrival_time(
    spark, make_tables, tmp_path, job
):
    lines = [
        line("2024-08-01"),
        line(DDAY, arrived_at=datetime(2024, 10, 20)),
        line(MIDMONTH),
    ]
    initial_df = job(spark, make_tables(order_item_fact=lines), str(tmp_path))
    unaffected_files = {
        file for file in initial_df.inputFiles() if "=2024-08-01" in file
    }

    data_dir = make_tables(
        order_item_fact=[*lines, line(DDAY), line(MIDMONTH), lines[-1]]
    )
    updated_df = job(spark, data_dir, str(tmp_path))
    assert_matches_sql(updated_df, definition(job.__name__), data_dir)
    assert unaffected_files and unaffected_files < set(updated_df.inputFiles())


def test_merges_late_and_corrected_snapshots_incrementally(
    spark, make_tables, awkward_dir, tmp_path
):
    rows = make_edge_case_tables(seed=1)["model_dim"]
    late_rows = [row for row in rows if row["grass_date"].day in (29, 30)]
    incorrect_rows = [
        row | {"model_price": 1} for row in late_rows if row["grass_date"].day == 30
    ]
    initial = [*[row for row in rows if row not in late_rows], *incorrect_rows]
    catalogue_price_history(spark, make_tables(model_dim=initial), str(tmp_path))
    old_files = (
        open_price_history_table(spark, str(tmp_path))
        .read([date(2024, 10, 26)])
        .inputFiles()
    )

    history = catalogue_price_history(
        spark, make_tables(model_dim=late_rows), str(tmp_path)
    )
    assert_matches_sql(history, definition("catalogue_price_history"), awkward_dir)
    assert old_files and set(old_files) < set(history.inputFiles())
