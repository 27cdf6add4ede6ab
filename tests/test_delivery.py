"""Test the output, failure recovery and idempotency of report requests, backfills and refreshes."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from saleday import defaults
from saleday.definitions import definition
from saleday.plans.delivery.backfill import backfill_reports, report_archive
from saleday.plans.delivery.refresh import merge_report, open_report_table
from saleday.plans.delivery.requests import ReportRequestProcessor
from saleday.plans.report.assembly import FULL_REPORT_PARAMS, campaign_report
from saleday.sources.scratch import materialize
from saleday.sources.small import MAX_CONTROL_ROWS
from saleday.sources.tables import Tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.marketplace import (
    EDGE_CASE_NAMES,
    LOADED_AT,
    campaign,
    line,
    request,
    variant,
)


@pytest.fixture(scope="module")
def folder(make_tables):
    return make_tables(
        order_item_fact=[line(item_id=1), line(item_id=2)],
        model_dim=[
            variant(n, item_name=name) for n, name in enumerate(EDGE_CASE_NAMES)
        ],
        campaign_calendar=[
            campaign(),
            campaign("2024-11-12", deals_end_date="2024-10-02"),
            campaign("2024-11-25"),
            campaign("2024-11-25", is_dday=None),
        ],
        report_request=[
            request(1),
            request(2, campaign_date=date(2024, 11, 25)),
            request(3, unsold_mode="exclude"),
            # Synthetic user whose email address contains a single quote.
            request(4, user_email="o'neil@staff.example"),
            request(5, user_email=None),
        ],
    )


def test_interrupted_queue_resumes_without_duplicate_delivery(
    spark, folder, tmp_path, stopped_at
):
    def get_report_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("reports/request*/*.csv")
        }

    with stopped_at(2):
        ReportRequestProcessor(Tables(spark, folder), str(tmp_path)).serve()
    mtimes_before = get_report_mtimes()
    assert len({file.parent for file in mtimes_before}) == 1

    processor = ReportRequestProcessor(Tables(spark, folder), str(tmp_path))
    processor.serve()
    processor.serve()

    assert mtimes_before.items() <= get_report_mtimes().items()
    assert {file.parent.name for file in get_report_mtimes()} == {
        "request_id=1",
        "request_id=3",
    }
    assert sorted(processor.receipts.read().collect()) == [
        (1, "ok", len(EDGE_CASE_NAMES), 0, 20),
        (2, "rejected", 0, 0, 0),
        (3, "ok", 2, 0, 20),
        (4, "ok", 0, 0, 0),
        (5, "rejected", 0, 0, 0),
    ]
    delivered_df = processor.delivered_reports([1]).drop("request_id")
    assert_matches_sql(delivered_df, definition("campaign_report"), folder)


def test_requests_for_same_sales_reuse_intermediate_tables(
    spark, make_tables, tmp_path, on_scratch_write
):
    def process_requests(run_name: str, requests: list[dict]):
        scratch_rows.clear()
        data_dir = make_tables(
            order_item_fact=[line()],
            model_dim=[variant(1), variant(2)],
            seller_tier=[(1, "KEY", "KEY", LOADED_AT)],
            report_request=requests,
        )
        processor = ReportRequestProcessor(
            Tables(spark, data_dir), str(tmp_path / run_name)
        )
        processor.serve()
        return sorted(scratch_rows), processor.receipts.read()

    scratch_rows = []
    on_scratch_write(lambda df: scratch_rows.extend(map(repr, df.collect())))
    single_scratch_rows, _ = process_requests("alone", [request(1)])
    queue = [
        request(1),
        request(2, unsold_mode="exclude"),
        request(3, managed_flags=[1]),
    ]
    batch_scratch_rows, receipts_df = process_requests("together", queue)

    assert single_scratch_rows and batch_scratch_rows == single_scratch_rows
    assert_same_rows(
        receipts_df, [(1, "ok", 2, 0, 10), (2, "ok", 1, 0, 10), (3, "ok", 0, 0, 0)]
    )


def test_extreme_timestamps_do_not_block_other_requests(spark, make_tables, tmp_path):
    timestamps = [datetime.min, defaults.NOW, datetime.max]
    requests = [
        request(n, requested_at=timestamp) for n, timestamp in enumerate(timestamps)
    ]
    tables = Tables(spark, make_tables(report_request=requests, model_dim=[variant()]))
    processor = ReportRequestProcessor(tables, str(tmp_path))
    processor.serve(requests_per_pass=2)
    expected = [(0, "ok", 0, 0, 0), (1, "ok", 1, 0, 0), (2, "ok", 0, 0, 0)]
    assert_same_rows(processor.receipts.read(), expected)


def test_queue_exceeding_control_row_limit_is_processed_in_batches(
    spark, folder, tmp_path, stopped_at
):
    null_user_df = (
        Tables(spark, folder)["report_request"]
        .filter("request_id = 5")
        .drop("request_id")
    )
    queue_df = null_user_df.selectExpr(
        "*", f"explode(sequence(0, {MAX_CONTROL_ROWS})) AS request_id"
    )
    processor = ReportRequestProcessor(
        Tables(spark, folder, report_request=queue_df), str(tmp_path)
    )
    with stopped_at(3):
        processor.serve(requests_per_pass=50)
    assert_same_rows(
        processor.receipts.read(), [(n, "rejected", 0, 0, 0) for n in range(100)]
    )


def test_backfill_resumes_and_reruns_individual_campaigns(
    spark, folder, tmp_path, stopped_at
):
    tables = Tables(spark, folder)
    archive = report_archive(spark, str(tmp_path))
    first_date = defaults.CAMPAIGN_DATE
    second_date = defaults.CAMPAIGN_DATE + timedelta(days=1)
    with stopped_at(2):
        backfill_reports(tables, archive, campaigns_per_pass=1)
    files_before = archive.read([first_date]).inputFiles()

    assert backfill_reports(tables, archive) == ([second_date], [date(2024, 11, 25)])
    assert backfill_reports(tables, archive).computed == []
    backfill_reports(
        tables, archive, replace(FULL_REPORT_PARAMS, item_ids=[1]), rerun=[second_date]
    )

    assert archive.read([second_date]).count() == 1
    assert archive.read([first_date]).inputFiles() == files_before
    assert_matches_sql(
        archive.read([first_date]), definition("campaign_report"), folder
    )


def test_refresh_is_atomic_and_idempotent(spark, folder, tmp_path, stopped_at):
    report_df = materialize(campaign_report(spark, folder))
    old_df = report_df.filter("item_id != 0")
    new_df = report_df.filter("item_id != 3").union(report_df.filter("item_id = 4"))
    # Item 1 differs only in a double column, so it is stored but not reported as a change.
    new_df = new_df.withColumn(
        "total_orders", new_df.total_orders + (new_df.item_id == 1).cast("int")
    )
    table = open_report_table(spark, str(tmp_path))
    table.upsert(old_df)

    with stopped_at(1):
        merge_report(table, new_df)
    assert_same_rows(table.read(), old_df)

    expected_changes = [
        (0, 1, "insert", 0, 1),
        (3, 1, "delete", 1, 0),
        (4, 1, "update", 1, 2),
    ]
    assert_same_rows(merge_report(table, new_df), expected_changes)
    assert Counter(table.read().collect()) == Counter(new_df.collect())

    files_before = set(table.read().inputFiles())
    assert merge_report(table, new_df).isEmpty()
    assert set(table.read().inputFiles()) == files_before
