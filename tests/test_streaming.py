"""Tests that run each streaming job over several micro-batches, with one mid-batch failure."""

import os
from datetime import date, datetime

import pytest

from saleday.definitions import definition
from saleday.sources.files import read_landing_stream
from saleday.sources.stored import BatchId
from saleday.sources.tables import Tables
from saleday.streaming.orders import (
    DistinctDeliveries,
    IncompleteOrders,
    PenalisedShopSales,
)
from saleday.streaming.sales import (
    CategorySlidingSales,
    DayTypePerformance,
    FlashBursts,
)
from saleday.streaming.variants import CatalogueState, LowestOffer
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.marketplace import (
    DDAY,
    MIDMONTH,
    make_edge_case_tables,
    epoch,
    line,
    variant,
    write_table,
)

LATE_ARRIVAL = datetime(2024, 12, 24)


@pytest.fixture
def run(spark, tmp_path, make_tables, stopped_at):
    def run_job(
        job_cls, batches: list[list], data_dir: str | None = None, fail_at: int = 2
    ):
        tables = Tables(spark, data_dir or make_tables())
        landing = tmp_path / "landing"
        landing.mkdir()
        for batch_number, rows in enumerate(batches):
            write_table(landing / f"{batch_number}.parquet", job_cls.source_table, rows)
            os.utime(landing / f"{batch_number}.parquet", (batch_number, batch_number))

        def process_available_batches():
            stream = read_landing_stream(
                spark, job_cls.source_table, landing, files_per_batch=1
            )
            return job_cls(tables, f"{tmp_path}/out").catch_up(stream)

        with stopped_at(fail_at):
            process_available_batches()
        return process_available_batches()

    return run_job


def test_day_type_aggregates_match_batch_job(run, awkward_dir):
    lines = make_edge_case_tables(seed=1)["order_item_fact"]
    result = run(DayTypePerformance, [lines[::2], lines[1::2]], awkward_dir)
    assert_matches_sql(result, definition("day_type_performance"), awkward_dir)


def test_late_line_updates_its_four_sliding_windows(run, make_tables):
    batches = [
        [
            line(f"{DDAY} 10:15:00", item_id=9),
            line(f"{DDAY} 10:15:00", flash_sale_type_id=0),
        ],
        [line(f"{DDAY} 10:14:59", item_id=9, gmv_usd=None)],
    ]
    result = run(CategorySlidingSales, batches, make_tables(model_dim=[variant()]))
    starts = [
        datetime(2024, 10, 10, *t)
        for t in [(9, 15), (9, 30), (9, 45), (10, 0), (10, 15)]
    ]
    unmatched_metrics = [(1, 0, 0), (2, 0, 10), (2, 0, 10), (2, 0, 10), (1, 0, 10)]
    assert_same_rows(
        result,
        [(start, "Toys", 1, 1, 10) for start in starts[1:]]
        + [
            (start, None, *metrics) for start, metrics in zip(starts, unmatched_metrics)
        ],
    )


def test_late_line_merges_two_bursts(run):
    def make_flash_line(time_of_day: str) -> dict:
        return line(f"{DDAY} {time_of_day}", flash_sale_type_id=1)

    def to_epoch(time_of_day: str) -> int:
        return epoch(f"{DDAY} {time_of_day}")

    batches = [
        [
            make_flash_line("10:00:00"),
            make_flash_line("11:00:00"),
            make_flash_line("11:30:01"),
            line(f"{DDAY} 11:15:00"),
        ],
        [make_flash_line("10:30:00"), make_flash_line("10:30:00")],
        [make_flash_line("09:45:00")],
    ]
    assert_same_rows(
        run(FlashBursts, batches),
        [
            (1, to_epoch("09:45"), to_epoch("11:00"), 5, 5, 50),
            (1, to_epoch("11:30:01"), to_epoch("11:30:01"), 1, 1, 10),
        ],
    )


def test_burst_spans_weekly_storage_boundary(run):
    boundary = 2858 * FlashBursts.WEEK_SECONDS
    first_batch, second_batch = (
        [
            line(create_timestamp=boundary + offset, flash_sale_type_id=1)
            for offset in offsets
        ]
        for offsets in ([-3600, 0, 1801], [-1800, -5401])
    )
    bursts = run(FlashBursts, [first_batch, second_batch]).selectExpr(
        f"first_timestamp - {boundary}", f"last_timestamp - {boundary}", "lines"
    )
    assert_same_rows(bursts, [(-5401, -5401, 1), (-3600, 0, 3), (1801, 1801, 1)])


def test_prices_are_deduplicated_across_batches(run):
    batches = [
        [line(MIDMONTH, item_price_pp=80), line(item_price_pp=100)],
        [
            line(DDAY, item_price_pp=70, rebate_amt=20, item_amount=2),
            line(item_price_pp=150),
        ],
        [
            line(item_price_pp=150),
            line(item_price_pp=1, is_wholesale=1),
            line(item_amount=0),
        ],
    ]
    assert_same_rows(run(LowestOffer, batches), [(1, 1, 80, epoch(DDAY), 3, 110.0)])


def test_older_snapshot_does_not_overwrite_newer_state(run):
    days = [date(2024, 10, day) for day in (25, 26, 27)]
    batches = [
        [variant(1, grass_date=days[1]), variant(2, grass_date=days[1])],
        [variant(1, grass_date=days[2], item_name=None, model_price=None)],
        [variant(1, grass_date=days[0], item_name="stale")],
    ]
    assert_same_rows(
        run(CatalogueState, batches),
        [
            (1, 1, days[0], days[2], 1, None, 1, 1000, None),
            (2, 1, days[1], days[1], 1, "item 2", 1, 1000, 100),
        ],
    )


def test_drops_duplicates_and_keeps_corrections(run):
    original = line(order_id=1, gmv=None, order_fraction=float("nan"))
    resent = original | {"arrived_at": LATE_ARRIVAL}
    other = line(DDAY, order_id=2)
    batches = [
        [original, original],
        [resent, other],
        [other, resent | {"item_amount": 2}],
        [],
    ]
    result = run(DistinctDeliveries, batches)
    assert_same_rows(result.select("order_id", "item_amount"), [(1, 1), (1, 2), (2, 1)])


def test_order_completeness_is_recomputed_for_new_and_corrected_lines(run):
    def make_line(
        order_id: int, line_no: int, fraction: float | None, **overrides
    ) -> dict:
        return line(
            order_id=order_id, line_no=line_no, order_fraction=fraction, **overrides
        )

    batches = [
        [
            make_line(1, 1, 0.5),
            make_line(1, 1, 0.5),
            make_line(2, 1, 1.0),
            make_line(3, 1, 1.0, arrived_at=LATE_ARRIVAL),
        ],
        [
            make_line(1, 2, 0.5),
            make_line(2, 1, float("nan"), arrived_at=LATE_ARRIVAL),
            make_line(3, 1, 0.2),
        ],
    ]
    # Inject the failure between the second batch's two table writes.
    assert_same_rows(
        run(IncompleteOrders, batches, fail_at=4), [(2, 1, 1, 0.0, LATE_ARRIVAL)]
    )


def test_overlapping_penalties_emit_one_alert_per_line(run, make_tables):
    penalties = [
        (1, "2024-10-01", DDAY),
        (1, "2024-10-12", DDAY),
        (1, "2024-10-01", "tbc"),
    ]
    penalised_line = line(DDAY, order_id=1)
    result = run(
        PenalisedShopSales,
        [[penalised_line, line(MIDMONTH)], [penalised_line, line(DDAY, shop_id=2)]],
        make_tables(shop_penalty=penalties),
    )
    assert_same_rows(
        result, [(1, 1, 1, 1, date(2024, 10, 10), 10, 2, date(2024, 10, 12))] * 2
    )


def test_start_raises_when_output_exists_without_checkpoint(
    spark, make_tables, tmp_path
):
    tables = Tables(spark, make_tables(order_item_fact=[line()]))
    job = DistinctDeliveries(tables, f"{tmp_path}/out")
    job.apply(job.prepare(tables["order_item_fact"]), BatchId("stream", 0))
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        job.start(
            read_landing_stream(spark, "order_item_fact", tmp_path / "landing" / "*")
        )
