"""Test the input data quality checks by injecting individual faults. The users are synthetic."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saleday.plans.quality.deliveries import (
    order_arrival_completeness,
    redelivery_inflation,
)
from saleday.plans.quality.freshness import source_freshness_check
from saleday.plans.quality.grants import grant_coverage
from saleday.plans.quality.sheets import (
    SHEET_PARSERS,
    control_sheet_validation,
    open_sheet_tables,
)
from saleday.sources.tables import SchemaMismatchError, Tables
from tests.comparison import assert_same_rows
from tests.marketplace import LOADED_AT, PREVIOUS_LOADED_AT, line, variant


def test_freshness_check_reports_missing_loads_row_count_drops_and_duplicates(
    spark, make_tables
):
    day = date(2024, 10, 29)
    duplicate = variant(grass_date=day)
    data_dir = make_tables(
        model_dim=[duplicate, duplicate, duplicate | {"item_name": None}],
        exclusive_promo=[("1", PREVIOUS_LOADED_AT)] * 5 + [("1", LOADED_AT)] * 2,
        managed_seller=[("1", "Toys", PREVIOUS_LOADED_AT)] * 4
        + [("1", "Toys", LOADED_AT)] * 2,
    )
    loads = {
        row[:2]: row[2:] for row in source_freshness_check(spark, data_dir).collect()
    }
    assert loads["model_dim", datetime(2024, 10, 29)] == (False, 3, 2, 0, "ok")
    assert loads["model_dim", datetime(2024, 10, 30)] == (True, 0, 0, 3, "missing")
    assert loads["exclusive_promo", LOADED_AT] == (True, 2, 1, 5, "shrunk")
    assert loads["managed_seller", LOADED_AT] == (True, 2, 1, 4, "ok")


def test_freshness_check_raises_on_missing_column(spark, make_tables):
    data_dir = make_tables()
    pq.write_table(
        pa.table({"ingestion_timestamp": [LOADED_AT]}),
        f"{data_dir}/exclusive_promo.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="promotionid is missing"):
        source_freshness_check(spark, data_dir)


def test_each_sheet_row_is_parsed_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        control_sheet_validation(spark, awkward_dir, str(tmp_path))
    for name, parsers in SHEET_PARSERS.items():
        rows = Tables(spark, awkward_dir)[name].collect()
        valid, rejected = (
            t.read().collect() for t in open_sheet_tables(spark, str(tmp_path), name)
        )
        assert valid and rejected and len(valid) + len(rejected) == len(rows)
        assert {row[:-1] for row in rejected} <= set(rows)
        assert all(
            isinstance(row[column], int | date) for row in valid for column in parsers
        )


def test_reports_mistyped_and_unassigned_grants(spark, make_tables):
    data_dir = make_tables(
        model_dim=[variant(1), variant(2, category="Pantry")],
        seller_tier=[(1, "CB", "CB-1", LOADED_AT), (1, "CB", "CB-2", LOADED_AT)],
        staff_access=[
            ("ada@staff.example", grant, LOADED_AT)
            for grant in ("Toys", "pantry", "CB")
        ],
    )
    assert sorted(grant_coverage(spark, data_dir).collect()) == [
        ("CB", 1, 2, "ok"),
        ("Overall Platform", 0, 2, "unassigned"),
        ("Pantry", 0, 1, "unassigned"),
        ("Toys", 1, 1, "ok"),
        ("pantry", 1, 0, "matches_nothing"),
    ]


def test_correction_inflates_sales_but_is_not_a_late_arrival(spark, make_tables):
    day_end = datetime(2024, 10, 8, 1)
    on_time = line(order_id=1, arrived_at=day_end + timedelta(hours=1))
    corrected = on_time | {"gmv_usd": 6, "arrived_at": datetime(2024, 12, 1)}
    late = line(order_id=2, arrived_at=day_end + timedelta(hours=24, seconds=1))
    data_dir = make_tables(order_item_fact=[on_time, corrected, late])
    assert_same_rows(
        order_arrival_completeness(spark, data_dir),
        [(date(2024, 10, 7), 2, 0.5, 0.5, 0.5, 1.0, late["arrived_at"], True)],
    )
    assert_same_rows(
        order_arrival_completeness(spark, data_dir, as_of=day_end + timedelta(hours=8)),
        [(date(2024, 10, 7), 1, 1.0, 1.0, None, None, None, False)],
    )
    assert_same_rows(
        redelivery_inflation(spark, data_dir), [(1, 3, 2, 26, 16, 26 / 16)]
    )
