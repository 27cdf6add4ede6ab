"""Tests for the physical plan properties that determine how the jobs scale to large tables."""

import re
from datetime import timedelta

import pytest

from saleday import defaults
from saleday.definitions import definition
from saleday.jobs import discover_batch_jobs
from saleday.plans.delivery.backfill import backfill_reports, report_archive
from saleday.plans.report.assembly import build_reports
from saleday.plans.report.campaigns import Calendar
from saleday.plans.report.params import ReportParams
from saleday.sources import stored
from saleday.sources.tables import Tables
from tests.comparison import assert_matches_sql

JOBS = discover_batch_jobs()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain_job(job: str) -> str:
        JOBS[job](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.fixture
def whole_plan_of(plan_of, no_broadcast, on_scratch_write):
    """Return a helper that explains a job and all its scratch tables, with broadcasts disabled."""
    on_scratch_write(lambda df: df.explain("formatted"))
    return plan_of


def find_plan_nodes(node_type: str, plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}\b", node)
    ]


def find_table_scans(table: str, plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_campaign_window_and_line_filters_are_pushed_down(
    plan_of, setting, broadcast_limit
):
    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        scans = find_table_scans("order_item_fact", plan_of("variant_totals"))
    # Without broadcasts, lines with no promotion are scanned separately and skip the anti join.
    assert len(scans) == (2 if broadcast_limit == "-1" else 1)
    assert ("Not(EqualTo(item_promotion_id,0))" in scans[0]) == (
        broadcast_limit == "-1"
    )
    for scan in scans:
        assert "GreaterThanOrEqual(create_timestamp" in scan
        assert "LessThanOrEqual(create_timestamp" in scan
        assert "IsNull(bundle_deal_id)" in scan
        assert "create_datetime" not in scan


def test_snapshot_date_and_latest_load_filters_are_pushed_down(plan_of):
    plan = plan_of("catalogue_snapshot")
    assert "EqualTo(grass_date,2024-10-30)" in find_table_scans("model_dim", plan)[0]
    assert "EqualTo(exec_ts," in find_table_scans("seller_tier", plan)[0]


def test_top_items_applies_partial_window_group_limit(plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of("top_items_per_category"), re.DOTALL
    )


@pytest.mark.parametrize(
    "job", ["qualified_order_lines", "staff_portfolio_totals", "price_outlier_lines"]
)
def test_large_tables_are_salted_rather_than_broadcast(plan_of, no_broadcast, job):
    plan = plan_of(job)
    assert "_salt" in plan
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_report_matches_sql_with_broadcasts_disabled(spark, awkward_dir, no_broadcast):
    report_df = JOBS["campaign_report"](spark, awkward_dir)
    assert_matches_sql(report_df, definition("campaign_report"), awkward_dir)


@pytest.mark.parametrize("n_runs", [1, 3])
def test_item_names_are_shuffled_once_and_not_exploded_per_run(
    spark, awkward_dir, no_broadcast, capsys, n_runs
):
    tables = Tables(spark, awkward_dir)
    runs = [ReportParams(now=defaults.NOW - timedelta(days=n)) for n in range(n_runs)]
    build_reports(tables, Calendar(tables), runs).explain("formatted")
    plan = capsys.readouterr().out
    assert sum("item_name" in node for node in find_plan_nodes("Exchange", plan)) == 1
    assert not any("item_name" in node for node in find_plan_nodes("Generate", plan))


def test_backfill_does_not_shuffle_report_rows_or_lines_per_campaign(
    spark, awkward_dir, tmp_path, monkeypatch, on_scratch_write, capsys
):
    original_write = stored._Table._write

    def explain_and_write(table, base, rows, partition_by):
        rows.explain("formatted")
        return original_write(table, base, rows, partition_by)

    monkeypatch.setattr(stored._Table, "_write", explain_and_write)
    on_scratch_write(lambda df: df.explain("formatted"))
    backfill_reports(Tables(spark, awkward_dir), report_archive(spark, str(tmp_path)))
    exchanges = find_plan_nodes("Exchange", capsys.readouterr().out)
    price_exchanges = [node for node in exchanges if re.search(r"\bprice#", node)]
    assert price_exchanges and not any(
        "campaign_date" in node for node in price_exchanges
    )
    assert sum("item_name" in node for node in exchanges) == 1
    assert not any("is_new_sku" in node for node in exchanges)


def test_deduplicated_report_limits_wide_scans_to_campaign_window(whole_plan_of):
    scans = find_table_scans(
        "order_item_fact", whole_plan_of("campaign_report_counted_once")
    )
    wide_scans = [scan for scan in scans if "gmv_usd" in scan]
    assert wide_scans and all(
        "GreaterThanOrEqual(create_timestamp" in scan for scan in wide_scans
    )


@pytest.mark.parametrize(
    ("job", "raw_column"),
    [
        ("approx_price_quantiles", "item_price_pp"),
        ("campaign_incremental_sales", "gmv_usd"),
    ],
)
def test_order_lines_are_aggregated_before_catalogue_join(
    whole_plan_of, job, raw_column
):
    exchanges = find_plan_nodes("Exchange", whole_plan_of(job))
    assert exchanges and not any(raw_column in node for node in exchanges)


def test_rollup_does_not_rescan_order_lines(whole_plan_of):
    assert len(
        find_table_scans("order_item_fact", whole_plan_of("category_sales_rollup"))
    ) == len(find_table_scans("order_item_fact", whole_plan_of("variant_totals")))
