"""Build the full campaign report.

Before a campaign, category staff negotiate deal prices with sellers. The report gives them one
row per variant they can access, with its selling prices and sales metrics over the campaign's
look-back window, its current price and stock, and its shop's attributes.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from saleday import defaults
from saleday.functions.catalogue import is_active
from saleday.functions.clock import date_literal
from saleday.functions.logic import any_of, flag
from saleday.operators.concurrent import run_concurrently
from saleday.operators.joins import lookup
from saleday.operators.partitions import estimate_num_partitions
from saleday.operators.rows import explode_by_conditions, select_by_index
from saleday.plans.report.access import (
    category_grants,
    visible_copy_count,
    get_user_grants,
)
from saleday.plans.report.campaigns import Calendar, Campaign
from saleday.plans.report.catalogue import get_enriched_variants, new_variant_flag
from saleday.plans.report.figures import (
    DAY_TYPE_SUMS,
    METRICS_SCHEMA,
    PRICE_TYPES,
    TOTAL_SUMS,
)
from saleday.plans.report.lines import get_campaign_lines, get_eligible_lines
from saleday.plans.report.params import ReportParams
from saleday.plans.report.sales import (
    item_figures,
    get_retail_offers,
    roll_up_shop_sales,
    aggregate_multi_campaign_metrics,
    aggregate_shop_metrics,
)
from saleday.plans.report.standing import ShopAttributes, with_requested_seller_types
from saleday.plans.warehouse.current_lines import get_latest_lines_where
from saleday.sources.schemas import VARIANT_KEY, conform_to_schema
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables

REPORT_SCHEMA = f"""
    shop_name string, item_name string, model_name string, shop_id bigint, seller_type string,
    main_category string, sub_category string, item_id bigint, model_id bigint,
    {METRICS_SCHEMA},
    is_new_sku string, current_offer_price decimal(19,4), item_stock bigint, model_stock bigint,
    item_status string, model_status int, is_official_or_managed int, is_penalised int,
    item_orders double, item_gmv_usd decimal(28,4), item_daily_orders double,
    item_daily_gmv_local double, item_daily_gmv_usd double,
    total_orders double, total_gmv_usd decimal(28,4), total_gmv_local decimal(28,4),
    display_level1 string, display_level2 string, display_level3 string, campaign_date date"""

FULL_REPORT_PARAMS = ReportParams()
MIDDAY = datetime.combine(defaults.TODAY, time(11, 30))

REPORT_INPUTS = """
    order_item_fact model_dim shop_dim seller_tier exclusive_promo special_day_list managed_seller
    shop_penalty staff_access campaign_calendar""".split()

# Display-only catalogue columns.
_TEXT_COLUMNS = """
    shop_name item_name model_name sub_category item_status
    display_level1 display_level2 display_level3""".split()
_ALL_SUMS = [*DAY_TYPE_SUMS, *TOTAL_SUMS]

_LINES_PER_TASK = 300_000
_REPORT_ROWS_PER_TASK = 300_000


def build_reports(
    tables: Tables, calendar: Calendar, runs: Sequence[ReportParams]
) -> DataFrame:
    """Build the reports for one or more runs, with each run's index in an extra `run` column.

    Regardless of the number of runs, order lines are read once and aggregated once per campaign.
    Sales, catalogue and text columns are co-partitioned by variant before rows are replicated
    per run, so report rows are never shuffled and the result can be written directly.

    Raises AmbiguousCampaignError if the calendar's rows for a run's campaign conflict, and
    SchemaMismatchError if an input table lacks a declared column.
    """
    campaigns = [calendar.campaign(run.campaign_date) for run in runs]
    grants = get_user_grants(tables, [run.user_email for run in runs])
    variants = get_enriched_variants(tables, *[run.catalogue_day for run in runs])
    _, shops, shop_sales, catalogue_row_count = run_concurrently(
        tables.spark,
        lambda: tables.verify(*REPORT_INPUTS, exact_types=False),
        lambda: ShopAttributes(tables, runs, grants),
        lambda: _aggregate_shop_sales(tables, runs, list(dict.fromkeys(campaigns))),
        explode_by_conditions(
            variants, [_catalogue_day_predicate(run) for run in runs], "run"
        ).count,
    )
    sales = materialize(shops.attach(shop_sales))
    num_partitions = estimate_num_partitions(
        tables.spark, catalogue_row_count + sales.count(), _REPORT_ROWS_PER_TASK
    )

    selected_variants = variants.drop(*_TEXT_COLUMNS).filter(
        any_of([_catalogue_predicate(run) for run in runs])
    )
    item_metrics = _aggregate_item_metrics(sales, runs, calendar)
    catalogue = shops.attach(selected_variants, keys_in=selected_variants)
    catalogue = lookup(
        catalogue,
        item_metrics,
        ["item_id"],
        spread_by=["model_id"],
        keys_in=selected_variants,
    )

    catalogue = _build_run_catalogue(
        catalogue.repartition(num_partitions, *VARIANT_KEY), runs, campaigns
    )
    sales = _explode_sales_by_selection(
        sales.repartition(num_partitions, *VARIANT_KEY), runs
    )
    report_df = _apply_flags_and_grants(
        _join_catalogue_sales(catalogue, sales, runs),
        runs,
        shops,
        select_by_index("run", grants),
    )
    return conform_to_schema(
        _with_text_columns(report_df, variants, num_partitions),
        f"run int, {REPORT_SCHEMA}",
    )


def _join_copartitioned(
    left_df: DataFrame, right_df: DataFrame, extra_key: str, how: str
) -> DataFrame:
    """Join two DataFrames co-partitioned by variant on the variant key and `extra_key`.

    Spark would reshuffle on all equi-join keys, so `extra_key` is matched with a range
    predicate instead. Its cardinality is at most the number of runs.
    """
    right_aliases = {name: f"_other_{name}" for name in [*VARIANT_KEY, extra_key]}
    conditions = [col(name) == col(right_aliases[name]) for name in VARIANT_KEY]
    conditions.append(
        col(extra_key).between(
            col(right_aliases[extra_key]), col(right_aliases[extra_key])
        )
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def _with_text_columns(
    df: DataFrame, variants: DataFrame, num_partitions: int
) -> DataFrame:
    """Join names and labels last, so they are shuffled once rather than replicated per run."""
    text_df = variants.select("grass_date", *VARIANT_KEY, *_TEXT_COLUMNS).repartition(
        num_partitions, *VARIANT_KEY
    )
    return _join_copartitioned(df, text_df.hint("shuffle_hash"), "grass_date", "inner")


def _aggregate_shop_sales(
    tables: Tables, runs: Sequence[ReportParams], campaigns: list[Campaign]
) -> DataFrame:
    """Aggregate prices and sales by campaign, shop and variant, for rows selected by any run."""
    orders = tables.orders_around([campaign.order_seconds() for campaign in campaigns])
    orders = orders.filter(any_of([run.selects_ids() for run in runs]))
    if len(campaigns) == 1:
        lines = get_campaign_lines(orders, tables, campaigns, flag_special=True)
        return aggregate_shop_metrics(lines, _ALL_SUMS)
    orders_in_windows = orders.filter(
        any_of([campaign.order_in_window() for campaign in campaigns])
    )
    num_partitions = estimate_num_partitions(
        tables.spark, orders_in_windows.count(), _LINES_PER_TASK
    )
    lines = get_eligible_lines(orders, tables, campaigns, flag_special=True)
    sales = aggregate_multi_campaign_metrics(
        lines, campaigns, _ALL_SUMS, num_partitions
    )
    return sales.filter(any_of([_sales_predicate(run) for run in runs]))


def _sales_predicate(run: ReportParams) -> Column:
    return run.selects_ids() & (col("campaign_date") == date_literal(run.campaign_date))


def _catalogue_day_predicate(run: ReportParams) -> Column:
    return col("grass_date") == date_literal(run.catalogue_day)


def _catalogue_predicate(run: ReportParams) -> Column:
    return run.selects_ids() & _catalogue_day_predicate(run)


def _get_distinct_selections(runs: Sequence[ReportParams]) -> list[ReportParams]:
    """Return the runs' distinct selections. Runs with the same selection share all aggregates."""
    selections = [run.selection for run in runs]
    return [
        selection
        for i, selection in enumerate(selections)
        if selection not in selections[:i]
    ]


def _explode_sales_by_selection(
    sales: DataFrame, runs: Sequence[ReportParams]
) -> DataFrame:
    """Replicate shop sales per matching `selection`, with the seller_types it includes."""
    selections = _get_distinct_selections(runs)
    exploded_df = explode_by_conditions(
        sales, [_sales_predicate(selection) for selection in selections], "selection"
    )
    return with_requested_seller_types(exploded_df, selections, "selection")


def _aggregate_item_metrics(
    sales: DataFrame, runs: Sequence[ReportParams], calendar: Calendar
) -> DataFrame:
    """Return one row per item, with an `item_figures` map from selection to item metrics."""
    window_days = [
        lit(calendar.campaign(selection.campaign_date).window_days)
        for selection in _get_distinct_selections(runs)
    ]
    key_cols = ["selection", "item_id"]
    item_metrics = item_figures(
        _explode_sales_by_selection(sales, runs),
        key_cols,
        select_by_index("selection", window_days),
    )
    entries = collect_list(
        struct("selection", struct(*item_metrics.drop(*key_cols).columns))
    )
    return item_metrics.groupBy("item_id").agg(
        map_from_entries(entries).alias("item_figures")
    )


def _build_run_catalogue(
    variants: DataFrame, runs: Sequence[ReportParams], campaigns: list[Campaign]
) -> DataFrame:
    """Return one catalogue row per run and variant, with the run's `selection` and item metrics."""
    selections = _get_distinct_selections(runs)
    selection_index = select_by_index(
        "run", [lit(selections.index(run.selection)) for run in runs]
    )
    catalogue = explode_by_conditions(
        variants, [_catalogue_predicate(run) for run in runs], "run"
    )
    catalogue = with_requested_seller_types(catalogue, runs, "run").withColumns(
        {
            "is_new_sku": select_by_index(
                "run", [new_variant_flag(campaign) for campaign in campaigns]
            ),
            "campaign_date": select_by_index(
                "run", [date_literal(run.campaign_date) for run in runs]
            ),
            "selection": selection_index,
            "item_figures": try_element_at("item_figures", selection_index),
        }
    )
    return catalogue.select("*", "item_figures.*").drop("item_figures")


def _join_catalogue_sales(
    catalogue: DataFrame, sales: DataFrame, runs: Sequence[ReportParams]
) -> DataFrame:
    """Join catalogue variants to their sales metrics and resolve each row's `shop` and `row_types`.

    A sold variant is listed under each shop that sold it, regardless of status. An unsold one is
    listed under its catalogue shop if it is active, with zeros for all metrics except its totals.
    """
    key_cols = ["selection", *VARIANT_KEY]
    offers = get_retail_offers(sales).selectExpr(
        *key_cols, *PRICE_TYPES, "shop AS seller", "seller_type"
    )
    variant_totals = roll_up_shop_sales(sales, key_cols, _ALL_SUMS).withColumns(
        {
            spec.name: expr(f"if(has_retail, {spec.name}, NULL)")
            for spec in DAY_TYPE_SUMS
        }
    )
    # Use sort-merge joins: all three inputs grow with the catalogue, however well sales compress.
    joined_df = _join_copartitioned(
        catalogue, variant_totals.hint("merge"), "selection", "left"
    )
    joined_df = _join_copartitioned(
        joined_df, offers.hint("merge"), "selection", "left"
    )

    is_sold = isnotnull("seller_type")
    zero_fill_cols = [*PRICE_TYPES, *[spec.name for spec in _ALL_SUMS]]
    include_unsold = select_by_index(
        "run", [lit(not run.exclude_unsold) for run in runs]
    )
    return joined_df.filter(is_sold | (is_active() & include_unsold)).withColumns(
        {
            "shop": coalesce("seller", "shop"),
            "row_types": when(is_sold, array("seller_type")).otherwise(
                col("seller_types")
            ),
            **{name: expr(f"if({name} IS NULL, 0, {name})") for name in zero_fill_cols},
        }
    )


def _apply_flags_and_grants(
    df: DataFrame, runs: Sequence[ReportParams], shops: ShopAttributes, grants: Column
) -> DataFrame:
    """Add shop flags, filter by `managed_flags`, and replicate rows by tier and user grant."""
    is_managed = array_contains("shop.managed_in", col("main_category"))
    flagged_df = df.withColumns(
        {
            "shop_id": col("shop.shop_id"),
            "is_official_or_managed": flag(shops.is_official() | is_managed),
            "is_penalised": flag(shops.is_penalised()),
        }
    )
    allowed_flags = select_by_index(
        "run", [lit(list(run.managed_flags)).cast("array<int>") for run in runs]
    )
    visible_copies = visible_copy_count(
        category_grants(grants), shops.granted_tiers(), "shop.tiers"
    )
    max_copies = select_by_index(
        "run", [lit(1 if run.single_rows else None) for run in runs]
    )
    # Each row also fans out once per tier of its catalogue shop.
    repeated_types = array_repeat(
        "row_types", least(visible_copies, max_copies) * size("seller_types")
    )
    return flagged_df.filter(
        array_contains(allowed_flags, col("is_official_or_managed"))
    ).withColumn("seller_type", explode(flatten(repeated_types)))


def build_report(tables: Tables, params: ReportParams) -> DataFrame:
    """Build the report for a single run, conforming to `REPORT_SCHEMA`."""
    return build_reports(tables, Calendar(tables), [params]).drop("run")


def campaign_report(
    spark: SparkSession, data_dir: Source, params: ReportParams = FULL_REPORT_PARAMS
) -> DataFrame:
    """Build the deal negotiation report, with each variant's prices, sales, stock and shop.

    `params` specifies the user, campaign and any filters. The result conforms to `REPORT_SCHEMA`.
    """
    return build_report(Tables(spark, data_dir), params)


def campaign_report_sold_only(
    spark: SparkSession,
    data_dir: Source,
    user_email: str = defaults.CATEGORY_USER,
    campaign_date: date = defaults.CAMPAIGN_DATE,
    now: datetime = MIDDAY,
) -> DataFrame:
    """Build the report without unsold variants. Defaults to a category-level user at midday."""
    params = ReportParams(user_email, campaign_date, now, exclude_unsold=True)
    return campaign_report(spark, data_dir, params)


def campaign_report_filtered(
    spark: SparkSession,
    data_dir: Source,
    campaign_date: date = defaults.PREVIOUS_CAMPAIGN_DATE,
    item_ids: Sequence[int] | None = None,
    shop_ids: Sequence[int] | None = None,
    seller_types: Sequence[str] | None = ("LT", "MT-A", "CB-1"),
    user_email: str = defaults.PLATFORM_USER,
    now: datetime = defaults.NOW,
) -> DataFrame:
    """Build the account managers' report: official and managed shops only, with optional filters.

    A row must match every filter provided. Filters are applied before aggregation.
    """
    params = ReportParams(
        user_email,
        campaign_date,
        now,
        item_ids=item_ids,
        shop_ids=shop_ids,
        seller_types=seller_types,
        managed_flags=(1,),
    )
    return campaign_report(spark, data_dir, params)


def campaign_report_counted_once(
    spark: SparkSession, data_dir: Source, params: ReportParams = FULL_REPORT_PARAMS
) -> DataFrame:
    """Build the report from deduplicated order lines, with one row per shop and variant.

    The standard report double-counts resent and corrected lines, and multiplies sums and rows for
    shops with multiple tiers. This one counts only a line's latest version, under one seller type.
    """
    tables = Tables(spark, data_dir)
    in_window = Calendar(tables).campaign(params.campaign_date).order_in_window()
    latest_lines = get_latest_lines_where(tables["order_item_fact"], in_window)
    deduplicated_tables = Tables(spark, data_dir, order_item_fact=latest_lines)
    return build_report(deduplicated_tables, replace(params, single_rows=True))
