"""Shop attributes used by the report, computed once per shop and shared across runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_set,
    first,
    get,
    lit,
    size,
    struct,
    when,
)

from saleday.functions.clock import date_literal
from saleday.operators.joins import lookup
from saleday.operators.rows import select_by_index, union_by_name
from saleday.plans.report.access import bucket_grants
from saleday.plans.report.params import ReportParams
from saleday.plans.report.penalties import penalised_at
from saleday.plans.report.shops import parse_managed_sellers, get_official_shops
from saleday.plans.report.tiers import DEFAULT_SELLER_TYPE, coalesce_tiers, shop_tiers
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import materialize
from saleday.sources.tables import Tables

_SHOP_ATTRIBUTE_COLUMNS = [
    "tiers",
    "managed_in",
    "official_on",
    "penalised_at",
    "bucket_grants",
]


def _requested_seller_types(run: ReportParams) -> Column:
    """Return the subset of `shop.tiers` under which the run reports the shop."""
    types = coalesce_tiers("shop.tiers")
    if run.seller_types is not None:
        requested = [name for name in run.seller_types if name is not None]
        unrated = [None] if run.wants_type(DEFAULT_SELLER_TYPE) else []
        types = array_intersect(types, lit(requested + unrated).cast("array<string>"))
    if run.single_rows:
        return when(size(types) > 1, array(array_min(types))).otherwise(types)
    return types


def with_requested_seller_types(
    df: DataFrame, runs: Sequence[ReportParams], index_col: str
) -> DataFrame:
    """Add `seller_types`: the values of `shop.tiers` requested by the run indexed by `index_col`.

    Rows with no matching tier are dropped.
    """
    seller_types = coalesce(
        *[
            when(col(index_col) == i, _requested_seller_types(run))
            for i, run in enumerate(runs)
        ]
    )
    return df.withColumn("seller_types", seller_types).filter("size(seller_types) > 0")


class ShopAttributes:
    """Combines tiers, shop snapshots, managed sellers and penalties into one row per shop.

    Sales and catalogue rows then need only one join each, before being exploded by run.
    `grants` holds the user's access grants for each run.
    """

    def __init__(
        self, tables: Tables, runs: Sequence[ReportParams], grants: Sequence[Column]
    ):
        self._runs = runs
        self._moments = list(dict.fromkeys(run.now for run in runs))
        grants_by_user = dict(
            zip([run.user_email for run in runs], grants, strict=True)
        )
        self._users = list(grants_by_user)
        self._shops = materialize(
            union_by_name(
                get_official_shops(tables, *[run.shop_day for run in runs]),
                parse_managed_sellers(tables.latest_load("managed_seller")),
                penalised_at(tables["shop_penalty"], self._moments),
                shop_tiers(tables),
            )
            .groupBy("shop_id")
            .agg(
                first("tiers", ignorenulls=True).alias("tiers"),
                # Bounded sets: at most one entry per top-level category, or per run for the other two.
                collect_set("main_category").alias("managed_in"),
                collect_set("grass_date").alias("official_on"),
                collect_set("run").alias("penalised_at"),
            )
            .withColumn(
                "bucket_grants", array(*map(bucket_grants, grants_by_user.values()))
            )
        )

    def attach(self, df: DataFrame, keys_in: DataFrame | None = None) -> DataFrame:
        """Add the `shop` struct, which the other methods evaluate for each row's `run`."""
        enriched = lookup(
            df, self._shops, ["shop_id"], spread_by=VARIANT_KEY, keys_in=keys_in
        )
        return enriched.withColumn(
            "shop", struct("shop_id", *_SHOP_ATTRIBUTE_COLUMNS)
        ).drop(*_SHOP_ATTRIBUTE_COLUMNS)

    def is_official(self) -> Column:
        snapshot_day = select_by_index(
            "run", [date_literal(run.shop_day) for run in self._runs]
        )
        return array_contains("shop.official_on", snapshot_day)

    def is_penalised(self) -> Column:
        as_of_index = select_by_index(
            "run", [lit(self._moments.index(run.now)) for run in self._runs]
        )
        return array_contains("shop.penalised_at", as_of_index)

    def granted_tiers(self) -> Column:
        """Count the shop's tiers that belong to an access bucket granted to the run's user."""
        user_index = select_by_index(
            "run", [lit(self._users.index(run.user_email)) for run in self._runs]
        )
        return get("shop.bucket_grants", user_index)
