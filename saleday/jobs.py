"""Streaming job registry and batch job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from saleday import models, plans
from saleday.plans.warehouse.ingest import OrderLineLoader
from saleday.streaming.job import StreamJob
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

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "order_lines_ingest": OrderLineLoader,
    "stream_catalogue_upsert": CatalogueState,
    "stream_category_sliding_sales": CategorySlidingSales,
    "stream_day_type_performance": DayTypePerformance,
    "stream_flash_bursts": FlashBursts,
    "stream_incomplete_orders": IncompleteOrders,
    "stream_lowest_offer": LowestOffer,
    "stream_order_dedup": DistinctDeliveries,
    "stream_penalised_shop_sales": PenalisedShopSales,
}


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        p.name for p in parameters if p.default is p.empty and p.kind != p.KEYWORD_ONLY
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_batch_jobs() -> dict[str, Callable]:
    """Find all public functions in `plans` and `models` that take (spark, data_dir)."""
    jobs = {}
    for package in (plans, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: function for name, function in functions if _is_job(function)
            }
    return dict(sorted(jobs.items()))
