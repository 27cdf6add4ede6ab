"""The declared schemas and keys of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

VARIANT_KEY = ["item_id", "model_id"]
ORDER_LINE_KEY = ["order_id", "line_no"]

# The payload columns of an order line delivery, excluding its arrival timestamp.
DELIVERY_SCHEMA = """
    order_id bigint, line_no int, shop_id bigint, item_id bigint, model_id bigint,
    item_price_pp decimal(18,4), rebate_amt decimal(18,4), item_amount int,
    flash_sale_type_id int, create_timestamp bigint, create_datetime string,
    order_fraction double, gmv decimal(18,4), gmv_usd decimal(18,4), item_offer_id bigint,
    is_wholesale int, bundle_deal_id bigint, is_add_on_sub_item int, item_promotion_id bigint"""

SCHEMAS = {
    "order_item_fact": f"{DELIVERY_SCHEMA}, arrived_at timestamp_ntz",
    "model_dim": """
        shop_id bigint, item_id bigint, model_id bigint, model_price decimal(18,4),
        model_price_before_discount decimal(18,4), model_rebate_amt decimal(18,4),
        model_create_timestamp bigint, item_status int, model_status int, item_name string,
        model_name string, shop_name string, model_stock bigint, item_stock bigint,
        kpi_categories array<array<string>>, fe_display_categories array<array<string>>,
        grass_date date""",
    "model_history": """
        shop_id bigint, item_id bigint, model_id bigint, model_price decimal(18,4),
        model_rebate_amt decimal(18,4), model_status int, model_stock bigint, grass_date date""",
    "order_buyer": "order_id bigint, buyer_id bigint",
    "shop_dim": "shop_id bigint, is_official_shop int, status int, grass_date date",
    "seller_tier": """
        shopid bigint, seller_tier_lv1 string, seller_tier_lv2 string, exec_ts timestamp_ntz""",
    "exclusive_promo": "promotionid string, ingestion_timestamp timestamp_ntz",
    "special_day_list": "shopid string, sbd_date string, ingestion_timestamp timestamp_ntz",
    "managed_seller": "shopid string, main_category string, ingestion_timestamp timestamp_ntz",
    "shop_penalty": "shopid bigint, start_date string, end_date string",
    "staff_access": "email string, category string, ingestion_timestamp timestamp_ntz",
    "campaign_calendar": """
        grass_date string, deals_start_date string, deals_end_date string, exclude_date string,
        is_dday string, is_midmonth string, ingestion_timestamp timestamp_ntz""",
    "report_request": """
        request_id bigint, requested_at timestamp_ntz, user_email string, campaign_date date,
        filter_item boolean, item_ids array<bigint>, filter_shop boolean, shop_ids array<bigint>,
        filter_seller_type boolean, seller_types array<string>, unsold_mode string,
        managed_flags array<int>""",
}

# Tables that are repeatedly loaded in full, mapped to the timestamp column that identifies a load.
LOAD_TIMESTAMP_COLUMNS = {
    "campaign_calendar": "ingestion_timestamp",
    "exclusive_promo": "ingestion_timestamp",
    "managed_seller": "ingestion_timestamp",
    "seller_tier": "exec_ts",
    "special_day_list": "ingestion_timestamp",
    "staff_access": "ingestion_timestamp",
}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a DDL schema in order and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in StructType.fromDDL(schema)
        ]
    )
