-- uses: counted_deliveries
-- The order lines with what their columns mean. The rebate share is rounded in integers.
SELECT *,
       make_timestamp((create_timestamp - 3600) * 1000000) AS business_time,
       business_time::DATE AS business_day,
       CASE WHEN regexp_full_match(split_part(create_datetime, ' ', 1), '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(split_part(create_datetime, ' ', 1) AS DATE) END AS written_day,
       coalesce(list_contains([0, 1, 3, 4], flash_sale_type_id), false) AS flash,
       coalesce(item_offer_id = 0 AND is_wholesale = 0, false) AS retail,
       nullif(abs(item_amount::HUGEINT), 0) AS pieces,
       (2 * abs(rebate_amt::DECIMAL(28, 4) * 10000)::HUGEINT + pieces) // (2 * pieces)
           * sign(rebate_amt)::INT * sign(item_amount) AS rebate_ticks,
       (item_price_pp + rebate_ticks::DECIMAL(24, 0) * 0.0001)::DECIMAL(19, 4) AS net_price
FROM counted_deliveries
