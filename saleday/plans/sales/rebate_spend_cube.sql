-- uses: qualified_order_lines
SELECT grouping(seller_type, day_type, is_flash)::INT AS rolled_up, seller_type, day_type, is_flash,
       count(*) AS lines,
       count(DISTINCT shop_id) FILTER (rebate_amt > 0) AS rebated_shops,
       coalesce(sum(rebate_amt), 0)::DECIMAL(28, 4) AS rebate,
       coalesce(sum(gmv), 0)::DECIMAL(28, 4) AS gmv,
       rebate::DOUBLE / nullif(sum(gmv), 0) AS rebate_rate
FROM (
    SELECT *, CASE 1 WHEN is_special THEN 'special' WHEN is_dday THEN 'dday'
                     WHEN is_midmonth THEN 'midmonth' ELSE 'ordinary' END AS day_type
    FROM qualified_order_lines
)
GROUP BY CUBE (seller_type, day_type, is_flash)
HAVING lines > 0
