-- uses: dated_orders, single_seller_types
SELECT business_day,
       coalesce(a.seller_type, 'LT') AS type_then,
       coalesce(b.seller_type, 'LT') AS type_now,
       count(*) AS lines,
       coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd
FROM (SELECT *, (SELECT max(exec_ts) FROM seller_tier) AS last_run FROM dated_orders) o
ASOF LEFT JOIN (SELECT DISTINCT exec_ts FROM seller_tier) r
    ON business_time + INTERVAL 1 HOUR >= r.exec_ts
LEFT JOIN single_seller_types a ON a.shop_id = o.shop_id AND a.exec_ts = r.exec_ts
LEFT JOIN single_seller_types b ON b.shop_id = o.shop_id AND b.exec_ts = last_run
GROUP BY ALL
