-- uses: dated_orders, ddays
SELECT dday, item_id, model_id,
       quantile_disc(item_price_pp, 0.5) FILTER (dday - business_day >= 8) AS usual_price,
       quantile_disc(item_price_pp, 0.5) FILTER (dday - business_day BETWEEN 1 AND 7)
           AS runup_price,
       quantile_disc(item_price_pp, 0.5) FILTER (dday = business_day) AS dday_price,
       coalesce(dday_price < runup_price AND dday_price >= usual_price, false) AS is_sham_discount
FROM dated_orders
JOIN ddays ON business_day BETWEEN dday - 28 AND dday
WHERE item_price_pp > 0
GROUP BY dday, item_id, model_id
HAVING runup_price >= usual_price::DECIMAL(28, 4) * 1.1
