-- uses: counted_deliveries=latest_deliveries, dated_orders, exclusive_promotions
SELECT *, coalesce(item_promotion_id IN (SELECT promotion_id FROM exclusive_promotions), false)
              AS is_exclusive
FROM dated_orders JOIN order_buyer USING (order_id)
WHERE buyer_id IS NOT NULL
