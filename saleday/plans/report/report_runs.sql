-- The runs that the run_* relations are computed for. A null list does not filter.
SELECT 0::BIGINT AS run,
       'lead@staff.example' AS user_email,
       DATE '2024-11-11' AS campaign_date,
       TIMESTAMP '2024-11-01 09:00:00' AS moment,
       NULL::BIGINT[] AS item_ids,
       NULL::BIGINT[] AS shop_ids,
       NULL::VARCHAR[] AS seller_types,
       false AS exclude_unsold,
       [0, 1] AS managed_flags
