-- uses: run_lines, current_models
SELECT item_id, model_id,
       CASE WHEN grass_date IS NULL THEN 'not_in_catalogue'
            WHEN bool_or(retail) THEN 'reported'
            WHEN model_status = 1 THEN 'shown_as_unsold'
            ELSE 'lost_inactive' END AS fate,
       coalesce(sum(gmv_usd), 0)::DECIMAL(28, 4) AS gmv_usd,
       coalesce(sum(gmv_usd) FILTER (is_midmonth = 1 AND is_dday + is_special = 0), 0)
           ::DECIMAL(28, 4) AS double_counted_usd
FROM run_lines
LEFT JOIN current_models USING (item_id, model_id)
GROUP BY item_id, model_id, grass_date, model_status
