SELECT DISTINCT email, category FROM staff_access
QUALIFY rank() OVER (ORDER BY ingestion_timestamp DESC) = 1
