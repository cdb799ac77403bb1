-- The clean events, each with the load that first held its id.
WITH first_loads AS (
    SELECT event_id, if(min(ingestion_date) <= DATE '2025-07-20', 1, 2) AS load_no
    FROM bronze_ops_events
    GROUP BY event_id
)
SELECT clean.*, load_no
FROM silver_ops_events AS clean
JOIN first_loads ON clean.event_id IS NOT DISTINCT FROM first_loads.event_id
